"""SentencePiece encoding (by streaming Viterbi search) and decoding. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starsift.llm.arrays import as_binary, as_lists, flatten_bytes, lengths_to_offsets
from starsift.llm.columns import named, to_valid_text
from starsift.llm.piece_model import SPACE_MARK, PieceModel
from starsift.llm.tasks import with_computed_column
from starsift.llm.viterbi import StreamingViterbi
from starsift.llm.words import WordCache, WordBatch


def encode(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add an ``ids`` column with the untruncated piece ids of each text, without BOS or EOS tokens.

    Null and empty texts produce no ids. Out-of-vocabulary characters are encoded as bytes if the model has byte
    fallback, and otherwise as one unknown id per consecutive run. Rows are encoded independently, so duplicate rows
    and null keys are preserved and empty input produces empty output. ``keep`` lists the columns to pass through
    (all by default); an existing ``ids`` column is replaced.
    """
    model = _broadcast_model(docs, model_path)
    return with_computed_column(
        docs,
        to_valid_text(text),
        lambda texts: _get_cached_codec(model.value).encode(texts),
        "ids array<int>",
        keep,
    )


def decode(
    df: DataFrame, model_path: str, ids: str = "ids", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``decoded`` column with the text of each id list. Output of :func:`encode` decodes to the normalized text.

    A null or empty list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids are
    treated as unknown, and byte pieces that are invalid UTF-8 become U+FFFD. Columns are handled as in :func:`encode`.
    """
    model = _broadcast_model(df, model_path)
    id_lists = F.coalesce(named(ids).try_cast("array<int>"), F.array())
    decoded = with_computed_column(
        df,
        id_lists,
        lambda batch: _get_cached_codec(model.value).decode(batch),
        "decoded binary",
        keep,
    )
    return decoded.withColumn("decoded", to_valid_text("decoded"))


def round_trip(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``coded`` struct column with the ``ids`` from :func:`encode` and their ``decoded`` UTF-8 bytes.

    This uses one Python worker per task, whereas chaining :func:`encode` and :func:`decode` uses two.
    """
    model = _broadcast_model(docs, model_path)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = _get_cached_codec(model.value).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_cached_codec(model.value).decode(ids)], ["ids", "decoded"]
        )

    return with_computed_column(
        docs,
        to_valid_text(text),
        encode_and_decode,
        "coded struct<ids: array<int>, decoded: binary>",
        keep,
    )


class PieceCodec:
    """Encodes and decodes Arrow batches with a SentencePiece model."""

    def __init__(self, content: bytes):
        self._content = content
        self._model = PieceModel.parse(content)
        self._surfaces = pa.array(self._model.surfaces)
        self._encodings = WordCache(self._encode_words, pa.list_(pa.int32()))
        # If no piece spans a word and its trailing whitespace, all Viterbi paths converge at word boundaries.
        char_pairs = (pair for piece in self._model.pieces for pair in pairwise(piece))
        self._meets_at_words = not any(
            second in " \n" and not first.isspace() for first, second in char_pairs
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalize = self._normalizer.normalize
        normalized = pa.array(
            (normalize(text.as_py()).replace(SPACE_MARK, " ") for text in texts),
            pa.string(),
        )
        ids, offsets = WordBatch.of(normalized, self._meets_at_words).ids(
            self._encodings
        )
        if not self._model.byte_ids:
            ids, offsets = _merge_runs(ids, offsets, self._model.unknown_id)
        return as_lists(ids, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = self._model.unknown_id
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, unknown_id)
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[offsets]
        texts = as_binary(data, text_offsets)
        if not self._model.adds_leading_space or not len(data):
            return texts
        # A leading space is the dummy prefix only if it comes from a normal piece, not a byte or unknown piece.
        first_ids = ids.take(
            np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1, mode="clip"
        )
        is_normal = (first_ids != unknown_id) & (
            first_ids != self._model.byte_ids.get(0x20, unknown_id)
        )
        has_dummy_prefix = is_normal & (
            data.take(text_offsets[:-1], mode="clip") == 0x20
        )
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _search(self) -> StreamingViterbi:
        return StreamingViterbi(self._model)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        segment = self._search.segment
        vocab = self._model.pieces
        byte_ids = self._model.byte_ids
        ids, offsets = [], [0]
        for word in words:
            for chunk in segment(word):
                for piece in chunk:
                    if piece in vocab:
                        ids.append(vocab[piece][0])
                    else:
                        ids.extend(
                            map(byte_ids.get, piece.encode())
                            if byte_ids
                            else [self._model.unknown_id]
                        )
            offsets.append(len(ids))
        return as_lists(np.array(ids, np.int32), np.array(offsets))


@lru_cache(maxsize=1)
def _get_cached_codec(content: bytes) -> PieceCodec:
    """Return the per-worker codec, so that it and its memoized search steps are reused across tasks."""
    return PieceCodec(content)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast[bytes]:
    """Broadcast the model file, whose size is bounded by its vocabulary.

    The model is validated on the driver, so an unsupported one fails before any task starts.
    """
    content = Path(model_path).read_bytes()
    _get_cached_codec(content)
    return df.sparkSession.sparkContext.broadcast(content)


def _merge_runs(
    ids: np.ndarray, offsets: np.ndarray, merged_id: int
) -> tuple[np.ndarray, np.ndarray]:
    is_repeat = np.zeros(len(ids) + 1, bool)
    is_repeat[1:-1] = (ids[1:] == merged_id) & (ids[:-1] == merged_id)
    is_repeat[offsets] = False
    return ids[~is_repeat[:-1]], lengths_to_offsets(~is_repeat)[offsets]
