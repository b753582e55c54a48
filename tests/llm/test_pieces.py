from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starsift.llm import queries
from starsift.llm.piece_model import PieceModel
from starsift.llm.pieces import PieceCodec, decode, encode
from starsift.llm.viterbi import StreamingViterbi
from starsift.llm.words import vocabulary_path
from starsift.sources.frames import create_local_dataframe
from tests.compare import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    make_random_text,
    read_sample_texts,
    with_extra_columns,
)
from tests.rows import values

# Serialized settings in the model file: model type (BPE or unigram) and byte fallback (enabled or disabled).
BPE = b"\x18\x02 \x80\xfa\x01"
UNIGRAM = b"\x18\x01 \x80\xfa\x01"
FALLBACK = b"\x98\x02\x01"
NO_FALLBACK = b"\x98\x02\x00"
BYTE_PIECE = b">\x15\0\0\0\0\x18\x06"
CONTROL_PIECE = b">\x15\0\0\0\0\x18\x03"


@pytest.fixture(scope="module")
def path():
    return Path(vocabulary_path(queries.SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def codec(path):
    return PieceCodec(path.read_bytes())


def test_query_matches_sentencepiece_ids_and_round_trips_texts(
    spark, sample_dir, library
):
    actual = index_by_key(queries.sentencepiece_round_trip(spark, sample_dir), "doc_id")
    assert {doc_id: row["ids"] for doc_id, row in actual.items()} == {
        doc_id: library.encode(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"])
        for row in actual.values()
    )


def test_matches_sentencepiece_on_edge_case_and_long_texts(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(20_000, 1),
        "".join(make_random_text(5000, 2).split()),
    ]
    actual = index_by_key(
        decode(
            encode(with_extra_columns(documents(spark, texts), "ids", "decoded"), path),
            path,
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["ids"] == library.encode(text or "")
        assert actual[doc_id]["decoded"] == (text or "").replace("▁", " ")


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text(" \n\r;=-theinA1é語🙂") | st.text(), max_size=3))
def test_matches_sentencepiece_on_arbitrary_texts(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def compute_best_score(text, pieces):
    """Return the maximum path score over the full segmentation lattice."""
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[start] + pieces[text[start:end]][1]
                for start in range(end)
                if text[start:end] in pieces
            )
        )
    return best_scores[-1]


def test_unigram_encoding_finds_optimal_lattice_path(path):
    model_proto = path.read_bytes().replace(BPE, UNIGRAM)
    processor = SentencePieceProcessor(model_proto=model_proto)
    words = make_random_text(400, 3).split()
    texts = ["the" + "".join(words[start : start + 10]) for start in range(0, 400, 10)]
    model = PieceModel.parse(model_proto)
    assert not model.merges
    for text, ids in zip(
        texts, PieceCodec(model_proto).encode(pa.array(texts)).to_pylist()
    ):
        assert processor.decode(ids) == text
        actual_score, reference_score = (
            sum(map(processor.get_score, token_ids))
            for token_ids in (ids, processor.encode(text))
        )
        # SentencePiece sums scores in single precision, so its path may be slightly suboptimal.
        assert (
            actual_score
            == compute_best_score(f" {text}", model.pieces)
            >= reference_score
        )


def test_consecutive_unknown_characters_encode_to_one_id_without_byte_fallback(path):
    model_proto = (
        path.read_bytes()
        .replace(FALLBACK, NO_FALLBACK)
        .replace(BYTE_PIECE, CONTROL_PIECE)
    )
    texts = ["a\U0010ffff\U0010fffe\n\nb\t", "\t", ""]
    assert PieceCodec(model_proto).encode(
        pa.array(texts)
    ).to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(texts)


@pytest.mark.parametrize("model_type", [BPE, UNIGRAM])
def test_streaming_viterbi_emits_pieces_incrementally(path, model_type):
    viterbi = StreamingViterbi(
        PieceModel.parse(path.read_bytes().replace(BPE, model_type))
    )
    text = "".join(make_random_text(2000, 4).split())
    consumed = []
    emitted = ""
    for pieces in viterbi.segment(
        consumed.append(character) or character for character in text
    ):
        assert len(consumed) - len(emitted) <= 48
        emitted += "".join(pieces)
    assert emitted == text


def test_decode_handles_special_and_invalid_token_ids(spark, path, library):
    word_id = library.piece_to_id("▁the")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [0, word_id],
        [library.piece_to_id("<0x20>"), word_id],
        [library.piece_to_id("<0xFF>")],
    ]
    ids_df = create_local_dataframe(
        spark, enumerate([*id_lists, [None, -1, 99_999]]), "no int, ids array<int>"
    )
    expected = [library.decode(ids) if ids else "" for ids in [*id_lists, [0, 0, 0]]]
    assert values(decode(ids_df, path), "no", "decoded") == list(enumerate(expected))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, path):
    docs_df = make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    assert values(decode(encode(docs_df, path), path), "doc_id", "decoded") == [
        (None, ""),
        (1, "a"),
        (1, "a"),
    ]
    assert decode(encode(docs_df.limit(0), path), path).isEmpty()
