"""Sequence packing for training examples, using vector bin packing with the dot-product heuristic.

A piece's demand consists of its tokens, one segment and its loss tokens. A sequence is filled by repeatedly adding
the piece that fits and whose demand has the largest dot product with the remaining capacity, so that no limit is
exhausted long before the others (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011).

Token ids are serialized as little-endian uint32 values in a binary column, and loss masks as one byte per token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.llm.arrays import (
    as_binary,
    as_lists,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
)
from starsift.llm.columns import to_utf8_bytes, named, to_valid_text
from starsift.llm.tasks import Batches, map_batches, with_computed_column
from starsift.llm.words import (
    WordCache,
    WordBatch,
    encodes_word_by_word,
    load_tokenizer,
)
from starsift.llm.workspace import Workspace

ID_BYTES = 4

# The heuristic considers at most this many pieces at a time, which bounds the cost per piece.
POOL_PIECES = 4096
# Conversations with more turns would not fit in a sequence and are too large to aggregate in one task.
MAX_JOINED_TURNS = 4096

_PIECE_SCHEMA = (
    "start bigint, length bigint, loss_tokens bigint, example_tokens bigint, sequence_id bigint, offset bigint, "
    "ids binary, loss_mask binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``ids``: the untruncated token ids of each text, followed by ``eos_id``. Null or empty text yields only EOS."""
    return with_computed_column(
        docs,
        to_valid_text(text),
        _make_encoder(docs, tokenizer_path, eos_id),
        "ids binary",
        keep,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and :func:`pack` plain documents without a shuffle. Every token contributes to the loss."""
    encode = _make_encoder(docs, tokenizer_path, eos_id)

    # Tokenizing and packing in one step uses one Python worker per task instead of two.
    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"key": batch["key"], "ids": encode(batch["text"])})

    sorted_docs = docs.select(
        named(key).alias("key"), to_valid_text(text).alias("text")
    ).sortWithinPartitions("key", "text")
    return _pack_partitions(sorted_docs, limits, tokenize_batch).withColumnRenamed(
        "key", key
    )


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Tokenize and :func:`pack` turns (``conv_id, turn, role, text``) as one example per conversation.

    Each turn ends with ``eos_id``, and only ``loss_role`` turns contribute to the loss. Turns are sorted by turn
    number, nulls first, with ties broken by their tokens. A turn becomes a standalone example if its ``conv_id`` is
    null or its conversation exceeds :data:`MAX_JOINED_TURNS`. ``conv_id`` and ``first_turn`` identify each piece's
    example.
    """
    size_flags = turns.groupBy("conv_id").agg(
        (F.count("*") > MAX_JOINED_TURNS).alias("oversized")
    )
    oversized = Workspace(turns.sparkSession, "conversations").store(
        size_flags.filter("oversized")
    )
    flagged_turns = turns.select("conv_id", "turn", "role", "text").join(
        oversized, "conv_id", "left"
    )
    is_standalone = F.col("conv_id").isNull() | F.col("oversized").isNotNull()

    def tokenize_turns(df: DataFrame) -> DataFrame:
        loss_flag = F.when(F.col("role") == loss_role, "01").otherwise("00")
        mask = F.repeat(loss_flag, (F.length("ids") / ID_BYTES).cast("int"))
        # Hex-encode because array_join supports strings but not binary values.
        turn = F.struct("turn", F.hex("ids").alias("ids"), mask.alias("mask"))
        return tokenize(
            df, tokenizer_path, eos_id, keep=["conv_id", "turn", "role"]
        ).withColumn("turn", turn)

    grouped = (
        tokenize_turns(flagged_turns.filter(~is_standalone))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")))
    )
    standalone = tokenize_turns(flagged_turns.filter(is_standalone)).select(
        "conv_id", F.array("turn")
    )
    example_key = F.struct(
        "conv_id", F.col("turns")[0]["turn"].alias("first_turn")
    ).alias("name")
    content_columns = (
        F.unhex(F.array_join(f"turns.{field}", "")).alias(field)
        for field in ("ids", "mask")
    )
    examples = (
        grouped.union(standalone)
        .toDF("conv_id", "turns")
        .select(example_key, *content_columns)
    )
    pieces = pack(
        examples.sortWithinPartitions(*examples.columns),
        "name",
        limits,
        loss_mask="mask",
    )
    return pieces.select("name.*", *pieces.columns[1:])


def pack(
    examples: DataFrame,
    key: str,
    limits: SequenceLimits = SequenceLimits(),
    ids: str = "ids",
    loss_mask: str | None = None,
) -> DataFrame:
    """Pack tokenized examples into sequences, returning one row per piece.

    Each row has ``key``, the piece's ``start`` and ``length`` in the example, ``loss_tokens``, ``example_tokens``,
    its ``sequence_id`` and ``offset`` in that sequence (pieces are contiguous), and its ``ids`` and ``loss_mask``.

    An example is split only if it exceeds a limit on its own. Without a mask, every token contributes to the loss
    and ``loss_mask`` is null; a null or short mask is zero-padded. Null or empty ids produce no pieces. Duplicate
    rows and null keys are packed normally, other columns are dropped, ties go to the earlier piece, and empty
    input produces empty output.

    Each partition is packed independently, without a shuffle. Sort rows within partitions first so that a task
    retried after executor loss produces the same sequences.
    """
    columns = [named(key).alias("key"), to_utf8_bytes(ids).alias("ids")]
    if loss_mask:
        num_tokens = (F.length(to_utf8_bytes(ids)) / ID_BYTES).cast("int")
        columns.append(
            F.rpad(to_utf8_bytes(loss_mask), num_tokens, F.lit(b"\0")).alias("mask")
        )
    return _pack_partitions(
        examples.select(*columns), limits, lambda batch: batch
    ).withColumnRenamed("key", key)


def place(demands: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the item indices in placement order and their assigned bins. ``demands`` has one row per limit."""
    # Normalize each dimension by its capacity and weight it by mean demand, so the tightest limit counts most.
    normalized = demands / capacity[:, None]
    weighted = normalized * (normalized.mean(axis=1) / capacity)[:, None]
    unplaced = np.ones(demands.shape[1], bool)
    remaining_capacity = capacity.copy()
    current_bin = 0
    order, bins = [], []
    while len(order) < len(unplaced):
        fits = unplaced & (demands <= remaining_capacity[:, None]).all(axis=0)
        best = np.argmax(remaining_capacity @ weighted * fits)
        if fits[best]:
            remaining_capacity -= demands[:, best]
            unplaced[best] = False
            order.append(best)
            bins.append(current_bin)
        else:
            remaining_capacity = capacity.copy()
            current_bin = current_bin + 1
    return np.array(order), np.array(bins)


def _pack_partitions(
    df: DataFrame,
    limits: SequenceLimits,
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    def pack_partition(batches: Batches) -> Batches:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for pieces in _pack_batch(preprocess(batch), limits, next_sequence_id):
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return map_batches(
        df,
        pack_partition,
        StructType([df.schema["key"], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def _make_encoder(
    docs: DataFrame, tokenizer_path: str, eos_id: int
) -> Callable[[pa.Array], pa.Array]:
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = encodes_word_by_word(definition)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = WordBatch.of(texts, by_word).ids(
            _encodings(broadcast_definition.value)
        )
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<i4", copy=False)
        return as_binary(ids_with_eos, offsets + np.arange(len(offsets)))

    return encode


@lru_cache(maxsize=1)
def _encodings(definition: str) -> WordCache:
    """Return the per-worker cache, so that the tokenizer and word encodings are reused across tasks."""
    tokenizer = load_tokenizer(definition)

    def encode(words: list[str]) -> pa.ListArray:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return as_lists(
            np.array(encoding.ids, np.int32),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )

    return WordCache(encode, pa.list_(pa.int32()))


def _pack_batch(
    batch: pa.RecordBatch, limits: SequenceLimits, first_sequence_id: int
) -> Batches:
    data, byte_offsets = flatten_bytes(batch["ids"])
    if not len(data):
        return
    offsets = byte_offsets // ID_BYTES
    mask = flatten_bytes(batch["mask"])[0] if "mask" in batch.schema.names else None
    is_loss_token = np.ones(offsets[-1], bool) if mask is None else mask > 0
    ends, loss_counts = np.array(
        list(_find_split_points(offsets, is_loss_token, limits))
    ).T
    bounds = np.concatenate(([0], ends))
    lengths = np.diff(bounds)
    example_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    demands = np.stack((lengths, np.ones_like(lengths), loss_counts)).astype(np.int32)
    piece_ids = as_binary(data, bounds * ID_BYTES)
    piece_masks = (
        pa.nulls(len(lengths), pa.binary()) if mask is None else as_binary(mask, bounds)
    )

    for pool in np.array_split(
        np.arange(len(lengths)), -(-len(lengths) // POOL_PIECES)
    ):
        order, bins = place(
            demands.take(pool, axis=1), np.array(astuple(limits), np.int32)
        )
        pieces = pool[order]
        packed_offsets = lengths_to_offsets(lengths[pieces])[:-1]
        yield pa.record_batch(
            {
                "key": batch["key"].take(example_indices[pieces]),
                "start": bounds[pieces] - offsets[example_indices[pieces]],
                "length": lengths[pieces],
                "loss_tokens": loss_counts[pieces],
                "example_tokens": np.diff(offsets)[example_indices[pieces]],
                "sequence_id": first_sequence_id + bins,
                "offset": packed_offsets - packed_offsets[run_starts(bins)][bins],
                "ids": piece_ids.take(pieces),
                "loss_mask": piece_masks.take(pieces),
            }
        )
        first_sequence_id += bins[-1] + 1


def _find_split_points(
    offsets: np.ndarray, is_loss_token: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[int, int]]:
    """Yield the end offset and loss token count of each piece. Pieces are as long as the limits allow."""
    for start, example_end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while start < example_end:
            end = min(example_end, start + limits.tokens)
            loss_count = np.count_nonzero(is_loss_token[start:end])
            if loss_count > limits.loss_tokens:
                end = (
                    start + np.flatnonzero(is_loss_token[start:end])[limits.loss_tokens]
                )
                loss_count = limits.loss_tokens
            yield end, loss_count
            start = end
