"""Uniform shuffling into shards of exact sizes, using a hypergeometric communication matrix.

Under a uniformly random permutation, the row counts sent from each input partition to each shard follow a
multivariate hypergeometric distribution. That matrix is sampled first, using only the partition sizes. Each
partition is then permuted and split into runs of the sampled lengths, the runs are exchanged, and each shard is
permuted again (Gustedt, "Efficient Sampling of Random Permutations", 2008). Rows are processed with built-in Spark
functions only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.columns import passthrough_columns, named
from starsift.llm.workspace import Workspace
from starsift.operators.skew import get_shuffle_partitions

# Input partitions are coalesced as needed to keep the matrix within this many entries.
MAX_MATRIX_ENTRIES = 1 << 22

_NUMPY_POPULATION_LIMIT = 10**9
# Each row is compared with about this many run ends, regardless of the number of shards.
_RUNS_PER_CHUNK = 32
_CHUNKS_TYPE = "array<struct<file: string, block: int, stretch: bigint, first_shard: int, run_ends: array<bigint>>>"


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one.

    Assignment ignores column values, so nulls, duplicate rows and hot keys have no effect. The result is
    deterministic for a given seed and input partitions. With fewer rows than shards, the last shards stay empty.
    Empty input returns an empty DataFrame. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if not 1 <= shards <= MAX_MATRIX_ENTRIES:
        raise ValueError(f"shards must be between 1 and {MAX_MATRIX_ENTRIES}")
    spark = df.sparkSession
    passthrough_cols = passthrough_columns(df, ("shard", "slot"))
    aliases = [f"c{index}" for index in range(len(passthrough_cols))]

    # Write each permuted partition to a file, so a row's file and index are stable whichever task reads it.
    blocks = (
        df.select(*map(named, passthrough_cols))
        .toDF(*aliases)
        .coalesce(MAX_MATRIX_ENTRIES // shards)
    )
    permuted = Workspace(spark, "shuffle").store(
        blocks.sortWithinPartitions(F.rand(seed))
    )
    ranked = permuted.select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("rank"),
    )

    rows_per_file = dict(sorted(ranked.groupBy("file").count().collect()))
    matrix = sample_communication_matrix(
        list(rows_per_file.values()), shards, np.random.default_rng(seed)
    )
    chunk_size = -(-_RUNS_PER_CHUNK * max(rows_per_file.values(), default=1) // shards)
    plan = [
        {"file": file, "block": block, **chunk}
        for block, (file, counts) in enumerate(zip(rows_per_file, matrix))
        for chunk in _iter_rank_chunks(counts, chunk_size)
    ]
    chunks = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(plan)), _CHUNKS_TYPE))
    )

    # A shard may be too large for one task, so permute it in random buckets (``cell``) and concatenate them.
    buckets_per_shard = -(-4 * get_shuffle_partitions(spark) // shards)
    assigned = (
        ranked.withColumn("stretch", F.expr(f"rank div {chunk_size}"))
        .join(F.broadcast(chunks), ["file", "stretch"])
        .withColumn(
            "shard",
            F.col("first_shard")
            + F.size(F.filter("run_ends", lambda end: end <= F.col("rank"))),
        )
        .withColumn("lot", F.xxhash64("block", "rank", F.lit(seed)))
        .withColumn("cell", F.pmod("lot", F.lit(buckets_per_shard)))
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("cell")
    ) - F.col("count")
    bucket_offsets = (
        assigned.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", rows_before.alias("first_slot"))
    )
    position = (
        F.row_number().over(
            Window.partitionBy("shard", "cell").orderBy("lot", "block", "rank")
        )
        - 1
    )
    # The broadcast side has only one row per bucket: four per shuffle partition, or one per shard.
    numbered = assigned.select(*aliases, "shard", "cell", position.alias("position"))
    numbered = numbered.join(F.broadcast(bucket_offsets), ["shard", "cell"])
    return numbered.select(
        *aliases, "shard", F.col("first_slot") + F.col("position")
    ).toDF(*passthrough_cols, "shard", "slot")


def sample_communication_matrix(
    block_sizes: Sequence[int], shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each block sends to each shard, distributed exactly as under a uniform permutation."""
    base_size, remainder = divmod(sum(block_sizes), shards)
    free_slots = base_size + (np.arange(shards) < remainder)
    matrix = np.zeros((len(block_sizes), shards), np.int64)
    for block, size in enumerate(block_sizes):
        matrix[block] = _sample_shard_counts(free_slots, size, rng)
        free_slots -= matrix[block]
    return matrix


def _iter_rank_chunks(counts: np.ndarray, chunk_size: int) -> Iterator[dict]:
    """Split a block's ranks into chunks of ``chunk_size``, yielding each one's first shard and the run ends in it."""
    run_ends = np.cumsum(counts)
    first_shards = np.searchsorted(
        run_ends, np.arange(0, run_ends[-1] + chunk_size, chunk_size), "right"
    ).tolist()
    for chunk_idx, (first, last) in enumerate(pairwise(first_shards)):
        yield {
            "stretch": chunk_idx,
            "first_shard": first,
            "run_ends": run_ends[first:last].tolist(),
        }


def _sample_shard_counts(
    free_slots: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` free slots without replacement and return the count per shard."""
    if sample_size > _NUMPY_POPULATION_LIMIT // 4:
        first_half = _sample_shard_counts(free_slots, sample_size // 2, rng)
        return first_half + _sample_shard_counts(
            free_slots - first_half, sample_size - sample_size // 2, rng
        )
    # NumPy limits the population size, so subsample first. A uniform sample of a uniform subsample is still uniform.
    candidates = free_slots
    while not sample_size <= candidates.sum() < _NUMPY_POPULATION_LIMIT:
        candidates = rng.binomial(
            free_slots, _NUMPY_POPULATION_LIMIT / 2 / free_slots.sum()
        )
    return rng.multivariate_hypergeometric(candidates, sample_size)
