"""Use a Bloom filter to separate the few rows that need a shuffle from the many that can skip it.

Most ids are unique and most foreign keys have a match. The exceptions are identified from the keys alone and added to a
size-limited Bloom filter. There are no false negatives, and false positives only cause extra rows to be shuffled.
Results are therefore exact however saturated the filter is, although the savings drop at tens of millions of keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.combine import union_by_name
from starsift.operators.duplicates import find_duplicate_keys
from starsift.sources.scratch import materialize

MAX_WORDS = 2**20

# A fingerprint's low bits select a 64-bit word of the filter, and its high bits select three bits in that word.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_fingerprint, {shift}) & 63))"
    for shift in (40, 46, 52)
)


class SplitRows(NamedTuple):
    """Rows split by a Bloom filter. ``doubtful`` rows may have an exception key; ``plain`` rows never do."""

    doubtful: DataFrame
    plain: DataFrame


def find_duplicate_key_values(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return fingerprints of duplicate key values, including null, as exceptions for :func:`sieve`."""
    fingerprints_df = df.select(
        F.explode(F.array(*map(F.xxhash64, keys))).alias("_fingerprint")
    )
    return find_duplicate_keys(fingerprints_df, "_fingerprint").drop("count")


def find_unmatched_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return fingerprints of keys with no match in ``lookup_df``, including null, as exceptions for :func:`sieve`."""
    keys_df = df.select(key).distinct()
    known_df = lookup_df.select(key).distinct().withColumn("_known", F.lit(True))
    # Avoid an anti join: Spark would push it below the distinct, sending all rows of a hot key to one task.
    return (
        keys_df.join(known_df, key, "left")
        .filter("_known IS NULL")
        .select(F.xxhash64(key).alias("_fingerprint"))
    )


def among(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key, including null, is in ``keys_df``, plus any false positives, without shuffling ``df``."""
    return sieve(
        df, [key], [keys_df.select(F.xxhash64(key).alias("_fingerprint"))]
    ).doubtful


def join_sparse_table(
    df: DataFrame, wide_df: DataFrame, key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Left-join ``wide_df`` onto ``df``, whose keys are unique and whose other columns mostly equal ``defaults``.

    All of ``df`` is joined to the keys of ``wide_df``, but only the exceptions are joined to its other columns. The
    rest of ``wide_df`` gets the defaults without a shuffle, which also preserves its compression-friendly row order.
    """
    literals = {
        name: F.lit(defaults[name]).cast(sql_type)
        for name, sql_type in df.dtypes
        if name != key
    }
    default_checks = [F.col(name).eqNullSafe(value) for name, value in literals.items()]
    known_df = wide_df.select(key).distinct().withColumn("_known", F.lit(True))
    flagged_df = (
        df.withColumn("_wanted", F.lit(True))
        .join(known_df, key, "full")
        .fillna(False, ["_wanted", "_known"])
    )
    exceptions_df = materialize(
        flagged_df.filter(
            ~reduce(and_, default_checks, F.expr("_wanted AND _known"))
        ).drop("_known")
    )

    candidates_df, passthrough_df = sieve(
        wide_df, [key], [exceptions_df.select(F.xxhash64(key).alias("_fingerprint"))]
    )
    # A candidate with no matching exception is a false positive and is kept, unless its key is null and cannot match.
    joined_df = exceptions_df.join(candidates_df, key, "full").filter(
        f"nvl(_wanted, {key} IS NOT NULL)"
    )
    resolved = {
        name: F.when(F.col("_wanted"), F.col(name)).otherwise(value)
        for name, value in literals.items()
    }
    return (
        joined_df.withColumns(resolved)
        .drop("_wanted")
        .unionByName(passthrough_df.withColumns(literals))
    )


def sieve(
    df: DataFrame, keys: list[Column | str], exceptions: list[DataFrame]
) -> SplitRows:
    """Split ``df`` without shuffling it. A row is ``doubtful`` if any of its keys may be in ``exceptions``."""
    flagged_df = with_exception_flag(df, keys, exceptions)
    return SplitRows(
        *(
            flagged_df.filter(condition).drop("_caught")
            for condition in ("_caught", "NOT _caught")
        )
    )


def with_exception_flag(
    df: DataFrame, keys: list[Column | str], exceptions: list[DataFrame]
) -> DataFrame:
    """Add a ``_caught`` flag in a single pass, true for rows that :func:`sieve` classifies as ``doubtful``."""
    word_index = f"pmod(_fingerprint, {MAX_WORDS})"
    grouped = union_by_name(exceptions).groupBy(F.expr(f"{word_index} AS _word"))
    bloom_filter_df = materialize(
        grouped.agg(F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits"))
    )
    flagged_df = df.withColumn("_caught", F.lit(False))
    for key in keys:
        # At most MAX_WORDS rows of 16 bytes each are broadcast.
        flagged_df = (
            flagged_df.withColumn("_fingerprint", F.xxhash64(key))
            .join(F.broadcast(bloom_filter_df), F.expr(f"{word_index} = _word"), "left")
            .withColumn(
                "_caught",
                F.expr(f"_caught OR (({_BLOOM_MASK_SQL}) & ~nvl(_bits, 0L)) = 0"),
            )
            .drop("_fingerprint", "_word", "_bits")
        )
    return flagged_df
