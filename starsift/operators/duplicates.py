"""Deduplication and duplicate key counting, with results that do not depend on input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.errors import reconcile
from starsift.functions.hashing import hash_if_long
from starsift.functions.text import quote_identifier
from starsift.operators.skew import HotKeys, Key, join_null_safe, get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def get_max_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the key and ``order_by`` columns of the maximum row per key. Nulls sort lowest.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    max_struct = F.expr(f"max(struct({', '.join(order_by)})) AS greatest")
    return df.groupBy(key).agg(max_struct).select(key, "greatest.*")


def flag_first_per_key(
    df: DataFrame, key: Key, order_by: Column, flag_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Add a flag that is true for exactly one row per key, the first by ``order_by``. All rows are kept.

    ``order_by`` must not produce ties between distinct rows.
    """

    def flag_with_window(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            flag_col,
            F.row_number().over(Window.partitionBy(*key).orderBy(order_by)) == 1,
        )

    def flag_with_agg(subset: DataFrame) -> DataFrame:
        """Collapse identical rows before the shuffle, then find each key's minimum from the per-task minimums."""
        distinct_df = (
            subset.groupBy(subset.columns)
            .agg(F.count("*").alias("_copies"))
            .withColumn("_order", order_by)
        )
        min_order_df = distinct_df.groupBy(*key).agg(F.min("_order").alias("_lowest"))
        # There is one row per hot key, so at most MAX_HOT_KEYS rows are broadcast.
        joined_df = join_null_safe(distinct_df, F.broadcast(min_order_df), key, "left")
        exploded_df = _explode_copies(
            joined_df.selectExpr(
                "* EXCEPT (_order, _lowest)", "_order = _lowest AS _wins"
            )
        )
        return exploded_df.select(
            *subset.columns, F.expr(f"_wins AND _copy_no = 1 AS {flag_col}")
        )

    return hot_keys.split(
        df,
        key,
        lambda subset, hot: (
            flag_with_agg(subset) if key in hot else flag_with_window(subset)
        ),
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, numbered by ``_copy_no``. Large counts are chunked across tasks."""
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(1, _copies, {_COPIES_PER_CHUNK})) AS _from"
    )
    # Set the partition count explicitly, otherwise Spark would coalesce these partitions because they are tiny.
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), F.xxhash64(*chunks_df.columns)
    )
    chunk_end = f"least(_from + {_COPIES_PER_CHUNK - 1}, _copies)"
    return repartitioned_df.selectExpr(
        "*", f"explode(sequence(_from, {chunk_end})) AS _copy_no"
    )


def deduplicate_with_counts(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``_copies``.

    Long strings are replaced with hashes before the shuffle, except in the ``keep`` columns. Nulls are preserved.
    """
    columns = [
        (
            hash_if_long(F.col(quote_identifier(name))).alias(name)
            if sql_type == "string" and name not in keep
            else quote_identifier(name)
        )
        for name, sql_type in df.dtypes
    ]
    return df.groupBy(*columns).agg(F.count("*").alias("_copies"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their ``count``."""
    return df.groupBy(key).count().filter("count > 1")


def count_keys(df: DataFrame, key: str) -> tuple[int, int]:
    """Return the exact row count and distinct non-null count for a key that is expected to be unique.

    Distinct hashes imply distinct keys, so the keys are shuffled only if there are fewer distinct hashes than rows.
    """
    hashes_df = df.selectExpr(f"nvl2({key}, xxhash64({key}), NULL) AS fingerprint")
    row_count, hash_count = hashes_df.selectExpr(
        "count(*)", "count(DISTINCT fingerprint)"
    ).first()
    return row_count, (
        row_count
        if hash_count == row_count
        else df.selectExpr(f"count(DISTINCT {key})").first()[0]
    )


def require_unique_key(
    label: str, df: DataFrame, key: str, expected: int | None = None
) -> int:
    """Return the row count, raising if ``key`` has nulls or duplicates or the count differs from ``expected``.

    The row count check is skipped if ``expected`` is None.
    """
    row_count, key_count = count_keys(df, key)
    reconcile(f"distinct {key} values in {label}", key_count, row_count)
    reconcile(
        f"rows of {label}", row_count, row_count if expected is None else expected
    )
    return row_count
