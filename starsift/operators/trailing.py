"""Per-key row counts over trailing time windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import HotKeys, join_lookup

_SPANS_PER_PERIOD = 4


def with_trailing_counts(
    df: DataFrame,
    key: str,
    time_col: str,
    windows: Mapping[str, int],
    hot_keys: HotKeys,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add a trailing per-key row count for each entry in ``windows`` (column name to length in seconds).

    Both bounds are inclusive, rows in the same second get the same counts, and null is treated as a regular key.
    Detect ``hot_keys`` on both ``(key,)`` and ``(key, time_col)``. Hot keys are counted over ``source_df``, if given.
    """
    if (key,) not in hot_keys:
        result_df = df.withColumn("_second", F.unix_seconds(time_col)).withColumns(
            _build_trailing_sums("count(*)", key, windows)
        )
        return result_df.drop("_second")
    source_df = df if source_df is None else source_df
    counts_df = _count_by_timestamp(
        hot_keys.heavy(source_df, (key,)) if hot_keys.all_hot == (key,) else source_df,
        key,
        time_col,
        windows,
    )
    return join_lookup(df, counts_df, (key, time_col), hot_keys, match_nulls=True)


def _count_by_timestamp(
    df: DataFrame, key: str, time_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """Compute trailing counts per key and timestamp, using time buckets whose size is independent of the row count.

    Rows are pre-aggregated by key and timestamp. Timestamps near the end of a bucket are replicated
    into the next bucket, because its earliest windows include them.
    """
    max_lookback = max(windows.values())
    bucket_seconds = max(1, _SPANS_PER_PERIOD * max_lookback)
    bucket_sql = f"floor(_second / {bucket_seconds})"
    last_bucket_sql = f"floor((_second + {max_lookback}) / {bucket_seconds})"
    return (
        df.groupBy(key, time_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_second", F.unix_seconds(time_col))
        .withColumn(
            "_period", F.expr(f"explode(sequence({bucket_sql}, {last_bucket_sql}))")
        )
        .withColumns(_build_trailing_sums("sum(_rows)", f"{key}, _period", windows))
        .filter(f"_period = {bucket_sql}")
        .select(key, time_col, *windows)
    )


def _build_trailing_sums(
    agg_sql: str, partition_by: str, windows: Mapping[str, int]
) -> dict[str, Column]:
    """Build each trailing sum as the difference of two running totals.

    Spark recomputes a sliding frame for every row, which is quadratic on bursty data; running totals are linear.
    """

    def running_total_sql(frame_end: str) -> str:
        return f"{agg_sql} OVER (PARTITION BY {partition_by} ORDER BY _second RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    return {
        name: F.expr(
            f"{running_total_sql('CURRENT ROW')} - coalesce({running_total_sql(f'{seconds + 1} PRECEDING')}, 0)"
        )
        for name, seconds in windows.items()
    }
