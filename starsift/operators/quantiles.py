"""Exact medians and quantiles without collecting a column into a single task.

Spark's exact ``percentile`` holds all distinct values of a group in one buffer. Instead, this module first
counts values in narrow, order-preserving buckets to find the bucket containing each target rank. A second
pass shuffles and sorts only the values in those buckets. The input is read twice and should be materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import join_null_safe
from starsift.sources.scratch import materialize

# Buckets are 0.1% wide on a logarithmic scale starting at 1e-6. Nulls go into a separate, final bucket.
_BUCKET_SQL = "coalesce(floor(signum(value) * log1p(abs(value) * 1e6) * 1000), 1000000)"

_MEDIAN_RANKS = {"lower_median": "(known - 1) div 2", "upper_median": "known div 2"}
_MEDIAN_SQL = "(lower_median + upper_median) / 2"


def unpivot_to_series(
    df: DataFrame, value_cols: Iterable[str], *id_cols: str
) -> DataFrame:
    """Unpivot numeric columns to long format, with the column name in ``series`` and its value in ``value``."""
    pairs = [f"'{name}', double({name})" for name in value_cols]
    return df.selectExpr(
        *id_cols, f"stack({len(pairs)}, {', '.join(pairs)}) AS (series, value)"
    )


def get_values_at_ranks(
    df: DataFrame, group_by: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per group, with a column for the ``value`` at each named rank.

    Ranks are zero-based positions among the non-null values in ascending order. Each is a SQL expression
    over ``known`` and ``missing``, the group's non-null and null counts, which are also returned. A null
    or out-of-range rank yields null.
    """
    group_sql = ", ".join(group_by)
    bucketed_df = df.selectExpr("*", f"{_BUCKET_SQL} AS bucket")
    target_buckets_df = (
        bucketed_df.groupBy(*group_by, "bucket")
        .agg(F.expr("count(value) AS size"), F.expr("count_if(value IS NULL) AS nulls"))
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {group_sql} ORDER BY bucket) - size AS start",
            f"sum(size) OVER (PARTITION BY {group_sql}) AS known",
            f"sum(nulls) OVER (PARTITION BY {group_sql}) AS missing",
        )
        .filter(
            " OR ".join(
                [
                    "nulls > 0",
                    *(
                        f"({rank}) BETWEEN start AND start + size - 1"
                        for rank in ranks.values()
                    ),
                ]
            )
        )
    )
    # Materializing the few target buckets tells Spark their size, so it can filter out all other rows at the scan.
    return (
        join_null_safe(
            bucketed_df, materialize(target_buckets_df), (*group_by, "bucket"), "inner"
        )
        .groupBy(*group_by, "bucket", "start", "known", "missing", "value")
        .count()
        .selectExpr(
            "*",
            f"start + sum(count) OVER (PARTITION BY {group_sql}, bucket ORDER BY value) AS next_rank",
        )
        .groupBy(*group_by, "known", "missing")
        .agg(
            *(
                F.expr(
                    f"max(value) FILTER (WHERE ({rank}) BETWEEN next_rank - count AND next_rank - 1) AS {name}"
                )
                for name, rank in ranks.items()
            )
        )
    )


def compute_medians(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the ``lower_median`` and ``median`` (mean of the two middle values) of ``value`` per group."""
    return get_values_at_ranks(df, group_by, _MEDIAN_RANKS).selectExpr(
        *group_by, "lower_median", f"{_MEDIAN_SQL} AS median"
    )


def compute_imputed_quartiles(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` (0 if all null) and its quartiles ``q1`` and ``q3`` after median imputation.

    Imputation inserts a block of medians into the middle of the sorted values. Ranks below the block are unchanged,
    ranks above it shift by its size, and ranks within it equal the median, so no separate imputation pass is needed.
    """

    def to_non_null_rank(rank: str) -> str:
        return f"""CASE WHEN {rank} < known div 2 THEN {rank}
                        WHEN {rank} >= known div 2 + missing THEN {rank} - missing END"""

    ranks, quartile_exprs = dict(_MEDIAN_RANKS), []
    for name, quantile in (("q1", "0.25D"), ("q3", "0.75D")):
        position = f"{quantile} * (known + missing - 1)"
        ranks[f"below_{name}"] = to_non_null_rank(f"floor({position})")
        ranks[f"above_{name}"] = to_non_null_rank(f"ceil({position})")
        lower = f"nvl(below_{name}, median)"
        upper = f"nvl(above_{name}, median)"
        quartile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({position} % 1) AS {name}"
        )
    rank_values_df = get_values_at_ranks(df, group_by, ranks).selectExpr(
        "*", f"nvl({_MEDIAN_SQL}, 0) AS median"
    )
    return rank_values_df.selectExpr(*group_by, "median", *quartile_exprs)
