"""Top-N and ranking operators that avoid sorting an entire table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.scratch import checkpoint

Order = Sequence[Column | str]


def top(df: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1, for small ``n``. Each task emits only its local top ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def distributed_top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows when ``n`` is large enough to overload the final task of :func:`top`.

    Rows are range-partitioned, and only partitions that start within the first ``n`` rows are numbered.
    Ties are broken by row hash and then input partition id, so many identical rows also spread across
    partitions. The partitioned data is checkpointed because Spark samples to choose the range bounds.
    """
    order_by = [*order_by, "_content", "_origin"]
    tagged_df = df.withColumns(
        {"_content": F.xxhash64(*df.columns), "_origin": F.spark_partition_id()}
    )
    partitioned_df = checkpoint(
        tagged_df.repartitionByRange(*order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets_df = partitioned_df.groupBy("_range").agg(
        F.expr("sum(count(*)) OVER (ORDER BY _range) - count(*) AS _start")
    )
    # Each retained partition holds at least one top row, so at most `n` (partition, offset) pairs are broadcast.
    candidates_df = partitioned_df.join(
        F.broadcast(offsets_df.filter(f"_start < {n}")), "_range"
    )
    position = F.col("_start") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        candidates_df.withColumn("_position", position)
        .filter(f"_position <= {n}")
        .select(df.columns)
    )


def compute_score_ranks(
    df: DataFrame, score_col: str, weight_sql: str = "1"
) -> DataFrame:
    """Compute ``rows_below``, ``average_rank`` (1-based) and ``all_rows`` for each distinct value of a rounded score.

    Ties are aggregated before ranking, so the ranking cost depends on the score's precision
    rather than the row count.
    """
    return (
        df.groupBy(score_col)
        .agg(F.expr(f"sum({weight_sql}) AS tied"))
        .selectExpr(
            "*",
            f"sum(tied) OVER (ORDER BY {score_col}) - tied AS rows_below",
            "sum(tied) OVER () AS all_rows",
        )
        .selectExpr(
            score_col,
            "rows_below",
            "rows_below + (tied + 1) / 2 AS average_rank",
            "all_rows",
        )
    )
