"""Null and duplicate profiling for arbitrary tables, using the columns in each table's schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import exact_mean, percent
from starsift.functions.text import literal, quote_identifier
from starsift.operators.combine import union_with_label, union_by_name
from starsift.operators.duplicates import deduplicate_with_counts

KEY_SUFFIX = "_id"
NUM_WORST_COLUMNS = 15

# Null-rate severity (critical, high, medium), using the data quality team's labels.
_SEVERITY_SQL = "CASE WHEN null_pct >= 50 THEN 'CRÍTICO' WHEN null_pct >= 10 THEN 'ALTO' WHEN null_pct > 0 THEN 'MEDIO' END"


def profile_nulls(
    tables: Mapping[str, DataFrame], top_n: int = NUM_WORST_COLUMNS
) -> DataFrame:
    """Compute per-column null statistics in one scan per table and rank the ``top_n`` columns by null rate."""
    # The unpartitioned window is safe: its input has only one row per profiled column.
    rank_sql = "row_number() OVER (ORDER BY null_pct DESC, table_name, column_name)"
    null_counts = {
        name: _count_nulls_per_column(df, df.columns, "1")
        for name, df in tables.items()
    }
    return _compute_completeness(null_counts).selectExpr(
        "table_name",
        "column_name",
        f"endswith(column_name, '{KEY_SUFFIX}') AS is_key",
        "null_rows",
        "null_pct",
        "complete_pct",
        f"{_SEVERITY_SQL} AS null_severity",
        f"if(null_pct > 0 AND {rank_sql} <= {top_n}, {rank_sql}, NULL) AS worst_rank",
    )


def profile_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute duplicate row counts, duplicate key counts and mean completeness per table.

    All of a table's ``_id`` columns form its composite key.
    """
    column_stats_df = _compute_completeness(
        {
            name: _count_nulls_per_column(
                deduplicate_with_counts(df), df.columns, "_copies"
            )
            for name, df in tables.items()
        }
    )
    key_count_dfs = [
        df.select(key_columns)
        .distinct()
        .selectExpr(f"{literal(name)} AS table_name", "count(*) AS distinct_keys")
        for name, df in tables.items()
        if (
            key_columns := [
                quote_identifier(column)
                for column in df.columns
                if column.endswith(KEY_SUFFIX)
            ]
        )
    ]
    return (
        union_by_name(
            [
                column_stats_df.selectExpr("*", "bigint(NULL) AS distinct_keys"),
                *key_count_dfs,
            ]
        )
        .groupBy("table_name")
        .agg(
            F.expr("max(all_rows) AS row_count"),
            F.expr("int(count(column_name)) AS column_count"),
            F.expr("max(all_rows - input_rows) AS duplicate_rows"),
            F.expr("max(all_rows) - max(distinct_keys) AS duplicate_keys"),
            F.zeroifnull(percent("max(all_rows - input_rows)", "max(all_rows)")).alias(
                "duplicate_pct"
            ),
            exact_mean("complete_pct", 2, 2).alias("avg_complete_pct"),
        )
    )


def _count_nulls_per_column(
    df: DataFrame, columns: list[str], weight_sql: str
) -> DataFrame:
    """Return one row of null counts per column.

    ``null_rows`` and ``all_rows`` weight each row by ``weight_sql``; ``input_rows`` is unweighted.
    """
    null_counts_sql = ", ".join(
        f"({literal(name)}, nvl(sum(nvl2({quote_identifier(name)}, 0, {weight_sql})), 0))"
        for name in columns
    )
    totals_df = df.selectExpr(
        f"array({null_counts_sql}) AS nulls",
        f"nvl(sum({weight_sql}), 0) AS all_rows",
        "count(*) AS input_rows",
    )
    return totals_df.selectExpr(
        "inline(nulls) AS (column_name, null_rows)", "all_rows", "input_rows"
    )


def _compute_completeness(null_counts: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label("table_name", null_counts).withColumns(
        {
            "null_pct": F.zeroifnull(percent("null_rows", "all_rows")),
            "complete_pct": F.coalesce(
                percent("all_rows - null_rows", "all_rows"), F.lit(100.0)
            ),
        }
    )
