"""Combine multiple DataFrames so that Spark computes them in a single action."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies the source of each row."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row containing all their columns."""
    unioned_df = union_by_name(dfs)
    return unioned_df.selectExpr(
        *(f"first({name}, true) AS {name}" for name in unioned_df.columns)
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, computed in a single action."""
    if not tables:
        return {}
    counts_df = (
        union_with_label("name", {name: df.select() for name, df in tables.items()})
        .groupBy("name")
        .count()
    )
    return dict.fromkeys(tables, 0) | dict(counts_df.collect())
