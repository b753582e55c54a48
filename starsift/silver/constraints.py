"""Declarative table constraints. Parquet can't enforce constraints, so they are validated before each write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import Table
from starsift.sources.schemas import BUSINESS, Columns, validate_schema

_REPORT_SCHEMA = "constraint_name string, is_enforced boolean, rows_checked bigint, violations bigint, write_allowed boolean"


@dataclass(frozen=True)
class Constraint:
    """``violations`` is a SQL aggregate that counts violating rows. Unenforced constraints are informational only."""

    name: str
    violations: str
    is_enforced: bool = True


def not_null(column: str) -> Constraint:
    return Constraint(f"{column}_not_null", f"count_if({column} IS NULL)")


def check(name: str, condition: str) -> Constraint:
    """Create a CHECK constraint. As in SQL, a row passes if the condition evaluates to null."""
    return Constraint(name, f"count_if(NOT ({condition}))")


def primary_key(name: str, column: str) -> Constraint:
    return Constraint(
        name, f"count({column}) - count(DISTINCT {column})", is_enforced=False
    )


BUSINESS_COLUMNS: Columns = {
    **BUSINESS.columns,
    "is_open": "boolean",
    "categories": "array<string>",
}
BUSINESS_CONSTRAINTS = (
    not_null("business_id"),
    not_null("business_name"),
    check("stars_in_range", "stars BETWEEN 1 AND 5"),
    primary_key("business_primary_key", "business_id"),
)


def write_if_valid(
    table: Table, df: DataFrame, columns: Columns, constraints: Sequence[Constraint]
) -> DataFrame:
    """Overwrite the table only if no enforced constraint is violated. Return a per-constraint report either way."""
    validate_schema(table.name, df, columns)
    row_count, *violation_counts = df.selectExpr(
        "count(*)", *(constraint.violations for constraint in constraints)
    ).first()
    results = list(zip(constraints, violation_counts))
    write_allowed = not any(
        count for constraint, count in results if constraint.is_enforced
    )
    if write_allowed:
        table.replace(df)
    report = [
        (constraint.name, constraint.is_enforced, row_count, count, write_allowed)
        for constraint, count in results
    ]
    return create_local_dataframe(table.spark, report, _REPORT_SCHEMA)
