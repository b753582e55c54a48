"""Helpers for order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: Path | str):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def fetch_records(connection, sql: str) -> list[dict]:
    return connection.sql(sql).to_arrow_table().to_pylist()


def index_by_key(rows: DataFrame | list[dict], key: str) -> dict[object, dict]:
    """Index rows by the ``key`` column, asserting that it is unique."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual, expected = (
        _sort_rows(records(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(found, wanted): {mismatches} in {actual_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: list[dict]) -> list[dict]:
    normalized_rows = [
        {name: _normalize_value(row[name]) for name in sorted(row)} for row in rows
    ]
    return sorted(
        normalized_rows, key=lambda row: [_to_sort_key(value) for value in row.values()]
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _to_sort_key(value: object) -> str:
    return f"{value + math.pi:.6f}" if isinstance(value, int | float) else repr(value)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
