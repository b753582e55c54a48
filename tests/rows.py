"""Helpers for building test input data."""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starsift.run import Run
from starsift.sources.frames import create_local_dataframe
from starsift.sources.schemas import (
    CONTROL_TABLE_SCHEMAS,
    LINEAGE_COLUMNS,
    Columns,
    Entity,
    to_ddl,
)

NOON = datetime(2024, 10, 1, 12, tzinfo=UTC)
FIRST_RUN = Run("first", NOON)
SECOND_RUN = Run("second", NOON + timedelta(hours=1))

# Default review features: every rule can be evaluated and none is triggered.
NO_SIGNAL_FEATURES = {
    "user_id": "u",
    "business_id": "b",
    "stars": 4.0,
    "review_ts": NOON,
    "review_date": NOON.date(),
    "review_hour": 12,
    "review_day_of_week": 3,
    "business_stars": 4.0,
    "rating_deviation": 0.0,
    "account_age_days": 400,
    "user_reviews_30m": 1,
    "user_reviews_1h": 1,
    "user_reviews_24h": 1,
    "user_review_count": 1,
    "user_business_review_count": 1,
    "user_business_concentration": 1.0,
    "text_length": 80,
    "text_repeat_count": 1,
    "business_reviews_day": 1,
    "business_avg_daily_reviews": 1.0,
    "business_std_daily_reviews": 0.5,
    "business_spike_ratio": 1.0,
    "business_day_zscore": 0.0,
    "feature_execution_id": "build-1",
}


def table(spark: SparkSession, schema: Columns, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with nulls."""
    rows = list(rows)
    assert all(row.keys() <= schema.keys() for row in rows)
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema] for row in rows], to_ddl(schema)
    )


def make_raw_df(spark: SparkSession, entity: Entity, rows: Iterable[dict]) -> DataFrame:
    lineage = {
        "source_file": "file-1",
        "source_entity": entity.name,
        "ingested_at": NOON,
    }
    return table(
        spark, {**entity.columns, **LINEAGE_COLUMNS}, (lineage | row for row in rows)
    )


def make_control_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return table(spark, CONTROL_TABLE_SCHEMAS[table_name], rows)


def features(spark: SparkSession, **reviews: dict) -> DataFrame:
    """Create a feature DataFrame from overrides of NO_SIGNAL_FEATURES, keyed by review ID."""
    sql_types = {str: "string", int: "bigint", float: "double", datetime: "timestamp"}
    schema = {"review_id": "string"} | {
        name: sql_types.get(type(value), "date")
        for name, value in NO_SIGNAL_FEATURES.items()
    }
    return table(
        spark,
        schema,
        (
            NO_SIGNAL_FEATURES | {"review_id": review_id} | overrides
            for review_id, overrides in reviews.items()
        ),
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars or several as tuples, sorted with nulls first."""
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).sort(*columns).collect()
    ]


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)
