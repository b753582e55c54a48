"""Test helpers for inspecting which columns a job writes and shuffles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from threading import Lock

import pytest
from pyspark.sql import DataFrame, SparkSession
from starsift.sources.lakehouse import Table
from starsift.sources.schemas import BUSINESS, REVIEW, USER
from tests.rows import make_control_df, make_raw_df, settings


def make_source_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build source tables with five synthetic reviews and one rule that flags the "harsh" review for the queue."""
    review_defaults = {
        "user_id": "u",
        "business_id": "b",
        "stars": "5",
        "posted_at": "2020-01-01",
    }
    reviews = [
        {"review_id": "harsh", "review_text": " Awful ", "stars": "1"},
        {"review_id": "kind", "review_text": "Very  good"},
        {"review_id": "unsigned", "review_text": "very good", "user_id": None},
        {"review_id": "blank", "review_text": " "},
        {"review_id": "silent"},
    ]
    rule_version = {
        "rule_id": "R002",
        "rule_version_id": "v1",
        "version_status": "ACTIVE",
        "threshold": 3.0,
        "weight": 1.0,
    }
    return {
        "raw_reviews": make_raw_df(
            spark, REVIEW, [review_defaults | review for review in reviews]
        ),
        "raw_businesses": make_raw_df(
            spark, BUSINESS, [{"business_id": "b", "stars": 5.0}]
        ),
        "raw_users": make_raw_df(spark, USER, [{"user_id": "u"}]),
        "signal_rules": make_control_df(
            spark, "signal_rules", [{"rule_id": "R002", "active_flag": True}]
        ),
        "signal_rule_versions": make_control_df(
            spark, "signal_rule_versions", [rule_version]
        ),
    }


def read_parquet_column_names(table: Table) -> set[str]:
    return {
        column
        for path in table.parts().values()
        for column in table.spark.read.parquet(path).columns
    }


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Capture the columns of each shuffle planned for a write or first() call, with auto-broadcast joins disabled."""
    shuffle_columns = []
    lock = Lock()
    dataframe_cls = type(spark.range(0))
    original_first = dataframe_cls.first
    original_write = dataframe_cls.write.fget

    def record_shuffles(df: DataFrame) -> DataFrame:
        with lock, redirect_stdout(StringIO()) as plan:
            df.select("*").explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
        )
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        return df

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(
            dataframe_cls, "first", lambda df: original_first(record_shuffles(df))
        )
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: original_write(record_shuffles(df))),
        )
        yield shuffle_columns
