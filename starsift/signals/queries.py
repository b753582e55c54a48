"""Queries for signal rules and their results over a directory of source tables."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from starsift.plans.derived import DerivedTables
from starsift.signals import drafts
from starsift.signals.evaluation import EVALUATION_COLUMNS, EVALUATION_TABLE
from starsift.sources.frames import create_local_dataframe, read_tables


def active_signal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version, weight and thresholds of each active rule."""
    schema = "rule_id string, rule_version_id string, weight double, main_limit double, second_limit double"
    return create_local_dataframe(
        spark, map(astuple, DerivedTables(spark, data_dir).rules), schema
    )


def draft_rule_cross_business_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each review against the draft rule for text reused by one author across businesses."""
    return drafts.detect_cross_business_text(DerivedTables(spark, data_dir).keyed)
