"""Risk assessment queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from starsift.plans.derived import DerivedTables
from starsift.risk import reports
from starsift.risk.scoring import ASSESSMENT_COLUMNS
from starsift.sources.scratch import materialize


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean score per signal level and per investigation priority."""
    return reports.compute_risk_distribution(DerivedTables(spark, data_dir).risk)


def evidence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 rows each for bursts, signals, investigation candidates and multi-signal reviews."""
    return reports.select_evidence_samples(
        materialize(DerivedTables(spark, data_dir).risk.select(*reports.SAMPLE_INPUTS))
    )
