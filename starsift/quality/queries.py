"""Data quality checks and reports over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.quality import catalog, history, profiling
from starsift.run import CURRENT_RUN
from starsift.silver.build import build_silver
from starsift.sources.frames import read_table, read_tables
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.schemas import RAW_TABLES


def dq_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DQ rule with any validation errors that prevent it from running."""
    return catalog.with_validation_errors(
        read_table(spark, data_dir, "dq_rules")
    ).select("rule_id", "faults", "is_valid")


def dq_gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged DQ execution was complete and had no critical failures."""
    return history.compute_gate_status(
        *read_tables(spark, data_dir, ["dq_results", "dq_rules"]).values()
    )


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes, warnings and failures for each logged DQ execution, per dimension and in total."""
    return history.build_scorecard(read_table(spark, data_dir, "dq_results"))


def dq_open_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failures and tolerated errors from each layer's latest DQ execution, ranked by urgency."""
    return history.get_open_findings(
        *read_tables(spark, data_dir, ["dq_results", "dq_rules"]).values()
    )


def dq_rule_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each DQ rule's failure frequency, lowest and latest compliance, and threshold."""
    return history.summarize_rule_history(read_table(spark, data_dir, "dq_results"))


def run_certification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certify each evaluation run against the DQ executions in effect at its start time."""
    return history.certify_runs(
        *read_tables(spark, data_dir, ["evaluation_runs", "dq_results"]).values()
    )


def profile_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of every raw table column and rank the top 15 by null rate."""
    return profiling.profile_nulls(read_tables(spark, data_dir, RAW_TABLES))


def profile_table_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate rows, duplicate keys and mean completeness for each raw table."""
    return profiling.profile_duplicates(read_tables(spark, data_dir, RAW_TABLES))
