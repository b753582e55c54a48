"""Per-stage acceptance scorecard showing what blocks a run, from bronze and the quality logs to gold and its tags."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.features.build import FEATURE_TABLE
from starsift.functions.text import normalize_code
from starsift.gold.acceptance import CRITICAL, WARNING, Check, check_rows, check_run
from starsift.gold.products import PRODUCTS
from starsift.governance import tags
from starsift.governance.classes import count_unclassified_columns
from starsift.operators.combine import count_table_rows
from starsift.quality import catalog, history
from starsift.session import run_concurrently
from starsift.signals.ledger import RunLedger
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.schemas import RAW_TABLES

log = logging.getLogger(__name__)


def check_all_stages(lake: Lakehouse, run_id: str) -> list[Check]:
    """Run all checks on the stored tables and tags and log any failures. Raise only if a table is missing."""
    run_checks = (
        partial(check, lake, run_id) for check in (check_run, _check_feature_build)
    )
    lake_checks = (
        partial(check, lake) for check in (_check_bronze, _check_quality, _check_tags)
    )
    checks = [
        check
        for group in run_concurrently(lake.spark, *run_checks, *lake_checks)
        for check in group
    ]
    for check in checks:
        if not check.passed:
            log.warning("stage %s fails %s: found %s, expected %s (%s)", *check)
    return checks


def build_scorecard(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Count check outcomes per stage, with the run's overall acceptance status on every row."""
    accepted = all(check.passed for check in checks if check.severity == CRITICAL)
    return (
        check_rows(spark, checks)
        .groupBy("stage")
        .agg(
            F.expr("count(*) AS checks"),
            F.expr("count_if(passed) AS passed_checks"),
            F.expr(
                f"count_if(NOT passed AND severity = '{CRITICAL}') AS critical_failed"
            ),
            F.expr(f"count_if(NOT passed AND severity = '{WARNING}') AS warnings"),
            F.lit(accepted).alias("run_accepted"),
        )
    )


def _check_bronze(lake: Lakehouse) -> list[Check]:
    row_counts = count_table_rows(lake.read_all("bronze", RAW_TABLES))
    return [
        Check("bronze", f"{name}_has_rows", int(row_count > 0), 1)
        for name, row_count in row_counts.items()
    ]


def _check_quality(lake: Lakehouse) -> list[Check]:
    results, rules = lake.read_all("gov", ["dq_results", "dq_rules"]).values()
    gate_status = history.compute_gate_status(results, rules).filter(
        F.col("is_latest") & F.col("layer").isin(*catalog.LAYERS)
    )
    latest_executions = {
        execution.layer: execution for execution in gate_status.collect()
    }
    rule_counts = dict(
        catalog.filter_by_layers(rules, *catalog.LAYERS)
        .groupBy(normalize_code("layer"))
        .count()
        .collect()
    )
    checks = [
        Check(f"dq_{layer}", "has_execution", int(layer in latest_executions), 1)
        for layer in catalog.LAYERS
    ]
    for layer, execution in latest_executions.items():
        expected = {
            "executed_rules": rule_counts.get(layer, 0),
            "repeated_rules": 0,
            "critical_failures": 0,
        }
        checks.append(Check(f"dq_{layer}", "has_rules", int(layer in rule_counts), 1))
        checks += [
            Check(f"dq_{layer}", name, execution[name], value)
            for name, value in expected.items()
        ]
    return checks


def _check_feature_build(lake: Lakehouse, run_id: str) -> list[Check]:
    run_entry = RunLedger(lake).entry(run_id).first()
    matches_run_build = F.coalesce(
        F.col("feature_execution_id") == (run_entry and run_entry.dataset_version),
        F.lit(False),
    )
    mismatch_count = (
        lake.silver(FEATURE_TABLE).read().filter(~matches_run_build).count()
    )
    return [Check("features", "rows_of_other_builds", mismatch_count, 0, WARNING)]


def _check_tags(lake: Lakehouse) -> list[Check]:
    required_tags = tags.build_ownership_tags(
        lake.spark, [product.ownership for product in PRODUCTS.values()]
    )
    missing_count = required_tags.join(
        tags.read_tags(lake), list(tags.TAG_KEY), "left_anti"
    ).count()
    return [
        Check("governance", "missing_ownership_tags", missing_count, 0),
        Check(
            "governance", "missing_column_classes", count_unclassified_columns(lake), 0
        ),
    ]
