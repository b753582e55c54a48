"""Certification export that gives dashboard users the published run's data quality verdict and lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.errors import MissingInput
from starsift.functions.numbers import percent
from starsift.gold.publish import get_published_run_id
from starsift.gold.star import BUILD_COLUMNS
from starsift.operators.combine import union_with_label
from starsift.quality import history
from starsift.quality.catalog import LAYERS
from starsift.session import run_concurrently
from starsift.signals.ledger import SUCCESS, RunLedger
from starsift.sources.frames import create_local_dataframe
from starsift.sources.json_export import JsonExport
from starsift.sources.lakehouse import Lakehouse

_VERDICT_SCHEMA = """evaluation_run_id string, verdict string, is_linked boolean, coverage_pct double,
    bronze_execution_id string, silver_execution_id string,
    checks array<struct<check_name: string, passed: boolean, observed: string, affects_verdict: boolean>>"""


def export_certification(lake: Lakehouse, target: JsonExport) -> dict[str, DataFrame]:
    """Overwrite the export with the published run's certification, then read back and return each dataset.

    Reads only gold and control tables. Failed runs are also exported so that users can see the failure.
    """
    run_id = get_published_run_id(lake)
    ledger = RunLedger(lake)
    risk_df = lake.gold("gold_review_risk").read()
    dq_results_df = lake.gov("dq_results").read()
    certification, status, (coverage,) = run_concurrently(
        lake.spark,
        lambda: history.certify_runs(ledger.entry(run_id), dq_results_df).first(),
        lambda: ledger.status(run_id),
        risk_df.agg(
            percent("count_if(NOT has_incomplete_evaluation)", "count(*)")
        ).first,
    )
    if certification is None:
        raise MissingInput(f"the ledger has no record of the published run {run_id}")

    run_results_df = _filter_certification_results(dq_results_df, certification)
    descriptions_df = lake.gov("dq_rules").read().select("rule_id", "description")
    datasets = {
        "verdict": create_local_dataframe(
            lake.spark,
            [_build_verdict_row(certification, status, coverage)],
            _VERDICT_SCHEMA,
        ),
        "quality_summary": quality_summary(run_results_df),
        "quality_results": run_results_df.join(descriptions_df, "rule_id", "left"),
        "builds": risk_df.groupBy(*BUILD_COLUMNS).agg(F.count("*").alias("reviews")),
    }
    target.replace(datasets)
    return {name: target.read(name, df.schema) for name, df in datasets.items()}


def quality_summary(results_df: DataFrame) -> DataFrame:
    """Aggregate result counts, failures and mean compliance per execution and dimension.

    The output always includes a grand total row.
    """
    agg_exprs = (
        F.expr("count(*) AS results"),
        F.expr("count_if(NOT passed) AS failures"),
        F.expr(
            "sort_array(collect_set(rule_id) FILTER (WHERE NOT passed)) AS failed_rules"
        ),
        history.mean_compliance(),
    )
    by_dimension_df = results_df.groupBy("layer", "dq_dimension", "execution_id").agg(
        *agg_exprs
    )
    return union_with_label(
        "is_total", {False: by_dimension_df, True: results_df.agg(*agg_exprs)}
    )


def build_certification_report(datasets: dict[str, DataFrame]) -> DataFrame:
    """Add the verdict and the run's build IDs to every row of the exported quality summary."""
    column_sources = dict.fromkeys(
        ("is_linked", "verdict", "coverage_pct"), datasets["verdict"]
    )
    column_sources |= dict.fromkeys(
        ("feature_execution_id", "risk_consolidation_id"), datasets["builds"]
    )
    scalar_columns = {
        name: df.select(name).distinct().scalar() for name, df in column_sources.items()
    }
    return datasets["quality_summary"].withColumns(scalar_columns)


def _filter_certification_results(
    dq_results_df: DataFrame, certification: Row
) -> DataFrame:
    def matches_execution(layer: str) -> Column:
        return (F.col("layer") == layer) & (
            F.col("execution_id") == certification[f"{layer}_execution_id"]
        )

    return dq_results_df.withColumn("layer", F.lower("layer")).filter(
        matches_execution("bronze") | matches_execution("silver")
    )


def _build_verdict_row(
    certification: Row, status: str, coverage: float | None
) -> tuple:
    gate_passed = certification.is_linked and not certification.critical_failures
    checks = [
        ("run_status", status == SUCCESS, status, True),
        ("silver_gate", gate_passed, str(certification.critical_failures), True),
        (
            "other_failed_rules",
            not certification.other_failures,
            str(certification.other_failures),
            True,
        ),
        (
            "coverage",
            coverage == 100,
            None if coverage is None else str(coverage),
            False,
        ),
    ]
    execution_ids = (certification[f"{layer}_execution_id"] for layer in LAYERS)
    return (
        certification.evaluation_run_id,
        certification.verdict,
        certification.is_linked,
        coverage,
        *execution_ids,
        checks,
    )
