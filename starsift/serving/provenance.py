"""Lineage from published metrics to the component versions that produced them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.combine import union_with_label, union_by_name
from starsift.quality import history
from starsift.quality.catalog import LAYERS
from starsift.risk.scoring import MODEL_VERSION
from starsift.run import Run
from starsift.signals.ledger import JOB_VERSION

MIXED_MODELS_MESSAGE = "the risk rows mix several versions of the model"


def component_versions(
    run: Run,
    rule_kpis_df: DataFrame,
    risk_df: DataFrame,
    dq_results_df: DataFrame,
    job_version: str = JOB_VERSION,
) -> DataFrame:
    """List the run, risk model, rule versions and DQ executions behind a run's metrics, each with its row count."""
    component_id = F.lit(run.run_id).alias("component_id")
    evaluation_df = rule_kpis_df.select(
        component_id,
        F.lit(job_version).alias("version_label"),
        F.expr("nvl(sum(reviews_evaluated), 0) AS row_count"),
    )
    version_sql = f"if(count(*) > 1, raise_error('{MIXED_MODELS_MESSAGE}'), nvl(max(risk_model_version), '{MODEL_VERSION}'))"
    model_df = (
        risk_df.groupBy("risk_model_version")
        .count()
        .select(
            component_id,
            F.expr(f"{version_sql} AS version_label"),
            F.expr("nvl(sum(count), 0) AS row_count"),
        )
    )
    rules_df = rule_kpis_df.selectExpr(
        "rule_version_id AS component_id",
        "version_label",
        "reviews_evaluated AS row_count",
    )
    run_components_df = union_with_label(
        "component",
        {"evaluation_run": evaluation_df, "risk_model": model_df, "rule": rules_df},
    )
    return union_by_name(
        [run_components_df, _get_quality_executions(run, dq_results_df)]
    )


def _get_quality_executions(run: Run, dq_results_df: DataFrame) -> DataFrame:
    """Return each layer's latest DQ execution as of the run's start, falling back to its latest overall."""
    effective_execution = F.max(
        F.struct(
            F.col("executed_at") <= run.started_at,
            "executed_at",
            "execution_id",
            "results",
        )
    )
    return (
        history.summarize_executions(dq_results_df)
        .filter(F.col("layer").isin(*LAYERS))
        .groupBy(F.expr("concat('dq_', layer) AS component"))
        .agg(effective_execution.alias("used"))
        .selectExpr(
            "component",
            "used.execution_id AS component_id",
            "used.results AS row_count",
        )
    )
