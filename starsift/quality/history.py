"""Queries over the data quality results log: quality gates, scorecards, open findings and run certification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import GateClosed
from starsift.functions.numbers import exact_mean, percent
from starsift.functions.text import normalize_code
from starsift.operators.as_of import get_latest_events_as_of
from starsift.quality.catalog import CRITICAL, LAYERS
from starsift.sources.scratch import checkpoint

DQ_STATE = "CASE WHEN NOT passed THEN 'FAIL' WHEN error_rows > 0 THEN 'WARNING' ELSE 'PASS' END"

# A null total_rows means the rule failed to execute, which is critical regardless of its configured criticality.
IS_CRITICAL_FAILURE = (
    f"NOT passed AND (lower(criticality) = '{CRITICAL}' OR total_rows IS NULL)"
)
_COMPLIANCE_DECIMALS = 10


def _normalize_layer(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn("layer", F.lower("layer"))


def _get_latest_executions(results_df: DataFrame) -> DataFrame:
    return results_df.groupBy("layer").agg(
        F.expr("max(struct(executed_at, execution_id)).execution_id AS execution_id")
    )


def summarize_executions(results_df: DataFrame) -> DataFrame:
    """Return one row per layer and execution with its timestamp, result count and failure counts."""
    return (
        _normalize_layer(results_df)
        .groupBy("layer", "execution_id")
        .agg(
            F.expr("max(executed_at) AS executed_at"),
            F.expr("count(*) AS results"),
            F.expr("count_if(NOT passed) AS failures"),
            F.expr(f"count_if({IS_CRITICAL_FAILURE}) AS critical_failures"),
        )
    )


def compute_gate_status(results_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Report whether each execution ran exactly the catalog's rules for its layer with no critical failures.

    Results are deduplicated by rule first, so each collected id list is bounded by the catalog size at execution time.
    """
    normalized_df = _normalize_layer(results_df)
    per_rule_df = normalized_df.groupBy("layer", "execution_id", "rule_id").agg(
        F.expr("max(executed_at) AS executed_at"),
        F.expr("count(*) AS times_run"),
        F.expr(f"count_if({IS_CRITICAL_FAILURE}) AS critical_failures"),
    )
    per_execution_df = per_rule_df.groupBy("layer", "execution_id").agg(
        F.expr("max(executed_at) AS executed_at"),
        F.expr("count(*) AS executed_rules"),
        F.expr("count_if(times_run > 1) AS repeated_rules"),
        F.expr("sum(critical_failures) AS critical_failures"),
        F.expr("collect_list(rule_id) AS executed"),
    )
    expected_rules_df = rules_df.groupBy(normalize_code("layer").alias("layer")).agg(
        F.expr("collect_set(rule_id) AS expected")
    )
    layers_df = (
        _get_latest_executions(normalized_df)
        .withColumnRenamed("execution_id", "latest_id")
        .join(expected_rules_df, "layer", "left")
    )
    # Broadcast one row per layer. Shuffling by layer would put all executions into two tasks.
    return (
        per_execution_df.join(F.broadcast(layers_df), "layer")
        .selectExpr(
            "*",
            "sort_array(array_except(nvl(expected, array()), executed)) AS missing_rules",
            "sort_array(array_except(executed, nvl(expected, array()))) AS unexpected_rules",
        )
        .selectExpr(
            "layer",
            "execution_id",
            "executed_at",
            "executed_rules",
            "repeated_rules",
            "missing_rules",
            "unexpected_rules",
            "critical_failures",
            "size(missing_rules) = 0 AND size(unexpected_rules) = 0 AND critical_failures = 0 AS gate_open",
            "execution_id = latest_id AS is_latest",
        )
    )


def require_quality_gate_passed(
    results_df: DataFrame, rules_df: DataFrame, layer: str
) -> None:
    """Raise ``GateClosed`` if the layer has no quality execution or its latest one failed the gate."""
    latest_rows = (
        compute_gate_status(results_df.filter(F.lower("layer") == layer), rules_df)
        .filter("is_latest")
        .collect()
    )
    if not latest_rows:
        raise GateClosed(f"the {layer} layer was never checked for quality")
    if not latest_rows[0].gate_open:
        raise GateClosed(
            f"the latest {layer} quality execution didn't pass: {latest_rows[0].asDict()}"
        )


def mean_compliance() -> Column:
    """Return an aggregate expression for the unweighted mean of ``compliance_pct``."""
    return exact_mean("compliance_pct", _COMPLIANCE_DECIMALS, 2).alias(
        "avg_compliance_pct"
    )


def build_scorecard(results_df: DataFrame) -> DataFrame:
    """Aggregate passes, warnings, failures and mean compliance for each execution, per dimension and in total."""
    execution_keys = ["layer", "execution_id"]
    return (
        _normalize_layer(results_df)
        .groupingSets(
            [[*execution_keys, "dq_dimension"], execution_keys],
            *execution_keys,
            "dq_dimension",
        )
        .agg(
            F.expr("grouping(dq_dimension) = 1 AS is_total"),
            F.expr("count(*) AS results"),
            F.expr("count_if(passed AND error_rows <= 0) AS passes"),
            F.expr("count_if(passed AND error_rows > 0) AS warnings"),
            F.expr("count_if(NOT passed) AS failures"),
            mean_compliance(),
        )
        .selectExpr(
            *execution_keys, "is_total", "* EXCEPT (layer, execution_id, is_total)"
        )
    )


def get_open_findings(results_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the failures and warnings from each layer's latest execution. Urgency 1 is a critical failure."""
    normalized_df = _normalize_layer(results_df)
    findings_df = normalized_df.filter("NOT passed OR error_rows > 0").join(
        _get_latest_executions(normalized_df), ["layer", "execution_id"]
    )
    return findings_df.join(
        rules_df.select("rule_id", "description"), "rule_id", "left"
    ).selectExpr(
        "layer",
        "execution_id",
        "rule_id",
        "target_table",
        "description",
        "lower(criticality) AS criticality",
        f"{DQ_STATE} AS dq_state",
        f"CASE WHEN {IS_CRITICAL_FAILURE} THEN 1 WHEN NOT passed THEN 2 ELSE 3 END AS urgency",
        "error_rows",
        "compliance_pct",
        "threshold_pct",
    )


def summarize_rule_history(results_df: DataFrame) -> DataFrame:
    """Return each rule's failure rate, minimum compliance, and latest compliance and threshold.

    Use this to assess the risk before lowering a threshold and to monitor the rule afterwards.
    """
    return (
        _normalize_layer(results_df)
        .groupBy("layer", "rule_id")
        .agg(
            F.expr("count(*) AS results"),
            F.expr("count_if(NOT passed) AS failures"),
            F.expr("min(compliance_pct) AS worst_compliance_pct"),
            F.expr(
                "max(struct(executed_at, execution_id, compliance_pct, threshold_pct)) AS latest"
            ),
        )
        .withColumn("failure_pct", percent("failures", "results"))
        .selectExpr(
            "layer",
            "rule_id",
            "results",
            "failures",
            "failure_pct",
            "worst_compliance_pct",
            *(
                f"latest.{name} AS latest_{name}"
                for name in ("execution_id", "compliance_pct", "threshold_pct")
            ),
        )
    )


def certify_runs(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Assign each run a certification verdict from the latest bronze and silver quality executions as of its start.

    The Spanish verdict values mean not certified, not verifiable, certified with remarks and certified.
    """
    failure_counts_df = _with_executions_as_of_start(runs_df, results_df).selectExpr(
        "*",
        "nvl(silver.critical_failures, 0) AS critical_failures",
        "nvl(bronze.failures, 0) + nvl(silver.failures, 0) AS failures",
    )
    return failure_counts_df.selectExpr(
        "evaluation_run_id",
        *(f"{layer}.execution_id AS {layer}_execution_id" for layer in LAYERS),
        "is_linked",
        "critical_failures",
        "failures - critical_failures AS other_failures",
        """CASE WHEN execution_status != 'SUCCESS' OR (is_linked AND critical_failures > 0) THEN 'NO_CERTIFICADA'
                WHEN NOT is_linked THEN 'NO_VERIFICABLE'
                WHEN failures > 0 THEN 'CON_OBSERVACIONES'
                ELSE 'CERTIFICADA' END AS verdict""",
    )


def _with_executions_as_of_start(
    runs_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Add a struct per layer summarizing the latest execution as of each run's start.

    A run that predates all executions of a layer falls back to that layer's latest one, with ``is_linked`` false.
    """
    summary_sql = "struct(executed_at, execution_id, failures, critical_failures)"
    layer_exprs = [
        f"if(layer = '{layer}', {summary_sql}, NULL) AS {layer}" for layer in LAYERS
    ]
    events_df = checkpoint(
        summarize_executions(results_df).selectExpr(
            "executed_at AS started_at", *layer_exprs
        )
    )
    latest_executions = events_df.select(
        F.struct(*(F.max(layer).alias(layer) for layer in LAYERS))
    ).scalar()
    return (
        runs_df.join(
            get_latest_events_as_of(runs_df, events_df, "started_at", LAYERS),
            "started_at",
        )
        .withColumn("last", latest_executions)
        .selectExpr(
            "evaluation_run_id",
            "execution_status",
            "silver IS NOT NULL AND (bronze IS NOT NULL OR last.bronze IS NULL) AS is_linked",
            *(f"coalesce({layer}, last.{layer}) AS {layer}" for layer in LAYERS),
        )
    )
