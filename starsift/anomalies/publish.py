"""Job that scores a run's reviews with the isolation forest and publishes the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.anomalies import comparison, forest, robust
from starsift.run import Run
from starsift.sources.json_export import JsonExport
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.schemas import validate_required_columns

FOREST_TABLE = "isolation_forest_scores"
RULE_RESULT_COLUMNS = (
    "business_id",
    "signal_count",
    "signal_rules",
    "weighted_risk_score",
    "requires_investigation",
)
INPUT_COLUMNS = ("review_id", *robust.FEATURES, *RULE_RESULT_COLUMNS)


def score_with_rule_results(risk_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score materialized risk rows with the forest. Rule results are passed through and never used as model input."""
    validate_required_columns("risk rows", risk_df, (*INPUT_COLUMNS, *keep))
    passthrough_cols = tuple(
        dict.fromkeys((*RULE_RESULT_COLUMNS, "top_features", *keep))
    )
    return comparison.with_agreement(
        forest.compute_forest_scores(risk_df, keep=passthrough_cols)
    )


def store_scores(
    lake: Lakehouse, risk_df: DataFrame, run: Run, keep: Sequence[str] = ()
) -> DataFrame:
    """Refit with :func:`score_with_rule_results`, overwrite the gold table and return the persisted scores."""
    audit_cols = {
        "model_version": F.lit(forest.MODEL_VERSION),
        "scored_at": F.lit(run.started_at),
    }
    return lake.gold(FOREST_TABLE).replace(
        score_with_rule_results(risk_df, keep).withColumns(audit_cols)
    )


def publish_forest(
    lake: Lakehouse,
    risk_df: DataFrame,
    businesses_df: DataFrame,
    run: Run,
    export: JsonExport,
) -> DataFrame:
    """Overwrite the gold score table, export the top anomalies as JSON and return the persisted scores."""
    scores_df = store_scores(lake, risk_df, run)
    export.replace(
        {"top_anomalies": comparison.top_anomalies(scores_df, businesses_df)}
    )
    return scores_df
