"""Summary export for a single isolation forest fit. It contains no user IDs or review text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starsift.anomalies import comparison, forest, robust
from starsift.anomalies.publish import store_scores
from starsift.operators.combine import union_with_label
from starsift.run import Run
from starsift.session import map_concurrently
from starsift.sources.frames import create_local_dataframe
from starsift.sources.json_export import JsonExport
from starsift.sources.lakehouse import Lakehouse

DISCLAIMER = "Anomalies are candidates for a person to check, not confirmed fraud."
CASE_INPUT_COLUMNS = ("review_date", "stars", "investigation_priority")
CASE_FIELDS = (
    "review_id",
    "anomaly_score",
    "anomaly_percentile",
    "agreement",
    "top_features",
    "business_name",
    "review_date",
    "stars",
    "signal_count",
    "signal_rules_csv",
    "weighted_risk_score",
    "investigation_priority",
)

_MODEL_SCHEMA = """model_version string, trained_at timestamp, feature_names array<string>, trees int, contamination double,
    seed int, caution string"""


def export_summary(
    lake: Lakehouse,
    risk_df: DataFrame,
    businesses_df: DataFrame,
    run: Run,
    export: JsonExport,
) -> dict[str, DataFrame]:
    """Fit once on materialized risk rows, publish the scores, overwrite the export and read each dataset back."""
    scores_df = store_scores(
        lake, risk_df, run, (*robust.FEATURES, *CASE_INPUT_COLUMNS)
    )
    settings = forest.ForestConfig()
    model_params = (
        settings.trees,
        (100 - settings.anomaly_percentile) / 100,
        settings.seed,
    )
    model_row = (
        forest.MODEL_VERSION,
        run.started_at,
        list(robust.FEATURES),
        *model_params,
        DISCLAIMER,
    )
    builders: dict[str, Callable[[], DataFrame]] = {
        "model": lambda: create_local_dataframe(lake.spark, [model_row], _MODEL_SCHEMA),
        "agreement": lambda: comparison.agreement_summary(scores_df),
        "profile": lambda: comparison.feature_profile(scores_df),
        "histogram": lambda: comparison.score_histogram(scores_df),
        "top": lambda: _get_top_cases(scores_df, businesses_df),
    }
    datasets = map_concurrently(lake.spark, builders, lambda name: builders[name]())
    export.replace(datasets)
    return {name: export.read(name, df.schema) for name, df in datasets.items()}


def summary_report(datasets: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the exported datasets to one row per section, item and field, with a numeric or text value."""
    overall_item = F.lit("all")

    def unpivot_by_key(section: str, key_col: str) -> DataFrame:
        return _unpivot(
            datasets[section], F.col(key_col), datasets[section].drop(key_col).columns
        )

    sections = {
        "model": _unpivot(
            datasets["model"], overall_item, ("trees", "contamination", "seed")
        ),
        "agreement": _unpivot(
            datasets["agreement"], overall_item, datasets["agreement"].columns
        ),
        "profile": unpivot_by_key("profile", "feature_name"),
        "histogram": unpivot_by_key("histogram", "bin_no"),
        "top": unpivot_by_key("top", "anomaly_rank"),
    }
    return union_with_label("section", sections)


def _get_top_cases(scores_df: DataFrame, businesses_df: DataFrame) -> DataFrame:
    csv_cols = {
        "top_features": F.array_join("top_features", ","),
        "signal_rules_csv": F.array_join("signal_rules", ", "),
    }
    return (
        comparison.get_top_anomalies(scores_df, businesses_df)
        .withColumns(csv_cols)
        .select("anomaly_rank", *CASE_FIELDS)
    )


def _unpivot(df: DataFrame, item: Column, value_cols: Sequence[str]) -> DataFrame:
    def build_field_struct(name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        number, text = (
            (F.col(name), F.lit(None)) if is_numeric else (F.lit(None), F.col(name))
        )
        values = number.cast("double").alias("number_value"), text.cast("string").alias(
            "text_value"
        )
        return F.struct(F.lit(name).alias("field_name"), *values)

    return df.select(
        item.cast("string").alias("item"),
        F.inline(F.array(*map(build_field_struct, value_cols))),
    )
