"""Star schema dimensions and facts, plus the two review-level products built from risk rows.

Surrogate keys are hashes of natural keys, so they are stable and fact tables can derive them without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import surrogate_key, surrogate_key_sql
from starsift.functions.times import utc_date
from starsift.operators.skew import HotKeys, join_lookup
from starsift.signals.evaluation import ID_FORMULA
from starsift.silver.reviews import BY_BUSINESS
from starsift.sources.computed import ComputedColumns
from starsift.sources.schemas import CONTROL_TABLE_SCHEMAS

BUSINESS_LABELS = ("business_name", "city", "state_code")
BUSINESS_FACTS = ("stars", "review_count", "is_open", "categories")
QUEUE_EVIDENCE = (
    "rating_deviation",
    "account_age_days",
    "user_reviews_30m",
    "user_business_concentration",
    "text_repeat_count",
    "business_spike_ratio",
)
REVIEW_RISK_COLUMNS = (
    "review_id",
    "evaluation_run_id",
    "user_id",
    "user_sk",
    "business_id",
    "business_sk",
    *BUSINESS_LABELS,
    "review_date",
    "stars",
    "review_text",
    "signal_count",
    "signal_rules_csv",
    "not_evaluable_rules_csv",
    "weighted_risk_score",
    "signal_level",
    "requires_investigation",
    "investigation_priority",
    "risk_classification",
    "has_incomplete_evaluation",
)
BUILD_COLUMNS = ("risk_model_version", "feature_execution_id", "risk_consolidation_id")

_NATURAL_KEYS = {
    "user_sk": "user_id",
    "business_sk": "business_id",
    "rule_sk": "rule_version_id",
    "evaluation_run_sk": "evaluation_run_id",
}
FACT_KEY_INPUTS = dict.fromkeys(_NATURAL_KEYS.values(), "string")


def _surrogate_key_formulas(*keys: str) -> dict[str, str]:
    return {name: surrogate_key_sql(_NATURAL_KEYS[name]) for name in keys}


COMPUTED_KEYS = {
    "fact_review_evaluation": ComputedColumns(
        ID_FORMULA | _surrogate_key_formulas("user_sk", "business_sk", "rule_sk"),
        FACT_KEY_INPUTS,
    ),
    "gold_review_risk": ComputedColumns(
        _surrogate_key_formulas("user_sk", "business_sk")
    ),
}
"""Hash keys that the largest products compute on read instead of storing."""


def _surrogate_key_column(name: str) -> Column:
    return surrogate_key(_NATURAL_KEYS[name]).alias(name)


def dim_business(businesses: DataFrame) -> DataFrame:
    """Build the business dimension. Ratings and review counts come from the source and are not recomputed."""
    dimension = businesses.select(
        "business_id",
        _surrogate_key_column("business_sk"),
        *BUSINESS_LABELS,
        *BUSINESS_FACTS,
    )
    return dimension.withColumnsRenamed(
        {"stars": "business_stars", "review_count": "review_count_source"}
    )


def dim_user(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Build the user dimension, with profile data where available.

    Every author of a valid review is included so that no fact row is orphaned.
    """
    authors = reviews.filter("user_id IS NOT NULL").select("user_id").distinct()
    return authors.join(
        users.withColumnRenamed("review_count", "review_count_source"),
        "user_id",
        "left",
    ).select(
        "user_id",
        _surrogate_key_column("user_sk"),
        "user_name",
        "member_since",
        "review_count_source",
        "fans",
        "average_stars",
        F.expr("member_since IS NOT NULL AS user_profile_available"),
    )


def dim_rule(rules: DataFrame, versions: DataFrame) -> DataFrame:
    """Build the rule version dimension. Retired versions are included because earlier runs reference them."""
    return versions.join(rules, "rule_id").select(
        "rule_version_id",
        _surrogate_key_column("rule_sk"),
        "rule_id",
        "rule_name",
        "rule_type",
        "rule_owner",
        "active_flag",
        "version_label",
        "parameters_json",
        "threshold",
        "weight",
        "version_status",
        "valid_from",
    )


def dim_evaluation_run(runs: DataFrame, is_current: Column) -> DataFrame:
    """Build the run dimension from runs of any status, flagging the one published to gold."""
    run_id_column, *attribute_columns = CONTROL_TABLE_SCHEMAS["evaluation_runs"]
    return runs.select(
        run_id_column,
        _surrogate_key_column("evaluation_run_sk"),
        *attribute_columns,
        is_current.alias("is_current_gold_run"),
    )


def dim_date(reviews: DataFrame) -> DataFrame:
    """Build the date dimension from the first to the last review date. Sunday is day 1 of the week."""
    date_range = reviews.select(utc_date("review_ts").alias("day")).selectExpr(
        "sequence(min(day), max(day)) AS days"
    )
    return date_range.selectExpr("explode(days) AS calendar_date").selectExpr(
        "calendar_date",
        "year(calendar_date) AS calendar_year",
        "quarter(calendar_date) AS calendar_quarter",
        "month(calendar_date) AS calendar_month",
        "dayofmonth(calendar_date) AS day_of_month",
        "dayofweek(calendar_date) AS day_of_week",
    )


def fact_review_evaluation(
    evaluations: DataFrame, run_id: str, *extra_columns: str
) -> DataFrame:
    """Build one fact row per evaluation in a run, passing ``extra_columns`` through.

    This is the largest gold table, and building it requires no shuffle.
    """
    return evaluations.select(
        "evaluation_id",
        "review_id",
        "rule_id",
        _surrogate_key_column("user_sk"),
        _surrogate_key_column("business_sk"),
        _surrogate_key_column("rule_sk"),
        surrogate_key(F.lit(run_id)).alias("evaluation_run_sk"),
        "evaluation_result",
        "risk_score",
        "stars",
        "review_date",
        F.lit(1).alias("evaluation_count"),
        *extra_columns,
    )


def checkins_daily(checkin_events: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count check-ins per known business and UTC date. Aggregating before the join avoids join key skew."""
    return (
        checkin_events.groupBy(
            "business_id", utc_date("checkin_ts").alias("checkin_date")
        )
        .agg(F.count("*").alias("checkins"))
        .filter("checkin_date IS NOT NULL")
        .join(businesses.select("business_id"), "business_id", "left_semi")
    )


def review_risk(
    risk: DataFrame, reviews: DataFrame, businesses: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Enrich risk rows with business attributes and review text.

    The result has :data:`REVIEW_RISK_COLUMNS` followed by the columns that downstream products need.
    The text is joined last so that it is shuffled only once. ``hot_keys`` must cover the business join key.
    """
    with_business = join_lookup(
        risk, businesses.select("business_id", *BUSINESS_LABELS), BY_BUSINESS, hot_keys
    )
    enriched = with_business.join(
        reviews.select("review_id", "review_text"), "review_id", "left"
    )
    csv_columns = [
        F.expr(f"array_join({name}, ', ') AS {name}_csv")
        for name in ("signal_rules", "not_evaluable_rules")
    ]
    lineage_columns = [name for name in BUILD_COLUMNS if name in risk.columns]
    return enriched.select(
        "*",
        _surrogate_key_column("user_sk"),
        _surrogate_key_column("business_sk"),
        *csv_columns,
    ).selectExpr(
        *REVIEW_RISK_COLUMNS, "signal_rules", *QUEUE_EVIDENCE, *lineage_columns
    )


def investigation_queue(review_risk: DataFrame) -> DataFrame:
    """Return the reviews that require manual investigation, with the features that triggered their signals."""
    return review_risk.filter("requires_investigation").selectExpr(
        "review_id",
        "user_id",
        "business_id",
        "business_name",
        "city",
        "review_date",
        "stars",
        "review_text",
        "signal_count",
        "signal_rules_csv",
        "weighted_risk_score",
        "investigation_priority",
        *QUEUE_EVIDENCE,
        "'PENDING_REVIEW' AS investigation_status",
    )
