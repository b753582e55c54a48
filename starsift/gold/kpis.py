"""KPIs for an evaluation run. Measures are defined once, and each table selects its grain and measures.

Risk rows are aggregated before names are joined, so a skewed business key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import exact_mean, percent
from starsift.functions.times import utc_date
from starsift.gold.star import BUSINESS_LABELS
from starsift.risk.scoring import SCORE_DIGITS

VOLUME_COLUMNS = (
    "reviews_evaluated",
    "reviews_with_signal",
    "reviews_for_investigation",
)
PRIORITY_COUNTS = ("priority_p1", "priority_p2", "priority_p3")
MEAN_SCORE = "avg_weighted_risk_score"
MAX_SCORE = "max_weighted_risk_score"
RATE_COLUMNS = ("signal_rate_pct", "investigation_rate_pct")
RISK_INPUT_COLUMNS = (
    "business_id",
    "review_date",
    "signal_count",
    "weighted_risk_score",
    "requires_investigation",
    "investigation_priority",
    "has_incomplete_evaluation",
)

_MEASURES = {
    "reviews_evaluated": "count(*)",
    "reviews_with_signal": "count_if(signal_count > 0)",
    "reviews_for_investigation": "count_if(requires_investigation)",
    "priority_p1": "count_if(investigation_priority = 'P1')",
    "priority_p2": "count_if(investigation_priority = 'P2')",
    "priority_p3": "count_if(investigation_priority = 'P3')",
    "reviews_incomplete_evaluation": "count_if(has_incomplete_evaluation)",
    MAX_SCORE: "max(weighted_risk_score)",
    "latest_review_date": "max(review_date)",
}
_RATING_DECIMALS = 12


def aggregate_kpis(
    risk: DataFrame,
    grain: Sequence[Column | str],
    measures: Sequence[str],
    rate_digits: int = 2,
) -> DataFrame:
    """Aggregate risk rows to ``grain`` with :data:`VOLUME_COLUMNS`, ``measures`` and :data:`RATE_COLUMNS`."""

    def build_measure(name: str) -> Column:
        return (
            exact_mean("weighted_risk_score", SCORE_DIGITS, 4)
            if name == MEAN_SCORE
            else F.expr(_MEASURES[name])
        )

    aggregates = [
        build_measure(name).alias(name) for name in (*VOLUME_COLUMNS, *measures)
    ]
    return with_rates(risk.groupBy(*grain).agg(*aggregates), rate_digits)


def with_rates(volumes: DataFrame, digits: int = 2) -> DataFrame:
    """Add the signal and investigation rates as percentages of evaluated reviews."""
    return volumes.withColumns(
        {
            rate: percent(numerator, VOLUME_COLUMNS[0], digits)
            for rate, numerator in zip(RATE_COLUMNS, VOLUME_COLUMNS[1:])
        }
    )


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return sum expressions that keep their column names, for rolling counts up to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def overview(risk: DataFrame, run_id: str) -> DataFrame:
    """Summarize the run in one row. Overall rates are small, so they use four decimal places."""
    measures = (
        *PRIORITY_COUNTS,
        "reviews_incomplete_evaluation",
        MEAN_SCORE,
        MAX_SCORE,
    )
    return aggregate_kpis(risk, [], measures, rate_digits=4).select(
        F.lit(run_id).alias("evaluation_run_id"), "*"
    )


def by_business(risk: DataFrame, businesses: DataFrame) -> DataFrame:
    """Aggregate KPIs per reviewed business. Grouping by ID keeps businesses with the same name separate."""
    measures = (*PRIORITY_COUNTS, MEAN_SCORE, MAX_SCORE)
    enriched_kpis = aggregate_kpis(risk, ["business_id"], measures).join(
        businesses, "business_id", "left"
    )
    return enriched_kpis.selectExpr(
        "business_id", *BUSINESS_LABELS, *VOLUME_COLUMNS, *measures, *RATE_COLUMNS
    )


def by_day(risk: DataFrame) -> DataFrame:
    """Aggregate KPIs for each UTC date that has reviews."""
    return aggregate_kpis(risk, ["review_date"], (*PRIORITY_COUNTS, MEAN_SCORE))


def by_state(business_kpis: DataFrame) -> DataFrame:
    """Roll up the output of :func:`by_business` by state. Businesses with a null state are grouped into one row."""
    return with_rates(
        business_kpis.groupBy("state_code").agg(*sum_columns(VOLUME_COLUMNS))
    )


def by_rule(evaluations: DataFrame, rule_versions: DataFrame) -> DataFrame:
    """Aggregate KPIs per rule version. The signal rate is over evaluable reviews, the activation rate over all."""
    result_counts = evaluations.groupBy("rule_id", "rule_version_id").agg(
        F.expr("count(*) AS reviews_evaluated"),
        F.expr("count_if(evaluation_result = 'SIGNAL') AS signals"),
        F.expr("count_if(evaluation_result = 'NO_SIGNAL') AS no_signals"),
        F.expr("count_if(evaluation_result = 'NOT_EVALUABLE') AS not_evaluable"),
    )
    return result_counts.join(
        rule_versions.drop("rule_id"), "rule_version_id", "left"
    ).select(
        "rule_id",
        "rule_version_id",
        "rule_name",
        "version_label",
        "threshold",
        "weight",
        "reviews_evaluated",
        "signals",
        "no_signals",
        "not_evaluable",
        percent("signals", "signals + no_signals", 4).alias("signal_rate_pct"),
        percent("signals", "reviews_evaluated", 4).alias("activation_rate_pct"),
        percent("signals + no_signals", "reviews_evaluated").alias(
            "evaluation_coverage_pct"
        ),
    )


def by_business_month(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the review count, mean rating and exact distinct user count per business and UTC month."""
    monthly_kpis = reviews.groupBy(
        "business_id", F.trunc(utc_date("review_ts"), "month").alias("month_start")
    ).agg(
        F.expr("count(*) AS reviews"),
        exact_mean("stars", _RATING_DECIMALS, 2).alias("avg_stars"),
        F.expr("count(DISTINCT user_id) AS distinct_users"),
    )
    return monthly_kpis.join(businesses, "business_id", "left").select(
        "business_id",
        "month_start",
        "business_name",
        "city",
        "reviews",
        "avg_stars",
        "distinct_users",
    )


def rating_by_month(business_monthly_kpis: DataFrame) -> DataFrame:
    """Compute platform-wide monthly review counts and the mean rating, weighting each business equally."""
    return business_monthly_kpis.groupBy("month_start").agg(
        F.expr("count(*) AS businesses"),
        *sum_columns(["reviews"]),
        exact_mean("avg_stars", 2, 2).alias("avg_business_stars"),
    )
