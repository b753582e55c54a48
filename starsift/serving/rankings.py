"""Business rankings and rule co-occurrence analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import percent, ratio
from starsift.gold.kpis import MEAN_SCORE, RATE_COLUMNS, VOLUME_COLUMNS
from starsift.operators.combine import union_by_name
from starsift.operators.ranking import top

TOP_BUSINESSES = 50
CHART_SIZE = 15
# Rates are unreliable for small samples: a business with signals on 2 of 2 reviews would rank first.
MIN_REVIEWS_FOR_RATE = 50

RANKING_METRICS = ("reviews_for_investigation", *RATE_COLUMNS, MEAN_SCORE)


def top_businesses(
    business_kpis_df: DataFrame,
    top_n: int = TOP_BUSINESSES,
    min_reviews: int = MIN_REVIEWS_FOR_RATE,
) -> DataFrame:
    """Return the top businesses by investigation count or by signal rate, with both ranks.

    Only businesses with at least ``min_reviews`` reviews are ranked by signal rate.
    """
    by_investigations = [
        F.desc("reviews_for_investigation"),
        F.desc(MEAN_SCORE),
        "business_id",
    ]
    by_rate = [F.desc("signal_rate_pct"), F.desc("reviews_with_signal"), "business_id"]
    rank_columns = ("investigation_rank", "rate_rank")
    metric_columns = (*VOLUME_COLUMNS, "signal_rate_pct", MEAN_SCORE)
    ranked_dfs = [
        top(business_kpis_df, by_investigations, top_n, "investigation_rank"),
        top(
            business_kpis_df.filter(f"reviews_evaluated >= {min_reviews}"),
            by_rate,
            top_n,
            "rate_rank",
        ),
    ]
    rank_aggs = [F.max(column).alias(column) for column in rank_columns]
    merged_df = (
        union_by_name(ranked_dfs)
        .groupBy("business_id", "business_name", *metric_columns)
        .agg(*rank_aggs)
    )
    return merged_df.select(
        "business_id", "business_name", *rank_columns, *metric_columns
    )


def rank_businesses_by_metric(
    business_kpis_df: DataFrame,
    metric: str,
    top_n: int = CHART_SIZE,
    min_reviews: int = MIN_REVIEWS_FOR_RATE,
) -> DataFrame:
    """Return the top businesses by ``metric``. For rate metrics, businesses below ``min_reviews`` rank last."""
    low_volume_last = (
        [F.expr(f"reviews_evaluated < {min_reviews}")]
        if metric.endswith("_pct")
        else []
    )
    ranked_df = top(
        business_kpis_df,
        [*low_volume_last, F.desc(metric), "business_id"],
        top_n,
        "metric_rank",
    )
    return ranked_df.selectExpr(
        "metric_rank",
        "business_id",
        "business_name",
        "reviews_evaluated",
        f"double({metric}) AS metric_value",
    )


def _aggregate_fired_rule_sets(risk_df: DataFrame) -> DataFrame:
    """Count reviews per distinct set of fired rules. Output cardinality depends on the rules, not review volume."""
    count_exprs = F.expr("count(*) AS reviews"), F.expr(
        "count_if(requires_investigation) AS reviews_for_investigation"
    )
    return risk_df.filter("signal_count > 0").groupBy("signal_rules").agg(*count_exprs)


def rule_combinations(risk_df: DataFrame, top_n: int = CHART_SIZE) -> DataFrame:
    """Return the most frequent exact combinations of fired rules."""
    combinations_df = _aggregate_fired_rule_sets(risk_df).selectExpr(
        "*", "array_join(signal_rules, ' + ') AS combination"
    )
    return top(
        combinations_df, [F.desc("reviews"), "combination"], top_n, "combination_rank"
    ).selectExpr(
        "combination",
        "combination_rank",
        "size(signal_rules) AS rule_count",
        "reviews",
        "reviews_for_investigation",
    )


def rule_cooccurrence(risk_df: DataFrame) -> DataFrame:
    """Compute overlap metrics for each pair of co-occurring rules. A self-pair holds that rule's total.

    Reviews are pre-aggregated by set of fired rules, so only those few distinct sets are exploded into pairs.
    """
    rule_total_sql = "max(if(rule_a = rule_b, reviews, NULL))"
    return (
        _aggregate_fired_rule_sets(risk_df)
        .selectExpr("*", "posexplode(signal_rules) AS (position, rule_a)")
        .selectExpr(
            "rule_a",
            "reviews",
            "explode(slice(signal_rules, position + 1, size(signal_rules))) AS rule_b",
        )
        .groupBy("rule_a", "rule_b")
        .agg(F.expr("sum(reviews) AS reviews"))
        .selectExpr(
            "*",
            *(
                f"{rule_total_sql} OVER (PARTITION BY rule_{side}) AS total_{side}"
                for side in "ab"
            ),
        )
        .select(
            "rule_a",
            "rule_b",
            "reviews",
            percent("reviews", "total_a").alias("pct_of_a"),
            percent("reviews", "total_b").alias("pct_of_b"),
            ratio("reviews", "total_a + total_b - reviews", 4).alias("jaccard"),
        )
    )
