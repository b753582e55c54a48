"""Reports that summarise anomaly model output and compare it with rule results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.anomalies import robust
from starsift.anomalies.forest import SCORE_DIGITS
from starsift.enrichment.labels import LABEL_COLUMNS
from starsift.functions.numbers import percent, ratio, scaled_integer_sql
from starsift.operators.combine import union_by_name
from starsift.operators.quantiles import unpivot_to_series, compute_medians
from starsift.operators.ranking import compute_score_ranks, top
from starsift.sources.frames import create_local_dataframe
from starsift.sources.scratch import checkpoint, materialize

HISTOGRAM_BINS = 25
TOP_ANOMALIES = 100

_MEDIAN_COLUMNS = ("median_all", "median_anomalous", "median_normal")
# Maps each dashboard quadrant label to its count column and SQL condition.
_AGREEMENT_CATEGORIES = {
    "ambos": ("both_flag", "is_anomaly AND requires_investigation"),
    "solo_reglas": ("rules_only", "NOT is_anomaly AND requires_investigation"),
    "solo_ml": ("model_only", "is_anomaly AND NOT requires_investigation"),
    "ninguno": ("neither_flag", "NOT is_anomaly AND NOT requires_investigation"),
}


def with_agreement(scores_df: DataFrame) -> DataFrame:
    """Add ``agreement``: whether the review is flagged by the rules, the model, both or neither."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for label, (_, condition) in _AGREEMENT_CATEGORIES.items()
    )
    return scores_df.selectExpr("*", f"CASE {when_clauses} END AS agreement")


def agreement_summary(scores_df: DataFrame) -> DataFrame:
    """Return one row with the flag agreement and Spearman correlation between the forest and the rules.

    Both scores are rounded, so pre-aggregating by score pair bounds the number of rows to rank.
    """
    pair_counts_df = checkpoint(
        scores_df.groupBy(
            "anomaly_score",
            "weighted_risk_score",
            "is_anomaly",
            "requires_investigation",
        ).agg(
            F.expr("count(*) AS reviews"),
            F.expr("count_if(signal_count > 0) AS with_signal"),
        )
    )

    def compute_centred_ranks(score_col: str, rank_col: str) -> DataFrame:
        return compute_score_ranks(pair_counts_df, score_col, "reviews").selectExpr(
            score_col, f"average_rank - (all_rows + 1) / 2 AS {rank_col}"
        )

    ranked_df = pair_counts_df.join(
        compute_centred_ranks("anomaly_score", "x"), "anomaly_score"
    )
    count_specs = [
        ("reviews", "true"),
        ("flagged_by_rules", "requires_investigation"),
        ("anomalies", "is_anomaly"),
    ]
    count_specs += _AGREEMENT_CATEGORIES.values()
    totals_df = ranked_df.join(
        compute_centred_ranks("weighted_risk_score", "y"), "weighted_risk_score"
    ).selectExpr(
        *(
            f"nvl(sum(reviews) FILTER (WHERE {condition}), 0) AS {name}"
            for name, condition in count_specs
        ),
        "sum(with_signal) FILTER (WHERE is_anomaly) AS anomalies_with_signal",
        "try_divide(sum(reviews * x * y), sqrt(sum(reviews * x * x) * sum(reviews * y * y))) AS correlation",
    )
    return totals_df.select(
        *(name for name, _ in count_specs),
        ratio("both_flag", "reviews - neither_flag", 4).alias("jaccard"),
        F.zeroifnull(percent("anomalies_with_signal", "anomalies")).alias(
            "pct_anomalies_with_signal"
        ),
        F.round("correlation", 4).alias("spearman"),
    )


def feature_profile(scores_df: DataFrame) -> DataFrame:
    """Return each feature's exact medians (all, anomalous, normal) and how often it is a top feature of an anomaly."""
    cohort_sql = "explode(array('median_all', if(is_anomaly, 'median_anomalous', 'median_normal'))) AS among"
    unpivoted_df = unpivot_to_series(
        scores_df, robust.FEATURES, "is_anomaly"
    ).selectExpr("*", cohort_sql)
    medians_df = (
        compute_medians(unpivoted_df, ["series", "among"])
        .groupBy("series")
        .pivot("among", list(_MEDIAN_COLUMNS))
        .max("median")
    )
    top_feature_counts_df = (
        scores_df.filter("is_anomaly")
        .selectExpr("explode(top_features) AS series")
        .groupBy("series")
        .count()
    )
    return (
        create_local_dataframe(
            scores_df.sparkSession,
            [(name,) for name in robust.FEATURES],
            "series string",
        )
        .join(medians_df, "series", "left")
        .join(top_feature_counts_df, "series", "left")
        .selectExpr(
            "series AS feature_name", *_MEDIAN_COLUMNS, "nvl(count, 0) AS times_in_top"
        )
        .selectExpr(
            "*", f"sum(times_in_top) OVER () div {robust.TOP_FEATURES} AS anomalies"
        )
    )


def score_histogram(scores_df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count normal and anomalous reviews in equal-width score bins. The last bin includes its upper bound.

    Scores are scaled to integers to avoid floating-point errors at bin edges. Pre-aggregating by
    score leaves at most 100,001 rows for the global window that computes the score range.
    """
    scale = 10**SCORE_DIGITS
    padding_sql = f"if(min(score) OVER () = max(score) OVER (), {scale // 2}, 0)"
    binned_df = checkpoint(
        scores_df.groupBy(
            F.expr(f"{scaled_integer_sql('anomaly_score', SCORE_DIGITS)} AS score")
        )
        .agg(
            F.expr("count_if(NOT is_anomaly) AS normal"),
            F.expr("count_if(is_anomaly) AS anomalous"),
        )
        .selectExpr(
            "*",
            f"min(score) OVER () - {padding_sql} AS low",
            f"max(score) OVER () + {padding_sql} AS high",
        )
        .selectExpr(
            "*",
            f"int(least((score - low) * {bins} div (high - low) + 1, {bins})) AS bin_no",
        )
    )
    all_bins_df = binned_df.limit(1).selectExpr(
        "low", "high", f"explode(sequence(1, {bins})) AS bin_no"
    )
    histogram_df = (
        union_by_name([binned_df, all_bins_df])
        .groupBy("bin_no", "low", "high")
        .agg(
            ratio(
                f"low * {bins} + (high - low) * (bin_no - 1)", f"{bins * scale}", 4
            ).alias("bin_start"),
            ratio(f"low * {bins} + (high - low) * bin_no", f"{bins * scale}", 4).alias(
                "bin_end"
            ),
            F.expr("nvl(sum(normal), 0) AS normal_reviews"),
            F.expr("nvl(sum(anomalous), 0) AS anomalous_reviews"),
        )
    )
    return histogram_df.drop("low", "high")


def get_top_anomalies(
    scores_df: DataFrame, businesses_df: DataFrame, size: int = TOP_ANOMALIES
) -> DataFrame:
    """Return the highest-scoring anomalies with ``anomaly_rank`` and ``business_name`` added."""
    top_df = top(
        scores_df.filter("is_anomaly"),
        [F.desc("anomaly_score"), "review_id"],
        size,
        "anomaly_rank",
    )
    return top_df.join(
        businesses_df.select("business_id", "business_name"), "business_id", "left"
    )


def top_anomalies(
    scores_df: DataFrame, businesses_df: DataFrame, size: int = TOP_ANOMALIES
) -> DataFrame:
    """Report the highest-scoring anomalies with their business name, top features and rule results."""
    return get_top_anomalies(scores_df, businesses_df, size).select(
        "anomaly_rank",
        "review_id",
        "business_name",
        "anomaly_score",
        "top_features",
        "signal_rules",
        "weighted_risk_score",
        "agreement",
    )


def candidates(
    risk_df: DataFrame,
    cluster_scores_df: DataFrame,
    labels_df: DataFrame,
    size: int = TOP_ANOMALIES,
) -> DataFrame:
    """Join each review's rule signals, cluster anomaly score and text labels, and rank the top model-only anomalies."""
    comparison_sql = """CASE WHEN is_anomaly THEN if(signal_count > 0, 'BOTH', 'MODEL_ONLY')
                         ELSE if(signal_count > 0, 'RULES_ONLY', 'NEITHER') END"""
    comparison_df = materialize(
        risk_df.select("review_id", "signal_count", "investigation_priority")
        .join(
            cluster_scores_df.select("review_id", "anomaly_score", "is_anomaly"),
            "review_id",
            "left",
        )
        .withColumn("comparison", F.expr(comparison_sql))
    )
    category_counts_df = comparison_df.groupBy("comparison").agg(
        F.count("*").alias("comparison_reviews")
    )
    model_only_df = comparison_df.filter("comparison = 'MODEL_ONLY'")
    top_candidates_df = top(
        model_only_df, [F.desc("anomaly_score"), "review_id"], size, "candidate_rank"
    )
    # Safe to broadcast: at most four category counts and `size` ranked candidates.
    return (
        comparison_df.join(F.broadcast(category_counts_df), "comparison")
        .join(
            F.broadcast(top_candidates_df.select("review_id", "candidate_rank")),
            "review_id",
            "left",
        )
        .join(labels_df.select("review_id", *LABEL_COLUMNS), "review_id", "left")
        .select(
            *comparison_df.columns,
            "comparison_reviews",
            "candidate_rank",
            *LABEL_COLUMNS,
        )
    )
