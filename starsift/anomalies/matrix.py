"""Feature matrix for clustering: deterministic training split, median imputation and standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators.quantiles import unpivot_to_series, compute_medians

FEATURES = (
    "rating_deviation",
    "account_age_days",
    "user_reviews_30m",
    "user_reviews_1h",
    "user_reviews_24h",
    "user_review_count",
    "user_business_concentration",
    "text_repeat_count",
    "business_spike_ratio",
)
TRAINING_PERCENT = 80


def build_feature_matrix(
    features_df: DataFrame, training_percent: int = TRAINING_PERCENT
) -> DataFrame:
    """Return ``review_id``, ``is_training`` and the median-imputed, standardised :data:`FEATURES`.

    The split uses a hash of the review ID, so it is stable across runs. All statistics come from
    training rows. Computing them takes several passes, so ``features_df`` should be materialized.
    """
    is_training = f"pmod(xxhash64(review_id), 100) < {training_percent}"
    split_df = features_df.selectExpr(
        "review_id", f"{is_training} AS is_training", *FEATURES
    )
    unpivoted_df = unpivot_to_series(split_df.filter("is_training"), FEATURES)
    medians = {
        row.series: row.lower_median
        for row in compute_medians(unpivoted_df, ["series"]).collect()
    }
    imputed_df = split_df.selectExpr(
        "review_id",
        "is_training",
        *(f"nvl({name}, {medians.get(name) or 0.0!r}D) AS {name}" for name in FEATURES),
    )
    # Merging partial aggregates can give a constant feature a tiny nonzero stddev, so check min < max first.
    stats_exprs = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_samp({name}), 0))"
        for name in FEATURES
    )
    scaled_exprs = [
        f"({name} - {mean!r}D) / {stddev!r}D AS {name}" if stddev else f"0D AS {name}"
        for name, (mean, stddev) in zip(
            FEATURES, imputed_df.filter("is_training").selectExpr(*stats_exprs).first()
        )
    ]
    return imputed_df.selectExpr("review_id", "is_training", *scaled_exprs)
