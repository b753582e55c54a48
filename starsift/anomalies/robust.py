"""Feature preprocessing for the isolation forest and outlier-robust feature ranking for each review."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from starsift.operators.quantiles import unpivot_to_series, compute_imputed_quartiles

# Features in tie-break order. True marks heavy-tailed counts, which are log-transformed.
FEATURES = {
    "user_reviews_30m": True,
    "user_reviews_1h": True,
    "user_reviews_24h": True,
    "rating_deviation": False,
    "text_length": True,
    "text_repeat_count": True,
    "account_age_days": True,
    "user_review_count": True,
    "user_business_review_count": True,
    "user_business_concentration": False,
    "business_spike_ratio": False,
    "business_day_zscore": False,
    "review_hour": False,
}
TOP_FEATURES = 3

# An interquartile range this small is floating-point noise and is treated as zero.
_EPSILON = 1e-12


class FeatureStats(NamedTuple):
    median: float = 0.0
    interquartile_range: float = 0.0


def with_top_features(features_df: DataFrame) -> DataFrame:
    """Add ``prepared`` (the transformed, median-imputed :data:`FEATURES`), ``top_features`` and ``top_distance``.

    A feature's distance is its absolute deviation from the median divided by the IQR, or zero if the IQR is zero.
    Exact medians and quartiles need extra passes, so ``features_df`` should be materialized.
    """
    feature_exprs = {
        name: f"log1p(if({name} < 0, 0, {name}))" if is_count else name
        for name, is_count in FEATURES.items()
    }
    unpivoted_df = unpivot_to_series(
        features_df.selectExpr(
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
        ),
        FEATURES,
    )
    quartiles = compute_imputed_quartiles(unpivoted_df, ["series"]).collect()
    feature_stats = dict.fromkeys(FEATURES, FeatureStats()) | {
        row.series: FeatureStats(row.median, row.q3 - row.q1) for row in quartiles
    }

    imputed_exprs = [
        f"nvl({feature_exprs[name]}, {stats.median!r}D)"
        for name, stats in feature_stats.items()
    ]
    distance_exprs = [
        f"abs(prepared[{index}] - {median!r}D) / {iqr!r}D" if iqr > _EPSILON else "0D"
        for index, (median, iqr) in enumerate(feature_stats.values())
    ]
    # Compare distances at six decimals so ties are broken by feature order rather than floating-point noise.
    sort_keys = [
        f"(-floor(distances[{index}] * 1e6 + 0.5), {index}, '{name}' AS name)"
        for index, name in enumerate(FEATURES)
    ]
    return (
        features_df.selectExpr("*", f"array({', '.join(imputed_exprs)}) AS prepared")
        .selectExpr("*", f"array({', '.join(distance_exprs)}) AS distances")
        .selectExpr(
            "* EXCEPT (distances)",
            f"slice(sort_array(array({', '.join(sort_keys)})), 1, {TOP_FEATURES}).name AS top_features",
            "array_max(distances) AS top_distance",
        )
    )
