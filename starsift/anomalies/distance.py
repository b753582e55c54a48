"""Outlier detection based on each point's distance from its group centroid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import HotKeys, join_lookup
from starsift.sources.scratch import materialize

PERCENTILE = 0.995
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 20_000


def with_anomaly_flags(df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (``distance`` divided by ``cluster_threshold``) and ``is_anomaly``."""
    return df.selectExpr(
        "*",
        "nvl(try_divide(distance, cluster_threshold), 0) AS anomaly_score",
        "distance > cluster_threshold AS is_anomaly",
    )


def score_centroid_outliers(
    df: DataFrame, key_col: str, group_col: str, vector_col: str, dimensions: int
) -> DataFrame:
    """Score each row by its distance from its group centroid. Rows with a null group or invalid vector are dropped."""
    is_valid_vector = f"size({vector_col}) = {dimensions} AND forall({vector_col}, x -> abs(x) < double('inf'))"
    valid_df = df.filter(f"{group_col} IS NOT NULL AND {is_valid_vector}").select(
        key_col, group_col, vector_col
    )
    hot_keys = HotKeys.find(valid_df, [(group_col,)], key_col)

    means_sql = ", ".join(f"avg({vector_col}[{index}])" for index in range(dimensions))
    centroids_df = valid_df.groupBy(group_col).agg(
        F.expr(f"array({means_sql}) AS centre")
    )
    distance_sql = f"sqrt(aggregate(zip_with({vector_col}, centre, (x, c) -> (x - c) * (x - c)), 0D, (total, x) -> total + x))"
    distances_df = materialize(
        join_lookup(valid_df, centroids_df, (group_col,), hot_keys).selectExpr(
            key_col, group_col, f"{distance_sql} AS distance"
        )
    )

    threshold = F.percentile_approx("distance", PERCENTILE, _PERCENTILE_ACCURACY).alias(
        "cluster_threshold"
    )
    with_threshold_df = join_lookup(
        distances_df,
        distances_df.groupBy(group_col).agg(threshold),
        (group_col,),
        hot_keys,
    )
    return with_anomaly_flags(
        with_threshold_df.select(key_col, group_col, "distance", "cluster_threshold")
    )
