"""K-means anomaly detection: cluster reviews by behaviour and flag those far from their centroid."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.anomalies.distance import PERCENTILE, with_anomaly_flags
from starsift.anomalies.matrix import FEATURES, TRAINING_PERCENT, build_feature_matrix
from starsift.errors import MissingInput
from starsift.functions.numbers import exact_mean
from starsift.operators.duplicates import require_unique_key
from starsift.operators.quantiles import get_values_at_ranks
from starsift.run import Run
from starsift.session import run_concurrently
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.schemas import validate_required_columns
from starsift.sources.scratch import materialize

SCORE_TABLE = "kmeans_anomaly_scores"
REGISTRY_TABLE = "model_runs"

NUM_CLUSTERS = 8
MAX_ITERATIONS = 30
SEED = 42

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8
_DIGITS = 6

_REGISTRY_SCHEMA = """model_run_id string, fitted_at timestamp, algorithm string, clusters int, max_iterations int, seed int,
    training_percent int, anomaly_percentile double, feature_names array<string>, source_rows bigint,
    training_rows bigint, centres array<array<double>>, silhouette double, output_table string, status string"""


def run_clustering(
    lake: Lakehouse, features_df: DataFrame, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Fit k-means on the training split of materialized features, score all reviews and register the model.

    Returns the persisted scores and the model's registry row. Rule results are not used.
    """
    spark = lake.spark
    model_run_id = run.execution_id("kmeans")
    validate_required_columns("features", features_df, ("review_id", *FEATURES))
    matrix_df, review_count = run_concurrently(
        spark,
        lambda: build_feature_matrix(features_df),
        lambda: require_unique_key("features", features_df, "review_id"),
    )
    centroids, training_count = fit_centroids(matrix_df.filter("is_training"))
    clustered_df = materialize(assign_clusters(matrix_df, centroids))

    def publish_scores() -> DataFrame:
        scored_df = _flag_outliers(clustered_df, centroids).withColumn(
            "model_run_id", F.lit(model_run_id)
        )
        draft = lake.silver(SCORE_TABLE).draft(scored_df)
        require_unique_key(SCORE_TABLE, draft.rows, "review_id", review_count)
        return draft.publish()

    scores_df, silhouette_score = run_concurrently(
        spark,
        publish_scores,
        lambda: silhouette(clustered_df) if len(centroids) > 1 else 0.0,
    )
    model_params = (
        "k-means",
        NUM_CLUSTERS,
        MAX_ITERATIONS,
        SEED,
        TRAINING_PERCENT,
        PERCENTILE,
        list(FEATURES),
    )
    fit_results = (
        review_count,
        training_count,
        centroids,
        silhouette_score,
        SCORE_TABLE,
        "SUCCESS",
    )
    registry_row = (model_run_id, run.started_at, *model_params, *fit_results)
    return scores_df, lake.gov(REGISTRY_TABLE).append(
        create_local_dataframe(spark, [registry_row], _REGISTRY_SCHEMA), model_run_id
    )


def fit_centroids(training_df: DataFrame) -> tuple[list[list[float]], int]:
    """Fit k-means and return the centroids and the training row count.

    Returns fewer than :data:`NUM_CLUSTERS` centroids only if there are fewer distinct points. Spark samples
    initial centroids by row position, so rows are partitioned and sorted by ID to make the model
    independent of the storage layout.
    """
    all_zero_sql = " AND ".join(f"{name} = 0" for name in FEATURES)
    row_count, all_identical = training_df.selectExpr(
        "count(*)", f"every({all_zero_sql})"
    ).first()
    if not row_count:
        raise MissingInput("there are no training rows to fit clusters to")
    if all_identical:
        # Spark's k-means fails on a single distinct point.
        return [[0.0] * len(FEATURES)], row_count
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    vectors_df = _assemble_features(
        training_df.repartition(num_partitions, "review_id").sortWithinPartitions(
            "review_id"
        )
    )
    # Extreme outliers can dominate the samples of a short initialisation. Retry with more steps if centroids are missing.
    for init_steps in (3, 3 * NUM_CLUSTERS):
        model = KMeans(
            k=NUM_CLUSTERS, maxIter=MAX_ITERATIONS, seed=SEED, initSteps=init_steps
        ).fit(vectors_df)
        if len(centroids := model.clusterCenters()) == NUM_CLUSTERS:
            break
    return [centroid.tolist() for centroid in centroids], row_count


def assign_clusters(
    matrix_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the Euclidean ``distance`` to it."""

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"({name} - {coord!r}D) * ({name} - {coord!r}D)"
            for name, coord in zip(FEATURES, centroid)
        )

    return matrix_df.selectExpr(
        "*", f"array({', '.join(map(squared_distance_sql, centroids))}) AS squares"
    ).selectExpr(
        "* EXCEPT (squares)",
        "int(array_position(squares, array_min(squares))) - 1 AS cluster_id",
        "sqrt(array_min(squares)) AS distance",
    )


def silhouette(clustered_df: DataFrame) -> float:
    """Compute the silhouette score (-1 to 1) using squared Euclidean distance."""
    return ClusteringEvaluator(predictionCol="cluster_id").evaluate(
        _assemble_features(clustered_df)
    )


def cluster_profile(scores_df: DataFrame, model_run_df: DataFrame) -> DataFrame:
    """Return size and anomaly statistics for each cluster of a registered model. Empty clusters get zero counts."""
    cluster_stats_df = scores_df.groupBy("cluster_id").agg(
        F.expr("count(*) AS reviews"),
        F.expr("count_if(is_training) AS training_reviews"),
        F.expr("count_if(is_anomaly) AS anomalies"),
        exact_mean("anomaly_score", _DIGITS, 4).alias("avg_score"),
        F.expr("round(max(anomaly_score), 4) AS max_score"),
    )
    clusters_df = model_run_df.selectExpr(
        "posexplode(centres) AS (cluster_id, centre)", "silhouette"
    )
    profile_df = clusters_df.join(cluster_stats_df, "cluster_id", "left").fillna(
        0, ["reviews", "training_reviews", "anomalies"]
    )
    return profile_df.selectExpr("* EXCEPT (silhouette)", "silhouette")


def _flag_outliers(
    clustered_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Flag rows above their cluster's distance threshold. An exact percentile keeps the flags reproducible."""
    distances_df = clustered_df.selectExpr("cluster_id", "distance AS value")
    thresholds_df = get_values_at_ranks(
        distances_df,
        ["cluster_id"],
        {"cluster_threshold": f"ceil({PERCENTILE} * known) - 1"},
    )
    centroids_sql = ", ".join(
        f"array({', '.join(f'{coord!r}D' for coord in centroid)})"
        for centroid in centroids
    )
    # Safe to broadcast: one threshold row per cluster.
    return with_anomaly_flags(
        clustered_df.join(F.broadcast(thresholds_df), "cluster_id", "left")
    ).selectExpr(
        "review_id",
        "is_training",
        "cluster_id",
        f"array({centroids_sql})[cluster_id] AS centre",
        *(
            f"round({name}, {_DIGITS}) AS {name}"
            for name in ("distance", "cluster_threshold", "anomaly_score")
        ),
        "is_anomaly",
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
