"""Queries that run the anomaly models on a directory of source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starsift.anomalies import (
    clustering,
    comparison,
    distance,
    matrix,
    publish,
    robust,
    summary,
)
from starsift.anomalies.forest import compute_forest_scores
from starsift.enrichment.labels import KeywordLabeller
from starsift.plans.derived import DerivedTables
from starsift.run import CURRENT_RUN
from starsift.session import run_concurrently
from starsift.sources.frames import read_table
from starsift.sources.json_export import JsonExport
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.scratch import materialize


def ml_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's nine imputed, standardised clustering features and its training split flag."""
    return matrix.build_feature_matrix(
        _materialize_features(spark, data_dir, matrix.FEATURES)
    )


def kmeans_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and register an eight-cluster k-means model, and return each cluster's centroid, size and anomaly count."""
    return clustering.cluster_profile(*_cluster_reviews(spark, data_dir))


def kmeans_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to a behaviour cluster and flag distances above that cluster's 99.5th percentile."""
    scores_df, _ = _cluster_reviews(spark, data_dir)
    return scores_df.drop("is_training", "model_run_id")


def centroid_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled embedding's distance from its label centroid and flag those above the 99.5th percentile."""
    return distance.score_centroid_outliers(
        read_table(spark, data_dir, "embeddings"), "vec_id", "label", "embedding", 64
    )


def robust_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's three features with the largest IQR-scaled distance from the median."""
    top_features_df = robust.with_top_features(
        _materialize_features(spark, data_dir, robust.FEATURES)
    )
    return top_features_df.select("review_id", "top_features", "top_distance")


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each review's isolation forest score and its agreement with the rules."""
    tables = DerivedTables(spark, data_dir)
    risk_df = materialize(tables.risk.select(*publish.INPUT_COLUMNS))
    businesses_df = tables.businesses("business_name")
    scores_df = publish.publish_forest(
        Lakehouse.temporary(spark),
        risk_df,
        businesses_df,
        tables.run,
        JsonExport.temporary(spark),
    )
    score_cols = ("review_id", "anomaly_score", "anomaly_percentile", "is_anomaly")
    return scores_df.select(
        *score_cols, "requires_investigation", "agreement", "top_features"
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 isolation forest anomalies with their business name, top features and triggered rules."""
    tables = DerivedTables(spark, data_dir)
    scores_df = publish.score_with_rule_results(
        materialize(tables.risk.select(*publish.INPUT_COLUMNS))
    )
    return comparison.top_anomalies(scores_df, tables.businesses("business_name"))


def anomaly_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the flag agreement and rank correlation between the isolation forest and the rules."""
    rule_result_cols = ("signal_count", "weighted_risk_score", "requires_investigation")
    risk_df = materialize(
        DerivedTables(spark, data_dir).risk.select(
            "review_id", *robust.FEATURES, *rule_result_cols
        )
    )
    return comparison.agreement_summary(
        compute_forest_scores(risk_df, keep=rule_result_cols)
    )


def anomaly_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature medians of forest anomalies and normal reviews, and count the anomalies' top features."""
    features_df = _materialize_features(spark, data_dir, robust.FEATURES)
    return comparison.feature_profile(
        compute_forest_scores(features_df, keep=(*robust.FEATURES, "top_features"))
    )


def anomaly_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 25-bin histogram of forest scores with separate counts for normal and anomalous reviews."""
    return comparison.score_histogram(
        compute_forest_scores(_materialize_features(spark, data_dir, robust.FEATURES))
    )


def anomaly_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one forest's parameters, agreement, feature profile, histogram and top cases, and read them back."""
    tables = DerivedTables(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    risk_df = materialize(
        tables.risk.select(
            *dict.fromkeys((*publish.INPUT_COLUMNS, *summary.CASE_INPUT_COLUMNS))
        )
    )
    businesses_df = tables.businesses("business_name")
    export = JsonExport.temporary(spark)
    return summary.summary_report(
        summary.export_summary(lake, risk_df, businesses_df, tables.run, export)
    )


def _materialize_features(
    spark: SparkSession, data_dir: str, feature_names: Iterable[str]
) -> DataFrame:
    """Materialize the selected features, since every model scans them several times."""
    return materialize(
        DerivedTables(spark, data_dir).features.select("review_id", *feature_names)
    )


def _cluster_reviews(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    features_df = _materialize_features(spark, data_dir, matrix.FEATURES)
    return clustering.run_clustering(
        Lakehouse.temporary(spark), features_df, CURRENT_RUN
    )
