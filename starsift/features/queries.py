"""Queries over a directory of source tables for all behavioural features or a single feature group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.features import behaviour
from starsift.features.build import FEATURE_TABLE, store_features
from starsift.plans.derived import DerivedTables
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.scratch import materialize


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the feature table, with one row per valid review."""
    tables = DerivedTables(spark, data_dir)
    lake = Lakehouse.temporary(spark)
    store_features(
        lake,
        materialize(tables.keyed),
        tables.users("member_since"),
        tables.businesses("stars"),
        tables.run,
    )
    return lake.silver(FEATURE_TABLE).read().selectExpr(*behaviour.FEATURE_COLUMNS)


def feature_review_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's calendar fields, deviation from the business's published rating and account age."""
    tables = DerivedTables(spark, data_dir)
    features_df = behaviour.with_basic_features(
        tables.keyed,
        tables.users("member_since"),
        tables.businesses("stars"),
        tables.hot,
    )
    return features_df.select("review_id", *behaviour.BASIC_FEATURES)


def feature_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's review counts in the 30-minute, 1-hour and 24-hour windows ending at each review."""
    tables = DerivedTables(spark, data_dir)
    columns = ("review_id", "user_id", "review_ts")
    return tables.per_key(columns, behaviour.BY_USER, behaviour.with_velocity).select(
        *columns, *behaviour.VELOCITY_WINDOWS
    )


def feature_user_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each review, the count and share of the user's reviews that are for the same business."""
    tables = DerivedTables(spark, data_dir)
    return tables.per_key(
        ("review_id", "user_id", "business_id"),
        behaviour.BY_USER,
        behaviour.with_concentration,
    )


def feature_text_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each review, the number of reviews with the same text after normalizing case and whitespace."""
    tables = DerivedTables(spark, data_dir)
    columns = ("review_id", "text_length", "normalized_text_hash")
    return tables.per_key(columns, behaviour.BY_TEXT_HASH, behaviour.with_text_repeats)


def feature_business_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's daily review counts with its own baseline."""
    return behaviour.compute_business_daily_stats(DerivedTables(spark, data_dir).keyed)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and maximum velocity, text repeat count and spike ratio, to check whether rules can trigger."""
    return behaviour.profile(DerivedTables(spark, data_dir).features)
