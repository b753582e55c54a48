"""Queries for silver tables and reports over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.sieve import SplitRows
from starsift.operators.skew import HotKeys
from starsift.run import CURRENT_RUN
from starsift.silver import constraints, entities, reports, reviews
from starsift.silver.build import build_silver
from starsift.sources.frames import create_local_dataframe, read_table, read_tables
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.schemas import RAW_TABLES


def silver_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, cleaned row per business."""
    return entities.businesses(read_table(spark, data_dir, "raw_businesses")).drop(
        "source_file"
    )


def silver_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per user profile, with elite years and friends as arrays."""
    return entities.users(read_table(spark, data_dir, "raw_users")).drop("source_file")


def silver_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tip, with a surrogate key derived from its content."""
    return entities.tips(read_table(spark, data_dir, "raw_tips")).drop("source_file")


def silver_checkin_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business's check-in timestamps into one row per visit."""
    return entities.checkin_events(read_table(spark, data_dir, "raw_checkins")).drop(
        "source_file"
    )


def review_record_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content checksum for each raw review, used to detect redelivered records."""
    raw_df = read_table(spark, data_dir, "raw_reviews")
    return raw_df.select(
        "review_id", "source_file", reviews.checksum().alias("record_checksum")
    )


def silver_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed reviews with warning flags for unknown authors and likely duplicates."""
    raw_df, businesses_df, users_df = read_tables(
        spark, data_dir, ["raw_reviews", "raw_businesses", "raw_users"]
    ).values()
    hot_keys = reviews.find_hot_keys(raw_df)
    split = reviews.split_for_silver(raw_df, businesses_df, users_df)
    return reviews.conformed(
        split,
        reviews.validate_for_silver(split.doubtful, businesses_df, hot_keys),
        users_df,
        hot_keys,
    )


def silver_review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid and redelivered reviews in raw form, each with the first matching quarantine reason."""
    split, businesses_df, hot_keys = _load_validation_inputs(spark, data_dir)
    return reviews.quarantined(
        split,
        reviews.validate_reviews(split.doubtful, businesses_df, hot_keys),
        businesses_df,
        hot_keys,
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined reviews by reason."""
    return reports.summarize_quarantine_reasons(
        reviews.validate_split_reviews(*_load_validation_inputs(spark, data_dir))
    )


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of author coverage, likely duplicates and check-in volume."""
    return reports.profile(
        silver_review(spark, data_dir), silver_checkin_event(spark, data_dir)
    )


def business_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to write the business table subject to its constraints, and report violations per constraint."""
    table = Lakehouse.temporary(spark).silver("silver_business")
    businesses_df = silver_business(spark, data_dir)
    return constraints.write_if_valid(
        table,
        businesses_df,
        constraints.BUSINESS_COLUMNS,
        constraints.BUSINESS_CONSTRAINTS,
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six silver tables and return the source and output row counts for each."""
    results = build_silver(
        Lakehouse.temporary(spark),
        read_tables(spark, data_dir, RAW_TABLES),
        CURRENT_RUN,
    )
    schema = (
        "table_name string, source_table string, source_rows bigint, row_count bigint"
    )
    return create_local_dataframe(spark, results.values(), schema)


def _load_validation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[SplitRows, DataFrame, HotKeys]:
    raw_df, businesses_df = read_tables(
        spark, data_dir, ["raw_reviews", "raw_businesses"]
    ).values()
    return (
        reviews.split_reviews(raw_df, businesses_df),
        businesses_df,
        HotKeys.find(raw_df, reviews.VALIDATION_KEYS, "review_id"),
    )
