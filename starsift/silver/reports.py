"""Quarantine and completeness reports for a silver build."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.functions.numbers import percent
from starsift.operators.combine import combine_single_rows


def summarize_quarantine_reasons(validated_df: DataFrame) -> DataFrame:
    """Return the review count per quarantine reason and its percentage of all raw reviews.

    Valid reviews form their own group, so the total is summed from the group counts without a second scan.
    """
    return (
        validated_df.groupBy("quarantine_reason")
        .count()
        .selectExpr(
            "quarantine_reason", "count AS reviews", "sum(count) OVER () AS delivered"
        )
        .filter("quarantine_reason IS NOT NULL")
        .select(
            "quarantine_reason",
            "reviews",
            percent("reviews", "delivered").alias("pct_of_delivered"),
        )
    )


def profile(reviews_df: DataFrame, checkins_df: DataFrame) -> DataFrame:
    """Return a single-row summary of author profile coverage, likely duplicates, and check-in volume and time range."""
    review_stats_df = reviews_df.selectExpr(
        "count(*) AS reviews",
        "count_if(user_in_sample) AS reviews_with_profile",
        "count_if(possible_logical_duplicate) AS possible_duplicates",
    )
    checkin_stats_df = checkins_df.selectExpr(
        "count(*) AS checkin_events",
        "count(DISTINCT business_id) AS checkin_businesses",
        "min(checkin_ts) AS first_checkin",
        "max(checkin_ts) AS last_checkin",
    )
    coverage = percent("reviews_with_profile", "reviews").alias("profile_coverage_pct")
    return combine_single_rows(
        review_stats_df.select(
            "reviews", "reviews_with_profile", coverage, "possible_duplicates"
        ),
        checkin_stats_df,
    )
