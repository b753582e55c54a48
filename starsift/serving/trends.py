"""Signal KPI time series at the platform and business level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import exact_mean
from starsift.gold import kpis
from starsift.gold.kpis import MEAN_SCORE, RATE_COLUMNS, VOLUME_COLUMNS
from starsift.sources.scratch import checkpoint

RECENT_DAYS = 90
MIN_REVIEWS_PER_YEAR = 10


def roll_up_monthly(daily_df: DataFrame) -> DataFrame:
    """Roll up daily KPIs by month. Filter on ``recency_rank`` <= 24 or 60 for the last two or five years."""
    count_columns = (*VOLUME_COLUMNS, "priority_p1")
    monthly_df = daily_df.groupBy(
        F.expr("left(string(review_date), 7) AS review_month")
    ).agg(
        *kpis.sum_columns(count_columns),
        exact_mean(MEAN_SCORE, 4, 4, weight="reviews_evaluated").alias(MEAN_SCORE),
    )
    # The unpartitioned window is safe because its input has only one row per month.
    return kpis.with_rates(monthly_df).selectExpr(
        "review_month",
        *count_columns,
        *RATE_COLUMNS,
        MEAN_SCORE,
        "row_number() OVER (ORDER BY review_month DESC) AS recency_rank",
    )


def roll_up_yearly(daily_df: DataFrame) -> DataFrame:
    """Roll up daily KPIs by year. Years without reviews are omitted."""
    return kpis.with_rates(
        daily_df.groupBy(F.expr("year(review_date) AS review_year")).agg(
            *kpis.sum_columns(VOLUME_COLUMNS)
        )
    )


def get_recent_days(daily_df: DataFrame, num_days: int = RECENT_DAYS) -> DataFrame:
    """Return the last ``num_days`` days of data, filling missing dates with zero counts and null rates."""
    recent_df = checkpoint(daily_df.orderBy(F.desc("review_date")).limit(num_days))
    date_range_df = recent_df.selectExpr(
        f"sequence(max(review_date) - {num_days - 1}, max(review_date)) AS days"
    )
    count_exprs = [
        f"nvl({name}, 0) AS {name}"
        for name in (*VOLUME_COLUMNS, "priority_p1", "priority_p2")
    ]
    calendar_df = date_range_df.selectExpr("explode(days) AS review_date")
    return calendar_df.join(recent_df, "review_date", "left").selectExpr(
        "review_date", *count_exprs, *RATE_COLUMNS, MEAN_SCORE
    )


def aggregate_by_business_year(risk_df: DataFrame) -> DataFrame:
    """Aggregate volumes and rates by business and year. Years without reviews are omitted."""
    return kpis.aggregate_kpis(
        risk_df,
        ["business_id", F.expr("year(review_date) AS review_year")],
        ["latest_review_date"],
    )


def business_year_trend(
    risk_df: DataFrame, selected_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Return a yearly series for each selected business, with the platform rate, over a common range of years."""
    selected_df = checkpoint(selected_df.select("business_id"))
    platform_df = checkpoint(
        roll_up_yearly(daily_df).selectExpr(
            "review_year", "signal_rate_pct AS platform_rate_pct"
        )
    )
    all_years = platform_df.selectExpr(
        "sequence(min(review_year), max(review_year))"
    ).scalar()
    return (
        selected_df.withColumn("years", all_years)
        .selectExpr("business_id", "explode(years) AS review_year")
        .join(
            aggregate_by_business_year(risk_df).join(
                selected_df, "business_id", "left_semi"
            ),
            ["business_id", "review_year"],
            "left",
        )
        .join(platform_df, "review_year", "left")
        .selectExpr(
            "business_id",
            "review_year",
            *(f"nvl({name}, 0) AS {name}" for name in VOLUME_COLUMNS),
            "signal_rate_pct",
            "platform_rate_pct",
            "count(signal_rate_pct) OVER (PARTITION BY business_id ORDER BY review_year) > 0 AS has_started",
        )
    )


def compute_business_year_change(
    risk_df: DataFrame, min_reviews: int = MIN_REVIEWS_PER_YEAR
) -> DataFrame:
    """Compute each business's signal rate change between its last two years with at least ``min_reviews`` reviews.

    The final year is excluded unless the data extends into December, because a partial year isn't comparable.
    """
    yearly_df = checkpoint(aggregate_by_business_year(risk_df))
    last_complete_year = yearly_df.selectExpr(
        "year(add_months(max(latest_review_date), 1)) - 1"
    ).scalar()
    window_sql = "OVER (PARTITION BY business_id ORDER BY review_year DESC)"
    return (
        yearly_df.filter(
            (F.col("reviews_evaluated") >= min_reviews)
            & (F.col("review_year") <= last_complete_year)
        )
        .selectExpr(
            "business_id",
            "review_year AS latest_year",
            f"lead(review_year) {window_sql} AS previous_year",
            "signal_rate_pct AS latest_rate_pct",
            f"lead(signal_rate_pct) {window_sql} AS previous_rate_pct",
            f"row_number() {window_sql} AS recency",
        )
        .filter("recency = 1 AND previous_year IS NOT NULL")
        .selectExpr(
            "* EXCEPT (recency)",
            "round(latest_rate_pct - previous_rate_pct, 2) AS change_points",
        )
    )
