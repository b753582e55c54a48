"""User, text and business behavioural features for each valid review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import normalized
from starsift.functions.times import utc_date, utc_hour
from starsift.operators.sieve import (
    SplitRows,
    find_duplicate_key_values,
    sieve,
    with_exception_flag,
)
from starsift.operators.skew import HotKeys, join_lookup, with_group_size
from starsift.operators.trailing import with_trailing_counts
from starsift.silver.reviews import BY_BUSINESS, BY_USER
from starsift.sources.scratch import materialize

BY_USER_TIMESTAMP = ("user_id", "review_ts")
BY_USER_BUSINESS = ("user_id", "business_id")
BY_TEXT_HASH = ("normalized_text_hash",)
BY_BUSINESS_DAY = ("business_id", "review_date")

FEATURE_KEYS = (
    BY_USER,
    BY_USER_TIMESTAMP,
    BY_USER_BUSINESS,
    BY_TEXT_HASH,
    BY_BUSINESS,
    BY_BUSINESS_DAY,
)

# Trailing window durations, in seconds.
VELOCITY_WINDOWS = {
    "user_reviews_30m": 1_800,
    "user_reviews_1h": 3_600,
    "user_reviews_24h": 86_400,
}

IDENTITY_COLUMNS = ("review_id", "user_id", "business_id", "stars", "review_ts")
BASIC_FEATURES = (
    "review_date",
    "review_hour",
    "review_day_of_week",
    "business_stars",
    "rating_deviation",
    "account_age_days",
)
CONCENTRATION_FEATURES = (
    "user_review_count",
    "user_business_review_count",
    "user_business_concentration",
)
TEXT_FEATURES = ("normalized_text_hash", "text_length", "text_repeat_count")
SPIKE_FEATURES = (
    "business_reviews_day",
    "business_avg_daily_reviews",
    "business_std_daily_reviews",
    "business_spike_ratio",
    "business_day_zscore",
)
FEATURE_COLUMNS = (
    *IDENTITY_COLUMNS,
    *BASIC_FEATURES,
    *VELOCITY_WINDOWS,
    *CONCENTRATION_FEATURES,
    *TEXT_FEATURES,
    *SPIKE_FEATURES,
)


def wording() -> tuple[Column, Column]:
    """Return the hash and length of the normalized ``review_text``, so the full text never needs to be shuffled."""
    text = normalized("review_text")
    # Avoid nullif, which Spark plans as a separate projection. A single projection normalizes the text only once.
    return F.when(text != "", F.sha2(text, 256)).alias(
        "normalized_text_hash"
    ), F.length(text).alias("text_length")


def keyed(reviews: DataFrame) -> DataFrame:
    """Select the grouping keys and feature inputs from valid reviews that have the :func:`wording` columns."""
    return reviews.select(
        *IDENTITY_COLUMNS,
        utc_date("review_ts").alias("review_date"),
        "normalized_text_hash",
        "text_length",
    )


def review_features(
    base_df: DataFrame, users: DataFrame, businesses: DataFrame, hot: HotKeys
) -> DataFrame:
    """Compute all features for :func:`keyed` reviews. A missing user, rating or text yields nulls and never drops a row.

    Reviews with potentially duplicate text are shuffled by text hash, then all reviews by user and by business.
    Duplicate detection and hot key counts need separate passes, so ``base_df`` should be materialized.
    """
    return _compute_features(
        base_df,
        sieve(
            base_df,
            [*BY_TEXT_HASH],
            [find_duplicate_key_values(base_df, *BY_TEXT_HASH)],
        ),
        users,
        businesses,
        hot,
    )


def features_without_hash(
    rows: DataFrame,
    texts: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    hot: HotKeys,
) -> DataFrame:
    """Compute :func:`review_features` for unmaterialized rows, omitting the text hash from the result.

    The hash is a third of the row size, so it is materialized only for potential duplicates in ``texts``.
    ``texts`` must contain a row for every review and may contain additional rows.
    """
    (hash_col,) = BY_TEXT_HASH
    flagged_df = with_exception_flag(
        rows,
        [hash_col],
        [find_duplicate_key_values(texts.select(*wording()), hash_col)],
    )
    base_df = materialize(
        flagged_df.withColumn(hash_col, F.expr(f"if(_caught, {hash_col}, NULL)")).drop(
            "_caught"
        )
    )
    text_split = SplitRows(
        base_df.filter(f"{hash_col} IS NOT NULL"), base_df.filter(f"{hash_col} IS NULL")
    )
    return _compute_features(base_df, text_split, users, businesses, hot).drop(hash_col)


def _compute_features(
    base_df: DataFrame,
    text_split: SplitRows,
    users: DataFrame,
    businesses: DataFrame,
    hot: HotKeys,
) -> DataFrame:
    """Compute features for ``base_df``. ``text_split`` holds the same rows, split into potential text duplicates and the rest."""

    def with_user_features(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
        counts_df = with_concentration(
            with_velocity(rows, hot_keys, base_df), hot_keys, base_df
        )
        return join_lookup(counts_df, _select_sign_up_dates(users), BY_USER, hot_keys)

    def with_business_features(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
        if BY_BUSINESS not in hot_keys:
            return _with_business_daily_stats(rows).join(
                _select_business_ratings(businesses), "business_id", "left"
            )
        daily_stats_df = compute_business_daily_stats(
            hot_keys.heavy(base_df, BY_BUSINESS)
        ).join(_select_business_ratings(businesses), "business_id", "left")
        return join_lookup(rows, daily_stats_df, BY_BUSINESS_DAY, hot_keys)

    (hash_col,) = BY_TEXT_HASH
    duplicate_candidates_df, unique_df = text_split
    unique_counts_df = unique_df.withColumn(
        "text_repeat_count", F.expr("if(text_length > 0, 1L, 0L)")
    )
    # Shuffle the hash as binary, which is half the size of the hex string.
    text_features_df = (
        with_text_repeats(duplicate_candidates_df, hot)
        .unionByName(unique_counts_df)
        .withColumn(hash_col, F.unhex(hash_col))
    )
    features_df = hot.split(
        hot.split(text_features_df, BY_USER, with_user_features),
        BY_BUSINESS,
        with_business_features,
    )
    return (
        _derive_basic_features(features_df)
        .withColumn(hash_col, F.lower(F.hex(hash_col)))
        .selectExpr(*FEATURE_COLUMNS)
    )


def with_basic_features(
    rows: DataFrame, users: DataFrame, businesses: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add calendar fields, the absolute deviation from the business's published rating and the account age in days."""
    with_ratings_df = join_lookup(
        rows, _select_business_ratings(businesses), BY_BUSINESS, hot
    )
    return _derive_basic_features(
        join_lookup(with_ratings_df, _select_sign_up_dates(users), BY_USER, hot)
    )


def with_velocity(
    rows: DataFrame, hot: HotKeys, source: DataFrame | None = None
) -> DataFrame:
    """Add per-user review counts over trailing 30-minute, 1-hour and 24-hour windows. Null user IDs form one group."""
    return with_trailing_counts(
        rows, "user_id", "review_ts", VELOCITY_WINDOWS, hot, source
    )


def with_concentration(
    rows: DataFrame, hot: HotKeys, source: DataFrame | None = None
) -> DataFrame:
    """Add the user's total review count, their count for this business and its share of the total."""
    source = rows if source is None else source
    rows = with_group_size(rows, BY_USER, "user_review_count", hot, source)
    rows = with_group_size(
        rows, BY_USER_BUSINESS, "user_business_review_count", hot, source
    )
    return rows.withColumn(
        "user_business_concentration",
        F.expr("user_business_review_count / user_review_count"),
    )


def with_text_repeats(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the number of reviews with the same normalized text, or 0 for a review without text."""
    counts_df = with_group_size(rows, BY_TEXT_HASH, "text_repeat_count", hot)
    return counts_df.withColumn(
        "text_repeat_count",
        F.expr("if(normalized_text_hash IS NULL, 0, text_repeat_count)"),
    )


def compute_business_daily_stats(rows: DataFrame) -> DataFrame:
    """Compare each business's daily review count with its mean and standard deviation over days with reviews.

    The window runs over daily aggregates, so partitions stay small even for the most-reviewed business.
    """
    return _with_spikes(
        rows.groupBy(*BY_BUSINESS_DAY).agg(F.expr("count(*) AS business_reviews_day"))
    )


def profile(features: DataFrame) -> DataFrame:
    """Return one row with the row count and key feature maxima, as a quick check of whether rules can trigger."""
    profiled_columns = (
        "user_reviews_30m",
        "user_reviews_24h",
        "text_repeat_count",
        "business_spike_ratio",
    )
    return features.selectExpr(
        "count(*) AS reviews",
        *(f"max({name}) AS max_{name}" for name in profiled_columns),
    )


def _with_business_daily_stats(rows: DataFrame) -> DataFrame:
    """Add the :func:`compute_business_daily_stats` columns in one shuffle. Expects valid reviews with no hot business keys."""
    window_spec = "PARTITION BY business_id ORDER BY review_date"
    counts_df = rows.selectExpr(
        "*",
        f"count(*) OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS business_reviews_day",
        f"row_number() OVER ({window_spec}) = rank() OVER ({window_spec}) AS _opens_day",
    )
    return _with_spikes(counts_df, "if(_opens_day, business_reviews_day, NULL)").drop(
        "_opens_day"
    )


def _with_spikes(
    counts_df: DataFrame, daily_count_sql: str = "business_reviews_day"
) -> DataFrame:
    """Add each business's daily mean and standard deviation, and each day's spike ratio and z-score.

    ``daily_count_sql`` must be non-null for exactly one row per business and day. The window is ordered
    to make floating-point sums deterministic.
    """
    window_spec = "PARTITION BY business_id ORDER BY review_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return counts_df.selectExpr(
        "*",
        f"avg({daily_count_sql}) OVER ({window_spec}) AS business_avg_daily_reviews",
        f"stddev_pop({daily_count_sql}) OVER ({window_spec}) AS business_std_daily_reviews",
    ).selectExpr(
        "*",
        "business_reviews_day / business_avg_daily_reviews AS business_spike_ratio",
        """try_divide(business_reviews_day - business_avg_daily_reviews, business_std_daily_reviews)
           AS business_day_zscore""",
    )


def _select_sign_up_dates(users: DataFrame) -> DataFrame:
    return users.select("user_id", utc_date("member_since").alias("sign_up_date"))


def _select_business_ratings(businesses: DataFrame) -> DataFrame:
    return businesses.selectExpr("business_id", "stars AS business_stars")


def _derive_basic_features(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "review_hour": utc_hour("review_ts"),
            "review_day_of_week": F.expr("dayofweek(review_date)"),
            "rating_deviation": F.expr("abs(stars - business_stars)"),
            "account_age_days": F.expr("datediff(review_date, sign_up_date)"),
        }
    )
