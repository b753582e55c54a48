"""Job that builds and publishes the feature table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from starsift.errors import MissingInput
from starsift.features import behaviour
from starsift.operators.duplicates import require_unique_key
from starsift.operators.skew import HotKeys
from starsift.run import Run
from starsift.session import run_concurrently
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.schemas import validate_required_columns

log = logging.getLogger(__name__)

FEATURE_TABLE = "review_features"


def with_execution_id(features: DataFrame, run: Run) -> DataFrame:
    """Add run metadata, including the ``feature_execution_id`` that links downstream results to this build."""
    return run.stamp(features, "features", "silver").withColumnRenamed(
        "execution_id", "feature_execution_id"
    )


def build_features(
    lake: Lakehouse,
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    run: Run,
) -> Row:
    """Rebuild the feature table from silver data and return its profile.

    The table is published only if it has exactly one row per review. Reviews are scanned from their
    source several times rather than copied.
    """
    validate_required_columns(
        "reviews", reviews, (*behaviour.IDENTITY_COLUMNS, "review_text")
    )
    return store_features(
        lake,
        behaviour.keyed(reviews.select("*", *behaviour.wording())),
        users,
        businesses,
        run,
    )


def store_features(
    lake: Lakehouse,
    base_df: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    run: Run,
) -> Row:
    """Like :func:`build_features`, but for materialized reviews whose text is already reduced to a hash and length."""
    validate_required_columns("users", users, ("user_id", "member_since"))
    validate_required_columns("businesses", businesses, ("business_id", "stars"))

    expected_count, hot_keys = run_concurrently(
        lake.spark,
        base_df.count,
        lambda: HotKeys.find(base_df, behaviour.FEATURE_KEYS, "review_id"),
    )
    if not expected_count:
        raise MissingInput("there are no valid reviews to build features for")

    staged_write = lake.silver(FEATURE_TABLE).draft(
        with_execution_id(
            behaviour.review_features(base_df, users, businesses, hot_keys), run
        )
    )
    profile, _ = run_concurrently(
        lake.spark,
        behaviour.profile(staged_write.rows).first,
        lambda: require_unique_key(
            FEATURE_TABLE, staged_write.rows, "review_id", expected_count
        ),
    )
    staged_write.publish()
    log.info("built features: %s", profile.asDict())
    return profile
