"""Experimental rules that do not affect risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import HotKeys, join_lookup
from starsift.signals.evaluation import verdict_to_result
from starsift.sources.scratch import materialize

BY_USER_TEXT_HASH = ("user_id", "normalized_text_hash")


def detect_cross_business_text(
    keyed_df: DataFrame, min_reviews: int = 2, min_businesses: int = 2
) -> DataFrame:
    """Flag reviews whose author posted the same normalized text for multiple businesses.

    Most (user, text) pairs are unique, so only duplicate groups are joined back to keep the lookup side small.
    """
    reviews_df = materialize(
        keyed_df.select("review_id", "business_id", *BY_USER_TEXT_HASH)
    )
    is_evaluable = "user_id IS NOT NULL AND normalized_text_hash IS NOT NULL"
    duplicates_df = (
        reviews_df.filter(is_evaluable)
        .groupBy(*BY_USER_TEXT_HASH)
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("count(DISTINCT business_id) AS businesses"),
        )
        .filter("reviews > 1")
    )
    joined_df = join_lookup(
        reviews_df,
        duplicates_df,
        BY_USER_TEXT_HASH,
        HotKeys.find(reviews_df, [BY_USER_TEXT_HASH], "review_id"),
    )
    verdict = f"same_text_reviews >= {min_reviews} AND same_text_businesses >= {min_businesses}"
    return joined_df.selectExpr(
        "review_id",
        f"if({is_evaluable}, nvl(reviews, 1), NULL) AS same_text_reviews",
        f"if({is_evaluable}, nvl(businesses, 1), NULL) AS same_text_businesses",
    ).withColumn("evaluation_result", verdict_to_result(verdict))
