"""User-facing views: queue search, the pseudonymized public queue and masked user profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import pseudonymize
from starsift.functions.text import normalize_code, mask_name
from starsift.operators.ranking import top

PUBLIC_QUEUE_SIZE = 200
PREVIEW_LENGTH = 200
PAGE_SIZE = 50
PRIVILEGED_GROUPS = frozenset({"data_stewards"})

SEARCHED_COLUMNS = ("business_name", "signal_rules_csv", "review_id")
SEARCH_INPUTS = (
    *SEARCHED_COLUMNS,
    "investigation_priority",
    "signal_count",
    "weighted_risk_score",
)


def _risk_sort_order() -> list[Column | str]:
    return [F.desc("weighted_risk_score"), F.desc("signal_count"), "review_id"]


def public_queue(
    queue_df: DataFrame, top_n: int = PUBLIC_QUEUE_SIZE, secret: str = ""
) -> DataFrame:
    """Return the highest-risk queue entries with pseudonymized user IDs and truncated review text."""
    return top(queue_df, _risk_sort_order(), top_n, "queue_rank").select(
        "review_id",
        "queue_rank",
        pseudonymize("user_id", secret).alias("user_hash"),
        "business_name",
        "city",
        "review_date",
        "stars",
        F.substring("review_text", 1, PREVIEW_LENGTH).alias("text_preview"),
        "signal_count",
        "signal_rules_csv",
        "weighted_risk_score",
        "investigation_priority",
    )


def search_queue(
    queue_df: DataFrame,
    search_term: str = "",
    priority: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page of case-insensitive substring matches on business name, fired rules or review ID."""
    matches_df = queue_df.filter(
        F.greatest(
            *(
                F.contains(F.lower(name), normalize_code(F.lit(search_term)))
                for name in SEARCHED_COLUMNS
            )
        )
    )
    if priority is not None:
        matches_df = matches_df.filter(F.col("investigation_priority") == priority)
    return top(matches_df, _risk_sort_order(), page_size, "result_rank").select(
        "review_id",
        "result_rank",
        "business_name",
        "signal_rules_csv",
        "signal_count",
        "weighted_risk_score",
        matches_df.selectExpr("count(*)").scalar().alias("total_matches"),
    )


def get_masked_user_profiles(
    users_df: DataFrame, viewer_group: str | None = None
) -> DataFrame:
    """Return user profiles, masking names unless the viewer group is privileged."""
    display_name = (
        F.col("user_name")
        if viewer_group in PRIVILEGED_GROUPS
        else mask_name("user_name")
    )
    return users_df.select(
        "user_id", display_name.alias("shown_name"), "review_count", "fans"
    )
