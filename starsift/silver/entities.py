"""Conform businesses, user profiles, tips and check-ins. Each row retains its ``source_file`` for lineage."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import composite_key
from starsift.functions.text import capitalized, comma_list, comma_pieces
from starsift.functions.times import parse_time
from starsift.operators.duplicates import get_max_per_key
from starsift.sources.schemas import BUSINESS, TIP, USER, Entity

Cleaners = Mapping[str, Callable[[str], Column]]

VISITS_PER_CHUNK = 2_000

_BUSINESS_CLEANERS: Cleaners = {
    "business_name": F.trim,
    "address": F.trim,
    "city": capitalized,
    "state_code": lambda name: F.upper(F.trim(name)),
    "postal_code": F.trim,
    "is_open": lambda name: F.col(name) == 1,
    "categories": comma_pieces,
}
_USER_CLEANERS: Cleaners = {
    "user_name": F.trim,
    "member_since": parse_time,
    "elite": comma_list,
    "friends": comma_list,
}


def businesses(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one cleaned row per business ID, optionally selecting only the ID and ``columns``."""
    return _conform(raw, BUSINESS, _BUSINESS_CLEANERS, columns)


def users(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one typed profile per user ID, optionally selecting only the ID and ``columns``."""
    return _conform(raw, USER, _USER_CLEANERS, columns)


def _conform(
    raw: DataFrame, entity: Entity, cleaners: Cleaners, columns: Sequence[str] | None
) -> DataFrame:
    """Deduplicate by ID and clean, keeping the highest ``review_count``. Other columns break ties in schema order.

    Tiebreakers after the last requested column can't affect the output, so they are pruned.
    """
    key, *non_key_columns = [*entity.columns, "source_file"]
    output_columns = non_key_columns if columns is None else columns
    sort_columns = [
        "review_count",
        *(name for name in non_key_columns if name != "review_count"),
    ]
    required_sort_columns = sort_columns[
        : max(map(sort_columns.index, output_columns)) + 1
    ]
    deduplicated_df = get_max_per_key(
        raw.filter(f"{key} IS NOT NULL"), key, required_sort_columns
    )
    return deduplicated_df.select(
        key,
        *(
            cleaners[name](name).alias(name) if name in cleaners else name
            for name in output_columns
        ),
    )


def tips(raw: DataFrame) -> DataFrame:
    """Deduplicate tips by author, business, timestamp and text, keeping the highest ``compliment_count``."""
    keyed_df = raw.withColumn(
        "tip_id", composite_key("user_id", "business_id", "posted_at", "tip_text")
    )
    sort_columns = list(
        dict.fromkeys(["compliment_count", *TIP.columns, "source_file"])
    )
    return get_max_per_key(keyed_df, "tip_id", sort_columns).select(
        "tip_id",
        "user_id",
        "business_id",
        F.trim("tip_text").alias("tip_text"),
        parse_time("posted_at").alias("tip_ts"),
        "compliment_count",
        "source_file",
    )


def checkin_events(raw: DataFrame) -> DataFrame:
    """Explode check-ins into one row per visit. Unparseable timestamps are kept as nulls for quality rules to count.

    One business can account for a large share of all visits. To avoid skew, lists are split into chunks
    and repartitioned across the cluster before the timestamps are parsed.
    """
    chunks_sql = f"""transform(
        sequence(1, size(visits), {VISITS_PER_CHUNK}), start -> slice(visits, start, {VISITS_PER_CHUNK}))"""
    return (
        raw.filter("checkin_times IS NOT NULL")
        .select(
            "business_id", "source_file", comma_pieces("checkin_times").alias("visits")
        )
        .selectExpr(
            "business_id",
            "source_file",
            f"posexplode({chunks_sql}) AS (chunk_no, chunk)",
        )
        .withColumn("origin", F.spark_partition_id())
        .repartition("origin", "business_id", "chunk_no", F.get("chunk", 0))
        .select("business_id", "source_file", F.explode("chunk").alias("visit"))
        .select("business_id", parse_time("visit").alias("checkin_ts"), "source_file")
    )
