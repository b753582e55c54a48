"""Validate raw reviews: each row is either valid or quarantined with a reason.

Most reviews have a unique id and reference a known business. These take the fast path and are validated without a
shuffle; only the remaining slow-path rows are shuffled. Review text accounts for most of their size, but validation
only needs its hash. Slow-path rows are therefore projected to a few columns at the scan, ranked and counted, and the
text is joined back once at the end if the output needs it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.hashing import composite_key_sql, record_checksum
from starsift.functions.numbers import parse_number, parse_integer
from starsift.functions.times import parse_time
from starsift.operators.duplicates import flag_first_per_key
from starsift.operators.sieve import (
    SplitRows,
    among,
    find_duplicate_key_values,
    sieve,
    find_unmatched_keys,
)
from starsift.operators.skew import (
    HotKeys,
    join_null_safe,
    join_lookup,
    with_group_size,
)
from starsift.sources.computed import ComputedColumns
from starsift.sources.schemas import REVIEW
from starsift.sources.scratch import materialize

BY_REVIEW = ("review_id",)
BY_BUSINESS = ("business_id",)
BY_USER = ("user_id",)
BY_CONTENT = ("content_key",)

VALIDATION_KEYS = (BY_REVIEW, BY_BUSINESS)

_CONTENT_HASH = composite_key_sql("user_id", "business_id", "lower(trim(review_text))")
COMPUTED_HASH = ComputedColumns({"logical_review_hash": _CONTENT_HASH})
"""The hash is computed on read, because it would take up a third of each stored :func:`conformed` row."""

_VOTES = ("useful", "funny", "cool")

# Quarantine reasons, in order of precedence.
_QUARANTINE_CONDITIONS = {
    "REVIEW_ID_NULL": "review_id IS NULL",
    "BUSINESS_ID_NULL": "business_id IS NULL",
    "BUSINESS_NOT_FOUND": "business_known IS NULL",
    "STARS_NULL_OR_INVALID": "rating IS NULL",
    "STARS_OUT_OF_RANGE": "rating NOT BETWEEN 1 AND 5",
    "INVALID_REVIEW_DATE": "review_ts IS NULL",
    "DUPLICATE_REVIEW_ID": "NOT is_first_copy",
}


def find_hot_keys(raw: DataFrame) -> HotKeys:
    """Detect hot keys in raw reviews for every shuffle key used to validate and conform them."""
    keys = [*VALIDATION_KEYS, BY_USER, BY_CONTENT]
    return HotKeys.find(
        raw, keys, "review_id", lambda df: df.select("*", _content_key())
    )


def checksum() -> Column:
    """Return the checksum of a raw review's source columns, excluding lineage columns."""
    return record_checksum(REVIEW.columns)


def parse_reviews(raw: DataFrame) -> DataFrame:
    """Add ``rating`` and ``review_ts`` to raw reviews. Values that can't be parsed become null."""
    parsed = F.struct(
        parse_number("stars").alias("rating"),
        parse_time("posted_at").alias("review_ts"),
    )
    # Use a generator so that Spark doesn't inline the expressions into every downstream filter and parse them again.
    return raw.select("*", F.inline(F.array(parsed)))


def split_reviews(raw: DataFrame, businesses: DataFrame) -> SplitRows:
    """Split raw reviews into a slow path and a fast path. Fast-path rows have a unique id and a known business."""
    slow_path_keys = [
        find_duplicate_key_values(raw, "review_id"),
        find_unmatched_keys(raw, businesses, "business_id"),
    ]
    return sieve(
        _select_source_columns(raw), ["review_id", "business_id"], slow_path_keys
    )


def split_for_silver(
    raw: DataFrame, businesses: DataFrame, users: DataFrame
) -> SplitRows:
    """Split as :func:`split_reviews` does, but fast-path rows also trigger neither :func:`conformed` warning."""
    unique_keys = ["review_id", _content_hash()]
    foreign_keys = {"business_id": businesses, "user_id": users}
    slow_path_keys = [
        find_duplicate_key_values(raw, *unique_keys),
        *(find_unmatched_keys(raw, table, key) for key, table in foreign_keys.items()),
    ]
    slow_path_df, fast_path_df = sieve(
        _select_source_columns(raw), [*unique_keys, *foreign_keys], slow_path_keys
    )
    return SplitRows(materialize(slow_path_df), fast_path_df)


def validate_reviews(
    raw: DataFrame, businesses: DataFrame, hot: HotKeys, *extra_cols: Column | str
) -> DataFrame:
    """Return one row per raw review, with a ``quarantine_reason`` that is null for valid rows.

    The only other columns are the three ids, ``rating``, ``review_ts``, ``source_file`` and any ``extra_cols``
    selected from the raw row.
    """
    joined_df = _with_business_known(
        _ranked(raw, hot, *extra_cols), businesses, hot.for_copies()
    )
    reason_sql = (
        f"{_quarantine_reason_sql(_QUARANTINE_CONDITIONS)} AS quarantine_reason"
    )
    return joined_df.selectExpr("* EXCEPT (is_first_copy, business_known)", reason_sql)


def validate_split_reviews(
    sifted: SplitRows, businesses: DataFrame, hot: HotKeys, *extra_cols: Column | str
) -> DataFrame:
    """Return the :func:`validate_reviews` result for both paths, shuffling only the slow path."""
    return validate_reviews(sifted.doubtful, businesses, hot, *extra_cols).unionByName(
        _validate_fast_path(sifted.plain, *extra_cols)
    )


def validate_for_silver(
    raw: DataFrame, businesses: DataFrame, hot: HotKeys
) -> DataFrame:
    """Run :func:`validate_reviews` with the extra columns that :func:`conformed` requires."""
    return validate_reviews(raw, businesses, hot, _content_key(), *_parse_votes())


def valid(
    raw: DataFrame, businesses: DataFrame, hot: HotKeys, *extra_cols: Column | str
) -> DataFrame:
    """Return the rows that pass :func:`validate_reviews`, with ``rating`` renamed to ``stars``. Ids are unique."""
    pre_join_reasons = [
        reason for reason in _QUARANTINE_CONDITIONS if reason != "BUSINESS_NOT_FOUND"
    ]
    slow_path_df, fast_path_df = split_reviews(raw, businesses)
    ranked_df = _ranked(slow_path_df, hot, *extra_cols)
    candidates_df = ranked_df.filter(
        f"{_quarantine_reason_sql(pre_join_reasons)} IS NULL"
    ).drop("is_first_copy", "source_file")
    valid_slow_df = _with_business_known(candidates_df, businesses, hot).filter(
        "business_known"
    )
    valid_fast_df = _validate_fast_path(fast_path_df, *extra_cols).filter(
        "quarantine_reason IS NULL"
    )
    return (
        valid_slow_df.select(candidates_df.columns)
        .union(valid_fast_df.select(candidates_df.columns))
        .withColumnRenamed("rating", "stars")
    )


def texts(raw: DataFrame) -> DataFrame:
    """Return the trimmed text of the top-ranked row per review id, partially aggregated before a single shuffle."""
    top_ranked = F.min(
        F.struct(_dedup_rank(), F.trim("review_text").alias("review_text"))
    )
    return raw.groupBy("review_id").agg(top_ranked["review_text"].alias("review_text"))


def deduplicate_texts(raw: DataFrame) -> DataFrame:
    """Return the same result as :func:`texts`, ranking and shuffling only the rows with duplicate ids."""
    slow_path_df, fast_path_df = sieve(
        _select_source_columns(raw),
        ["review_id"],
        [find_duplicate_key_values(raw, "review_id")],
    )
    return texts(slow_path_df).union(
        fast_path_df.select("review_id", F.trim("review_text"))
    )


def filter_by_review_ids(raw: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the raw rows whose review id appears in ``ids_df``, using a null-safe semi join.

    The ids are materialized first so that Spark knows their size and can filter at the scan if there are few.
    """
    return join_null_safe(
        raw, materialize(ids_df.select("review_id").distinct()), BY_REVIEW, "left_semi"
    )


def quarantined(
    sifted: SplitRows, screened: DataFrame, businesses: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the rejected rows with their raw values and the first matching quarantine reason.

    ``screened`` is the validated slow path. Only its ids with a rejected row are revalidated, now with their text.
    """
    is_rejected = "quarantine_reason IS NOT NULL"
    # False positives are harmless: all rows for such an id are selected, so they pass validation again.
    candidates = SplitRows(
        among(sifted.doubtful, screened.filter(is_rejected), "review_id"), sifted.plain
    )
    return (
        validate_split_reviews(
            candidates, businesses, hot, "stars", "review_text", "posted_at"
        )
        .filter(is_rejected)
        .select(
            "review_id",
            "user_id",
            "business_id",
            "stars",
            "review_text",
            "posted_at",
            "source_file",
            "quarantine_reason",
        )
    )


def conformed(
    sifted: SplitRows, screened: DataFrame, users: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the valid reviews with their vote counts and two warning flags. Flagged rows are not dropped.

    ``user_in_sample`` is false for users without a profile. ``possible_logical_duplicate`` is true if
    the user posted the same text for the same business more than once, counting quarantined rows.
    ``sifted`` comes from :func:`split_for_silver`, and ``screened`` is its validated slow path.
    """
    counted_df = with_group_size(
        screened, BY_CONTENT, "logical_duplicate_count", hot.for_copies()
    )
    user_lookup_df = _build_id_lookup(users, "user_id", "user_known")
    flagged_df = join_lookup(
        counted_df.filter("quarantine_reason IS NULL"), user_lookup_df, BY_USER, hot
    )
    slow_path_df = flagged_df.join(texts(sifted.doubtful).hint("merge"), "review_id")
    fast_path_df = (
        _validate_fast_path(
            sifted.plain, F.trim("review_text").alias("review_text"), *_parse_votes()
        )
        .filter("quarantine_reason IS NULL")
        .selectExpr("*", "true AS user_known", "1L AS logical_duplicate_count")
    )
    # Recomputing the hash is cheaper than carrying it through two more shuffles.
    return (
        slow_path_df.select(fast_path_df.columns)
        .union(fast_path_df)
        .select("*", _content_hash())
        .selectExpr(
            "review_id",
            "user_id",
            "business_id",
            "rating AS stars",
            "review_text",
            "review_ts",
            *_VOTES,
            "user_known IS NOT NULL AS user_in_sample",
            "logical_review_hash",
            "logical_duplicate_count",
            "logical_duplicate_count > 1 AS possible_logical_duplicate",
            "source_file",
        )
    )


def _select_source_columns(raw: DataFrame) -> DataFrame:
    return raw.select(*REVIEW.columns, "source_file")


def _select_validation_columns(raw: DataFrame, *extra_cols: Column | str) -> DataFrame:
    id_cols = ("review_id", "user_id", "business_id")
    return parse_reviews(_select_source_columns(raw)).select(
        *id_cols, "rating", "review_ts", "source_file", *extra_cols
    )


def _parse_votes() -> list[Column]:
    return [parse_integer(vote).alias(vote) for vote in _VOTES]


def _validate_fast_path(
    fast_path_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    row_level_reasons = [
        reason
        for reason in _QUARANTINE_CONDITIONS
        if reason not in ("BUSINESS_NOT_FOUND", "DUPLICATE_REVIEW_ID")
    ]
    return _select_validation_columns(fast_path_df, *extra_cols).selectExpr(
        "*", f"{_quarantine_reason_sql(row_level_reasons)} AS quarantine_reason"
    )


def _ranked(raw: DataFrame, hot: HotKeys, *extra_cols: Column | str) -> DataFrame:
    projected_df = _select_validation_columns(raw, _dedup_rank(), *extra_cols)
    return flag_first_per_key(
        projected_df, BY_REVIEW, F.struct("rank", "source_file"), "is_first_copy", hot
    ).drop("rank")


def _dedup_rank() -> Column:
    """Rank duplicates by content checksum, so that deduplication is deterministic regardless of load order."""
    return F.unhex(checksum()).alias("rank")


def _quarantine_reason_sql(reasons: Iterable[str]) -> str:
    when_clauses = " ".join(
        f"WHEN {_QUARANTINE_CONDITIONS[reason]} THEN '{reason}'" for reason in reasons
    )
    return f"CASE {when_clauses} END"


def _with_business_known(
    reviews: DataFrame, businesses: DataFrame, hot: HotKeys
) -> DataFrame:
    return join_lookup(
        reviews,
        _build_id_lookup(businesses, "business_id", "business_known"),
        BY_BUSINESS,
        hot,
    )


def _content_hash() -> Column:
    return F.expr(_CONTENT_HASH).alias("logical_review_hash")


def _content_key() -> Column:
    return F.unhex(_content_hash()).alias("content_key")


def _build_id_lookup(table: DataFrame, key: str, flag_col: str) -> DataFrame:
    return (
        table.filter(f"{key} IS NOT NULL")
        .select(key)
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
