"""Test that only reviews needing cross-row checks are shuffled, and that this split does not affect results."""

import pytest

from starsift.operators.sieve import (
    SplitRows,
    find_duplicate_key_values,
    sieve,
    find_unmatched_keys,
)
from starsift.operators.skew import NO_HOT_KEYS
from starsift.silver import reviews
from starsift.sources.frames import create_local_dataframe
from starsift.sources.schemas import BUSINESS, REVIEW, USER
from tests.rows import make_raw_df, values


@pytest.fixture
def delivered(spark):
    # These reviews are synthetic test data.
    defaults = {
        "user_id": "u",
        "business_id": "b",
        "stars": "5",
        "posted_at": "2020-01-01",
        "useful": "2",
    }
    rows = [
        {"review_id": "plain", "review_text": " one "},
        {"review_id": "unrated", "review_text": "two", "stars": "many"},
        {"review_id": "twice", "review_text": "three"},
        {"review_id": "twice", "review_text": "four"},
        {"review_id": "echo", "review_text": "Five"},
        {"review_id": "undated echo", "review_text": " five", "posted_at": None},
        {"review_id": "orphan", "review_text": "six", "business_id": "gone"},
        {"review_id": "stranger", "review_text": "seven", "user_id": "new"},
        {"review_id": "unsigned", "review_text": "eight", "user_id": None},
        {"review_id": None, "review_text": "nine"},
    ]
    return (
        make_raw_df(spark, REVIEW, [defaults | row for row in rows]),
        make_raw_df(spark, BUSINESS, [{"business_id": "b"}, {"business_id": "b"}, {}]),
        make_raw_df(spark, USER, [{"user_id": "u"}, {}]),
    )


def test_prefilter_selects_duplicate_and_unmatched_keys(spark):
    df = create_local_dataframe(
        spark,
        [(1, "a"), (2, "a"), (2, "a"), (None, "a"), (None, "a"), (3, "b")],
        "id int, code string",
    )
    codes_df = create_local_dataframe(spark, [("a",), ("a",), (None,)], "code string")
    candidate_df, passthrough_df = sieve(
        df,
        ["id", "code"],
        [
            find_duplicate_key_values(df, "id"),
            find_unmatched_keys(df, codes_df, "code"),
        ],
    )
    assert (values(candidate_df, "id"), values(passthrough_df, "id")) == (
        [None, None, 2, 2, 3],
        [1],
    )


def test_undersized_prefilter_does_not_drop_rows(spark, monkeypatch):
    monkeypatch.setattr("starsift.operators.sieve.MAX_WORDS", 1)
    df = spark.range(300).union(spark.range(30))
    candidate_ids, passthrough_ids = (
        values(subset_df, "id")
        for subset_df in sieve(df, ["id"], [find_duplicate_key_values(df, "id")])
    )
    assert (
        sorted(candidate_ids + passthrough_ids) == values(df, "id")
        and len(candidate_ids) > 60
        and min(passthrough_ids) >= 30
    )


def test_split_selects_only_reviews_needing_cross_row_checks(delivered):
    assert values(reviews.split_reviews(*delivered[:2]).doubtful, "review_id") == [
        "orphan",
        "twice",
        "twice",
    ]
    assert values(reviews.split_for_silver(*delivered).plain, "review_id") == [
        "plain",
        "unrated",
    ]


def test_prefiltered_validation_matches_full_validation(delivered):
    raw_reviews, businesses, users = delivered

    def collect_outputs(split):
        validated_df = reviews.validate_for_silver(
            split.doubtful, businesses, NO_HOT_KEYS
        )
        valid_df = reviews.conformed(split, validated_df, users, NO_HOT_KEYS)
        quarantined_df = reviews.quarantined(
            split, validated_df, businesses, NO_HOT_KEYS
        )
        return [values(df, *df.columns) for df in (valid_df, quarantined_df)]

    actual = collect_outputs(reviews.split_for_silver(*delivered))
    assert actual == collect_outputs(
        SplitRows(raw_reviews, raw_reviews.limit(0))
    ) and list(map(len, actual)) == [5, 5]
