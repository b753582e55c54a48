from hashlib import sha256

from starsift.operators.sieve import SplitRows
from starsift.operators.skew import NO_HOT_KEYS
from starsift.silver import reviews
from tests.rows import values
from tests.traffic import shuffles, make_source_tables


def test_quarantines_duplicates_without_shuffling_full_raw_rows(spark):
    raw_reviews, businesses, *_ = make_source_tables(spark).values()
    input_df = raw_reviews.union(raw_reviews.filter("review_id = 'kind'"))
    validated_df = reviews.validate_reviews(input_df, businesses, NO_HOT_KEYS)
    quarantined_df = reviews.quarantined(
        SplitRows(input_df, input_df.limit(0)), validated_df, businesses, NO_HOT_KEYS
    )
    with shuffles(spark) as shuffled_columns:
        quarantined_df.first()
    assert shuffled_columns and not any(
        "useful" in columns for columns in shuffled_columns
    )
    assert values(quarantined_df, "review_id", "quarantine_reason") == [
        ("kind", "DUPLICATE_REVIEW_ID")
    ]
