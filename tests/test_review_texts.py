from starsift.plans.derived import DerivedTables
from starsift.silver import reviews
from starsift.sources.schemas import REVIEW
from tests.rows import make_raw_df, values


def test_ranks_texts_only_for_duplicate_review_ids(spark, monkeypatch):
    # These reviews are synthetic test data.
    input_rows = [
        ("once", " one "),
        ("blank", None),
        ("twice", "two "),
        ("twice", " three"),
    ]
    raw_reviews = make_raw_df(
        spark,
        REVIEW,
        [
            {"review_id": review_id, "review_text": text}
            for review_id, text in input_rows
        ],
    )
    original_texts_fn, ranked_ids = reviews.texts, []

    def spy_texts(df):
        ranked_ids.extend(values(df, "review_id"))
        return original_texts_fn(df)

    monkeypatch.setattr(reviews, "texts", spy_texts)
    actual_df = DerivedTables(spark, "", raw_reviews=raw_reviews).texts
    assert values(actual_df, "review_id", "review_text") == values(
        original_texts_fn(raw_reviews), "review_id", "review_text"
    )
    assert ranked_ids == ["twice", "twice"]
