from starsift.features import behaviour
from starsift.plans.derived import DerivedTables
from starsift.sources.scratch import materialize
from tests.rows import values
from tests.traffic import make_source_tables

EXPECTED_DUPLICATE_COUNTS = [
    ("blank", 0),
    ("harsh", 1),
    ("kind", 2),
    ("silent", 0),
    ("unsigned", 2),
]


def test_materializes_hashes_only_for_duplicate_texts(spark, monkeypatch):
    hashed_review_ids = []

    def spy_materialize(df):
        hashed_review_ids.extend(
            values(df.filter("normalized_text_hash IS NOT NULL"), "review_id")
        )
        return materialize(df)

    monkeypatch.setattr(behaviour, "materialize", spy_materialize)
    assert (
        values(
            DerivedTables(spark, "", **make_source_tables(spark)).features,
            "review_id",
            "text_repeat_count",
        )
        == EXPECTED_DUPLICATE_COUNTS
    )
    assert hashed_review_ids == ["kind", "unsigned"]


def test_quarantined_duplicates_do_not_inflate_text_repeat_count(spark):
    tables = make_source_tables(spark)
    tables["raw_reviews"] = tables["raw_reviews"].union(tables["raw_reviews"])
    assert (
        values(
            DerivedTables(spark, "", **tables).features,
            "review_id",
            "text_repeat_count",
        )
        == EXPECTED_DUPLICATE_COUNTS
    )
