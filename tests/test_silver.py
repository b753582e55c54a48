import pytest

from starsift.errors import CountMismatchError, MissingInput, SchemaMismatchError
from starsift.features.build import FEATURE_TABLE, build_features
from starsift.silver import entities
from starsift.silver.build import REVIEW_TABLES, build_silver
from starsift.silver.constraints import (
    BUSINESS_COLUMNS,
    BUSINESS_CONSTRAINTS,
    write_if_valid,
)
from starsift.silver.reviews import parse_reviews
from starsift.sources.schemas import BUSINESS, REVIEW, USER
from tests.compare import records
from tests.rows import FIRST_RUN, SECOND_RUN, make_raw_df, values

REVIEW_ROW = {
    "review_id": "r",
    "user_id": "u",
    "business_id": "b",
    "stars": "5",
    "posted_at": "0001-01-01",
}


@pytest.fixture
def bronze(spark):
    return {
        "raw_reviews": make_raw_df(
            spark,
            REVIEW,
            [REVIEW_ROW | {"source_file": "z"}, REVIEW_ROW | {"source_file": "a"}],
        ),
        "raw_businesses": make_raw_df(
            spark, BUSINESS, [{"business_id": "b", "business_name": "", "stars": 2.0}]
        ),
        "raw_users": make_raw_df(spark, USER, []),
    }


def test_rebuild_overwrites_tables_and_audit_columns(lake, bronze):
    for run in (FIRST_RUN, SECOND_RUN):
        build_silver(lake, bronze, run, REVIEW_TABLES)
    (valid_row,), (quarantined_row,) = (
        records(lake.silver(name).read()) for name in REVIEW_TABLES
    )
    assert (valid_row["source_file"], quarantined_row["source_file"]) == ("a", "z")
    for row in (valid_row, quarantined_row):
        assert (row["execution_id"], row["processed_at"]) == (
            "second.silver",
            SECOND_RUN.started_at,
        )


def test_build_requires_input_tables_and_lineage_columns(lake, bronze):
    with pytest.raises(MissingInput, match="raw_checkins, raw_tips"):
        build_silver(lake, bronze, FIRST_RUN)
    with pytest.raises(SchemaMismatchError, match="ingested_at"):
        build_silver(
            lake,
            bronze | {"raw_users": bronze["raw_users"].drop("ingested_at")},
            FIRST_RUN,
            REVIEW_TABLES,
        )


def test_rejected_write_leaves_table_unchanged(lake, bronze):
    table = lake.silver("silver_business")
    valid_df = entities.businesses(bronze["raw_businesses"])

    def write_and_get_violations(df):
        report = write_if_valid(table, df, BUSINESS_COLUMNS, BUSINESS_CONSTRAINTS)
        return values(
            report.filter("violations > 0"), "constraint_name", "write_allowed"
        )

    assert write_and_get_violations(valid_df.union(valid_df)) == [
        ("business_primary_key", True)
    ]
    assert write_and_get_violations(
        valid_df.withColumn("stars", valid_df.stars + 9)
    ) == [("stars_in_range", False)]
    with pytest.raises(SchemaMismatchError, match="is_open"):
        write_and_get_violations(bronze["raw_businesses"])
    assert values(table.read(), "stars") == [2.0, 2.0]


@pytest.mark.parametrize(
    ("review_ids", "error"), [([], MissingInput), (["r", "r"], CountMismatchError)]
)
def test_build_features_rejects_empty_input_and_duplicate_ids(
    spark, lake, bronze, review_ids, error
):
    reviews = parse_reviews(
        make_raw_df(
            spark,
            REVIEW,
            [REVIEW_ROW | {"review_id": review_id} for review_id in review_ids],
        )
    )
    users = entities.users(bronze["raw_users"])
    businesses = entities.businesses(bronze["raw_businesses"])
    with pytest.raises(error):
        build_features(lake, reviews, users, businesses, FIRST_RUN)
    assert not lake.silver(FEATURE_TABLE).exists()
