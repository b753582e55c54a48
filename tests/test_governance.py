import pytest

from starsift.errors import MissingInput, SchemaMismatchError
from starsift.governance import classes, master, tags
from starsift.sources.schemas import REVIEW
from tests.rows import make_control_df, make_raw_df, values


def test_ownership_and_classification_share_registry_and_are_idempotent(spark, lake):
    reviews = make_raw_df(spark, REVIEW, [])
    ownership_matrix = [
        tags.Ownership("bronze", "raw_reviews", "review_raw", "content")
    ]
    entries = [
        {
            "physical_name": "lake.bronze.raw_reviews.user_id",
            "sensitivity": " Restricted (personal)",
        },
        {"physical_name": "lake.bronze.raw_reviews.gone", "sensitivity": "Public"},
        {"physical_name": "lake.bronze.raw_reviews.stars", "sensitivity": " "},
    ]
    with pytest.raises(MissingInput, match="raw_reviews"):
        tags.apply_ownership(lake, ownership_matrix)
    lake.bronze("raw_reviews").replace(reviews)

    for was_tagged in (False, True):
        data_dictionary = make_control_df(spark, "data_dictionary", entries)
        assert (
            tags.apply_classification(
                lake, "bronze", {"raw_reviews": reviews}, data_dictionary
            )
            == 2
        )
        report, is_complete = tags.apply_ownership(lake, ownership_matrix)
        assert is_complete and values(report, "passed_before") == [was_tagged] * 6
    assert lake.gov(tags.REGISTRY_TABLE).read().count() == 7
    required = {("raw_reviews", "user_id"): "restricted"}
    assert values(
        tags.classification_report(lake, "bronze", required), "gate_open"
    ) == [True]


def test_classification_writes_no_tags_when_sensitive_column_is_missing(spark, lake):
    lake.silver("silver_review").replace(make_raw_df(spark, REVIEW, []).drop("user_id"))
    with pytest.raises(SchemaMismatchError, match="user_id"):
        classes.classify_products(lake)
    assert (
        tags.read_tags(lake).isEmpty()
        and classes.count_unclassified_columns(lake) == 16
    )
