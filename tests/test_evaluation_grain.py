"""Test that valid evaluations are verified using review ID hashes and invalid ones are counted exactly."""

import pytest
from pyspark.sql import functions as F
from starsift.signals import evaluation
from starsift.signals.rules import Rule
from tests.rows import FIRST_RUN, features

RULES = [Rule("R001", "v1", 0.5, 8, 30), Rule("R002", "v2", 0.5, 3)]


@pytest.fixture
def folded_by(monkeypatch):
    """Record the data type of review_id in each per-review aggregation of evaluations."""
    original_per_review = evaluation.per_review
    review_id_types = []

    def spy_per_review(df, versions):
        review_id_types.append(dict(df.dtypes)["review_id"])
        return original_per_review(df, versions)

    monkeypatch.setattr(evaluation, "per_review", spy_per_review)
    return review_id_types


def test_count_pairs_distinguishes_duplicates_from_hash_collisions(spark, monkeypatch):
    evaluations_df = evaluation.evaluate(
        features(spark, one={}, two={}), RULES, FIRST_RUN
    )
    assert evaluation.count_pairs(
        evaluations_df.union(evaluations_df.limit(1)), RULES
    ) == (5, 4)
    monkeypatch.setattr(F, "xxhash64", lambda column: F.length(column))
    assert evaluation.count_pairs(evaluations_df, RULES) == (4, 4)


def test_valid_run_is_verified_using_review_id_hashes(spark, lake, folded_by):
    assert (
        evaluation.evaluate_run(lake, features(spark, one={}, two={}), RULES, FIRST_RUN)
        == 4
    )
    assert folded_by == ["bigint"]
