"""Test that risk consolidation matches a regular join without shuffling features of reviews that pass every rule."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.operators.sieve import join_sparse_table
from starsift.risk.scoring import assess_evaluations, assess_features
from starsift.signals.evaluation import evaluate
from starsift.signals.rules import Rule
from starsift.sources.frames import create_local_dataframe
from starsift.sources.scratch import materialize
from tests.rows import FIRST_RUN, features

RULES = [Rule("R001", "v1", 0.5, 8, 30), Rule("R002", "v2", 0.5, 3)]


def test_assesses_no_signal_reviews_without_shuffling_features(spark, as_if_large):
    no_signal_ids = [f"quiet-{i}" for i in (7, 2, 9, 4, 1, 8, 3, 6, 0, 5)]
    other_reviews = {
        "harsh": {"rating_deviation": 4.0},
        "unrated": {"rating_deviation": None},
    }
    features_df = materialize(
        features(spark, **dict.fromkeys(no_signal_ids, {}), **other_reviews).coalesce(1)
    )
    assessments = assess_evaluations(
        evaluate(features_df, RULES, FIRST_RUN), RULES, features_df, "first"
    ).collect()
    assert sorted(assessments) == sorted(
        assess_features(features_df, RULES, "first").collect()
    )
    assert [
        row.review_id for row in assessments if row.review_id in no_signal_ids
    ] == no_signal_ids


@pytest.mark.parametrize("catches_all", [False, True])
def test_sparse_join_matches_left_join(spark, monkeypatch, catches_all):
    if catches_all:
        monkeypatch.setattr(F, "xxhash64", lambda name: F.lit(0).cast("bigint"))
    scores = {
        "usual": 0,
        "usual twice": 0,
        "usual alone": 0,
        "odd": 1,
        "odd twice": 2,
        "odd alone": 3,
    }
    left_df = create_local_dataframe(
        spark,
        [*scores.items(), ("unscored", None), (None, 0)],
        "id string, score bigint",
    )
    right_ids = [
        "usual",
        "odd",
        "unscored",
        *2 * ["usual twice", "odd twice", "unwanted", None],
    ]
    right_df = create_local_dataframe(
        spark, enumerate(right_ids), "line int, id string"
    )
    joined_df = join_sparse_table(left_df, right_df, "id", {"score": 0})
    expected_df = left_df.join(right_df, "id", "left")
    assert joined_df.dtypes == expected_df.dtypes and Counter(
        joined_df.collect()
    ) == Counter(expected_df.collect())
