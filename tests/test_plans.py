"""Test the physical plan properties that determine job cost at scale."""

import re

import pytest

from starsift.features import behaviour
from starsift.features import queries as features
from starsift.gold import queries as gold
from starsift.operators.skew import NO_HOT_KEYS, HotKeys
from starsift.plans.derived import DerivedTables
from starsift.quality import queries as quality
from starsift.silver import queries as silver
from starsift.sources.scratch import materialize
from tests.rows import settings


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's plan with auto-broadcast disabled to simulate large tables."""

    def capture_plan(df):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.select("*").explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_shuffle_keys(plan):
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*?)\)", plan)
    return sorted(re.sub(r"#\d+L?|, \d+$", "", keys) for keys in shuffles)


def count_exchanges_with_column(column, plan):
    inputs = re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(f"{column}#" in columns for columns in inputs)


def test_validation_does_not_shuffle_review_text(spark, sample_dir, plan_of):
    for df in (
        gold.dim_date(spark, sample_dir),
        silver.quarantine_summary(spark, sample_dir),
        DerivedTables(spark, sample_dir).keyed,
    ):
        plan = plan_of(df)
        assert count_exchanges_with_column(
            "review_id", plan
        ) and not count_exchanges_with_column("review_text", plan)
        assert not re.search("partial_min.*review_text", plan)


def test_silver_review_shuffles_text_once_after_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(silver.silver_review(spark, sample_dir))
    assert len(
        re.findall("partial_min.*review_text", plan)
    ) == 1 and not count_exchanges_with_column("review_text", plan)


def test_investigation_queue_ranks_texts_only_for_queued_reviews(
    spark, sample_dir, plan_of
):
    plan = plan_of(gold.investigation_queue(spark, sample_dir))
    assert plan.count("raw_reviews.parquet") == 1 and "LeftSemi" in plan
    assert "Window" not in plan and "Broadcast" not in plan


def test_quality_executions_are_not_shuffled_by_layer(spark, sample_dir, plan_of):
    assert not count_exchanges_with_column(
        "executed_rules", plan_of(quality.dq_gate_status(spark, sample_dir))
    )


def test_features_shuffle_reviews_three_times_without_text(spark, sample_dir, plan_of):
    tables = DerivedTables(spark, sample_dir)
    materialized_inputs = map(
        materialize,
        (tables.keyed, tables.users("member_since"), tables.businesses("stars")),
    )
    plan = plan_of(behaviour.review_features(*materialized_inputs, NO_HOT_KEYS))
    review_shuffle_keys = ["normalized_text_hash", "user_id", "business_id"]
    profile_shuffle_keys = ["user_id", "business_id"]
    assert get_shuffle_keys(plan) == sorted(review_shuffle_keys + profile_shuffle_keys)
    assert "review_text" not in plan and "SinglePartition" not in plan


def test_text_hash_is_checked_for_skew_only_when_used_as_grouping_key(
    spark, sample_dir, monkeypatch
):
    keys_per_call = []

    def fake_find(df, keys, *_):
        keys_per_call.append(keys)
        return NO_HOT_KEYS

    monkeypatch.setattr(HotKeys, "find", fake_find)
    features.feature_user_velocity(spark, sample_dir)
    features.feature_text_repeats(spark, sample_dir)
    assert [behaviour.BY_TEXT_HASH in keys for keys in keys_per_call] == [False, True]
    assert {behaviour.BY_USER, behaviour.BY_USER_TIMESTAMP} <= set(keys_per_call[0])


def test_rules_and_scores_need_one_scan_and_no_shuffle(spark, sample_dir, plan_of):
    tables = DerivedTables(spark, sample_dir, store_features=True)
    for plan in (plan_of(tables.evaluations), plan_of(tables.risk)):
        assert (
            plan.count("ReadSchema") == 1
            and "Exchange" not in plan
            and "Python" not in plan
        )


def test_scans_prune_unused_columns(spark, sample_dir, plan_of):
    assert "friends" not in plan_of(gold.dim_user(spark, sample_dir))
    assert "target_table" not in plan_of(quality.dq_scorecard(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [gold.investigation_queue, gold.dim_evaluation_run, quality.run_certification],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
