from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starsift.errors import InvalidCatalogError, CountMismatchError
from starsift.features.build import FEATURE_TABLE
from starsift.risk.scoring import assess_features, classify_risk
from starsift.signals.evaluation import evaluate, evaluate_run
from starsift.signals.ledger import RunLedger
from starsift.signals.rules import Rule, load_active_rules
from starsift.signals.starter import build_default_catalog
from starsift.sources.frames import create_local_dataframe
from tests.rows import FIRST_RUN, NOON, features, values

BURST_FEATURES = {"user_reviews_30m": 8}
EXTREME_RATING_FEATURES = {"rating_deviation": 3.0}


@pytest.fixture(scope="module")
def starter(spark):
    return build_default_catalog(spark, NOON)


@pytest.fixture(scope="module")
def rules(starter):
    return load_active_rules(*starter)


@pytest.fixture
def stored_features(spark, lake):
    features_df = features(
        spark,
        quiet={},
        two=BURST_FEATURES | EXTREME_RATING_FEATURES,
        unknown=BURST_FEATURES | {"account_age_days": None},
    )
    return lake.silver(FEATURE_TABLE).replace(features_df)


def update_rule(df, rule_id, /, **new_values):
    is_target_rule = F.col("rule_id") == rule_id
    return df.withColumns(
        {
            name: F.when(is_target_rule, value).otherwise(df[name])
            for name, value in new_values.items()
        }
    )


def test_rule_parameters_fall_back_to_threshold_and_defaults(starter):
    signal_rules, versions = starter
    versions = update_rule(
        versions, "R003", parameters_json="", threshold=7.0, version_status="Active"
    )
    assert load_active_rules(signal_rules, versions)[2] == Rule(
        "R003", "R003-v1.0", 0.2, 7.0, 40.0
    )


@pytest.mark.parametrize(
    ("new_values", "message"),
    [
        ({"version_status": "RETIRED"}, "exactly one"),
        ({"rule_id": "R002"}, "exactly one"),
        ({"parameters_json": '{"min_reviews": '}, "JSON object"),
        ({"parameters_json": "[8]"}, "JSON object"),
        ({"parameters_json": '{"min_reviews": true}'}, "no number"),
        ({"parameters_json": None, "threshold": None}, "no number"),
        ({"parameters_json": '{"window_minutes": 60}'}, "window_minutes"),
        ({"weight": 0.20011}, "add up"),
    ],
)
def test_rejects_invalid_catalog(starter, new_values, message):
    with pytest.raises(InvalidCatalogError, match=message):
        load_active_rules(starter[0], update_rule(starter[1], "R001", **new_values))


def test_rules_use_inclusive_thresholds_and_require_non_null_features(spark, rules):
    new_user = {"user_review_count": 5}
    repeat_reviewer = {"user_business_review_count": 3}
    high_volume_day = {"business_reviews_day": 10}
    cases = [
        ("R001", BURST_FEATURES, "SIGNAL"),
        ("R001", {"user_reviews_30m": 7}, "NO_SIGNAL"),
        ("R002", EXTREME_RATING_FEATURES, "SIGNAL"),
        ("R002", {"rating_deviation": None}, "NOT_EVALUABLE"),
        ("R003", {"text_repeat_count": 3, "text_length": 40}, "SIGNAL"),
        ("R003", {"text_repeat_count": 3, "text_length": 39}, "NO_SIGNAL"),
        ("R003", {"text_repeat_count": 0, "text_length": None}, "NOT_EVALUABLE"),
        ("R004", new_user | {"account_age_days": 0}, "SIGNAL"),
        ("R004", new_user | {"account_age_days": 30}, "SIGNAL"),
        ("R004", new_user | {"account_age_days": 31}, "NO_SIGNAL"),
        ("R004", new_user | {"account_age_days": -1}, "NO_SIGNAL"),
        ("R005", repeat_reviewer | {"user_business_concentration": 4 / 5}, "SIGNAL"),
        ("R005", repeat_reviewer | {"user_business_concentration": 0.79}, "NO_SIGNAL"),
        ("R006", high_volume_day | {"business_spike_ratio": 3.0}, "SIGNAL"),
        ("R006", {"business_reviews_day": 9, "business_spike_ratio": 9.0}, "NO_SIGNAL"),
    ]
    features_df = features(
        spark, **{str(i): row for i, (_, row, _) in enumerate(cases)}
    )
    results = {
        (int(row.review_id), row.rule_id): row
        for row in evaluate(features_df, rules, FIRST_RUN).collect()
    }
    for i, (rule_id, row, expected) in enumerate(cases):
        assert results[i, rule_id].evaluation_result == expected, row
    assert results[0, "R001"].reason == "user_reviews_30m is 8 (signal from 8)"
    assert results[6, "R003"].reason.endswith(
        "; text_length is missing (signal from 40)"
    )


def test_updating_catalog_threshold_changes_result(spark, starter):
    stricter_rules = load_active_rules(
        starter[0],
        update_rule(starter[1], "R001", parameters_json='{"min_reviews": 1}'),
    )
    assert values(
        assess_features(features(spark, quiet={}), stricter_rules, "run"),
        "signal_rules",
    ) == [["R001"]]


def test_risk_level_priority_and_classification_thresholds_are_inclusive(spark):
    expected = [
        (0, 0.0, "NONE", "NONE", "NO_RELEVANT_SIGNAL"),
        (1, 0.1499, "NONE", "P3", "SIGNAL_DETECTED"),
        (1, 0.15, "LOW", "P3", "SIGNAL_DETECTED"),
        (1, 0.35, "MEDIUM", "P2", "POTENTIALLY_SUSPICIOUS"),
        (1, 0.6, "HIGH", "P1", "POTENTIALLY_SUSPICIOUS"),
        (2, 0.3, "LOW", "P2", "POTENTIALLY_SUSPICIOUS"),
        (3, 0.45, "MEDIUM", "P1", "POTENTIALLY_SUSPICIOUS"),
    ]
    scores_df = create_local_dataframe(
        spark,
        [row[:2] for row in expected],
        "signal_count int, weighted_risk_score double",
    )
    output_columns = ("signal_level", "investigation_priority", "risk_classification")
    assert (
        values(classify_risk(scores_df), *scores_df.columns, *output_columns)
        == expected
    )


def test_score_is_exact_sum_of_weights_rounded_half_up(spark, rules):
    reweighted_rules = [
        replace(rules[0], weight=0.2),
        replace(rules[1], weight=0.14995),
    ]
    risk_df = assess_features(
        features(spark, both=BURST_FEATURES | EXTREME_RATING_FEATURES),
        reweighted_rules,
        "run",
    )
    assert values(risk_df, "weighted_risk_score", "signal_level") == [(0.35, "MEDIUM")]


def test_run_fails_on_duplicate_reviews(lake, stored_features, rules):
    with pytest.raises(CountMismatchError, match="distinct pairs"):
        evaluate_run(lake, stored_features.union(stored_features), rules, FIRST_RUN)
    assert values(RunLedger(lake).runs(), "execution_status") == ["FAILED"]
