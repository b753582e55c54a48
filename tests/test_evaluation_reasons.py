"""Test that evaluations persist the observed values and derive the reason text on read."""

from starsift.signals.evaluation import EVALUATION_TABLE, evaluate, evaluate_run
from starsift.signals.rules import RULE_THRESHOLDS, Rule
from tests.rows import FIRST_RUN, features, values
from tests.traffic import read_parquet_column_names


def test_reasons_are_computed_on_read_and_not_persisted(spark, lake):
    rules = [
        Rule(rule_id, f"{rule_id}'s first", 1 / len(RULE_THRESHOLDS), 2.5, 30)
        for rule_id in RULE_THRESHOLDS
    ]
    null_features = {feature: None for rule in rules for feature in rule.features}
    extreme_features = {
        "user_business_concentration": 1 / 3,
        "business_spike_ratio": 1e-9,
        "account_age_days": -4,
    }
    features_df = features(
        spark, quiet={}, missing=null_features, extreme=extreme_features
    )
    table = lake.silver(EVALUATION_TABLE)
    evaluate_run(lake, features_df, rules, FIRST_RUN)
    stored_df = table.read()
    expected_df = evaluate(features_df, rules, FIRST_RUN)
    assert stored_df.dtypes == expected_df.dtypes and sorted(
        stored_df.collect()
    ) == sorted(expected_df.collect())
    assert "reason" not in read_parquet_column_names(table)
