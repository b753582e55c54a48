"""Risk model that derives a score, signal level, priority and classification from rule verdicts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.features import behaviour
from starsift.functions.numbers import ratio, scaled_integer_sql
from starsift.functions.text import literal
from starsift.operators.sieve import join_sparse_table
from starsift.signals.evaluation import WEIGHT_DIGITS, RuleVersion, per_review
from starsift.signals.rules import Rule

MODEL_VERSION = "1.0.0"
SCORE_DIGITS = 4

# Minimum score for each signal level.
LEVELS = {"HIGH": 0.60, "MEDIUM": 0.35, "LOW": 0.15}
NEEDS_INVESTIGATION = "signal_count >= 2 OR weighted_risk_score >= 0.35D"
# SQL predicate for each priority. P1 and P2 go to the investigation queue.
PRIORITIES = {
    "P1": "signal_count >= 3 OR weighted_risk_score >= 0.60D",
    "P2": NEEDS_INVESTIGATION,
    "P3": "signal_count >= 1",
}

ASSESSMENT_COLUMNS = (
    "review_id",
    "evaluation_run_id",
    "user_id",
    "business_id",
    "rule_count",
    "signal_count",
    "no_signal_count",
    "not_evaluable_count",
    "signal_rules",
    "signal_rule_versions",
    "not_evaluable_rules",
    "weighted_risk_score",
    "evaluation_coverage_pct",
    "has_incomplete_evaluation",
    "signal_level",
    "requires_investigation",
    "investigation_priority",
    "risk_classification",
)
EVIDENCE_COLUMNS = tuple(
    name
    for name in behaviour.FEATURE_COLUMNS
    if name not in (*ASSESSMENT_COLUMNS, "normalized_text_hash")
)
"""Feature columns stored with each assessment so it remains explainable after the features are rebuilt."""

PROVENANCE_COLUMNS = ("distinct_rules", "feature_execution_id", "risk_model_version")


def assess_features(
    features_df: DataFrame, rules: Sequence[Rule], run_id: str
) -> DataFrame:
    """Assess each review directly from its features, without exploding to one row per rule or shuffling."""

    def conditional_sum_sql(condition: str, values: Iterable[str]) -> str:
        return " + ".join(
            f"if(verdict_{index} {condition}, {value}, 0)"
            for index, value in enumerate(values)
        )

    bitmasks = [f"{1 << index}L" for index in range(len(rules))]
    weights = [scaled_integer_sql(f"{rule.weight!r}D", WEIGHT_DIGITS) for rule in rules]
    per_review_df = features_df.withColumns(
        {f"verdict_{index}": rule.verdict() for index, rule in enumerate(rules)}
    ).selectExpr(
        "*",
        f"{len(rules)}L AS rule_count",
        f"{len(rules)} AS distinct_rules",
        f"{conditional_sum_sql('IS TRUE', bitmasks)} AS signal_bits",
        f"{conditional_sum_sql('IS NULL', bitmasks)} AS unknown_bits",
        f"{conditional_sum_sql('IS TRUE', weights)} AS score_units",
    )
    return _assess(per_review_df, rules, run_id)


def assess_evaluations(
    evaluations_df: DataFrame,
    versions: Sequence[RuleVersion],
    features_df: DataFrame,
    run_id: str,
) -> DataFrame:
    """Assess each review from the stored evaluations of a run that used the given rule versions.

    Most reviews have the default result (every rule evaluated once, none fired), so their features
    do not need to be shuffled.
    """
    expected_counts = dict.fromkeys(("rule_count", "distinct_rules"), len(versions))
    no_signal_defaults = expected_counts | dict.fromkeys(
        ("signal_bits", "unknown_bits", "score_units"), 0
    )
    per_review_df = join_sparse_table(
        per_review(evaluations_df, versions),
        features_df,
        "review_id",
        no_signal_defaults,
    )
    return _assess(per_review_df, versions, run_id)


def _assess(
    per_review_df: DataFrame, versions: Sequence[RuleVersion | Rule], run_id: str
) -> DataFrame:
    """Summarize and classify rows that have the :func:`per_review` schema plus the feature columns."""

    def decode_bitmask(bitmask_column: str, id_attr: str) -> Column:
        ids_sql = ", ".join(literal(getattr(version, id_attr)) for version in versions)
        return F.expr(
            f"sort_array(filter(array({ids_sql})::array<string>, (id, bit) -> getbit({bitmask_column}, bit) = 1))"
        )

    summary_columns = {
        "evaluation_run_id": F.lit(run_id),
        "signal_count": F.bit_count("signal_bits"),
        "no_signal_count": F.expr(
            "distinct_rules - bit_count(signal_bits | unknown_bits)"
        ),
        "not_evaluable_count": F.bit_count("unknown_bits"),
        "signal_rules": decode_bitmask("signal_bits", "rule_id"),
        "signal_rule_versions": decode_bitmask("signal_bits", "rule_version_id"),
        "not_evaluable_rules": decode_bitmask("unknown_bits", "rule_id"),
        "weighted_risk_score": ratio(
            "score_units", f"{10**WEIGHT_DIGITS}L", SCORE_DIGITS
        ),
        "evaluation_coverage_pct": ratio(
            "100 * (rule_count - bit_count(unknown_bits))", "rule_count", 2
        ),
        "has_incomplete_evaluation": F.expr("unknown_bits != 0"),
        "risk_model_version": F.lit(MODEL_VERSION),
    }
    return classify_risk(per_review_df.withColumns(summary_columns)).selectExpr(
        *ASSESSMENT_COLUMNS, *EVIDENCE_COLUMNS, *PROVENANCE_COLUMNS
    )


def classify_risk(scored_df: DataFrame) -> DataFrame:
    """Add the signal level, priority and classification based on ``signal_count`` and ``weighted_risk_score``."""
    level_cases = " ".join(
        f"WHEN weighted_risk_score >= {min_score}D THEN '{name}'"
        for name, min_score in LEVELS.items()
    )
    priority_cases = " ".join(
        f"WHEN {predicate} THEN '{name}'" for name, predicate in PRIORITIES.items()
    )
    return scored_df.selectExpr(
        "*",
        f"CASE {level_cases} ELSE 'NONE' END AS signal_level",
        f"{NEEDS_INVESTIGATION} AS requires_investigation",
        f"CASE {priority_cases} ELSE 'NONE' END AS investigation_priority",
        f"""CASE WHEN {NEEDS_INVESTIGATION} THEN 'POTENTIALLY_SUSPICIOUS'
                 WHEN signal_count > 0 THEN 'SIGNAL_DETECTED'
                 ELSE 'NO_RELEVANT_SIGNAL' END AS risk_classification""",
    )
