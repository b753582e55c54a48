"""Evaluate every active rule against every review and record the reason for each result."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import CountMismatchError, reconcile
from starsift.features.behaviour import IDENTITY_COLUMNS
from starsift.functions.hashing import composite_key_sql
from starsift.functions.numbers import scaled_integer_sql
from starsift.functions.text import literal
from starsift.quality.history import require_quality_gate_passed
from starsift.run import Run
from starsift.signals.ledger import RunLedger
from starsift.signals.rules import Rule, validate_rule_count
from starsift.sources.computed import ComputedColumns
from starsift.sources.frames import collect_catalog_rows
from starsift.sources.lakehouse import StagedWrite, Lakehouse, Table
from starsift.sources.schemas import validate_required_columns

EVALUATION_TABLE = "rule_evaluation"
EVALUATION_COLUMNS = {
    **dict.fromkeys(
        (
            "review_id",
            "rule_id",
            "rule_version_id",
            "evaluation_run_id",
            "evaluation_id",
        ),
        "string",
    ),
    "evaluation_result": "string",
    "risk_score": "double",
    "reason": "string",
}
# Each row also stores its timestamp and denormalized review attributes, so the fact table needs no join.
CONTEXT_COLUMNS = {
    "evaluated_at": "timestamp",
    "user_id": "string",
    "business_id": "string",
    "stars": "double",
    "review_date": "date",
}
# The ID would take up three quarters of a stored row, so tables define it as a computed column.
ID_FORMULA = {
    "evaluation_id": composite_key_sql(
        "review_id", "rule_version_id", "evaluation_run_id"
    )
}

# Weights are summed as integers scaled by this many decimal places to keep the sum exact.
WEIGHT_DIGITS = 12


class RuleVersion(NamedTuple):
    rule_id: str
    rule_version_id: str


def verdict_to_result(verdict: str) -> Column:
    """Map a nullable boolean SQL expression to a result label. Null means NOT_EVALUABLE rather than NO_SIGNAL."""
    return F.expr(
        f"CASE {verdict} WHEN true THEN 'SIGNAL' WHEN false THEN 'NO_SIGNAL' ELSE 'NOT_EVALUABLE' END"
    )


def evaluate(
    features: DataFrame, rules: Sequence[Rule], run: Run, *extra_exprs: str
) -> DataFrame:
    """Return one row per review and rule in a single scan with no shuffle. ``extra_exprs`` is SQL for extra columns."""

    def build_rule_case(get_value: Callable[[Rule], object]) -> Column:
        case_expr = F.when(F.expr("position = 0"), get_value(rules[0]))
        for position, rule in enumerate(rules[1:], 1):
            case_expr = case_expr.when(
                F.expr(f"position = {position}"), get_value(rule)
            )
        return case_expr

    rule_structs_sql = ", ".join(
        f"({position}, {literal(rule.rule_id)}, {literal(rule.rule_version_id)}, {rule.weight!r}D)"
        for position, rule in enumerate(rules)
    )
    return (
        features.selectExpr(
            "*",
            f"inline(array({rule_structs_sql})) AS (position, rule_id, rule_version_id, weight)",
        )
        .withColumns(
            {
                "verdict": build_rule_case(Rule.verdict),
                "evaluation_run_id": F.lit(run.run_id),
            }
        )
        .withColumns(
            {
                "evaluation_id": F.expr(ID_FORMULA["evaluation_id"]),
                "evaluation_result": verdict_to_result("verdict"),
                "risk_score": F.expr("if(verdict, weight, 0D)"),
                "reason": build_rule_case(Rule.reason),
                "evaluated_at": F.lit(run.started_at),
            }
        )
        .selectExpr(*EVALUATION_COLUMNS, *CONTEXT_COLUMNS, *extra_exprs)
    )


def count_rows_per_version(evaluations: DataFrame) -> dict[RuleVersion, int]:
    """Return the row count for each rule version in one run's evaluations."""
    version_counts = collect_catalog_rows(
        "rule versions", evaluations.groupBy(*RuleVersion._fields).count()
    )
    return {
        RuleVersion(rule_id, version_id): row_count
        for rule_id, version_id, row_count in version_counts
    }


def per_review(
    evaluations: DataFrame, versions: Sequence[RuleVersion | Rule]
) -> DataFrame:
    """Aggregate one run's evaluations into one narrow row per review.

    Bit ``n`` of ``signal_bits`` and ``unknown_bits`` represents ``versions[n]``. Unlike arrays, bitmasks
    are cheap to combine map-side before the shuffle, and a review's rows are contiguous in the files.
    ``distinct_rules`` counts how many of ``versions`` appear in the review's ``rule_count`` rows.
    """
    validate_rule_count(len(versions))
    bit_by_version = {
        version.rule_version_id: 1 << index for index, version in enumerate(versions)
    }
    map_entries_sql = ", ".join(
        f"{literal(version_id)}, {bit}L"
        for version_id, bit in bit_by_version.items()
        if version_id is not None
    )
    return (
        evaluations.selectExpr(
            "*",
            f"(map({map_entries_sql})::map<string, bigint>)[rule_version_id] AS bit",
        )
        .groupBy("review_id")
        .agg(
            F.expr("count(*) AS rule_count"),
            F.expr("nvl(bit_count(bit_or(bit)), 0) AS distinct_rules"),
            F.expr("bit_or(if(evaluation_result = 'SIGNAL', bit, 0)) AS signal_bits"),
            F.expr(
                "bit_or(if(evaluation_result = 'NOT_EVALUABLE', bit, 0)) AS unknown_bits"
            ),
            F.expr(
                f"sum({scaled_integer_sql('risk_score', WEIGHT_DIGITS)}) AS score_units"
            ),
        )
    )


def count_pairs(
    evaluations: DataFrame, versions: Sequence[RuleVersion | Rule]
) -> tuple[int, int]:
    """The exact numbers of one run's evaluations and of their distinct pairs of review and listed version.

    Pairs that differ by the fingerprints of their ids differ. So ids are shuffled only if these leave a doubt.
    """

    def compute_counts(df: DataFrame) -> tuple[int, int]:
        totals_df = per_review(df, versions).selectExpr(
            "nvl(sum(rule_count), 0)", "nvl(sum(distinct_rules), 0)"
        )
        return tuple(totals_df.first())

    row_count, pair_count = compute_counts(
        evaluations.withColumn("review_id", F.xxhash64("review_id"))
    )
    return (
        (row_count, pair_count)
        if pair_count == row_count
        else compute_counts(evaluations)
    )


def evaluate_run(
    lake: Lakehouse,
    features: DataFrame,
    rules: Sequence[Rule],
    run: Run,
    post_write_hook: Callable[[DataFrame], None] | None = None,
) -> int:
    """Append the run's evaluations, track the run in the ledger and return the row count.

    If the lakehouse has data quality rules, its latest silver check must have passed; otherwise the run is rejected
    before anything is written. ``post_write_hook`` can validate or forward the written rows; if it raises, the run fails.
    """
    if lake.gov("dq_rules").exists():
        require_quality_gate_passed(
            lake.gov("dq_results").read(), lake.gov("dq_rules").read(), "silver"
        )
    required_features = [feature for rule in rules for feature in rule.features]
    validate_required_columns(
        "features",
        features,
        (*IDENTITY_COLUMNS, "review_date", "feature_execution_id", *required_features),
    )
    review_count, build_id = _require_single_feature_build(features)

    with RunLedger(lake).recording(run, build_id):
        staged = _stage_evaluations(lake.silver(EVALUATION_TABLE), features, rules, run)
        row_count, pair_count = count_pairs(staged.rows, rules)
        reconcile("evaluations", row_count, review_count * len(rules))
        reconcile("distinct pairs of review and rule version", pair_count, row_count)
        published_df = staged.publish()
        if post_write_hook:
            post_write_hook(published_df)
    return row_count


def _stage_evaluations(
    table: Table, features: DataFrame, rules: Sequence[Rule], run: Run
) -> StagedWrite:
    """Stage the run's evaluations, storing each rule's feature values instead of the ``reason`` text.

    The text would be a third of the file size. Its formula is saved per run, so later threshold changes don't affect it.
    """
    versions_by_feature = defaultdict(list)
    dtypes = dict(features.dtypes)
    for rule in rules:
        for feature in rule.features:
            versions_by_feature[feature].append(literal(rule.rule_version_id))
    feature_exprs = [
        f"if(rule_version_id IN ({', '.join(ids)}), {name}, NULL) AS {name}"
        for name, ids in versions_by_feature.items()
    ]
    reason_cases_sql = " ".join(
        f"WHEN {literal(rule.rule_version_id)} THEN {rule.reason_sql()}"
        for rule in rules
    )
    formulas = ID_FORMULA | {"reason": f"CASE rule_version_id {reason_cases_sql} END"}
    computed_columns = ComputedColumns(
        formulas, {name: dtypes[name] for name in versions_by_feature}
    )
    return table.draft(
        evaluate(features, rules, run, *feature_exprs), run.run_id, computed_columns
    )


def _require_single_feature_build(features: DataFrame) -> tuple[int, str | None]:
    """Return the review count and feature build ID. Raise if the features come from multiple builds."""
    builds = features.groupBy("feature_execution_id").count().take(2)
    if len(builds) > 1:
        raise CountMismatchError(
            f"the features mix the builds {builds[0][0]} and {builds[1][0]}"
        )
    return (builds[0]["count"], builds[0].feature_execution_id) if builds else (0, None)
