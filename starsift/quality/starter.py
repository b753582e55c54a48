"""Default data quality rules for a new installation. Once seeded, the catalog table is the source of truth."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starsift.bronze.records import BRONZE_COLUMNS, SOURCE_SYSTEM
from starsift.sources.frames import create_local_dataframe
from starsift.sources.schemas import CONTROL_TABLE_SCHEMAS, to_ddl

HIGH, MEDIUM = "alta", "media"

_LINEAGE_COLUMNS = [
    name for name in BRONZE_COLUMNS if name not in ("corrupt_record", "delivery_no")
]


class _Rule(NamedTuple):
    target_column: str
    dq_dimension: str
    rule_type: str
    description: str
    predicate_sql: str | None
    criticality: str
    threshold_pct: float = 100.0


def _not_empty_rule(criticality: str) -> _Rule:
    return _Rule(
        "*", "completitud", "TABLE_NOT_EMPTY", "The table has rows.", None, criticality
    )


def _uniqueness_rule(column: str, criticality: str) -> _Rule:
    return _Rule(
        column,
        "unicidad",
        "UNIQUENESS",
        f"No {column} occurs twice.",
        None,
        criticality,
    )


def _condition_rule(
    column: str,
    dimension: str,
    predicate: str,
    criticality: str,
    threshold: float = 100.0,
) -> _Rule:
    return _Rule(
        column,
        dimension,
        "CONDITION",
        f"Rows satisfy: {predicate}.",
        predicate,
        criticality,
        threshold,
    )


def _not_null_rule(column: str, criticality: str) -> _Rule:
    return _condition_rule(column, "completitud", f"{column} IS NOT NULL", criticality)


def _non_negative_rule(column: str) -> _Rule:
    return _condition_rule(
        column, "consistencia", f"coalesce({column}, 0) >= 0", MEDIUM
    )


def _known(
    column: str, parent_table: str, criticality: str, threshold: float = 100.0
) -> _Rule:
    return _condition_rule(
        column,
        "integridad",
        f"{column} IN (SELECT {column} FROM {parent_table})",
        criticality,
        threshold,
    )


def _lineage_rule(entity: str) -> _Rule:
    expected_values = {
        "source_system": SOURCE_SYSTEM,
        "source_entity": entity,
        "layer": "bronze",
    }
    predicates = (
        (
            f"{name} = '{expected_values[name]}'"
            if name in expected_values
            else f"{name} IS NOT NULL"
        )
        for name in _LINEAGE_COLUMNS
    )
    return _condition_rule(
        "source_entity", "trazabilidad", " AND ".join(predicates), HIGH
    )


# Issues that silver repairs or quarantines are non-blocking in bronze. User profiles are a partial
# extract, so orphaned reviews are an accepted risk as long as at least 90% match a user.
# Logs and releases reference rules by ID, so give each new rule a new ID and never reuse one.
_RULES = {
    ("bronze", "raw_businesses"): {
        "DQ-BR-001": _not_empty_rule(HIGH),
        "DQ-BR-002": _not_null_rule("business_id", MEDIUM),
        "DQ-BR-003": _uniqueness_rule("business_id", MEDIUM),
        "DQ-BR-004": _lineage_rule("business"),
    },
    ("bronze", "raw_users"): {
        "DQ-BR-005": _not_empty_rule(HIGH),
        "DQ-BR-006": _not_null_rule("user_id", MEDIUM),
        "DQ-BR-007": _uniqueness_rule("user_id", MEDIUM),
        "DQ-BR-008": _lineage_rule("user"),
    },
    ("bronze", "raw_reviews"): {
        "DQ-BR-009": _not_empty_rule(HIGH),
        "DQ-BR-010": _not_null_rule("review_id", MEDIUM),
        "DQ-BR-011": _uniqueness_rule("review_id", MEDIUM),
        "DQ-BR-012": _not_null_rule("business_id", MEDIUM),
        "DQ-BR-013": _not_null_rule("user_id", MEDIUM),
        "DQ-BR-014": _condition_rule(
            "stars", "validez", "try_cast(stars AS DOUBLE) BETWEEN 1 AND 5", MEDIUM
        ),
        "DQ-BR-015": _lineage_rule("review"),
    },
    ("bronze", "raw_tips"): {
        "DQ-BR-016": _not_empty_rule(MEDIUM),
        "DQ-BR-017": _not_null_rule("business_id", MEDIUM),
        "DQ-BR-018": _lineage_rule("tip"),
    },
    ("bronze", "raw_checkins"): {
        "DQ-BR-019": _not_empty_rule(MEDIUM),
        "DQ-BR-020": _not_null_rule("business_id", MEDIUM),
        "DQ-BR-021": _not_null_rule("checkin_times", MEDIUM),
        "DQ-BR-022": _lineage_rule("checkin"),
    },
    ("silver", "silver_review"): {
        "DQ-SL-001": _condition_rule("stars", "validez", "stars BETWEEN 1 AND 5", HIGH),
        "DQ-SL-002": _uniqueness_rule("review_id", HIGH),
        "DQ-SL-003": _known("business_id", "silver_business", HIGH),
        "DQ-SL-004": _not_null_rule("review_id", HIGH),
        "DQ-SL-005": _not_null_rule("business_id", HIGH),
        "DQ-SL-006": _not_null_rule("user_id", MEDIUM),
        "DQ-SL-007": _condition_rule(
            "review_text", "completitud", "trim(review_text) != ''", MEDIUM, 99.0
        ),
        "DQ-SL-008": _condition_rule(
            "review_ts", "validez", "review_ts IS NOT NULL", HIGH
        ),
        "DQ-SL-009": _non_negative_rule("useful"),
        "DQ-SL-010": _non_negative_rule("funny"),
        "DQ-SL-011": _non_negative_rule("cool"),
        "DQ-SL-012": _known("user_id", "silver_user", MEDIUM, 90.0),
        "DQ-SL-013": _condition_rule(
            "review_ts", "actualidad", "review_ts <= processed_at", MEDIUM
        ),
    },
    ("silver", "silver_business"): {
        "DQ-SL-014": _not_null_rule("business_id", HIGH),
        "DQ-SL-015": _uniqueness_rule("business_id", HIGH),
        "DQ-SL-016": _condition_rule(
            "stars", "validez", "coalesce(stars, 0) BETWEEN 0 AND 5", MEDIUM
        ),
        "DQ-SL-017": _non_negative_rule("review_count"),
    },
    ("silver", "silver_user"): {
        "DQ-SL-018": _not_null_rule("user_id", HIGH),
        "DQ-SL-019": _uniqueness_rule("user_id", HIGH),
    },
    ("silver", "silver_tip"): {
        "DQ-SL-020": _known("business_id", "silver_business", MEDIUM)
    },
    ("silver", "silver_checkin_event"): {
        "DQ-SL-021": _known("business_id", "silver_business", MEDIUM),
        "DQ-SL-022": _condition_rule(
            "checkin_ts", "validez", "checkin_ts IS NOT NULL", MEDIUM
        ),
    },
}


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Build the default DQ catalog of 22 bronze and 22 silver rules."""
    rows = [
        (rule_id, *layer_and_table, *rule)
        for layer_and_table, rules in _RULES.items()
        for rule_id, rule in rules.items()
    ]
    return create_local_dataframe(
        spark, rows, to_ddl(CONTROL_TABLE_SCHEMAS["dq_rules"])
    )
