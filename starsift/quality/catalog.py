"""Validate the data quality rule catalog and publish releases to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import InvalidCatalogError, reconcile
from starsift.functions.text import normalize_code
from starsift.sources.frames import collect_catalog_rows
from starsift.sources.lakehouse import Table
from starsift.sources.schemas import CONTROL_TABLE_SCHEMAS, validate_schema

LAYERS = ("bronze", "silver")
RULE_TYPES = ("table_not_empty", "condition", "uniqueness")
# Spanish catalog values for completeness, uniqueness, validity, traceability, consistency, timeliness and integrity.
DIMENSIONS = (
    "completitud",
    "unicidad",
    "validez",
    "trazabilidad",
    "consistencia",
    "actualidad",
    "integridad",
)
# High, medium and low. Only high-criticality rule failures fail a quality gate.
CRITICALITIES = ("alta", "media", "baja")
CRITICAL = CRITICALITIES[0]


def _not_in_sql(column: str, allowed: tuple[str, ...]) -> str:
    return f"(lower(trim({column})) IN {allowed}) IS NOT TRUE"


_VALIDATION_CHECKS = {
    "BAD_ID": r"(rule_id RLIKE r'\ADQ-[A-Z]{2}-\d{3}\z') IS NOT TRUE",
    "BAD_LAYER": _not_in_sql("layer", LAYERS),
    "BAD_TYPE": _not_in_sql("rule_type", RULE_TYPES),
    "BAD_DIMENSION": _not_in_sql("dq_dimension", DIMENSIONS),
    "BAD_CRITICALITY": _not_in_sql("criticality", CRITICALITIES),
    "BAD_THRESHOLD": "(threshold_pct BETWEEN 0 AND 100) IS NOT TRUE",
    "NO_PREDICATE": "lower(trim(rule_type)) = 'condition' AND nvl(trim(predicate_sql), '') = ''",
    "NO_COLUMN": "lower(trim(rule_type)) = 'uniqueness' AND nvl(target_column, '*') = '*'",
}


def with_validation_errors(rules_df: DataFrame) -> DataFrame:
    """Add ``faults`` (validation error codes) and ``is_valid`` to each rule. Rule predicates are not executed."""
    errors_sql = ", ".join(
        f"if({condition}, '{error_code}', NULL)"
        for error_code, condition in _VALIDATION_CHECKS.items()
    )
    validated_df = rules_df.selectExpr(
        "*", f"array_compact(array({errors_sql})) AS faults"
    )
    return validated_df.selectExpr("*", "size(faults) = 0 AS is_valid")


def filter_by_layers(rules_df: DataFrame, *layers: str) -> DataFrame:
    return rules_df.filter(normalize_code("layer").isin(*layers))


def publish_release(table: Table, release_df: DataFrame) -> None:
    """Upsert rules by id. The entire release is rejected if any rule is invalid or duplicated."""
    columns = CONTROL_TABLE_SCHEMAS["dq_rules"]
    if table.exists():
        validate_schema(table.name, table.read(), columns)
    validated_df = (
        with_validation_errors(release_df)
        .groupBy("rule_id")
        .agg(F.expr("every(is_valid) AND count(*) = 1 AS is_fit"))
    )
    release_rows = collect_catalog_rows("released quality rules", validated_df)
    if invalid_ids := sorted(
        str(rule.rule_id) for rule in release_rows if not rule.is_fit
    ):
        raise InvalidCatalogError(
            f"faulty or repeated rules in the release: {', '.join(invalid_ids)}"
        )

    catalog_df = table.upsert(release_df.select(*columns), ["rule_id"])
    unique_rules_df = (
        catalog_df.join(release_df, "rule_id", "left_semi")
        .groupBy("rule_id")
        .count()
        .filter("count = 1")
    )
    reconcile(
        "released rules that are stored once",
        unique_rules_df.count(),
        len(release_rows),
    )


def build_change_log(
    before_df: DataFrame, after_df: DataFrame, release_df: DataFrame
) -> DataFrame:
    """Return the updated catalog with each rule's ``publish_action``: UPDATED, INSERTED or KEPT."""
    action_sql = "CASE WHEN was_released IS NULL THEN 'KEPT' WHEN was_stored THEN 'UPDATED' ELSE 'INSERTED' END"
    return (
        after_df.join(
            before_df.selectExpr("rule_id", "true AS was_stored"), "rule_id", "left"
        )
        .join(
            release_df.selectExpr("rule_id", "true AS was_released"), "rule_id", "left"
        )
        .selectExpr(*after_df.columns, f"{action_sql} AS publish_action")
    )
