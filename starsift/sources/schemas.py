"""Schemas of the source entities and control tables, and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starsift.errors import SchemaMismatchError
from starsift.functions.text import quote_identifier

Columns = Mapping[str, str]
"""A mapping of column name to SQL type, in table order."""


def _columns_of_type(sql_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), sql_type)


def _string_struct_type(names: str) -> str:
    return f"struct<{','.join(f'{name}:string' for name in names.split())}>"


@dataclass(frozen=True)
class Entity:
    """A source record type, with its bronze table and source columns."""

    name: str
    table: str
    columns: Columns


REVIEW = Entity(
    "review",
    "raw_reviews",
    _columns_of_type(
        "string",
        "review_id user_id business_id stars review_text posted_at useful funny cool",
    ),
)
BUSINESS = Entity(
    "business",
    "raw_businesses",
    {
        **_columns_of_type(
            "string", "business_id business_name address city state_code postal_code"
        ),
        **_columns_of_type("double", "latitude longitude stars"),
        **_columns_of_type("bigint", "review_count is_open"),
        "categories": "string",
        "business_attributes": _string_struct_type(
            "accepts_cards price_range wifi parking"
        ),
        "opening_hours": _string_struct_type(
            "monday tuesday wednesday thursday friday saturday sunday"
        ),
    },
)
USER = Entity(
    "user",
    "raw_users",
    {
        **_columns_of_type("string", "user_id user_name member_since"),
        **_columns_of_type("bigint", "review_count useful funny cool fans"),
        "average_stars": "double",
        **_columns_of_type("string", "elite friends"),
    },
)
TIP = Entity(
    "tip",
    "raw_tips",
    {
        **_columns_of_type("string", "user_id business_id tip_text posted_at"),
        "compliment_count": "bigint",
    },
)
CHECKIN = Entity(
    "checkin", "raw_checkins", _columns_of_type("string", "business_id checkin_times")
)

ENTITIES = {entity.name: entity for entity in (REVIEW, BUSINESS, USER, TIP, CHECKIN)}
RAW_TABLES = tuple(entity.table for entity in ENTITIES.values())

LINEAGE_COLUMNS = {
    "source_file": "string",
    "source_entity": "string",
    "ingested_at": "timestamp",
}

CONTROL_TABLE_SCHEMAS: dict[str, Columns] = {
    "dq_rules": {
        **_columns_of_type(
            "string", "rule_id layer target_table target_column dq_dimension rule_type"
        ),
        **_columns_of_type("string", "description predicate_sql criticality"),
        "threshold_pct": "double",
    },
    "dq_results": {
        "execution_id": "string",
        "executed_at": "timestamp",
        **_columns_of_type(
            "string",
            "rule_id layer target_table target_column dq_dimension rule_type criticality",
        ),
        **_columns_of_type("bigint", "total_rows ok_rows error_rows"),
        **_columns_of_type("double", "compliance_pct threshold_pct"),
        "passed": "boolean",
    },
    "signal_rules": {
        **_columns_of_type(
            "string", "rule_id rule_name rule_type business_definition rule_owner"
        ),
        "active_flag": "boolean",
        "created_at": "timestamp",
    },
    "signal_rule_versions": {
        **_columns_of_type(
            "string",
            "rule_version_id rule_id version_label description parameters_json",
        ),
        **_columns_of_type("double", "threshold weight"),
        "valid_from": "timestamp",
        "version_status": "string",
    },
    "evaluation_runs": {
        **_columns_of_type(
            "string", "evaluation_run_id job_name job_version dataset_version"
        ),
        **_columns_of_type("timestamp", "started_at finished_at"),
        "execution_status": "string",
    },
    "data_dictionary": {
        **_columns_of_type(
            "string",
            "physical_name business_term business_description data_domain quality_rules",
        ),
        **_columns_of_type(
            "string", "related_terms data_owner retention_policy sensitivity"
        ),
        "updated_on": "date",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in columns.items()
    )


def find_schema_mismatches(
    table_name: str, actual: Columns, expected: Columns
) -> list[str]:
    """Return an error message for each expected column that is missing or has the wrong type."""
    return [
        f"{table_name}.{name} is {actual.get(name, 'missing')}, expected {sql_type}"
        for name, sql_type in expected.items()
        if actual.get(name) != sql_type
    ]


def validate_schema(table_name: str, df: DataFrame, expected: Columns) -> None:
    """Check the expected columns and types, raising ``SchemaMismatchError`` with every mismatch found."""
    if mismatches := find_schema_mismatches(table_name, dict(df.dtypes), expected):
        raise SchemaMismatchError("; ".join(mismatches))


def validate_required_columns(
    table_name: str, df: DataFrame, required_cols: Iterable[str]
) -> None:
    """Check that the required columns exist, raising ``SchemaMismatchError`` with all that are missing."""
    if missing := sorted(set(required_cols) - set(df.columns)):
        raise SchemaMismatchError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
