"""Initialize a lakehouse, or migrate an existing one's schema without modifying its rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starsift.errors import SchemaMismatchError
from starsift.operators.combine import union_with_label
from starsift.sources.lakehouse import LAYERS, Lakehouse
from starsift.sources.landing import Landing
from starsift.sources.schemas import (
    CONTROL_TABLE_SCHEMAS,
    ENTITIES,
    find_schema_mismatches,
)

SetupActions = Mapping[str, Mapping[str, str]]
"""Setup action by table and column: CREATED (new table), ADDED (new column) or KEPT."""


def set_up(lake: Lakehouse, landing: Landing) -> SetupActions:
    """Create any missing layers, landing folders, control tables and columns. This operation is idempotent.

    Existing columns with a mismatched type are not cast; a SchemaMismatchError lists all of them.
    """
    for folder in (*map(lake.namespace, LAYERS), *map(landing.folder, ENTITIES)):
        folder.create()
    actions, mismatches = {}, []
    for name, expected_schema in CONTROL_TABLE_SCHEMAS.items():
        table = lake.gov(name)
        existing_columns = table.columns() if table.exists() else {}
        table.ensure(expected_schema)
        new_column_action = "ADDED" if existing_columns else "CREATED"
        actions[name] = {
            column: "KEPT" if column in existing_columns else new_column_action
            for column in expected_schema
        }
        mismatches += find_schema_mismatches(name, table.columns(), expected_schema)
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return actions


def setup_report(lake: Lakehouse, actions: SetupActions) -> DataFrame:
    """Report the setup action and non-null row count for each control table column."""

    def build_table_report(name: str) -> DataFrame:
        structs_sql = ", ".join(
            f"('{column}', '{action}', count({column}))"
            for column, action in actions[name].items()
        )
        counts_df = lake.gov(name).read().selectExpr(f"array({structs_sql}) AS entries")
        return counts_df.selectExpr(
            "inline(entries) AS (column_name, setup_action, filled_rows)"
        )

    return union_with_label(
        "table_name", {name: build_table_report(name) for name in actions}
    )
