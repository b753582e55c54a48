"""Expose lakehouse tables as Spark catalog views, one database per layer, kept in sync on every commit.

A table's directory also contains superseded data, so it can't be read directly. A view references only the current
directories. Spark replaces views atomically and lists their files on each query, so readers never need to refresh.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from starsift.functions.text import literal, quote_identifier
from starsift.sources.computed import NO_COMPUTED_COLUMNS, ComputedColumns
from starsift.sources.files import HadoopPath, SnapshotPointer
from starsift.sources.schemas import ENTITIES

if TYPE_CHECKING:
    from starsift.sources.lakehouse import Table

# Bronze tables also get an alias based on their entity name, to match the naming of silver tables.
_VIEW_ALIASES = {
    ("bronze", entity.table): f"bronze_{entity.name}" for entity in ENTITIES.values()
}


class CatalogViews:
    """Manages a lakehouse's catalog views. The config is stored in the lakehouse so that it applies to every job."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = HadoopPath(spark, f"{root}/_catalog")
        self._setting = SnapshotPointer(self._folder)

    def switch_on(self, prefix: str, comments: Mapping[str, str]) -> None:
        """Enable syncing views to the ``<prefix>_<layer>`` databases. ``comments`` is keyed by ``layer.table.column``."""
        self._setting.set({"prefix": prefix, "comments": dict(comments)})

    def switch_off(self) -> None:
        """Disable syncing. Existing views are left unchanged."""
        self._setting.set(None)

    def database(self, layer: str) -> str | None:
        """Return the database name for a layer, or None if syncing is disabled."""
        config = self._setting.get()
        return config and f"{config['prefix']}_{layer}"

    def follow(self, layer: str, table: Table) -> None:
        """Sync a table's views with its current state, or drop them if the table was dropped."""
        if not (database := self.database(layer)):
            return
        location = literal(f"{self._folder.path}/{database}")
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {location}"
        )
        definition = self._definition(layer, table) if table.exists() else None
        for name in {table.name, _VIEW_ALIASES.get((layer, table.name), table.name)}:
            view = f"{quote_identifier(database)}.{quote_identifier(name)}"
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {view} {definition}"
                if definition
                else f"DROP VIEW IF EXISTS {view}"
            )

    def _definition(self, layer: str, table: Table) -> str:
        schema = table.schema()
        comments = self._setting.get()["comments"]

        def build_comment_clause(comment: str | None) -> str:
            return f" COMMENT {literal(comment)}" if comment else ""

        def build_select_clause(
            missing_cols: tuple[str, ...],
            computed_cols: ComputedColumns = NO_COMPUTED_COLUMNS,
        ) -> str:
            null_casts = {
                name: f"CAST(NULL AS {schema[name].dataType.simpleString()})"
                for name in missing_cols
            }
            return "SELECT " + ", ".join(
                f"{null_casts.get(name, computed_cols.sql(name))} AS {quote_identifier(name)}"
                for name in schema.names
            )

        # Group sibling directories with the same schema and no computed columns into a single scan.
        scans = defaultdict(list)
        computed = table.computed_columns()
        for path, missing_cols in table.missing_columns().items():
            parent, _, name = path.rpartition("/")
            scans[
                parent, tuple(missing_cols), path if path in computed else None
            ].append(name)
        selects = [
            f"{build_select_clause(missing_cols, computed.get(path, NO_COMPUTED_COLUMNS))} "
            f"FROM parquet.{quote_identifier(parent + '/{' + ','.join(names) + '}')}"
            for (parent, missing_cols, path), names in scans.items()
        ]
        schema_comments = {
            field.name: field.metadata.get("comment") for field in schema
        }
        column_defs = (
            quote_identifier(name)
            + build_comment_clause(
                comments.get(f"{layer}.{table.name}.{name}", schema_comments[name])
            )
            for name in schema_comments
        )
        query = (
            " UNION ALL ".join(selects)
            or f"{build_select_clause(tuple(schema.names))} WHERE false"
        )
        return f"({', '.join(column_defs)}){build_comment_clause(table.comment())} AS {query}"
