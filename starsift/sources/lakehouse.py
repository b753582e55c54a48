"""Lakehouse tables in four layers: ``<root>/<layer>/<table>/<directory of Parquet files>``.

Jobs follow the write-audit-publish pattern: rows are staged in a new directory, validated, and only then
committed. A failed job leaves the table unchanged, and a table can be overwritten by a query that reads
from it. This module never deletes data: :meth:`Lakehouse.superseded_folders` lists what can be expired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from starsift.errors import MissingInput, SchemaMismatchError
from starsift.operators.combine import union_by_name
from starsift.operators.upsert import apply_upsert
from starsift.session import map_concurrently
from starsift.sources.computed import NO_COMPUTED_COLUMNS, ComputedColumns
from starsift.sources.files import HadoopPath, SnapshotPointer
from starsift.sources.frames import PARQUET_OPTIONS, create_local_dataframe, table_path
from starsift.sources.schemas import Columns, to_ddl, validate_schema
from starsift.sources.scratch import create_scratch_dir
from starsift.sources.views import CatalogViews

LAYERS = ("bronze", "silver", "gold", "gov")

# Partition name used when a table is written or attached as a whole.
DEFAULT_PART = "*"


class Table:
    """A Parquet table made up of named partitions (``parts``), such as one per run. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_change: Callable[[Table], None] = lambda table: None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._folder = HadoopPath(spark, path)
        self._pointer = SnapshotPointer(self._folder)
        self._on_change = on_change

    def exists(self) -> bool:
        return self._pointer.get() is not None

    def schema(self) -> StructType:
        return StructType.fromJson(self._state()["schema"])

    def columns(self) -> dict[str, str]:
        return {field.name: field.dataType.simpleString() for field in self.schema()}

    def parts(self) -> dict[str, str]:
        """Map each partition to its directory. Return an empty dict if the table doesn't exist."""
        manifest = self._pointer.get()
        return (
            {
                part: self._locate(directory)
                for part, directory in manifest["parts"].items()
            }
            if manifest
            else {}
        )

    def run_id(self) -> str | None:
        """Return the id of the run that published the full table, if it was recorded."""
        return self._state().get("run_id")

    def comment(self) -> str | None:
        return self._state().get("comment")

    def missing_columns(self) -> dict[str, list[str]]:
        """Map each partition directory to the columns added to the schema after it was written."""
        manifest = self._state()
        return {
            self._locate(directory): manifest.get("missing", {}).get(directory, [])
            for directory in manifest["parts"].values()
        }

    def computed_columns(self) -> dict[str, ComputedColumns]:
        """Map partition directories to the columns computed on read, omitting directories that have none."""
        return self._computed(self._state())

    def progress_folder(self) -> str:
        """Return the checkpoint location for a stream into this table. Dropping or replacing the table resets it."""
        return self._locate(self._state()["progress"])

    def read(self, part: str | None = None) -> DataFrame:
        """Read the full table, or a single partition without scanning the others."""
        manifest = self._state()
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            self._locate(directory)
            for name, directory in manifest["parts"].items()
            if part in (None, name)
        ]
        computed = self._computed(manifest)
        scans = [
            computed[path].read(self.spark, schema, [path])
            for path in paths
            if path in computed
        ]
        if non_computed_paths := [path for path in paths if path not in computed]:
            scans.append(
                NO_COMPUTED_COLUMNS.read(self.spark, schema, non_computed_paths)
            )
        return (
            union_by_name(scans)
            if scans
            else create_local_dataframe(self.spark, [], schema)
        )

    def ensure(self, columns: Columns) -> None:
        """Create an empty table, or add any missing columns if it already exists."""
        schema = StructType.fromDDL(to_ddl(columns))
        if self.exists():
            existing_cols = self.columns()
            self.widen([field for field in schema if field.name not in existing_cols])
        else:
            self._start_over(schema, {})

    def attach(self, path: str) -> None:
        """Register external Parquet files as the full table. The files are never copied or modified."""
        self._start_over(self.spark.read.parquet(path).schema, {DEFAULT_PART: path})

    def widen(self, fields: Sequence[StructField]) -> None:
        """Add columns or update the metadata of existing ones. New columns read as null for existing rows."""
        if fields:
            manifest, schema = self._state(), self.schema()
            merged_schema = StructType(
                list({field.name: field for field in (*schema, *fields)}.values())
            )
            added_cols = merged_schema.names[len(schema) :]
            previous_missing = manifest.get("missing", {})
            missing = {
                directory: previous_missing.get(directory, []) + added_cols
                for directory in manifest["parts"].values()
            }
            self._commit(
                manifest | {"schema": merged_schema.jsonValue(), "missing": missing}
            )

    def draft(
        self,
        df: DataFrame,
        part: str | None = None,
        computed: ComputedColumns = NO_COMPUTED_COLUMNS,
    ) -> StagedWrite:
        """Stage rows for the full table or one partition. They aren't visible to readers until published.

        ``computed`` columns aren't written, so their values in ``df`` must match what their expressions produce.
        """
        if part is not None and self.exists():
            self._require_same_columns(df.drop(*computed.hidden))
        return self._write(df, part, f"rows-{uuid4().hex}", computed)

    def extend(self, staged: StagedWrite, df: DataFrame) -> StagedWrite:
        """Append rows with the same schema to an unpublished staged write, without rewriting its existing rows."""
        return self._write(df, staged.part, staged.folder, staged.computed)

    def publish(self, staged: StagedWrite, **metadata: str) -> None:
        """Atomically commit a staged write as the full table or as its target partition.

        A full-table commit can include ``run_id`` and ``comment`` as metadata.
        """
        computed = (
            {staged.folder: asdict(staged.computed)} if staged.computed.formulas else {}
        )
        if staged.part is not None and self.exists():
            manifest = self._state()
            parts = manifest["parts"] | {staged.part: staged.folder}
            previous_computed = manifest.get("computed", {})
            computed |= {
                directory: previous_computed[directory]
                for directory in parts.values()
                if directory in previous_computed
            }
            self._commit(manifest | {"parts": parts, "computed": computed})
        else:
            self._start_over(
                staged.rows.schema,
                {staged.part or DEFAULT_PART: staged.folder},
                computed=computed,
                **metadata,
            )

    def replace(
        self, df: DataFrame, computed: ComputedColumns = NO_COMPUTED_COLUMNS
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the stored rows."""
        return self.draft(df, computed=computed).publish()

    def append(self, df: DataFrame, part: str) -> DataFrame:
        """Add rows as a partition, creating the table if needed, and return the stored rows.

        Writing the same partition again overwrites it, so retries are idempotent.
        """
        return self.draft(df, part).publish()

    def upsert(
        self, df: DataFrame, keys: Sequence[str], preserved_cols: Iterable[str] = ()
    ) -> DataFrame:
        """Update rows with matching keys, leaving ``preserved_cols`` unchanged, and insert the rest."""
        if not self.exists():
            return self.replace(df)
        self._require_same_columns(df)
        return self.replace(apply_upsert(self.read(), df, keys, preserved_cols))

    def drop(self) -> None:
        """Logically drop the table and its streaming checkpoint. This is a no-op if the table doesn't exist."""
        if self.exists():
            self._commit(None)

    def superseded_folders(self) -> list[str]:
        active_paths = (
            {self.progress_folder(), *self.parts().values()} if self.exists() else set()
        )
        managed_paths = [
            self._locate(name)
            for name in self._folder.names()
            if name.startswith(("rows-", "progress-"))
        ]
        return [path for path in managed_paths if path not in active_paths]

    def _state(self) -> dict:
        if (manifest := self._pointer.get()) is None:
            raise MissingInput(f"the table {self.name} doesn't exist at {self.path}")
        return manifest

    def _write(
        self, df: DataFrame, part: str | None, directory: str, computed: ComputedColumns
    ) -> StagedWrite:
        path = self._locate(directory)
        schema = df.drop(*computed.hidden).schema
        df.drop(*computed.formulas).write.mode("append").options(
            **PARQUET_OPTIONS
        ).parquet(path)
        return StagedWrite(
            self, part, directory, computed.read(self.spark, schema, [path]), computed
        )

    def _computed(self, manifest: dict) -> dict[str, ComputedColumns]:
        return {
            self._locate(directory): ComputedColumns(**entry)
            for directory, entry in manifest.get("computed", {}).items()
        }

    def _start_over(
        self, schema: StructType, parts: dict[str, str], **metadata: object
    ) -> None:
        self._commit(
            {
                "schema": schema.jsonValue(),
                "parts": parts,
                "progress": f"progress-{uuid4().hex}",
                **metadata,
            }
        )

    def _commit(self, manifest: dict | None) -> None:
        self._pointer.set(manifest)
        self._on_change(self)

    def _locate(self, directory: str) -> str:
        return directory if "/" in directory else f"{self.path}/{directory}"

    def _require_same_columns(self, df: DataFrame) -> None:
        existing_cols = self.columns()
        validate_schema(f"new rows of {self.name}", df, existing_cols)
        if unexpected_cols := [
            name for name in df.columns if name not in existing_cols
        ]:
            raise SchemaMismatchError(
                f"{self.name} lacks the columns {', '.join(unexpected_cols)}"
            )


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written and can be audited, but aren't yet committed to their table."""

    table: Table
    part: str | None
    folder: str
    rows: DataFrame
    computed: ComputedColumns = NO_COMPUTED_COLUMNS

    def publish(self, **metadata: str) -> DataFrame:
        self.table.publish(self, **metadata)
        return self.rows


class Lakehouse:
    """Tables by layer: bronze (raw), silver (conformed and scored), gold (data products) and gov (control tables)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.views = CatalogViews(spark, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in shared scratch storage that is deleted when the Spark application exits."""
        return cls(spark, create_scratch_dir(spark, "lake"))

    def attach(self, layer: str, data_dir: str, names: Iterable[str]) -> Lakehouse:
        """Register external Parquet tables from a directory without copying them."""
        map_concurrently(
            self.spark,
            names,
            lambda name: self.table(layer, name).attach(table_path(data_dir, name)),
        )
        return self

    def table(self, layer: str, name: str) -> Table:
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", partial(self.views.follow, layer)
        )

    def bronze(self, name: str) -> Table:
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        return self.table("gold", name)

    def gov(self, name: str) -> Table:
        return self.table("gov", name)

    def namespace(self, layer: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{layer}")

    def tables(self, layer: str) -> list[Table]:
        """List the existing tables in a layer."""
        return [
            table
            for name in self.namespace(layer).names()
            if (table := self.table(layer, name)).exists()
        ]

    def read_all(self, layer: str, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables, or raise ``MissingInput`` listing all that are missing."""
        names = list(names)
        tables = self.read_existing(layer, names)
        if missing := [name for name in names if name not in tables]:
            raise MissingInput(f"missing {layer} tables: {', '.join(missing)}")
        return tables

    def read_existing(self, layer: str, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables, skipping any that don't exist."""
        return {
            name: table.read()
            for name in names
            if (table := self.table(layer, name)).exists()
        }

    def superseded_folders(self) -> list[str]:
        """List directories that no table references. A retention job may expire them while no other job is running."""
        tables = [
            self.table(layer, name)
            for layer in LAYERS
            for name in self.namespace(layer).names()
        ]
        return [path for table in tables for path in table.superseded_folders()]
