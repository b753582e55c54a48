"""Export small results as JSON Lines for a web front end. Each export is a full snapshot."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.text import quote_identifier
from starsift.session import map_concurrently
from starsift.sources.files import HadoopPath, SnapshotPointer
from starsift.sources.frames import create_local_dataframe
from starsift.sources.scratch import checkpoint, create_scratch_dir

log = logging.getLogger(__name__)

_JSON_OPTIONS = {
    "encoding": "UTF-8",
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "timeZone": "UTC",
}


class JsonExport:
    """A directory of snapshots. The latest ``_current-<version>.json`` maps each product to its subdirectory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._pointer = SnapshotPointer(HadoopPath(spark, self.root))

    @classmethod
    def temporary(cls, spark: SparkSession) -> JsonExport:
        """Create an empty export in shared scratch storage that is deleted when the Spark application exits."""
        return cls(spark, create_scratch_dir(spark, "export"))

    def replace(
        self, products: Mapping[str, DataFrame | None], optional: Collection[str] = ()
    ) -> None:
        """Publish a new snapshot. No files are written for products that are None or empty.

        An ``optional`` product that fails during execution is also skipped. On any other failure, the
        previous snapshot remains current.
        """
        snapshot = f"snapshot-{uuid4().hex}"

        def write_product(name: str) -> str | None:
            try:
                if (
                    products[name] is None
                    or (df := checkpoint(_nullify_non_finite(products[name]))).isEmpty()
                ):
                    return None
                df.write.options(**_JSON_OPTIONS).json(f"{self.root}/{snapshot}/{name}")
            except (PySparkException, Py4JJavaError) as error:
                if name not in optional:
                    raise
                log.warning("%s is left out of the export: %s", name, error)
                return None
            return f"{snapshot}/{name}"

        self._pointer.set(map_concurrently(self.spark, products, write_product))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a product from the current snapshot. Return an empty DataFrame if it has no output."""
        path = self.folders().get(name)
        reader = self.spark.read.options(**_JSON_OPTIONS, mode="FAILFAST")
        return (
            reader.json(path, schema)
            if path
            else create_local_dataframe(self.spark, [], schema)
        )

    def folders(self) -> dict[str, str | None]:
        """Map each product in the current snapshot to its directory, or to None if it has no output."""
        return {
            name: subdir and f"{self.root}/{subdir}"
            for name, subdir in (self._pointer.get() or {}).items()
        }

    def superseded_folders(self) -> list[str]:
        """List previous snapshots. They are left for a retention job to delete once their readers have finished."""
        current_snapshots = {
            subdir.partition("/")[0]
            for subdir in (self._pointer.get() or {}).values()
            if subdir
        }
        snapshots = [
            name
            for name in HadoopPath(self.spark, self.root).names()
            if name.startswith("snapshot-")
        ]
        return [
            f"{self.root}/{name}" for name in snapshots if name not in current_snapshots
        ]

    def inventory(self) -> DataFrame:
        """Summarize each product: whether it was written, its record count and its JSON field names."""
        product_paths = self.folders()
        records_df = create_local_dataframe(
            self.spark,
            [(name, None) for name in product_paths],
            "product string, value string",
        )
        if written_paths := [path for path in product_paths.values() if path]:
            product_sql = "element_at(split(_metadata.file_path, '/'), -2) AS product"
            records_df = records_df.union(
                self.spark.read.text(written_paths).selectExpr(product_sql, "value")
            )
        return records_df.groupBy("product").agg(
            F.expr("count(value) > 0 AS is_written"),
            F.expr("count(value) AS records"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(json_object_keys(value))))) AS field_names"
            ),
        )


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, since JSON can't represent them."""
    float_cols = [
        name for name, sql_type in df.dtypes if sql_type in ("float", "double")
    ]
    return df.withColumns(
        {
            name: F.when(
                F.abs(quote_identifier(name)) < float("inf"), df[quote_identifier(name)]
            )
            for name in float_cols
        }
    )
