"""Read Parquet tables from a directory, and convert small control tables between DataFrames and Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.errors import InvalidCatalogError
from starsift.session import map_concurrently
from starsift.sources.files import HadoopPath

MAX_CATALOG_ROWS = 10_000

# Much of the data is hex-encoded hashes. The fastest Zstandard level halves their size; Snappy doesn't compress them.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables by name, listing their files and reading their footers concurrently."""
    return map_concurrently(
        spark, names, lambda name: read_table(spark, data_dir, name)
    )


def read_existing_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables, skipping any that don't exist in the directory."""
    return read_tables(
        spark,
        data_dir,
        [
            name
            for name in names
            if HadoopPath(spark, table_path(data_dir, name)).exists()
        ],
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few control rows. Using Arrow gives the optimizer an accurate size estimate."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_catalog_rows(label: str, df: DataFrame) -> list[Row]:
    """Collect a catalog used to build expressions. Raise rather than truncate if it exceeds ``MAX_CATALOG_ROWS``."""
    rows = df.limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise InvalidCatalogError(f"more than {MAX_CATALOG_ROWS} {label}")
    return rows
