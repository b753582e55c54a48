"""Utilities for running NumPy and Arrow code in Spark tasks on size-limited batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

import starsift
from starsift.llm.columns import passthrough_columns, named
from starsift.llm.workspace import ScratchDirectory

Batches = Iterator[pa.RecordBatch]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set the Arrow batch size limit if it is not already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(starsift.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(
        ScratchDirectory(spark, "code").add_file(
            f"starsift-{uuid4().hex}.zip", buffer.getvalue()
        )
    )
    _initialized_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring this package is available on the workers."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_computed_column(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], pa.Array],
    column_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a column by applying ``compute`` to each batch of ``source``, without a shuffle.

    ``column_ddl`` specifies the name and type of the new column.
    """
    (output_field,) = StructType.fromDDL(column_ddl).fields
    names = passthrough_columns(df, [output_field.name], keep)
    input_df = df.select(
        *(named(name).alias(f"c{index}") for index, name in enumerate(names)),
        source.alias("source"),
    )
    schema = StructType([*input_df.schema.fields[:-1], output_field])

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                [*batch.columns[:-1], compute(batch["source"])], schema.names
            )

    return map_batches(input_df, process_batches, schema).toDF(
        *names, output_field.name
    )
