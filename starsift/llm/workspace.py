"""Intermediate tables for multi-step jobs, stored in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import HadoopPath
from starsift.sources.frames import PARQUET_OPTIONS
from starsift.sources.scratch import create_scratch_dir

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory(HadoopPath):
    """A shared scratch directory that this instance creates and can therefore delete before the application ends."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, create_scratch_dir(spark, purpose))

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its fully qualified path."""
        path = self._fs.makeQualified(self._to_path(self._path, name))
        stream = self._fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return path.toString()

    def remove(self) -> None:
        self._fs.delete(self._path, True)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet without dictionary encoding, which saves no space on data that is mostly text and hashes."""
    with freeing_shuffles(df.sparkSession):
        df.write.mode(mode).options(**PARQUET_OPTIONS).option(
            "parquet.enable.dictionary", False
        ).parquet(path)


class Workspace:
    """Stores a job's intermediate results as Parquet, so losing an executor recomputes at most the current step."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._tables: dict[DataFrame, ScratchDirectory] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, so downstream joins have size statistics and adaptive query execution can split them."""
        scratch_dir = ScratchDirectory(self._spark, self._purpose)
        write_parquet(df, scratch_dir.path, "append")
        table = self._spark.read.schema(df.schema).parquet(scratch_dir.path)
        self._tables[table] = scratch_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by :meth:`store`. The tables must not be read afterwards."""
        for table in tables:
            self._tables.pop(table).remove()
