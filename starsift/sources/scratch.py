"""Store intermediate results in the cluster's shared checkpoint directory, so that they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import MissingInput
from starsift.sources.files import HadoopPath
from starsift.sources.frames import PARQUET_OPTIONS

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may only be left unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise MissingInput(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    return HadoopPath(spark, get_checkpoint_dir(spark)).temporary_child(
        f"starsift-{purpose}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a large result as Parquet, so that it is computed once and later reads can prune columns."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "rows")
    # The data is mostly ids and hashes, for which dictionary encoding takes time without saving space.
    rows.write.mode("append").options(**PARQUET_OPTIONS).option(
        "parquet.enable.dictionary", False
    ).parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate or narrow DataFrame that several downstream steps read in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
