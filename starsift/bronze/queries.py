"""Bronze reports over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.bronze import checks, extract
from starsift.sources.frames import read_existing_tables, read_tables
from starsift.sources.schemas import RAW_TABLES


def bronze_layer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw table is non-empty and has consistent lineage, as required to build silver."""
    return checks.layer_report(spark, read_existing_tables(spark, data_dir, RAW_TABLES))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate review, business and user IDs with the number of distinct records for each."""
    return checks.report_duplicate_keys(
        read_tables(spark, data_dir, [entity.table for entity in checks.KEYED_ENTITIES])
    )
