"""Governance reports over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.gold import star
from starsift.governance import classes, tags
from starsift.plans.derived import DerivedTablesFromSilver
from starsift.session import run_concurrently
from starsift.silver.queries import silver_review
from starsift.silver.reviews import COMPUTED_HASH
from starsift.sources.frames import read_table, read_tables, table_path
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.schemas import CONTROL_TABLE_SCHEMAS, RAW_TABLES

_SOURCE_TABLES = ("raw_reviews", "raw_businesses")


def classification_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag columns from the data dictionary's sensitivity notes and validate against the required classifications."""
    lake = Lakehouse.temporary(spark)
    raw_dfs = read_tables(spark, data_dir, [*RAW_TABLES, "data_dictionary"])
    dictionary_df = raw_dfs.pop("data_dictionary")
    tags.apply_classification(lake, "bronze", raw_dfs, dictionary_df)
    return tags.classification_report(lake, "bronze")


def product_classification_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three analyst-facing tables, classify their columns, and evaluate the gate after each pass."""
    lake = Lakehouse.temporary(spark)
    reviews_df = lake.silver("silver_review").replace(
        silver_review(spark, data_dir), COMPUTED_HASH
    )
    tables = DerivedTablesFromSilver(
        spark, data_dir, store_features=True, silver_review=reviews_df
    )
    risk_df = tables.review_risk.select(*star.REVIEW_RISK_COLUMNS)
    bronze_dfs = read_tables(spark, data_dir, _SOURCE_TABLES)
    run_concurrently(
        spark,
        lambda: lake.gold("gold_review_risk").replace(
            risk_df, star.COMPUTED_KEYS["gold_review_risk"]
        ),
        lambda: lake.gold("investigation_queue").replace(tables.queue),
        lambda: tags.apply_classification(
            lake, "bronze", bronze_dfs, tables.table("data_dictionary")
        ),
    )
    return classes.classify_products(lake)
