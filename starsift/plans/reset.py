"""Reset the lakehouse so that it can be rebuilt from the landing files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starsift.anomalies.clustering import REGISTRY_TABLE
from starsift.gold.acceptance import VERDICT_TABLE
from starsift.gold.publish import MANIFEST_TABLE
from starsift.operators.combine import count_table_rows
from starsift.plans.end_to_end import LOG_TABLE
from starsift.signals.ledger import LEDGER_TABLE
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import Lakehouse

DERIVED_LAYERS = ("bronze", "silver", "gold")
RUN_LOGS = (
    LEDGER_TABLE,
    "dq_results",
    LOG_TABLE,
    MANIFEST_TABLE,
    VERDICT_TABLE,
    REGISTRY_TABLE,
)


def reset(lake: Lakehouse) -> list[str]:
    """Drop the derived tables, their streaming checkpoints and the run logs. Returns the dropped table names.

    Landing files, rule catalogs, master tables and tags are retained. Data files are superseded, not deleted.
    """
    derived_tables = [table for layer in DERIVED_LAYERS for table in lake.tables(layer)]
    tables = derived_tables + [
        table for table in lake.tables("gov") if table.name in RUN_LOGS
    ]
    for table in tables:
        table.drop()
    return [table.name for table in tables]


def build_object_inventory(
    spark: SparkSession, objects: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Report whether each object exists and its row count. A value of None marks a missing object."""
    row_counts = count_table_rows(
        {name: df for name, df in objects.items() if df is not None}
    )
    entries = [(name, name in row_counts, row_counts.get(name)) for name in objects]
    return create_local_dataframe(
        spark, entries, "object_name string, is_present boolean, row_count bigint"
    )
