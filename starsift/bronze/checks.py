"""Pre- and post-ingestion checks for landing zone completeness and bronze table lineage."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import GateClosed
from starsift.functions.json_text import json_fields
from starsift.functions.text import has_content
from starsift.operators.combine import union_with_label, union_by_name
from starsift.operators.duplicates import deduplicate_with_counts
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.landing import Landing
from starsift.sources.schemas import (
    BUSINESS,
    CHECKIN,
    ENTITIES,
    LINEAGE_COLUMNS,
    REVIEW,
    TIP,
    USER,
    Entity,
)

log = logging.getLogger(__name__)

KEYED_ENTITIES = (REVIEW, BUSINESS, USER)

_SIGNATURE_COLUMNS = (
    (BUSINESS, "business_name"),
    (USER, "user_name"),
    (TIP, "tip_text"),
    (CHECKIN, "checkin_times"),
)


def landing_report(landing: Landing) -> DataFrame:
    """Report the delivery count, record count and field names for each required entity.

    Also logs file counts and sizes. Scans every line of every file, since a field may appear in only one record.
    """
    _log_files(landing)
    field_counts_df = (
        union_by_name(map(landing.spread_lines, ENTITIES))
        .groupBy("entity", "delivery_no", F.map_keys(json_fields("line")).alias("keys"))
        .agg(F.count_if(has_content("line")).alias("lines"))
        .selectExpr(
            "entity",
            "delivery_no",
            "lines",
            "posexplode_outer(keys) AS (position, key)",
        )
    )
    required_df = create_local_dataframe(
        landing.spark, [(name,) for name in ENTITIES], "entity string"
    )
    return (
        field_counts_df.unionByName(required_df, allowMissingColumns=True)
        .groupBy("entity")
        .agg(
            F.expr("count(DISTINCT delivery_no) AS deliveries"),
            F.expr("nvl(sum(if(position > 0, 0, lines)), 0) AS records"),
            F.expr("sort_array(collect_set(key)) AS field_names"),
        )
        .selectExpr("*", "records > 0 AS is_ready")
    )


def _log_files(landing: Landing) -> None:
    file_stats = (
        landing.files(ENTITIES)
        .groupBy("entity")
        .agg(F.count("*"), F.sum("bytes"))
        .collect()
    )
    for entity, file_count, total_bytes in file_stats:
        log.info("landed %s: %d files with %d bytes", entity, file_count, total_bytes)
    if missing := sorted(set(ENTITIES) - {row.entity for row in file_stats}):
        log.warning("required entities without a file: %s", ", ".join(missing))


def layer_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report whether each bronze table is non-empty and has consistent lineage. Missing tables fail the check."""

    def compute_metrics(entity: Entity) -> DataFrame:
        df = tables[entity.table] if entity.table in tables else spark.range(0)
        has_lineage = set(LINEAGE_COLUMNS) <= set(df.columns)
        valid_lineage_sql = f"source_file IS NOT NULL AND ingested_at IS NOT NULL AND source_entity <=> '{entity.name}'"
        return df.selectExpr(
            f"'{entity.name}' AS expected_entity",
            "count(*) AS total_records",
            f"{has_lineage} AS has_lineage",
            f"count_if(NOT ({valid_lineage_sql if has_lineage else True})) AS inconsistent_records",
        )

    pass_condition = "total_records > 0 AND has_lineage AND inconsistent_records = 0"
    return union_with_label(
        "table_name",
        {entity.table: compute_metrics(entity) for entity in ENTITIES.values()},
    ).selectExpr(
        "*",
        f"if({pass_condition}, 'PASS', 'FAIL') AS check_status",
        f"every({pass_condition}) OVER () AS gate_open",
    )


def require_valid_layer(report: DataFrame) -> int:
    """Return the total row count from a :func:`layer_report`, or raise if any table failed validation."""
    results = report.collect()
    if failed_tables := [
        row.table_name for row in results if row.check_status != "PASS"
    ]:
        raise GateClosed(
            f"bronze tables without rows or sound lineage: {', '.join(failed_tables)}"
        )
    return sum(row.total_records for row in results)


def report_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report IDs that occur more than once. One variant means exact duplicates; more mean conflicting records."""

    def find_duplicates(entity: Entity) -> DataFrame:
        key = f"{entity.name}_id"
        records = (
            tables[entity.table].filter(f"{key} IS NOT NULL").select(*entity.columns)
        )
        return (
            deduplicate_with_counts(records, keep=[key])
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.expr("sum(_copies) AS row_count"), F.expr("count(*) AS variants"))
            .filter("row_count > 1")
        )

    return union_with_label(
        "table_name",
        {entity.table: find_duplicates(entity) for entity in KEYED_ENTITIES},
    )


def union_batch_tables(lake: Lakehouse) -> DataFrame:
    """Union the four batch-loaded tables under a common schema for inspecting ingested and corrupt records."""

    def select_common_columns(entity: Entity, detail_col: str) -> DataFrame:
        id_exprs = [
            name if name in entity.columns else f"string(NULL) AS {name}"
            for name in ("business_id", "user_id")
        ]
        return (
            lake.bronze(entity.table)
            .read()
            .selectExpr(
                "delivery_no", *id_exprs, f"{detail_col} AS detail", "corrupt_record"
            )
        )

    return union_with_label(
        "entity",
        {
            entity.name: select_common_columns(entity, col)
            for entity, col in _SIGNATURE_COLUMNS
        },
    )
