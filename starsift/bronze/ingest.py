"""Batch ingestion of entities delivered as full snapshots."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql import functions as F

from starsift.bronze.records import bronze_rows, parse_lines
from starsift.errors import MissingInput, reconcile
from starsift.functions.text import has_content
from starsift.run import Run
from starsift.session import map_concurrently
from starsift.sources.lakehouse import StagedWrite, Lakehouse
from starsift.sources.landing import Landing
from starsift.sources.schemas import ENTITIES

log = logging.getLogger(__name__)

JOB_NAME = "bronze_batch_ingest"
BATCH_ENTITIES = ("business", "user", "tip", "checkin")


class LoadResult(NamedTuple):
    rows: int
    corrupt_records: int


def ingest_batch(
    landing: Landing,
    lake: Lakehouse,
    run: Run,
    entities: Sequence[str] = BATCH_ENTITIES,
) -> dict[str, LoadResult]:
    """Overwrite each entity's bronze table with all its landed records and return the load results.

    Tables are published only if every entity has records and all source and target row counts match.
    """
    is_empty = map_concurrently(
        lake.spark,
        entities,
        lambda name: landing.lines([name]).filter(has_content("line")).isEmpty(),
    )
    if missing := [name for name in entities if is_empty[name]]:
        raise MissingInput(f"no records were delivered for: {', '.join(missing)}")

    def stage_entity(name: str) -> tuple[StagedWrite, LoadResult]:
        entity = ENTITIES[name]
        source_metrics = Observation()
        # Count input records after any shuffle so that retried tasks aren't double-counted.
        lines = landing.spread_lines(name).observe(
            source_metrics, F.count_if(has_content("line")).alias("records")
        )
        staged_write = lake.bronze(entity.table).draft(
            bronze_rows(parse_lines(lines), entity, JOB_NAME, run)
        )
        result = LoadResult(
            *staged_write.rows.selectExpr("count(*)", "count(corrupt_record)").first()
        )
        reconcile(f"rows of {entity.table}", result.rows, source_metrics.get["records"])
        return staged_write, result

    report = {}
    for name, (staged_write, result) in map_concurrently(
        lake.spark, entities, stage_entity
    ).items():
        staged_write.publish()
        log.info("ingested %s: %d rows, %d of them corrupt", name, *result)
        report[name] = result
    return report
