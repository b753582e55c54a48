"""Resumable end-to-end pipeline from landing files to accepted gold products."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from starsift.governance.setup import set_up
from starsift.plans import stages
from starsift.run import Run
from starsift.signals.ledger import FAILED, RUNNING, SUCCESS, RunLedger
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.landing import Landing
from starsift.sources.schemas import to_ddl

log = logging.getLogger(__name__)

STAGES = (
    "bronze",
    "dq_bronze",
    "silver",
    "dq_silver",
    "features",
    "evaluation",
    "risk",
    "gold",
    "acceptance",
)
SKIPPED = "SKIPPED"

LOG_TABLE = "stage_log"
_LOG_COLUMNS = {
    "run_id": "string",
    "stage_no": "int",
    "stage": "string",
    "stage_status": "string",
    "row_count": "bigint",
    "seconds": "double",
    "error": "string",
}


class StageResult(NamedTuple):
    stage_status: str
    row_count: int | None = None
    seconds: float | None = None
    error: str | None = None


def run_pipeline(
    landing: Landing, lake: Lakehouse, run: Run, stop_after: str = STAGES[-1]
) -> DataFrame:
    """Execute the run's pending stages and return its stage log entries.

    The run stops at the first stage error or failed gate; downstream stages are logged as skipped.
    Restarting the same run resumes from that stage. Each stage overwrites its own output, so one that
    was interrupted before being logged is safe to rerun.
    """
    set_up(lake, landing)
    stage_log = lake.gov(LOG_TABLE)
    ledger = RunLedger(lake)
    stage_log.ensure(_LOG_COLUMNS)
    completed_rows = (
        stage_log.read(part=run.run_id).filter(f"stage_status = '{SUCCESS}'").collect()
    )
    results = {
        row.stage: StageResult(SUCCESS, row.row_count, row.seconds)
        for row in completed_rows
    }
    pending = [
        stage
        for stage in STAGES[: STAGES.index(stop_after) + 1]
        if stage not in results
    ]
    if pending:
        # A run is marked successful once evaluation completes, because downstream stages require that status.
        ledger.record(
            run,
            SUCCESS if "evaluation" in results else RUNNING,
            run.execution_id("features"),
        )

    for stage in pending:
        results[stage] = run_stage(
            stage, partial(_get_stage_job(stage, landing), lake, run)
        )
        failed = results[stage].stage_status == FAILED
        if failed:
            results = dict.fromkeys(STAGES, StageResult(SKIPPED)) | results
        entries = [
            (run.run_id, STAGES.index(name) + 1, name, *result)
            for name, result in results.items()
        ]
        stage_log.append(
            create_local_dataframe(lake.spark, entries, to_ddl(_LOG_COLUMNS)),
            run.run_id,
        )
        if failed:
            ledger.record(run, FAILED, run.execution_id("features"))
            break
    return stage_log.read(part=run.run_id)


def _get_stage_job(stage: str, landing: Landing) -> Callable[[Lakehouse, Run], int]:
    return {
        "bronze": partial(stages.bronze, landing),
        "dq_bronze": partial(stages.quality, "bronze"),
        "silver": stages.silver,
        "dq_silver": partial(stages.quality, "silver"),
        "features": stages.features,
        "evaluation": stages.evaluation,
        "risk": stages.risk,
        "gold": stages.gold,
        "acceptance": stages.acceptance,
    }[stage]


def run_stage(stage: str, job: Callable[[], int]) -> StageResult:
    """Run a job and return its status, row count and duration. Exceptions are logged, not raised."""
    start_time = time.monotonic()
    try:
        row_count = job()
    except Exception as error:
        log.exception("stage %s failed", stage)
        return StageResult(
            FAILED,
            None,
            round(time.monotonic() - start_time, 3),
            f"{type(error).__name__}: {error}",
        )
    result = StageResult(SUCCESS, row_count, round(time.monotonic() - start_time, 3))
    log.info("stage %s made %d rows in %.1f seconds", stage, row_count, result.seconds)
    return result
