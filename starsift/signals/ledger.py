"""Track evaluation runs in a ledger. Only output from successful runs is used downstream."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.errors import MissingInput
from starsift.run import Run
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import DEFAULT_PART, Lakehouse
from starsift.sources.schemas import CONTROL_TABLE_SCHEMAS, to_ddl

LEDGER_TABLE = "evaluation_runs"
JOB_NAME = "signal_evaluation"
JOB_VERSION = "4.0.0"

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


class RunLedger:
    """One row per run with its latest status. Each run has its own partition, so an update writes only that row."""

    def __init__(self, lake: Lakehouse):
        self._table = lake.gov(LEDGER_TABLE)

    def runs(self) -> DataFrame:
        return self._table.read()

    def record(self, run: Run, status: str, dataset_version: str | None = None) -> None:
        """Upsert the run's status, setting ``finished_at`` to the current time unless it is still running."""
        finished_at = None if status == RUNNING else datetime.now(UTC)
        entry = (
            run.run_id,
            JOB_NAME,
            JOB_VERSION,
            dataset_version,
            run.started_at,
            finished_at,
            status,
        )
        entry_df = create_local_dataframe(
            self._table.spark, [entry], to_ddl(CONTROL_TABLE_SCHEMAS[LEDGER_TABLE])
        )
        self._table.ensure(CONTROL_TABLE_SCHEMAS[LEDGER_TABLE])
        partitions = self._table.parts()
        is_current_run = F.col("evaluation_run_id") == run.run_id
        # An imported ledger keeps its history in the default partition. Move a run out of it when the run is resumed.
        if (
            DEFAULT_PART in partitions
            and run.run_id not in partitions
            and not self._table.read(DEFAULT_PART).filter(is_current_run).isEmpty()
        ):
            self._table.append(
                self._table.read(DEFAULT_PART).filter(~is_current_run), DEFAULT_PART
            )
        empty_df = create_local_dataframe(self._table.spark, [], self._table.schema())
        self._table.append(
            empty_df.unionByName(entry_df, allowMissingColumns=True), run.run_id
        )

    @contextmanager
    def recording(self, run: Run, dataset_version: str | None) -> Iterator[None]:
        """Record RUNNING on entry and SUCCESS or FAILED on exit. Exceptions are re-raised."""
        self.record(run, RUNNING, dataset_version)
        try:
            yield
        except BaseException:
            self.record(run, FAILED, dataset_version)
            raise
        self.record(run, SUCCESS, dataset_version)

    def latest_successful(
        self, run_ids: Collection[str] | None = None
    ) -> tuple[str, str | None]:
        """Return the ID and feature build of the most recently started successful run, optionally within ``run_ids``."""
        runs_df = (
            self.runs()
            if run_ids is None
            else self.runs().filter(F.col("evaluation_run_id").isin(*run_ids))
        )
        if (
            latest := _get_latest_successful_run(runs_df)
            .select("evaluation_run_id", "dataset_version")
            .first()
        ) is None:
            raise MissingInput(
                "there is no successful run"
                + ("" if run_ids is None else f" among {sorted(run_ids)}")
            )
        return latest.evaluation_run_id, latest.dataset_version

    def entry(self, run_id: str) -> DataFrame:
        """Return the run's ledger row, or an empty DataFrame if the run is unknown."""
        return self.runs().filter(F.col("evaluation_run_id") == run_id)

    def status(self, run_id: str) -> str | None:
        entry = self.entry(run_id).first()
        return entry and entry.execution_status

    def find(self, run_id: str) -> Run | None:
        """Look up a run by ID so that it can be resumed with its original start time."""
        if not self._table.exists():
            return None
        entry = self.entry(run_id).selectExpr("unix_micros(started_at)").first()
        return entry and Run(run_id, datetime.fromtimestamp(entry[0] / 1e6, UTC))


def is_latest_successful(runs_df: DataFrame) -> Column:
    """Flag the most recently started successful run. False for every row if no run has succeeded."""
    return F.col("evaluation_run_id").eqNullSafe(
        _get_latest_successful_run(runs_df).select("evaluation_run_id").scalar()
    )


def _get_latest_successful_run(runs_df: DataFrame) -> DataFrame:
    successful_df = runs_df.filter(F.col("execution_status") == SUCCESS)
    return successful_df.orderBy(
        F.desc("started_at"), F.desc("evaluation_run_id")
    ).limit(1)


def build_run_overview(runs_df: DataFrame, evaluations_df: DataFrame) -> DataFrame:
    """List each run with its status, stored evaluation count and whether consolidation would select it."""
    counts_df = evaluations_df.groupBy("evaluation_run_id").count()
    return runs_df.join(counts_df, "evaluation_run_id", "left").select(
        "evaluation_run_id",
        "started_at",
        "execution_status",
        F.expr("finished_at IS NOT NULL AS has_finished"),
        F.expr("nvl(count, 0) AS stored_evaluations"),
        is_latest_successful(runs_df).alias("is_selected"),
    )
