"""Run metadata that jobs use for audit columns and execution records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAMP_COLUMNS = ("execution_id", "processed_at", "layer")


@dataclass(frozen=True)
class Run:
    """A run ID and start time. The start time is also used for the ``processed_at`` audit column.

    ``step_ids`` overrides the per-step execution IDs that are otherwise derived from the run ID.
    """

    run_id: str
    started_at: datetime
    step_ids: Mapping[str, str] = field(default_factory=dict, hash=False)

    @classmethod
    def start(cls, run_id: str | None = None) -> Run:
        """Create a run starting now, generating an ID if none is given."""
        return cls(run_id or str(uuid4()), datetime.now(UTC))

    def execution_id(self, step: str) -> str:
        """Return a step's execution ID. It is stable across retries, so a retried step overwrites its own output."""
        return self.step_ids.get(step, f"{self.run_id}.{step}")

    def stamp(self, df: DataFrame, step: str, layer: str) -> DataFrame:
        """Add the audit columns (:data:`STAMP_COLUMNS`): execution ID, processing time and layer."""
        values = (self.execution_id(step), self.started_at, layer)
        return df.withColumns(
            {name: F.lit(value) for name, value in zip(STAMP_COLUMNS, values)}
        )


# Queries over a directory of tables use this fixed run so that their results are reproducible.
CURRENT_RUN = Run("run-current", datetime(2024, 10, 15, tzinfo=UTC))
