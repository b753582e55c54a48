"""As-of (point-in-time) event lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.times import utc_date


def get_latest_events_as_of(
    times: DataFrame, events: DataFrame, time_col: str, event_cols: Sequence[str]
) -> DataFrame:
    """Return the latest event of each type at or before each distinct ``time_col`` value in either input.

    ``event_cols`` names one struct column of ``events`` per event type, which is null for other types. Each
    struct starts with the event time followed by a tie-breaker, so the maximum struct is the latest event.

    The window is partitioned by day, and the latest event from prior days is carried forward. The carry-over
    is computed on one row per day, so no single task processes all events and no range join is needed.
    """
    timeline_df = (
        events.select(time_col, *event_cols)
        .unionByName(times.select(time_col), allowMissingColumns=True)
        .groupBy(time_col)
        .agg(*(F.max(name).alias(name) for name in event_cols))
        .withColumn("_day", utc_date(time_col))
    )
    prior_days_window = Window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = timeline_df.groupBy("_day").agg(
        *(
            F.max(F.max(name)).over(prior_days_window).alias(f"_earlier_{name}")
            for name in event_cols
        )
    )
    day_window = (
        Window.partitionBy("_day")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return timeline_df.join(carryover_df, "_day").select(
        time_col,
        *(
            F.coalesce(F.max(name).over(day_window), f"_earlier_{name}").alias(name)
            for name in event_cols
        ),
    )
