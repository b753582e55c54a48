"""Spark session setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A run generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site adds several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("starsift").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave executors idle.

    Results are returned in input order. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` to each item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(
                spark, *(lambda item=item: action(item) for item in items)
            ),
        )
    )
