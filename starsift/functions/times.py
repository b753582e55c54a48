"""Timestamp parsing and field extraction in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)? *\z"


def parse_time(column: str) -> Column:
    """Parse ``yyyy-MM-dd``, with optional ``HH:mm:ss`` after a space or ``T``, as UTC. Return null if invalid."""
    since_epoch = f"try_cast({column} AS timestamp_ntz) - timestamp_ntz'1970-01-01'"
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN timestamp_seconds(bigint({since_epoch})) END"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({column}) / {SECONDS_PER_DAY})))"
    )


def utc_hour(column: str) -> Column:
    """Return the UTC hour (0-23) of a timestamp column."""
    return F.expr(f"int(pmod(unix_seconds({column}), {SECONDS_PER_DAY}) div 3600)")
