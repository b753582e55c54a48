"""Column helpers for operators that accept arbitrary input schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    df: DataFrame, added_cols: Iterable[str], keep_cols: Sequence[str] | None = None
) -> list[str]:
    """Return ``keep_cols`` (default: all input columns), excluding any replaced by an added column of the same name."""
    added_names = {name.lower() for name in added_cols}
    return [
        name
        for name in (df.columns if keep_cols is None else keep_cols)
        if name.lower() not in added_names
    ]


def to_valid_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(named(name).cast("binary"), F.lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as an expression that evaluates ``value`` only once, even if referenced repeatedly."""
    return F.transform(F.array(value), body)[0]
