"""Strict numeric parsing and exact rounding.

Published metrics are rounded half up on their exact value. With floating-point division, a value
on a rounding boundary could round either way depending on task completion order, so these helpers
use integer arithmetic. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def parse_number(column: str) -> Column:
    """Parse a plain decimal string as a double. Other formats, such as ``4,5`` or ``1e0``, return null."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({column} AS double) END"
    )


def parse_integer(column: str) -> Column:
    """Parse an optionally signed integer string as a bigint. Return null on invalid input or overflow."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({column} AS bigint) END"
    )


def scaled_integer_sql(column: str, scale: int) -> str:
    """Return SQL that scales a double with at most ``scale`` decimals to an integer: 0.15 at scale 4 is 1500."""
    return f"bigint(rint({column} * 1e{scale}))"


def ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is 0."""
    scaled_quotient = f"(abs({numerator}) * {2 * 10**digits}L + ({denominator})) div nullif(2 * ({denominator}), 0)"
    return F.expr(f"if(({numerator}) < 0, -1, 1) * ({scaled_quotient}) / 1e{digits}")


def percent(numerator: str, denominator: str, digits: int = 2) -> Column:
    """Return the ratio of two counts as a percentage, or null if the denominator is 0."""
    return ratio(f"100BD * ({numerator})", denominator, digits)


def exact_mean(column: str, scale: int, digits: int, weight: str = "1") -> Column:
    """Aggregate doubles with at most ``scale`` decimals into an optionally weighted mean, rounded to ``digits``."""
    scaled_sum = (
        f"sum(cast({scaled_integer_sql(column, scale)} * {weight} AS decimal(18)))"
    )
    return ratio(
        scaled_sum, f"sum(nvl2({column}, {weight}, 0)) * {10**scale}BD", digits
    )
