"""String normalization, splitting, masking and SQL quoting."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")


def has_content(text: Column | str) -> Column:
    """Return true unless the string is null, empty or whitespace-only."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\S")), F.lit(False))


def normalize_code(text: Column | str) -> Column:
    """Trim and lowercase a manually entered code for comparison."""
    return F.lower(F.trim(text))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse each run of whitespace to a single space.

    Most values are already clean, and substring checks detect that several times faster than the regex.
    """
    trimmed = F.trim(text)
    has_irregular_whitespace = reduce(
        or_,
        (F.contains(text, F.lit(whitespace)) for whitespace in _IRREGULAR_WHITESPACE),
    )
    return F.when(
        has_irregular_whitespace, F.regexp_replace(trimmed, r"\s+", " ")
    ).otherwise(trimmed)


def normalized(text: Column | str) -> Column:
    """Lowercase the text and normalize its whitespace."""
    return F.lower(normalize_whitespace(text))


def capitalized(text: Column | str) -> Column:
    """Trim and lowercase the text, then uppercase each word's first character (``initcap`` uses title case)."""
    words = F.split(normalize_code(text), " ")
    return F.array_join(
        F.transform(
            words,
            lambda word: F.concat(
                F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2))
            ),
        ),
        " ",
    )


def comma_pieces(text: Column | str) -> Column:
    """Split on commas, dropping the whitespace after each comma. Null input returns null."""
    return F.split(text, r",\s*")


def comma_list(text: Column | str) -> Column:
    """Split like :func:`comma_pieces`, but return an empty array for null, empty or space-only input."""
    return F.when(F.trim(text) != "", comma_pieces(text)).otherwise(F.array())


def mask_name(name: Column | str) -> Column:
    """Mask a name as its first character plus four asterisks, which also hides its length."""
    return F.concat(F.substring(name, 1, 1), F.lit("****"))


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
