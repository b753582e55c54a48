"""Deterministic keys, checksums and pseudonyms, all based on SHA-256 in lowercase hex."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.text import quote_identifier


def surrogate_key(natural_key: Column | str) -> Column:
    """Hash a natural key into a surrogate key that is stable across runs. Null input returns null."""
    return F.sha2(natural_key, 256)


def surrogate_key_sql(natural_key: str) -> str:
    """Return the SQL equivalent of :func:`surrogate_key`, for use in a computed column."""
    return f"sha2({natural_key}, 256)"


def composite_key(*columns: Column | str) -> Column:
    """Hash string columns concatenated with ``||``, treating nulls as empty strings."""
    empty = F.lit("")
    return F.sha2(
        F.concat_ws("||", *(F.coalesce(column, empty) for column in columns)), 256
    )


def composite_key_sql(*exprs: str) -> str:
    """Return the SQL equivalent of :func:`composite_key`, for use in a computed column."""
    coalesced_sql = ", ".join(f"coalesce({expr}, '')" for expr in exprs)
    return f"sha2(concat_ws('||', {coalesced_sql}), 256)"


def record_checksum(columns: Iterable[str]) -> Column:
    """Hash a record serialized as JSON with sorted keys. Nulls are included, so they differ from empty strings."""
    record = F.expr(
        f"struct({', '.join(quote_identifier(name) for name in sorted(columns))})"
    )
    return F.sha2(F.to_json(record, {"ignoreNullFields": "false"}), 256)


def hash_if_long(text: Column) -> Column:
    """Return an equality key of at most 64 bytes: the text itself if under 64 bytes, otherwise its hash."""
    return F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256))


def schema_hash(schema: StructType) -> str:
    """Hash the column names and types to detect schema drift."""
    return hashlib.sha256(schema.simpleString().encode()).hexdigest()


def pseudonymize(user_id: Column | str, secret: str = "") -> Column:
    """Return a short, deterministic pseudonym. Without a secret, anyone who knows an ID can compute its pseudonym."""
    return F.concat(
        F.lit("u_"), F.substring(F.sha2(F.concat(F.lit(secret), user_id), 256), 1, 10)
    )
