"""Upserts for storage formats that don't support ``MERGE``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import quote_identifier
from starsift.operators.sieve import among
from starsift.operators.skew import join_null_safe
from starsift.sources.scratch import materialize


def apply_upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    keep: Iterable[str] = (),
) -> DataFrame:
    """Return the result of upserting ``updates_df`` into ``target_df``. Keys must be unique in ``updates_df``.

    Matched rows are updated except for the ``keep`` columns, new keys are inserted and no rows are deleted.
    """
    keys, keep = list(keys), list(keep)
    unchanged_df = target_df.join(updates_df.select(keys), keys, "left_anti")
    if keep:
        preserved_df = target_df.select(*keys, F.struct(*keep).alias("_stored"))
        is_new = F.col("_stored").isNull()
        updates_df = updates_df.join(preserved_df, keys, "left").withColumns(
            {
                name: F.when(is_new, F.col(name)).otherwise(F.col("_stored")[name])
                for name in keep
            }
        )
    columns = [quote_identifier(name) for name in target_df.columns]
    return unchanged_df.select(columns).unionByName(updates_df.select(columns))


def get_unchanged_rows(
    target_df: DataFrame, updates_df: DataFrame, key: str
) -> DataFrame:
    """Return the target rows with no match in ``updates_df``. For matched rows, only the key is shuffled."""
    unchanged_keys_df = materialize(
        target_df.select(key).join(updates_df.select(key), key, "left_anti")
    )
    return join_null_safe(
        among(target_df, unchanged_keys_df, key), unchanged_keys_df, (key,), "left_semi"
    )
