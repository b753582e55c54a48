"""Skew-aware joins and group counts.

A window processes each group in a single task, and adaptive query execution (AQE) splits neither
windows nor joins against an aggregate. A cheap sampling pass therefore detects hot keys first. Their
rows are salted across many tasks; all other rows use the regular plan. Detection only affects how
rows are partitioned: results are exact regardless of the sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources.frames import create_local_dataframe

Key = tuple[str, ...]

MIN_ROWS_SETTING = "spark.starsift.hotKey.minRows"
DEFAULT_MIN_ROWS = 25_000
MAX_HOT_KEYS = 100_000

_SAMPLE_ROWS_PER_HOT_KEY = 250
_ROWS_PER_TASK = 500_000
_SALT_BUCKETS_PER_TASK = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The hashes of each key's hot values and the number of salt buckets for each value.

    ``spread_by`` is a SQL expression, such as a row id, that distinguishes rows within a hot group. It must be
    independent of row order, so that a task retried after executor loss assigns the same salts.
    ``all_hot`` identifies a key for which the input is known to contain only hot values.
    """

    slices: Mapping[Key, DataFrame] = field(default_factory=dict)
    spread_by: str = ""
    all_hot: Key | None = None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Iterable[Key],
        spread_by: str,
        add_key_columns: Callable[[DataFrame], DataFrame] = lambda sample_df: sample_df,
    ) -> HotKeys:
        """Detect hot values for all keys in one pass. ``add_key_columns`` is applied to the sample only.

        A value is hot if it fills at least half a task and has at least ``spark.starsift.hotKey.minRows`` rows.
        """
        spark = df.sparkSession
        keys = list(dict.fromkeys(keys))
        num_partitions = get_shuffle_partitions(spark)
        min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
        fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / min_rows)
        # The constant at position 0 forms the largest group, whose count is the sample size.
        group_counts = (
            add_key_columns(df.sample(fraction, seed=0))
            .selectExpr(
                f"posexplode(array(0L, {', '.join(map(_hash, keys))})) AS (position, value)"
            )
            .groupBy("position", "value")
            .count()
            .filter(f"count >= {min_rows * fraction}")
            .orderBy(F.desc("count"), "position")
            .take(min(MAX_HOT_KEYS, 2 * num_partitions * len(keys)) + 1)
        )
        sample_size = group_counts[0]["count"] if group_counts else 0
        # AQE coalesces small partitions, so there may be far fewer tasks than partitions.
        num_tasks = min(
            num_partitions,
            max(
                spark.sparkContext.defaultParallelism,
                sample_size / fraction / _ROWS_PER_TASK,
            ),
        )
        hot_values: dict[Key, list[tuple[int, int]]] = {}
        for position, key_hash, group_size in group_counts[1:]:
            if (task_load := num_tasks * group_size / sample_size) >= 0.5:
                hot_values.setdefault(keys[position - 1], []).append(
                    (key_hash, math.ceil(task_load * _SALT_BUCKETS_PER_TASK))
                )
        return cls(
            {
                key: create_local_dataframe(
                    spark, hot_values[key], "_hash bigint, _slices int"
                )
                for key in hot_values
            },
            spread_by,
        )

    def __contains__(self, key: Key) -> bool:
        return key in self.slices

    def for_copies(self) -> HotKeys:
        """Return a copy that also salts by source partition id, for input that may contain duplicate rows."""
        return replace(self, spread_by=f"{self.spread_by}, spark_partition_id()")

    def heavy(self, df: DataFrame, key: Key) -> DataFrame:
        """Return the rows whose key value is hot."""
        return self._match(df, key, "left_semi")

    def light(self, df: DataFrame, key: Key) -> DataFrame:
        """Return the rows whose key value is not hot."""
        return self._match(df, key, "left_anti")

    def salted(self, df: DataFrame, key: Key) -> DataFrame:
        """Add a ``_salt`` column: a salt bucket number for hot values, otherwise 0."""
        return self._with_salt(
            df, key, f"nvl(int(pmod(xxhash64({self.spread_by}), _slices)), 0)"
        )

    def replicated(self, df: DataFrame, key: Key) -> DataFrame:
        """Replicate each row once per ``_salt`` value that :meth:`salted` can assign to its key."""
        return self._with_salt(df, key, "explode(sequence(0, nvl(_slices, 1) - 1))")

    def split(
        self,
        df: DataFrame,
        key: Key,
        transform: Callable[[DataFrame, HotKeys], DataFrame],
    ) -> DataFrame:
        """Apply a per-key transform to hot and non-hot rows separately, so non-hot rows need only one shuffle."""
        if key not in self:
            return transform(df, NO_HOT_KEYS)
        hot_df = transform(self.heavy(df, key), replace(self, all_hot=key))
        return transform(self.light(df, key), NO_HOT_KEYS).unionByName(hot_df)

    def _with_salt(self, df: DataFrame, key: Key, salt_sql: str) -> DataFrame:
        return self._match(df, key, "left").selectExpr(
            "* EXCEPT (_hash, _slices)", f"{salt_sql} AS _salt"
        )

    def _match(self, df: DataFrame, key: Key, how: str) -> DataFrame:
        # The broadcast is bounded by MAX_HOT_KEYS rows of 12 bytes each.
        return df.join(
            F.broadcast(self.slices[key]), F.expr(f"{_hash(key)} = _hash"), how
        )


NO_HOT_KEYS = HotKeys()


def _hash(key: Key) -> str:
    return f"xxhash64({', '.join(key)})"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    hot_keys: HotKeys,
    match_nulls: bool = False,
) -> DataFrame:
    """Left-join a lookup table with unique keys of the same types as in ``df``. Spark broadcasts it if it is small."""
    if key == hot_keys.all_hot:
        # One row per hot value, so at most MAX_HOT_KEYS rows are broadcast.
        lookup_df = F.broadcast(hot_keys.heavy(lookup_df, key))
    elif key in hot_keys:
        df = hot_keys.salted(df, key)
        lookup_df = hot_keys.replicated(lookup_df, key)
        key = (*key, "_salt")
    joined_df = (
        join_null_safe(df, lookup_df, key, "left")
        if match_nulls
        else df.join(lookup_df, list(key), "left")
    )
    return joined_df.drop("_salt")


def with_group_size(
    df: DataFrame,
    key: Key,
    output_col: str,
    hot_keys: HotKeys,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add a column with the row count for each row's key. Nulls form a group like any other value.

    Hot groups are counted with a partial aggregation. Pass ``source_df`` if the same keys are cheaper to read there.
    """
    if key not in hot_keys:
        return df.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {', '.join(key)}) AS {output_col}"
        )
    hot_counts_df = (
        hot_keys.heavy(df if source_df is None else source_df, key)
        .groupBy(*key)
        .agg(F.count("*").alias(output_col))
    )
    # One row per hot value, so at most MAX_HOT_KEYS rows are broadcast.
    joined_df = join_null_safe(df, F.broadcast(hot_counts_df), key, "left")
    if key == hot_keys.all_hot:
        return joined_df
    size_sql = (
        f"nvl({output_col}, count(*) OVER (PARTITION BY {', '.join(key)}, _salt))"
    )
    return hot_keys.salted(joined_df, key).selectExpr(
        f"* EXCEPT ({output_col}, _salt)", f"{size_sql} AS {output_col}"
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, key: Key, how: str
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping the key columns from ``left_df``."""
    right_aliases = {name: f"_their_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(
            f"{left_col} <=> {right_col}"
            for left_col, right_col in right_aliases.items()
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())
