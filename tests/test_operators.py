"""Test the generic operators against brute-force results, with and without hot keys."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.errors import CountMismatchError
from starsift.operators import quantiles
from starsift.operators.as_of import get_latest_events_as_of
from starsift.operators.duplicates import (
    deduplicate_with_counts,
    flag_first_per_key,
    require_unique_key,
)
from starsift.operators.ranking import distributed_top_n, compute_score_ranks
from starsift.operators.skew import NO_HOT_KEYS, HotKeys, join_lookup, with_group_size
from starsift.operators.trailing import with_trailing_counts
from starsift.operators.upsert import apply_upsert
from starsift.sources.frames import create_local_dataframe
from tests.compare import records
from tests.rows import NOON, settings, values

KEY_COLUMNS = ("key",)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def events():
    """Return (id, key, timestamp) rows skewed towards one key, the null key and one timestamp."""
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "hot", None, None, *(f"k{i}" for i in range(6))]
    return [
        (
            event_id,
            rng.choice(keys),
            NOON + timedelta(seconds=rng.choice([0, rng.randrange(-900, 900)])),
        )
        for event_id in range(900)
    ]


@pytest.fixture(params=["plain", "salted"])
def rows_and_hot(request, spark, events, as_if_large):
    df = create_local_dataframe(spark, events, "id int, key string, at timestamp")
    if request.param == "plain":
        return df, NO_HOT_KEYS
    hot_keys = HotKeys.find(df, [KEY_COLUMNS, ("key", "at")], "id")
    assert KEY_COLUMNS in hot_keys and ("key", "at") in hot_keys
    return df, hot_keys


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_key_detection_finds_skewed_key_and_ignores_uniform_key(spark):
    df = spark.range(120_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS skewed", "id % 1000 AS even"
    )
    hot_keys = HotKeys.find(df, [("skewed",), ("even",)], "id")
    assert list(hot_keys.slices) == [("skewed",)]
    assert hot_keys.heavy(df, ("skewed",)).count() == 40_000


def test_group_sizes(rows_and_hot, events):
    df, hot_keys = rows_and_hot
    sizes = Counter(key for _, key, _ in events)
    expected = [(event_id, sizes[key]) for event_id, key, _ in events]
    assert (
        values(with_group_size(df, KEY_COLUMNS, "size", hot_keys), "id", "size")
        == expected
    )


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_join_does_not_drop_or_duplicate_rows(
    spark, rows_and_hot, events, match_nulls
):
    df, hot_keys = rows_and_hot
    labels = {"hot": "a", None: "b", "k1": "c", "unused": "d"}
    joined_df = join_lookup(
        df,
        create_local_dataframe(spark, labels.items(), "key string, label string"),
        KEY_COLUMNS,
        hot_keys,
        match_nulls,
    )
    expected = [
        (event_id, labels.get(key) if key or match_nulls else None)
        for event_id, key, _ in events
    ]
    assert values(joined_df, "id", "label") == expected


def test_trailing_counts_include_window_bounds_and_ties(rows_and_hot, events):
    df, hot_keys = rows_and_hot
    windows = {"instant": 0, "short": 7, "long": 60}
    counts_df = hot_keys.split(
        df,
        KEY_COLUMNS,
        lambda subset_df, subset_hot_keys: with_trailing_counts(
            subset_df, "key", "at", windows, subset_hot_keys
        ),
    )

    def count_in_window(seconds, key, ts):
        return sum(
            other_key == key and 0 <= (ts - other_ts).total_seconds() <= seconds
            for _, other_key, other_ts in events
        )

    expected = [
        (event_id, *(count_in_window(seconds, key, ts) for seconds in windows.values()))
        for event_id, key, ts in events
    ]
    assert values(counts_df, "id", *windows) == expected


def test_flags_exactly_one_earliest_row_per_key(rows_and_hot, events):
    df, hot_keys = rows_and_hot
    flagged_rows = records(
        flag_first_per_key(
            df.drop("id").union(df.drop("id")),
            KEY_COLUMNS,
            F.col("at"),
            "first",
            hot_keys,
        )
    )
    assert Counter((row["key"], row["at"]) for row in flagged_rows) == Counter(
        2 * [(key, ts) for _, key, ts in events]
    )
    min_ts_by_key = {
        key: min(ts for _, other_key, ts in events if other_key == key)
        for _, key, _ in events
    }
    assert Counter(
        (row["key"], row["at"]) for row in flagged_rows if row["first"]
    ) == Counter(min_ts_by_key.items())


def test_salting_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(40_000).selectExpr("id", "if(id % 10 < 8, -1, id) AS key")
    lookup_df = df.groupBy("key").count()
    hot_keys = HotKeys.find(df, [KEY_COLUMNS], "id")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            get_max_partition_fraction(
                with_group_size(df, KEY_COLUMNS, "size", NO_HOT_KEYS).filter("size > 0")
            )
            > 0.8
        )
        assert (
            get_max_partition_fraction(
                with_group_size(df, KEY_COLUMNS, "size", hot_keys).filter("size > 0")
            )
            < 0.4
        )
        assert (
            get_max_partition_fraction(
                join_lookup(df, lookup_df, KEY_COLUMNS, hot_keys).filter(
                    "nvl(count, 1) > 0"
                )
            )
            < 0.4
        )


def test_salting_distributes_exact_duplicates_from_single_partition(spark):
    df = spark.range(0, 400_000, numPartitions=1).selectExpr(
        "'same' AS key", "int(id = 7) AS value"
    )
    flagged_df = flag_first_per_key(
        df, KEY_COLUMNS, F.col("value"), "first", HotKeys.find(df, [KEY_COLUMNS], "key")
    )
    assert values(
        flagged_df.groupBy("value", "first").count(), "value", "first", "count"
    ) == [
        (0, False, 399_998),
        (0, True, 1),
        (1, False, 1),
    ]
    assert get_max_partition_fraction(flagged_df) < 0.5


def test_hash_based_deduplication_distinguishes_long_texts(spark):
    texts = ["x" * 999 + "a", "x" * 999 + "b", "x" * 999 + "a", "", None, None]
    assert values(
        deduplicate_with_counts(
            create_local_dataframe(spark, zip(texts), "text string")
        ),
        "_copies",
    ) == [1, 1, 2, 2]


@pytest.mark.parametrize("ids", [["a", "a"], ["a", None], ["a"]])
def test_rejects_duplicate_null_or_missing_keys(spark, ids):
    with pytest.raises(CountMismatchError):
        require_unique_key(
            "rows",
            create_local_dataframe(spark, zip(ids), "id string"),
            "id",
            expected=2,
        )


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    pools = [
        [0.0, 1.0, None],
        [None, None, -3.5, 1e-9, 1e12, 0.0],
        [1 + step * 1e-9 for step in range(50)],
    ]
    series = {
        f"s{size}-{pool_index}": rng.choices(pool, k=size)
        for size in range(1, 24)
        for pool_index, pool in enumerate(pools)
    }
    series |= {
        "nulls": [None, None],
        "wide": [rng.gauss(0, 1) ** 3 for _ in range(5000)] + [None] * 2600,
    }
    rows = [(name, value) for name, samples in series.items() for value in samples]
    df = create_local_dataframe(spark, rows, "series string, value double")
    medians = {
        row.series: row for row in quantiles.compute_medians(df, ["series"]).collect()
    }
    quartiles = {
        row.series: row
        for row in quantiles.compute_imputed_quartiles(df, ["series"]).collect()
    }

    for name, samples in series.items():
        non_null = sorted(value for value in samples if value is not None)
        median = float(np.median(non_null)) if non_null else None
        assert medians[name][1:] == (
            non_null[(len(non_null) - 1) // 2] if non_null else None,
            median,
        ), name
        imputed = [(median or 0.0) if value is None else value for value in samples]
        assert quartiles[name][1:] == pytest.approx(
            np.quantile(imputed, [0.5, 0.25, 0.75]), rel=1e-12, abs=1e-15
        ), name


@pytest.mark.parametrize("size", [1, 450, 2000])
def test_top_n_respects_limit_with_many_ties(spark, events, size):
    df = create_local_dataframe(spark, [(ts,) for _, _, ts in events], "at timestamp")
    actual = [row["at"] for row in records(distributed_top_n(df, ["at"], size))]
    assert sorted(actual) == sorted(ts for _, _, ts in events)[:size]


def test_tied_scores_get_average_rank(spark):
    ranks = compute_score_ranks(
        create_local_dataframe(spark, zip([0.3, 0.1, 0.3, 0.7]), "score double"),
        "score",
    )
    assert values(ranks, *ranks.columns) == [
        (0.1, 0, 1.0, 4),
        (0.3, 1, 2.5, 4),
        (0.7, 3, 4.0, 4),
    ]


def test_as_of_lookup_carries_latest_event_forward_across_days(spark):
    def make_timestamps_df(*hours):
        return create_local_dataframe(
            spark,
            [(NOON + timedelta(hours=hour), hour) for hour in hours],
            "at timestamp, hour int",
        )

    timestamps_df = make_timestamps_df(-1, 0, 1, 13, 99, 100, 500)
    latest_events_df = get_latest_events_as_of(
        timestamps_df,
        make_timestamps_df(0, 2, 100).selectExpr("at", "struct(at, hour) AS event"),
        "at",
        ["event"],
    )
    joined_df = timestamps_df.join(latest_events_df, "at").selectExpr(
        "hour", "event.hour AS since"
    )
    assert values(joined_df, "hour", "since") == [
        (-1, None),
        (0, 0),
        (1, 0),
        (13, 2),
        (99, 2),
        (100, 100),
        (500, 100),
    ]


def test_upsert_preserves_keep_columns_even_when_null(spark):
    schema = "id int, value string, born string"
    target_df = create_local_dataframe(
        spark, [(1, "old", "then"), (2, "old", None), (3, "old", "then")], schema
    )
    updates_df = create_local_dataframe(
        spark, [(1, None, "now"), (2, "new", "now"), (4, "new", "now")], schema
    )
    assert values(
        apply_upsert(target_df, updates_df, ["id"], keep=["born"]),
        "id",
        "value",
        "born",
    ) == [
        (1, None, "then"),
        (2, "new", None),
        (3, "old", "then"),
        (4, "new", "now"),
    ]
