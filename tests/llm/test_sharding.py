import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.sharding import sample_communication_matrix, shuffle_into_shards
from tests.llm.corpus import (
    make_documents_df,
    make_random_text,
    read_sample_texts,
    with_extra_columns,
)
from tests.rows import settings, values


def get_expected_shard_positions(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_shard_assignment_fills_each_slot_once_without_python_udfs(
    spark, sample_dir, capsys
):
    result_df = queries.shard_assignment(spark, sample_dir)
    texts = read_sample_texts(sample_dir)
    assert values(result_df, "shard", "slot") == get_expected_shard_positions(
        len(texts), 24
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        values(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    result_df.explain()
    assert not re.search("Python|Arrow|RDD|SinglePartition", capsys.readouterr().out)


@pytest.mark.parametrize("shards", [1, 3, 100])
def test_handles_nulls_duplicates_long_texts_and_column_collisions(spark, shards):
    rows = [
        (None, None),
        (0, ""),
        (1, make_random_text(50_000, 1)),
        *[(7, "copy")] * 40,
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "file", "rank", "_metadata", "Shard", "slot"
    )
    sharded_df = shuffle_into_shards(docs_df, shards)
    assert sharded_df.columns == [*docs_df.columns[:-2], "shard", "slot"]
    assert values(sharded_df, "doc_id", "text") == rows and values(
        sharded_df, "shard", "slot"
    ) == get_expected_shard_positions(43, shards)


@pytest.mark.parametrize("shards", [33, 4096, 30_000])
def test_shard_sizes_are_exact_with_skewed_partitions(spark, shards):
    skewed_df = spark.range(0, 20_000, 1, 2).union(spark.range(20_000, 20_003, 1, 1))
    actual = values(shuffle_into_shards(skewed_df, shards), "shard", "slot", "id")
    assert [(shard, slot) for shard, slot, _ in actual] == get_expected_shard_positions(
        20_003, shards
    )
    assert sorted(row_id for *_, row_id in actual) == list(range(20_003))


def test_empty_input(spark):
    assert shuffle_into_shards(spark.range(0), 4).isEmpty()


def test_order_is_randomized_by_seed_and_independent_of_file_partitioning(spark):
    def get_shuffled_ids(seed):
        return [
            row_id
            for *_, row_id in values(
                shuffle_into_shards(spark.range(0, 4000, 1, 5), 2, seed),
                "shard",
                "slot",
                "id",
            )
        ]

    shuffled_ids = get_shuffled_ids(1)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert get_shuffled_ids(1) == shuffled_ids != get_shuffled_ids(2)
    assert (
        abs(np.corrcoef(shuffled_ids, range(4000))[0, 1]) < 0.06
        and abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.06
    )


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    frequencies = Counter(
        sample_communication_matrix([2, 4, 3], 3, rng)[1, 2] for _ in range(8000)
    )
    for num_rows in range(4):
        assert frequencies[num_rows] / 8000 == pytest.approx(
            math.comb(3, num_rows) * math.comb(6, 4 - num_rows) / math.comb(9, 4),
            abs=0.02,
        )


def test_communication_matrix_is_exact_for_billions_of_rows():
    sizes = [3 * 10**9, 0, 7, 10**8, 2 * 10**9 + 1]
    matrix = sample_communication_matrix(sizes, 24, np.random.default_rng(0))
    assert (
        matrix.sum(axis=1).tolist() == sizes
        and np.ptp(matrix.sum(axis=0)) <= 1
        and matrix.min() >= 0
    )
    assert matrix[3] == pytest.approx(10**8 / 24, rel=0.005)
