import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.packing import (
    SequenceLimits,
    pack,
    pack_conversations,
    pack_documents,
    place,
)
from starsift.llm.words import vocabulary_path
from starsift.sources.frames import create_local_dataframe
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    make_random_text,
    read_sample_texts,
    with_extra_columns,
)
from tests.rows import values


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def id_bytes(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def group_contiguous_segments(segments, key_col, position_col):
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[position_col]):
        assert (
            segment[position_col]
            == sum(previous["length"] for previous in groups[segment[key_col]])
            and segment["length"] > 0
        )
        groups[segment[key_col]].append(segment)
    return groups


def concat_segments(segments, key_col, value_col):
    return {
        key: b"".join(segment[value_col] for segment in group)
        for key, group in group_contiguous_segments(segments, key_col, "start").items()
    }


def assert_within_limits(segments, limits):
    for sequence in group_contiguous_segments(
        segments, "sequence_id", "offset"
    ).values():
        assert (
            sum(segment["length"] for segment in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(segment["loss_tokens"] for segment in sequence) <= limits.loss_tokens


def test_query_packs_each_token_once_with_little_padding(spark, sample_dir, id_bytes):
    segments = records(queries.packed_pieces(spark, sample_dir))
    texts = read_sample_texts(sample_dir)
    segments_by_doc = group_contiguous_segments(segments, "doc_id", "start")
    assert segments_by_doc.keys() == texts.keys()
    for doc_id, doc_segments in segments_by_doc.items():
        expected = id_bytes(texts[doc_id])
        assert (
            sum(segment["length"] for segment in doc_segments)
            == doc_segments[0]["doc_tokens"]
            == len(expected) // 4
        )
        assert all(
            segment["ids_crc32"]
            == zlib.crc32(expected[4 * segment["start"] :][: 4 * segment["length"]])
            for segment in doc_segments
        )
    sequence_lengths = [
        sum(segment["length"] for segment in sequence)
        for sequence in group_contiguous_segments(
            segments, "sequence_id", "offset"
        ).values()
    ]
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )


def test_packing_preserves_all_tokens_of_edge_case_and_long_texts(
    spark, path, id_bytes
):
    texts = [*EDGE_CASE_TEXTS, make_random_text(20_000, 1)]
    limits = SequenceLimits(tokens=100, segments=3, loss_tokens=90)
    segments = records(
        pack_documents(
            with_extra_columns(documents(spark, texts), "ids", "start").repartition(3),
            path,
            1,
            limits,
        )
    )
    assert concat_segments(segments, "doc_id", "ids") == dict(
        enumerate(map(id_bytes, texts))
    )
    assert_within_limits(segments, limits)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, path):
    docs_df = make_documents_df(spark, [(1, "the"), (1, "the"), (None, None)])
    assert values(pack_documents(docs_df, path, 1), "doc_id", "length") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert pack_documents(docs_df.limit(0), path, 1).isEmpty()


def test_dot_product_heuristic_pairs_segments_with_complementary_demands():
    demands = np.array([[6, 6, 4, 4], [1, 1, 1, 1], [1, 1, 4, 4]])
    order, bins = place(demands, np.array([10, 4, 5]))
    assert [sorted(order[bins == bin_id]) for bin_id in range(bins[-1] + 1)] == [
        [0, 2],
        [1, 3],
    ]


def test_enforces_all_limits_across_pools_and_batches(spark):
    rng = np.random.default_rng(0)
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=20)
    sizes = rng.integers(1, 90, 11_000)
    rows = [
        (example_id, rng.bytes(4 * size), (rng.random(size) < rng.random()).tobytes())
        for example_id, size in enumerate(sizes)
    ]
    examples_df = create_local_dataframe(
        spark,
        [*rows, (-1, None, b"\1"), (-2, bytes(8), None)],
        "name int, ids binary, mask binary",
    )
    segments = records(pack(examples_df.coalesce(1), "name", limits, loss_mask="mask"))
    assert concat_segments(segments, "name", "ids") == {
        example_id: ids for example_id, ids, _ in rows
    } | {-2: bytes(8)}
    assert concat_segments(segments, "name", "loss_mask") == {
        example_id: mask for example_id, _, mask in rows
    } | {-2: bytes(2)}
    assert all(
        segment["loss_tokens"] == sum(segment["loss_mask"]) for segment in segments
    )
    assert_within_limits(segments, limits)


def test_loss_applies_only_to_assistant_turns(spark, path, id_bytes):
    # Synthetic conversation turns.
    turns = [
        (1, 1, "assistant", "four"),
        (1, 0, "user", "two and two"),
        (2, None, None, None),
        (None, 0, "assistant", "yes"),
    ]
    segments = records(
        pack_conversations(
            create_local_dataframe(
                spark, turns, "conv_id int, turn int, role string, text string"
            ),
            path,
            1,
        )
    )
    assert concat_segments(segments, "conv_id", "ids")[1] == id_bytes(
        "two and two"
    ) + id_bytes("four")
    assert concat_segments(segments, "conv_id", "loss_mask") == {
        1: b"\0\0\0\0\1\1",
        2: b"\0",
        None: b"\1\1",
    }


def test_conversation_exceeding_turn_limit_is_packed_per_turn(spark, path, monkeypatch):
    monkeypatch.setattr("starsift.llm.packing.MAX_JOINED_TURNS", 2)
    # Synthetic conversation turns.
    turns_df = spark.range(5).selectExpr(
        "id div 3 AS conv_id", "id AS turn", "'user' AS role", "'the' AS text"
    )
    actual = values(
        pack_conversations(turns_df, path, 1), "conv_id", "first_turn", "length"
    )
    assert actual == [(0, 0, 2), (0, 1, 2), (0, 2, 2), (1, 3, 4)]


def test_rejects_zero_segment_limit():
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)
