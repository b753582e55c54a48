import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.induced_sort import permuted_common_prefixes, suffix_array
from starsift.llm.repeats import remove_duplicate_substrings
from tests.compare import index_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    make_random_text,
    read_sample_texts,
    with_extra_columns,
)
from tests.rows import values


def deduplicate_brute_force(texts, window):
    """Yield the removed spans and remaining bytes of each text by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(content[offset : offset + window])
        for content in encoded_texts
        for offset in range(len(content) - window + 1)
    )
    for content in encoded_texts:
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - window + 1):
            if window_counts[hash(content[offset : offset + window])] > 1:
                duplicate_mask[offset : offset + window] = b"\1" * window
        yield [match.span() for match in re.finditer(b"\1+", duplicate_mask)], bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )


def assert_matches_brute_force(spark, texts, window, **options):
    rows_by_id = index_by_key(
        remove_duplicate_substrings(documents(spark, texts), window, **options),
        "doc_id",
    )
    actual = [
        ([tuple(span.values()) for span in row["removed_spans"]], row["kept_bytes"])
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == list(deduplicate_brute_force(texts, window))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.binary()
    | st.lists(st.sampled_from([b"\0", b"a", b"ab", b"aab" * 30, b"\xff" * 40])).map(
        b"".join
    )
)
@example(make_random_text(1500, 1).encode() * 2)
@example(bytes(random.Random(0).choices(b"ab", k=20_000)))
def test_suffix_array_and_lcp_match_lexicographic_order(content):
    data = np.frombuffer(content, np.uint8)
    suffixes = suffix_array(data)
    assert sorted(suffixes.tolist()) == list(range(len(content)))
    permuted_lcp = permuted_common_prefixes(data, suffixes)
    for prev_start, start in zip([len(content), *suffixes.tolist()], suffixes.tolist()):
        lcp = int(permuted_lcp[start])
        assert content[prev_start : prev_start + lcp] == content[start : start + lcp]
        assert (
            content[prev_start + lcp : prev_start + lcp + 1]
            < content[start + lcp : start + lcp + 1]
        )


def test_repeated_passages_match_brute_force_on_sample_data(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    result_df = queries.repeated_passages(spark, sample_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), deduplicate_brute_force(texts.values(), 200)
        )
    ]
    assert values(result_df, *result_df.columns) == sorted(expected)


def test_deduplicates_edge_cases_overlaps_and_long_texts_across_shards(spark):
    window_sized_text = "".join(map(str, range(100, 150))) + "x" * 50
    short_text = "y" * 49 + "".join(map(str, range(200, 250)))
    long_text = make_random_text(30_000, 2)
    text_to_split = make_random_text(60, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{window_sized_text}>",
        window_sized_text,
        f"[{short_text}]",
        f"({short_text})",
        "a" * 200,
        "b" * 201,
        "ab " * 5000,
        "é" * 150,
    ]
    texts += [
        text_to_split[:150],
        text_to_split[150:300],
        text_to_split,
        long_text,
        long_text[32_000:33_500] + "|" + long_text[-250:],
        f"{make_random_text(50, 4)}-{make_random_text(50, 4)}",
    ]
    assert_matches_brute_force(spark, texts, 200, shard_bytes=2000)


def test_high_frequency_passage_uses_longer_anchors(spark):
    passage = make_random_text(70, 5)
    line = make_random_text(22, 6)
    texts = [
        f"{make_random_text(30, seed)} {passage} {make_random_text(30, seed % 50 + 1000)} {line} {make_random_text(9, -seed)}"
        for seed in range(10, 70)
    ]
    assert_matches_brute_force(spark, texts, 200, crowded_segments=3)


@pytest.mark.parametrize("window", [1, 12])
def test_random_texts_with_short_windows(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", k=rng.randint(0, 80))) + chr(200 + i)
        for i in range(60)
    ]
    assert_matches_brute_force(
        spark, texts, window, shard_bytes=500, crowded_segments=40
    )


def test_handles_duplicates_null_ids_column_collisions_and_utf8_boundaries(spark):
    duplicate_text = make_random_text(60, 7)
    shared_text = make_random_text(60, 8)
    unique_text = make_random_text(60, 9)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, f"é{shared_text}é."),
        (None, f"ĩ{shared_text}è!"),
        (2, unique_text),
        (2, shared_text),
        (None, None),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "spans", "name_hash", "cut", "kept_bytes"
    )
    deduplicated_df = remove_duplicate_substrings(docs_df, whole_characters=True)
    assert deduplicated_df.columns == [
        *docs_df.columns[:-1],
        "removed_spans",
        "kept_bytes",
    ]
    row_counts = Counter(
        (row["doc_id"], row["kept_bytes"].decode()) for row in records(deduplicated_df)
    )
    assert row_counts == {
        (1, ""): 2,
        (None, "."): 1,
        (None, "!"): 1,
        (2, unique_text): 1,
        (2, ""): 1,
        (None, ""): 1,
    }


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
