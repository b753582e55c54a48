import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starsift.llm import queries, simhash
from starsift.llm.components import component_roots
from starsift.llm.gray_index import GrayIndex
from starsift.llm.workspace import Workspace
from starsift.sources.frames import create_local_dataframe, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    make_random_text,
    read_sample_texts,
    with_extra_columns,
)
from tests.rows import settings, values


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(node_ids, fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    src, dst = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    component_ids = np.array(node_ids)
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return component_ids.tolist()


def make_clustered_hashes(seed):
    """Generate random hashes, a long chain of near-duplicates, and a dense cluster around one hash."""
    rng = random.Random(seed)

    def flip_random_bits(fingerprint, num_bits, bit_width=64):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), num_bits)
        )

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([3, 4, 4, 4, 4, 5]))
        )
    return sorted(
        {
            0,
            2**64 - 1,
            *fingerprints,
            *(
                flip_random_bits(fingerprints[0], rng.randint(4, 9), 30)
                for _ in range(600)
            ),
        }
    )


def test_fingerprints_match_reference_implementation(monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "A b c D e",
        "same " * 100,
        make_random_text(3000, 1),
    ]
    for chunk_bytes in (1 << 20, 7):
        monkeypatch.setattr(simhash, "_BYTES_PER_STEP", chunk_bytes)
        assert [simhash.fingerprint((text or "").encode()) for text in texts] == list(
            map(plain_fingerprint, texts)
        )


def test_simhash_components_match_brute_force_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(*sorted(read_sample_texts(sample_dir).items()))
    fingerprints = list(map(plain_fingerprint, texts))
    result_df = queries.simhash_components(spark, sample_dir)
    assert values(result_df, *result_df.columns) == list(
        zip(
            doc_ids,
            map("{:016x}".format, fingerprints),
            find_connected_components(doc_ids, fingerprints, 4),
        )
    )


@pytest.mark.parametrize("size", [1, 4, 5, 1000])
def test_index_returns_exactly_the_pairs_within_hamming_distance(size):
    probes = np.array(make_clustered_hashes(1), np.uint64)
    pairs = [
        pair
        for batch in GrayIndex(probes[:size]).search(probes, 4)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == list(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ probes[:size]) <= 4))
    )


@pytest.mark.parametrize(
    ("distance", "page_size", "planned_for"),
    [(4, 8192, 1), (4, 32, 1), (4, 100, 10**7), (3, 200, 10**12), (0, 50, 1)],
)
def test_components_are_preserved_across_pages_and_tables(
    spark, monkeypatch, distance, page_size, planned_for
):
    original_table_layouts = simhash._table_layouts
    monkeypatch.setattr(
        simhash,
        "_table_layouts",
        lambda count, *args: original_table_layouts(planned_for, *args),
    )
    fingerprints = make_clustered_hashes(2)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        spark, zip(signed_fingerprints), "fingerprint bigint"
    )
    roots = dict(
        component_roots(
            simhash.find_near_duplicate_edges(
                Workspace(spark, "test"), fingerprints_df, distance, page_size
            )
        ).collect()
    )
    assert [
        roots.get(fingerprint, fingerprint) for fingerprint in signed_fingerprints
    ] == find_connected_components(signed_fingerprints, fingerprints, distance)


def test_chain_and_star_graphs_form_two_components(spark):
    chain = random.Random(3).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
        (chain[1], chain[0]),
    ]
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(1000, 1500), 2000], 1000)
    assert (
        dict(
            component_roots(
                create_local_dataframe(spark, edges, "a bigint, b bigint")
            ).collect()
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = make_random_text(5000, 4)
    other_text = make_random_text(100, 5)
    rows = [
        (None, long_text),
        (5, long_text.upper().replace("É", "é").replace("Ü", "ü")),
        (3, long_text + " more"),
        (7, other_text),
        (7, other_text),
    ]
    rows += [
        (7, make_random_text(100, 6)),
        (None, make_random_text(100, 7)),
        (9, None),
        (8, " \n"),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "fingerprint", "leader", "copy"
    )
    groups = values(
        simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, 3),
        (3, 3),
        (5, 3),
        (7, 7),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(values(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        (rows[index] for index in (2, 3, 5, 6, 8)), key=str
    )


def test_deduplication_shuffles_texts_once(spark, sample_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        simhash.drop_near_duplicates(
            read_table(spark, sample_dir, "documents")
        ).explain("formatted")
    exchange_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out
    )
    assert sorted(exchange_column_counts) == ["1", "6"]


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
