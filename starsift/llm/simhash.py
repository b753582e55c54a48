"""Near-duplicate detection with SimHash and hierarchical indexes in Gray code order.

Identical fingerprints are deduplicated into one node up front. The bits are split into more blocks than the maximum
Hamming distance, so near-duplicates must match on some blocks. Each combination of such blocks gets a table, with
those bits moved to the front as its key. Spark sorts each table by Gray rank and splits it into pages of bounded
size, each indexed by a :class:`~starsift.llm.gray_index.GrayIndex`. When a key spans several pages, they form the
upper level of the index: two pages are compared only if the bits shared within each allow a match. Pages emit
spanning forests rather than all matching pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starsift.llm.arrays import as_binary, run_starts
from starsift.llm.columns import to_utf8_bytes, named
from starsift.llm.components import component_roots, local_roots
from starsift.llm.gray_index import GrayIndex, shared_bits
from starsift.llm.tasks import Batches, map_batches, with_computed_column
from starsift.llm.workspace import Workspace
from starsift.operators.skew import get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
PAGE_SIZE = 8192

_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BYTES_PER_STEP = 1 << 20
_MAX_KEY_BLOCKS = 3
_PAGE_SCHEMA = "table int, page bigint, key bigint, mask bigint, bits bigint, codes binary, fingerprints binary"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (the lowest key in its connected component).

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``. Texts that are null or have no
    words get fingerprint 0 and are matched like any other. Duplicate rows are preserved, and null keys are ignored
    when choosing the lowest key. Other columns are dropped. Empty input returns an empty DataFrame.
    """
    workspace = Workspace(docs.sparkSession, "simhash")
    keyed_docs = docs.select(
        named(key).alias("key"), to_utf8_bytes(text).alias("bytes")
    )
    fingerprints = _materialize_fingerprints(workspace, keyed_docs, shingle_words)
    groups = _with_component_leader(workspace, fingerprints, max_distance)
    return groups.select("key", "fingerprint", "leader").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the lowest key, unchanged, from each group found by :func:`find_near_duplicate_groups`.

    Null keys sort last, ties are broken by a hash of the text, and only one copy of a duplicate row is kept.
    """
    workspace = Workspace(docs.sparkSession, "simhash")
    key_col, content = named(key), to_utf8_bytes(text)
    sort_key = F.struct(
        key_col.isNull().alias("unnamed"),
        key_col.alias("key"),
        F.xxhash64(content).alias("hash"),
    )
    fingerprints = _materialize_fingerprints(
        workspace,
        docs.select(sort_key.alias("key"), content.alias("bytes")),
        shingle_words,
    )
    leaders = workspace.store(
        _with_component_leader(workspace, fingerprints, max_distance)
        .select("leader")
        .distinct()
    )
    aliases = [f"c{index}" for index in range(len(docs.columns))]
    # Cast to the exact type of the materialized join key, so the window and the join share one shuffle of the texts.
    keyed_docs = docs.select(
        "*", sort_key.cast(leaders.schema["leader"].dataType)
    ).toDF(*aliases, "leader")
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy(F.lit(0)))
    deduped = keyed_docs.withColumn("copy", row_number).filter("copy = 1")
    return deduped.join(leaders, "leader").select(*aliases).toDF(*docs.columns)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of a text. Each bit is set if it is set in more than half of the shingle hashes."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, batch, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def find_near_duplicate_edges(
    workspace: Workspace,
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return enough edges between distinct fingerprints to connect all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance <= 16:
        raise ValueError("the distance must be between 0 and 16 bits")
    layouts, key_bits = _table_layouts(fingerprints.count(), max_distance, page_size)
    entries = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*map(_permute_bits, layouts))).alias("table", "rank"),
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    sorted_entries = entries.repartitionByRange(
        num_partitions, "table", "rank"
    ).sortWithinPartitions("table", "rank")
    pages = workspace.store(
        map_batches(
            sorted_entries,
            partial(_split_into_pages, key_bits, page_size),
            _PAGE_SCHEMA,
        )
    )

    headers = pages.select("table", "key", "page", "mask", "bits")
    other_headers = headers.toDF(
        "table", "key", "other_page", "other_mask", "other_bits"
    )
    may_match = (
        F.expr("bit_count((bits ^ other_bits) & mask & other_mask)") <= max_distance
    )
    candidate_pairs = (
        headers.join(other_headers, ["table", "key"])
        .filter("page < other_page")
        .filter(may_match)
    )
    payloads = pages.select("table", "page", "codes", "fingerprints")
    other_payloads = payloads.toDF(
        "table", "other_page", "other_codes", "other_fingerprints"
    )
    page_pairs = candidate_pairs.select("table", "page", "other_page").join(
        payloads, ["table", "page"]
    )
    page_pairs = page_pairs.join(other_payloads, ["table", "other_page"])
    comparisons = payloads.unionByName(
        page_pairs, allowMissingColumns=True
    ).repartition(num_partitions, "table", "page", "other_page")
    return map_batches(
        comparisons,
        partial(_build_spanning_forests, key_bits, max_distance),
        "member bigint, root bigint",
    )


def _materialize_fingerprints(
    workspace: Workspace, keyed_docs: DataFrame, shingle_words: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        unsigned = np.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], np.uint64
        )
        return pa.array(unsigned.view(np.int64))

    return workspace.store(
        with_computed_column(
            keyed_docs,
            F.col("bytes"),
            compute_fingerprints,
            "fingerprint bigint",
            ["key"],
        )
    )


def _with_component_leader(
    workspace: Workspace, fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Add ``leader``, the lowest ``key`` in each component. Aggregates are materialized so skewed joins can split."""
    nodes = workspace.store(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    )
    roots = component_roots(
        find_near_duplicate_edges(workspace, nodes.select("fingerprint"), max_distance)
    )
    connected_nodes = workspace.store(
        nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    leaders = workspace.store(
        connected_nodes.groupBy("root").agg(F.min("least").alias("leader"))
    )
    leader_lookup = nodes.join(
        connected_nodes.join(leaders, "root").select("fingerprint", "leader"),
        "fingerprint",
        "left",
    )
    leader_lookup = leader_lookup.select(
        "fingerprint", F.coalesce("leader", "least").alias("leader")
    )
    return fingerprints.join(workspace.store(leader_lookup), "fingerprint")


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in bounded batches. If a text has fewer than ``size`` words, they form a single shingle."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _BYTES_PER_STEP)
        end = separator.start() if separator else len(text)
        words, start = words + text[start:end].lower().split(), end
        if len(words) >= size:
            yield map(
                b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
            )
            words, has_full_shingle = words[len(words) - size + 1 :], True
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _table_layouts(
    count: int, max_distance: int, page_size: int
) -> tuple[list[list[tuple[int, int]]], int]:
    """Return each table's bit ranges in permuted order, and the number of leading bits that form the key.

    Larger inputs get longer keys, and therefore more tables, until a typical key fills only a fraction of a page.
    """
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        block_count = max_distance + key_blocks
        key_bits = key_blocks * (64 // block_count)
        if count >> key_bits <= page_size // 2:
            break
    blocks = list(
        pairwise(64 * index // block_count for index in range(block_count + 1))
    )
    keys = combinations(blocks, key_blocks)
    return [
        [*key, *(block for block in blocks if block not in key)] for key in keys
    ], key_bits


def _permute_bits(layout: list[tuple[int, int]]) -> Column:
    parts, bits_used = [], 0
    for low, high in layout:
        block = F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - high), 64 - (high - low)
        )
        bits_used += high - low
        parts.append(F.shiftleft(block, 64 - bits_used))
    return reduce(lambda left, right: left.bitwiseOR(right), parts)


def _split_into_pages(key_bits: int, page_size: int, batches: Batches) -> Batches:
    """Split sorted entries into pages. A key that may span a page boundary gets its own page, tagged with that key."""
    for batch in batches:
        for offset in range(0, len(batch), page_size):
            entries = batch.slice(offset, page_size)
            tables, ranks, fingerprints = (
                entries[name].to_numpy() for name in ("table", "rank", "fingerprint")
            )
            codes = ranks.view(np.uint64) ^ ranks.view(np.uint64) >> np.uint64(1)
            keys = (codes >> np.uint64(64 - key_bits)).view(np.int64)
            run_bounds = np.append(run_starts(tables, keys), len(keys))
            bounds = np.unique([*run_bounds[:2], *run_bounds[-2:], *run_starts(tables)])
            starts = bounds[:-1]
            masks, bits = (
                np.array(
                    [shared_bits(codes[start:end]) for start, end in pairwise(bounds)]
                )
                .view(np.int64)
                .T
            )
            yield pa.record_batch(
                {
                    "table": tables[starts],
                    "page": ranks[starts],
                    "key": pa.array(
                        keys[starts], mask=(starts > 0) & (starts < starts[-1])
                    ),
                    "mask": masks,
                    "bits": bits,
                    "codes": as_binary(codes, bounds),
                    "fingerprints": as_binary(fingerprints, bounds),
                }
            )


def _build_spanning_forests(
    key_bits: int, max_distance: int, batches: Batches
) -> Batches:
    key_mask = (1 << 64) - (1 << 64 - key_bits)
    for batch in batches:
        members, roots = [], []
        for page in batch.to_pylist():
            codes = np.frombuffer(page["codes"], np.uint64)
            is_self_join = page["other_codes"] is None
            probes = (
                codes if is_self_join else np.frombuffer(page["other_codes"], np.uint64)
            )
            fingerprints = np.frombuffer(
                page["fingerprints"] + (page["other_fingerprints"] or b""), np.int64
            )
            matches = GrayIndex(codes).search(
                probes, max_distance, key_mask, later_only=is_self_join
            )
            probe_offset = len(fingerprints) - len(probes)
            page_roots = fingerprints[
                local_roots(
                    len(fingerprints),
                    ((probe_offset + probe, code) for probe, code in matches),
                )
            ]
            members.append(fingerprints[page_roots != fingerprints])
            roots.append(page_roots[page_roots != fingerprints])
        yield pa.record_batch(
            {"member": np.concatenate(members), "root": np.concatenate(roots)}
        )
