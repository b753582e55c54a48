"""Exact substring deduplication across a corpus, using suffix arrays over small shards.

A single suffix array over the corpus would have to fit on one machine, and arbitrary sharding would miss
duplicates across shards. The corpus is therefore partitioned by content:

1. Split texts into segments so that identical windows get the same anchor (:mod:`starsift.llm.anchors`).
   Only hashes are shuffled at this stage. A segment whose anchor occurs once cannot contain a duplicate.
2. Deduplicate segments by 128 bits of hashes, fetching each one once along with its number of copies.
3. Shard the segments by anchor. In each shard, build a suffix array by induced sorting and use the longest common
   prefixes (LCP) of adjacent suffixes to find the windows that occur more than once.
4. A hot anchor with many distinct segments, such as one inside boilerplate, would skew its shard. Process its
   segments recursively with longer anchors, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.anchors import Segments, split_into_segments
from starsift.llm.arrays import as_binary, flatten_bytes, lengths_to_offsets
from starsift.llm.columns import to_utf8_bytes, passthrough_columns, let, named
from starsift.llm.induced_sort import permuted_common_prefixes, suffix_array
from starsift.llm.tasks import Batches, map_batches, with_computed_column
from starsift.llm.workspace import Workspace
from starsift.operators.skew import get_shuffle_partitions

WINDOW_BYTES = 200
SHARD_BYTES = 1 << 20
HOT_ANCHOR_SEGMENTS = 512

_TEXT_KEY = ["name_hash", "text_hash"]
_SEGMENT_KEY = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = """name_hash bigint, text_hash bigint, start int, size int, anchor bigint, digest bigint,
    copies int, again int"""
_MATCH_SCHEMA = "anchor bigint, digest bigint, first int, last int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_ADDED_COLUMNS = ("removed_spans", "kept_bytes")


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    key: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] | None = None,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    crowded_segments: int = HOT_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Add ``removed_spans`` (maximal UTF-8 byte ranges covered by duplicate windows) and ``kept_bytes`` (the rest).

    A window is a duplicate if the same bytes occur at any other position in any text. Every occurrence is removed,
    and windows never cross text boundaries. ``whole_characters`` extends spans to character boundaries so that the
    remaining bytes are valid UTF-8. Null, empty and short texts have no spans, and null texts keep no bytes.
    Identical rows count as duplicates of each other, and keys may be null or non-unique.

    Returns one row per input row. ``keep`` lists the columns to pass through (default: all); added columns replace
    existing columns of the same name. ``shard_bytes`` and ``crowded_segments`` only affect performance.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    content = to_utf8_bytes(text)
    # Keys may be null or non-unique, so identify each text by the hashes of both its key and its bytes.
    hashes = (
        F.xxhash64(col).alias(name)
        for col, name in zip((named(key), content), _TEXT_KEY)
    )
    text_cols = (*hashes, content.alias("bytes"))
    workspace = Workspace(docs.sparkSession, "repeats")
    finder = _DuplicateSpanFinder(workspace, window, shard_bytes, crowded_segments)
    anchor_sizes = sorted({-(-window // 3), window - window // 8, window})
    spans = finder.spans(
        docs.select(*text_cols, F.lit(1).alias("copies")), anchor_sizes
    )

    passthrough_cols = passthrough_columns(docs, _ADDED_COLUMNS, keep)
    aliases = [f"c{index}" for index in range(len(passthrough_cols))]
    keyed_docs = docs.select(
        *(named(name).alias(alias) for name, alias in zip(passthrough_cols, aliases)),
        *text_cols,
    )
    bytes_with_spans = F.struct("bytes", F.coalesce("spans", F.array()).alias("spans"))
    output_ddl = f"cut struct<removed_spans: {_SPANS_TYPE}, kept_bytes: binary>"
    deduped = with_computed_column(
        keyed_docs.join(spans, _TEXT_KEY, "left"),
        bytes_with_spans,
        partial(_remove_spans, whole_characters),
        output_ddl,
        aliases,
    )
    return deduped.select(*aliases, "cut.*").toDF(*passthrough_cols, *_ADDED_COLUMNS)


class _DuplicateSpanFinder:
    def __init__(
        self, workspace: Workspace, window: int, shard_bytes: int, crowded_segments: int
    ):
        self._space = workspace
        self._window = window
        self._shard_bytes = shard_bytes
        self._crowded_segments = crowded_segments

    def spans(self, texts: DataFrame, anchor_sizes: Sequence[int]) -> DataFrame:
        """Return a materialized DataFrame of the maximal duplicate ``spans`` for each text that has any."""
        store = self._space.store
        release = self._space.release
        occurrences = store(
            map_batches(
                texts,
                partial(_extract_segment_occurrences, self._window, anchor_sizes[0]),
                _OCCURRENCE_SCHEMA,
            )
        )
        anchor_counts = occurrences.groupBy("anchor").agg(
            F.sum(F.col("copies") + F.col("again")).alias("seen")
        )
        duplicate_anchors = store(anchor_counts.filter("seen > 1").select("anchor"))
        candidates = store(
            occurrences.drop("again").join(duplicate_anchors, "anchor", "left_semi")
        )
        release(occurrences, duplicate_anchors)

        segments = self._fetch(texts, candidates, may_be_crowded=len(anchor_sizes) > 1)
        byte_totals = dict(segments.groupBy("crowded").agg(F.sum("size")).collect())
        parts = [
            store(
                self._search_shards(
                    segments.filter("NOT crowded"), byte_totals.get(False, 0)
                )
            )
        ]
        if True in byte_totals:
            hot_segments = segments.filter("crowded").withColumnsRenamed(
                dict(zip(_SEGMENT_KEY, _TEXT_KEY))
            )
            parts.append(
                self.spans(
                    hot_segments.select(*_TEXT_KEY, "bytes", "copies"), anchor_sizes[1:]
                )
            )
        matches = (
            parts[0]
            if len(parts) == 1
            else parts[0].union(parts[1].select(*_TEXT_KEY, F.inline("spans")))
        )

        span = F.struct(
            (F.col("start") + F.col("first")).alias("start"),
            (F.col("start") + F.col("last")).alias("end"),
        )
        raw_spans = (
            candidates.join(matches, _SEGMENT_KEY)
            .groupBy(*_TEXT_KEY)
            .agg(F.collect_set(span).alias("spans"))
        )
        spans = store(raw_spans.withColumn("spans", _merge_spans_expr(F.col("spans"))))
        release(candidates, segments, *parts)
        return spans

    def _fetch(
        self, texts: DataFrame, candidates: DataFrame, may_be_crowded: bool
    ) -> DataFrame:
        """Materialize each distinct segment's bytes, ``copies`` (capped at 2) and hot-anchor flag (``crowded``)."""
        store = self._space.store
        # All four values come from the same row, and any occurrence of the segment will do.
        source_cols = (
            F.first(name).alias(name) for name in (*_TEXT_KEY, "start", "size")
        )
        copies = F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies")
        distinct_segments = store(
            candidates.groupBy(*_SEGMENT_KEY).agg(copies, *source_cols)
        )
        is_hot = (F.col("count") > self._crowded_segments) & F.lit(may_be_crowded)
        hot_anchors = store(distinct_segments.groupBy("anchor").count().filter(is_hot))

        request = F.struct(
            *_SEGMENT_KEY,
            "start",
            "size",
            "copies",
            F.col("count").isNotNull().alias("crowded"),
        )
        requests = (
            distinct_segments.join(hot_anchors, "anchor", "left")
            .groupBy(*_TEXT_KEY)
            .agg(F.collect_list(request).alias("wanted"))
        )

        def with_bytes(content: Column) -> Column:
            return F.transform(
                "wanted",
                lambda req: req.withField(
                    "bytes", content.substr(req["start"] + 1, req["size"])
                ),
            )

        segments = store(
            texts.join(requests, _TEXT_KEY).select(
                F.inline(let(F.col("bytes"), with_bytes))
            )
        )
        self._space.release(distinct_segments, hot_anchors)
        return segments

    def _search_shards(self, segments: DataFrame, total_bytes: int) -> DataFrame:
        num_shards = max(1, -(-total_bytes // self._shard_bytes))
        num_partitions = min(
            num_shards, 4 * get_shuffle_partitions(segments.sparkSession)
        )
        # 0xFF never occurs in UTF-8, so it serves as a sentinel that keeps common prefixes from spanning segments.
        terminated_bytes = F.concat("bytes", F.lit(b"\xff")).alias("bytes")
        shard = (
            F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).cast("int").alias("shard")
        )
        window = self._window
        return (
            segments.select(shard, *_SEGMENT_KEY, "copies", terminated_bytes)
            .repartitionById(num_partitions, "shard")
            .dropDuplicates(["shard", *_SEGMENT_KEY])
            .groupBy("shard")
            .applyInArrow(
                lambda table: _find_shard_duplicates(window, table), _MATCH_SCHEMA
            )
        )


def _merge_spans_expr(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in an array column. This is the Spark equivalent of :func:`_merge`."""

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts,
            lambda start, index: F.coalesce(
                start > F.get(ends, index - 1), F.lit(True)
            ),
        )
        merged_ends = F.filter(
            ends,
            lambda end, index: F.coalesce(F.get(starts, index + 1) > end, F.lit(True)),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(*(F.sort_array(spans[name]).alias(name) for name in ("start", "end"))),
        merge_sorted,
    )


def _extract_segment_occurrences(
    window: int, anchor_size: int, batches: Batches
) -> Batches:
    for batch in batches:
        if parts := list(
            split_into_segments(*flatten_bytes(batch["bytes"]), window, anchor_size)
        ):
            segments = Segments(*map(np.concatenate, zip(*parts)))
            yield pa.record_batch(
                {
                    **{name: batch[name].take(segments.text) for name in _TEXT_KEY},
                    "start": segments.start.astype(np.int32),
                    "size": segments.size.astype(np.int32),
                    "anchor": segments.anchor,
                    "digest": segments.digest,
                    "copies": batch["copies"].take(segments.text),
                    "again": segments.may_repeat_itself.astype(np.int32),
                }
            )


def _find_shard_duplicates(window: int, segments: pa.Table) -> pa.Table:
    """Return the byte ranges covered by duplicate windows in one shard's segments."""
    data, offsets = flatten_bytes(segments["bytes"])
    # Weight each position by its segment's number of copies in the corpus, or 0 where a full window does not fit.
    window_counts = np.diff(offsets) - window
    copies = segments["copies"].to_numpy()
    weights = np.repeat(
        np.c_[copies, 0 * copies].ravel(),
        np.c_[window_counts, np.full_like(window_counts, window)].ravel(),
    )

    suffixes = suffix_array(data)
    is_group_start = (permuted_common_prefixes(data, suffixes) < window).take(suffixes)
    group_starts = np.flatnonzero(is_group_start)
    weights = weights.astype(np.int8).take(suffixes)
    is_duplicate = np.repeat(
        np.add.reduceat(weights, group_starts, dtype=np.int32) > 1,
        np.diff(group_starts, append=len(data)),
    )
    starts = np.sort(suffixes[is_duplicate & (weights > 0)])

    span_starts, span_ends = _merge(starts, starts + window)
    segment_idx = np.searchsorted(offsets, span_starts, "right") - 1
    ranges = {
        "first": (span_starts - offsets[segment_idx]).astype(np.int32),
        "last": (span_ends - offsets[segment_idx]).astype(np.int32),
    }
    return pa.table(
        {name: segments[name].take(segment_idx) for name in _SEGMENT_KEY} | ranges
    )


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. Both ``starts`` and ``ends`` must be sorted."""
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def _remove_spans(whole_characters: bool, marked: pa.StructArray) -> pa.StructArray:
    data, offsets = flatten_bytes(marked.field("bytes"))
    input_spans = marked.field("spans")
    text_idx = np.repeat(
        np.arange(len(input_spans)), input_spans.value_lengths().to_numpy()
    )
    starts, ends = (
        offsets[text_idx] + input_spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    for _ in range(3 if whole_characters else 0):
        starts -= (starts > offsets[text_idx]) & (data[starts] >> 6 == 2)
        ends += (ends < offsets[text_idx + 1]) & (
            data[np.minimum(ends, len(data) - 1)] >> 6 == 2
        )

    # Shift offsets to leave a one-byte gap between texts, so that spans from different texts are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = _merge(np.sort(starts + text_idx), np.sort(ends + text_idx))
    text_idx, span_offsets = np.searchsorted(
        padded_offsets, starts, "right"
    ) - 1, np.searchsorted(starts, padded_offsets)
    bounds = [
        pa.array(bound - padded_offsets[text_idx], pa.int32())
        for bound in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])

    run_lengths = np.diff(
        np.c_[starts - text_idx, ends - text_idx].ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    removed_spans = pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)
    return pa.StructArray.from_arrays(
        [removed_spans, as_binary(kept_bytes, kept_offsets)], _ADDED_COLUMNS
    )
