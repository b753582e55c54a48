"""Minimizer-based text segmentation: identical windows get the same anchor regardless of position.

A window is a substring of the minimum duplicate length. Its anchor (minimizer) is the minimum hash over its
shorter, fixed-size substrings, so it depends only on the window's bytes. Adjacent windows usually share an
anchor, and a run of such windows forms a segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from starsift.llm.arrays import sliding_uint64, positions_within_runs

# Batch size chosen so the window hashes fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """A segment batch. ``may_repeat_itself`` flags a recurring anchor, necessary for duplicate windows in a segment."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    may_repeat_itself: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[Segments]:
    """Yield segments of the texts delimited by ``offsets``. Each window belongs to exactly one segment."""
    view = memoryview(data)
    hashes_per_window = window_size - anchor_size + 1
    # Force a segment boundary at the start of each text and after its last window.
    boundaries = np.sort(np.concatenate((offsets, offsets - window_size + 1)))
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_STEP):
        hashes = substring_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_STEP + window_size - 1],
            anchor_size,
        )
        anchors = _reduce_sliding_windows(hashes, 1, hashes_per_window, np.minimum)
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, (batch_start, batch_start + len(anchors))
                    )
                )
            ]
            - batch_start
        ] = True
        # Periodic text keeps the same anchor indefinitely, so also split long runs.
        starts = np.flatnonzero(is_start)
        segments_per_run = -(-np.diff(starts, append=len(anchors)) // window_size)
        starts = np.repeat(
            starts, segments_per_run
        ) + window_size * positions_within_runs(segments_per_run)

        sizes = np.diff(starts, append=len(anchors)) + window_size - 1
        anchor_repeats = np.logical_or.reduceat(
            np.append(False, hashes[hashes_per_window:] == anchors[:-1]), starts
        )
        text_idx = np.searchsorted(offsets, batch_start + starts, "right") - 1
        in_bounds = batch_start + starts + sizes <= offsets[text_idx + 1]
        text_idx, abs_starts, sizes = (
            text_idx[in_bounds],
            batch_start + starts[in_bounds],
            sizes[in_bounds],
        )
        digests = [
            xxh3_64_intdigest(view[start:end])
            for start, end in zip(abs_starts.tolist(), (abs_starts + sizes).tolist())
        ]
        keys = anchors[starts[in_bounds]].view(np.int64), np.array(
            digests, np.uint64
        ).view(np.int64)
        yield Segments(
            text_idx,
            abs_starts - offsets[text_idx],
            sizes,
            *keys,
            anchor_repeats[in_bounds],
        )


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each ``size``-byte substring. ``data`` must contain at least one such substring."""
    span = min(size, 8)
    words = sliding_uint64(data)[: len(data) - span + 1] << np.uint64(64 - 8 * span)
    return _mix_bits(
        _reduce_sliding_windows(
            words,
            span,
            size,
            lambda left, right: _mix_bits(left) * _HASH_MULTIPLIER + right,
        )
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    product ^= product >> np.uint64(29)
    return product


def _reduce_sliding_windows(
    values: np.ndarray, span: int, size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Extend sliding-window aggregates from width ``span`` to width ``size`` by repeated doubling."""
    while span < size:
        step = min(span, size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
