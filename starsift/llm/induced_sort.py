"""Suffix array construction for a single shard by induced sorting (SA-IS), and the permuted LCP (PLCP) array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np

from starsift.llm.arrays import sliding_uint64, lengths_to_offsets

_EMPTY = -1
# Below this many slots, a plain loop is cheaper than the overhead of vectorized NumPy calls.
_MIN_VECTORIZED_SLOTS = 96


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def permuted_common_prefixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the PLCP array: each suffix's common prefix length with its suffix array predecessor, in text order."""
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    # If both suffixes are preceded by the same byte, then PLCP[i] = PLCP[i - 1] - 1.
    reducible = (
        (previous > 0)
        & (previous < size)
        & (np.roll(data, 1) == data.take(previous - 1))
    )
    reducible[:1] = False
    starts = np.flatnonzero(~reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[starts] = starts + _common_prefix_lengths(data, starts, previous[starts])
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _common_prefix_lengths(
    data: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(first, second)
    lengths = np.zeros(len(first), np.int64)
    active = np.flatnonzero(max_lengths)
    offset = 0
    while len(active):
        difference = words[first[active] + offset] ^ words[second[active] + offset]
        equal_bytes = (
            np.bitwise_count(~difference & (difference - 1)).astype(np.int64) // 8
        )
        lengths[active] = offset + equal_bytes
        offset += 8
        active = active[(equal_bytes == 8) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``text``, which must end with a unique 0 sentinel.

    A suffix is S-type if it sorts before the next suffix, and L-type otherwise.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat((text[:-1] < text[1:])[run_ends], np.diff(run_ends, prepend=-1)), True
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    partially_sorted = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = partially_sorted[is_lms.take(partially_sorted)]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions.take(_sort_suffixes(ranks))
    return buckets.induce(sorted_lms)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each LMS substring, in text order."""
    by_position = np.empty(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position.take(sorted_lms)
    is_duplicate = lengths[1:] == lengths[:-1]
    active, offset = np.flatnonzero(is_duplicate), 0
    while len(active):
        equal = text[offset:].take(sorted_lms.take(active)) == text[offset:].take(
            sorted_lms[1:].take(active)
        )
        is_duplicate[active] = equal
        offset += 1
        active = active[equal & (lengths.take(active) > offset)]
    by_position[sorted_lms] = lengths_to_offsets(~is_duplicate)
    return by_position.take(lms_positions)


class _Buckets:
    """Suffix array buckets, one per first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        bounds = lengths_to_offsets(sizes)
        self._text = text
        self._starts = bounds[:-1:2]
        self._ends = bounds[2::2]
        self._holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        self._larger_before = np.roll(text * ~is_s_type, 1)
        self._smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        slots = np.where(self._holds_smaller, np.int32(0), np.int32(_EMPTY))
        symbols = self._text.take(lms_suffixes)
        shifts = self._ends - np.cumsum(np.bincount(symbols, minlength=len(self._ends)))
        slots[shifts.take(symbols) + np.arange(len(lms_suffixes))] = lms_suffixes
        _induce_suffixes(slots, self._larger_before, self._starts.copy())
        reversed_slots = np.where(
            self._holds_smaller[::-1], np.int32(_EMPTY), slots[::-1]
        )
        reversed_slots[-1] = slots[0]
        _induce_suffixes(reversed_slots, self._smaller_before, len(slots) - self._ends)
        return reversed_slots[::-1].copy()


def _induce_suffixes(
    slots: np.ndarray, preceding_symbols: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the slots once, inserting each suffix's predecessor at the head of its bucket. Symbol 0 means skip.

    All slots before the next empty one are final, so that range can be processed in one vectorized step.
    """
    cursor, window_size = 0, 4 * _MIN_VECTORIZED_SLOTS
    slot_view = memoryview(slots)
    symbol_view = memoryview(preceding_symbols)
    head_view = memoryview(heads)
    while cursor < len(slots):
        window = slots[cursor : cursor + window_size]
        batch_size = int(window.argmin())
        if window[batch_size] != _EMPTY:
            batch_size = len(window)
        if batch_size < _MIN_VECTORIZED_SLOTS:
            batch_size = _MIN_VECTORIZED_SLOTS
            for suffix in slot_view[cursor : cursor + batch_size]:
                if symbol := symbol_view[suffix]:
                    slot_view[head_view[symbol]] = suffix - 1
                    head_view[symbol] += 1
        else:
            symbols = preceding_symbols.take(window[:batch_size])
            (sources,) = (symbols > 0).nonzero()
            by_symbol = symbols.take(sources).astype(np.int64) << 32 | sources
            by_symbol.sort()
            symbols = by_symbol >> 32
            ranks = np.arange(len(sources))
            targets = heads.take(symbols) + ranks
            targets[1:] -= np.maximum.accumulate(
                ranks[1:] * (symbols[1:] != symbols[:-1])
            )
            slots[targets] = window.take(by_symbol & 0xFFFFFFFF) - 1
            heads[symbols] = targets + 1
        cursor = cursor + batch_size
        window_size = 4 * batch_size
