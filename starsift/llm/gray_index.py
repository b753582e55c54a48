"""A hierarchical index for Hamming-distance search over 64-bit codes in Gray order.

Adjacent codes in Gray order differ in few bits, so runs of codes share many bits. Each node stores the bits shared
by its run that are not already stored in an ancestor. A search accumulates a probe's distance during traversal and
prunes a subtree as soon as it exceeds the threshold (Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries over MapReduce", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_VISITS_PER_STEP = 1 << 14


def shared_bits(codes: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Return a mask of the bits that are identical across all codes, and the values of those bits."""
    common_set_bits = np.bitwise_and.reduce(codes)
    return ~(common_set_bits ^ np.bitwise_or.reduce(codes)), common_set_bits


class GrayIndex:
    """An index over a non-empty array of unsigned codes. Sort the codes by Gray rank for effective pruning."""

    def __init__(self, codes: np.ndarray):
        self._size = len(codes)
        # Masks and bit values for each sibling group, ordered from the leaves to the root.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = codes
        while not self._levels or len(and_bits) > 1:
            and_bits = _group_siblings(and_bits)
            or_bits = _group_siblings(or_bits)
            masks, bits = ~(and_bits ^ or_bits), and_bits
            and_bits = np.bitwise_and.reduce(and_bits, axis=1)
            or_bits = np.bitwise_or.reduce(or_bits, axis=1)
            self._levels.append(
                (
                    (
                        masks & (and_bits ^ or_bits)[:, None]
                        if len(and_bits) > 1
                        else masks
                    ),
                    bits,
                )
            )

    def search(
        self,
        probes: np.ndarray,
        max_distance: int,
        exact_mask: int = 0,
        later_only: bool = False,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe, code) index pairs within ``max_distance`` that match on ``exact_mask``.

        Use ``later_only`` for a self-join, where the probes are the indexed codes, to emit each pair only once.
        """
        probe_idx = np.arange(len(probes))
        stack = [
            (
                len(self._levels) - 1,
                probe_idx,
                np.zeros_like(probe_idx),
                np.zeros(len(probes), np.uint8),
            )
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _VISITS_PER_STEP:
                stack.append((level, *(array[_VISITS_PER_STEP:] for array in frontier)))
            probe, parent, parent_distance = (
                array[:_VISITS_PER_STEP] for array in frontier
            )
            masks, bits = self._levels[level]
            diff_bits = (
                probes.take(probe)[:, None] ^ bits.take(parent, axis=0)
            ) & masks.take(parent, axis=0)
            distance = parent_distance[:, None] + np.bitwise_count(diff_bits)
            row, child = np.nonzero(
                (distance <= max_distance) & (diff_bits & np.uint64(exact_mask) == 0)
            )
            probe = probe[row]
            node = parent[row] * _FANOUT + child
            leaves_per_node = _FANOUT**level
            is_valid = node * leaves_per_node < self._size
            if later_only:
                is_valid &= (node + 1) * leaves_per_node > probe + 1
            if level == 0:
                yield probe[is_valid], node[is_valid]
            elif is_valid.any():
                stack.append(
                    (
                        level - 1,
                        probe[is_valid],
                        node[is_valid],
                        distance[row, child][is_valid],
                    )
                )


def _group_siblings(bits: np.ndarray) -> np.ndarray:
    """Reshape to one row per parent. Padding repeats the last node, which leaves the shared bits unchanged."""
    return np.pad(bits, (0, -len(bits) % _FANOUT), "edge").reshape(-1, _FANOUT)
