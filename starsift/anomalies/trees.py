"""Executor-side routines for building isolation trees and computing path lengths for batches of points.

See Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. Each tree is an array-backed full binary tree in
which node ``n`` has children ``2n`` and ``2n + 1``. Branches that end early are padded with infinite split
thresholds, so all points take the same number of steps and traversal can be vectorised.
"""

from __future__ import annotations

import numpy as np


def expected_depth(num_points: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return float(num_points == 2)
    return float(
        2 * (np.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


def build_tree(
    points: np.ndarray, depth_limit: int, seed: list[int]
) -> dict[str, np.ndarray]:
    """Build a random tree and return its split ``features``, split thresholds (``cuts``) and leaf path ``lengths``."""
    rng = np.random.default_rng(seed)
    num_leaves = 2**depth_limit
    features = np.zeros(num_leaves, np.int64)
    cuts = np.full(num_leaves, np.inf, np.float32)
    lengths = np.zeros(num_leaves)
    stack = [(1, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == depth_limit or not len(splittable_features):
            lengths[(node << (depth_limit - depth)) - num_leaves] = (
                depth + expected_depth(len(node_points))
            )
            continue
        feature = features[node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        max_threshold = np.nextafter(high[feature], low[feature])
        cuts[node] = min(
            np.float32(rng.uniform(low[feature], high[feature])), max_threshold
        )
        right_mask = node_points[:, feature] > cuts[node]
        stack += [
            (2 * node, depth + 1, node_points[~right_mask]),
            (2 * node + 1, depth + 1, node_points[right_mask]),
        ]
    return {"features": features, "cuts": cuts, "lengths": lengths}


def mean_path_lengths(
    points: np.ndarray, features: np.ndarray, cuts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each point's mean path length. ``features``, ``cuts`` and ``lengths`` hold one row per tree."""
    num_points, (num_trees, num_leaves) = len(points), lengths.shape
    column_major_values = points.T.ravel()
    row_indices = np.arange(num_points)
    total_lengths = np.zeros(num_points)
    for feature_offsets, tree_cuts, tree_lengths in zip(
        features * num_points, cuts, lengths
    ):
        nodes = np.ones(num_points, np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            right_mask = (
                column_major_values[feature_offsets[nodes] + row_indices]
                > tree_cuts[nodes]
            )
            nodes += nodes
            nodes += right_mask
        total_lengths += tree_lengths[nodes - num_leaves]
    return total_lengths / num_trees
