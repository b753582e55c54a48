"""Connected components, using union-find within a task and star contraction across the cluster.

Star contraction converges in few iterations even on long chains, and never collects a whole component (Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.workspace import Workspace


def local_roots(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, consuming edges in batches."""
    roots = np.arange(num_nodes)
    for src, dst in edge_batches:
        while (roots_differ := roots[src] != roots[dst]).any():
            src = roots[src[roots_differ]]
            dst = roots[dst[roots_differ]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def component_roots(df: DataFrame) -> DataFrame:
    """Map each linked ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    workspace = Workspace(df.sparkSession, "components")
    pairs_df = df.toDF("a", "b").filter("a != b")
    edges_df = workspace.store(
        pairs_df.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while True:
        endpoints_df = edges_df.selectExpr(
            "stack(2, high, low, 1, low, low, 0) AS (node, low, points_down)"
        )
        # The graph has converged to stars once every node with a smaller neighbour has no other neighbours.
        unconverged = (F.max("points_down") == 1) & (F.count("*") > 1)
        nodes_df = workspace.store(
            endpoints_df.groupBy("node").agg(
                F.min("low").alias("root"), unconverged.alias("unsettled")
            )
        )
        if nodes_df.filter("unsettled").count() == 0:
            workspace.release(edges_df)
            return nodes_df.select("node", "root")

        # Large-star, then small-star: relink each node's larger, then smaller, neighbours to its neighbourhood minimum.
        large_star_df = workspace.store(
            edges_df.join(nodes_df, F.col("low") == F.col("node")).selectExpr(
                "high", "root AS low"
            )
        )
        roots_df = workspace.store(
            large_star_df.groupBy("high").agg(F.min("low").alias("root"))
        )
        small_star_df = large_star_df.join(roots_df, "high").selectExpr(
            "if(low = root, high, low) AS high", "root AS low"
        )
        prev_edges_df = edges_df
        edges_df = workspace.store(small_star_df.distinct())
        workspace.release(prev_edges_df, nodes_df, large_star_df, roots_df)
