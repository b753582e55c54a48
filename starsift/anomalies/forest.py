"""Isolation forest anomaly detection: a review is anomalous if few random splits are needed to isolate it.

Spark samples each tree's training data, builds the trees in parallel and scores all reviews in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.anomalies import robust, trees
from starsift.operators.ranking import compute_score_ranks
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize

# Pickle the trees module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(trees)

MODEL_VERSION = "isolation-forest-1"
SCORE_DIGITS = 5

_EXTRA_CANDIDATES = 40
_TREE_SCHEMA = (
    "tree bigint, features array<bigint>, cuts array<float>, lengths array<double>"
)


@dataclass(frozen=True)
class ForestConfig:
    """Isolation forest hyperparameters and the score percentile above which a review is an anomaly."""

    trees: int = 300
    sample_size: int = 256
    depth_limit: int = 8
    seed: int = 42
    anomaly_percentile: int = 99


def compute_forest_scores(
    features_df: DataFrame,
    keep: Sequence[str] = (),
    settings: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Compute ``anomaly_score`` (0 to 1), ``anomaly_percentile`` and ``is_anomaly`` from materialized review features.

    The model uses only :data:`robust.FEATURES`. ``keep`` lists passthrough columns from the input or
    from :func:`robust.with_top_features`.
    """
    prepared_df, review_count = run_concurrently(
        features_df.sparkSession,
        lambda: robust.with_top_features(features_df),
        features_df.count,
    )
    # A single review has no baseline to compare against, so it gets a neutral score.
    score = (
        _fit(prepared_df, review_count, settings) if review_count > 1 else F.lit(0.5)
    )
    scored_df = materialize(
        prepared_df.select(
            "review_id", F.round(score, SCORE_DIGITS).alias("anomaly_score"), *keep
        )
    )
    ranks_df = compute_score_ranks(scored_df, "anomaly_score").selectExpr(
        "anomaly_score",
        "round(100 * average_rank / all_rows, 2) AS anomaly_percentile",
        f"100 * rows_below > {settings.anomaly_percentile} * (all_rows - 1) AS is_anomaly",
    )
    # Safe to broadcast: scores in [0, 1] rounded to five decimals give at most 100,001 rows.
    ranked_df = scored_df.join(F.broadcast(ranks_df), "anomaly_score")
    return ranked_df.select("review_id", *ranks_df.columns, *keep)


def _sample_candidates(
    prepared_df: DataFrame, review_count: int, settings: ForestConfig
) -> DataFrame:
    """Sample about twice the reviews each ``tree`` needs, with a feature vector (``point``) and sort key (``offset``).

    Reviews are placed on a seeded hash ring. Trees start at evenly spaced positions, and each takes the
    reviews that follow its start. This avoids a global sort and samples without replacement within a tree.
    """
    arc_length = (
        min(1.0, (2 * settings.sample_size + _EXTRA_CANDIDATES) / review_count)
        * settings.trees
    )
    ring_position_sql = (
        f"(xxhash64({settings.seed}, review_id) / pow(2, 64) + 0.5) * {settings.trees}"
    )
    return (
        prepared_df.selectExpr(
            f"{ring_position_sql} AS place", "cast(prepared AS array<float>) AS point"
        )
        .filter(f"floor(place - {arc_length!r}D) < floor(place)")
        .selectExpr(
            "*",
            f"explode(sequence(floor(place - {arc_length!r}D) + 1, floor(place))) AS start",
        )
        .selectExpr(
            f"pmod(start, {settings.trees}) AS tree", "place - start AS offset", "point"
        )
    )


def _build_forest(
    prepared_df: DataFrame, review_count: int, settings: ForestConfig
) -> dict[str, np.ndarray]:
    """Build all trees and collect them as stacked arrays, whose size depends only on ``settings``."""
    sample_size = settings.sample_size
    depth_limit = settings.depth_limit
    seed = settings.seed

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree"][0].as_py()
        sample = candidates.sort_by("offset").slice(0, sample_size)
        points = (
            sample["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), -1)
        )
        tree = trees.build_tree(points, depth_limit, [seed, tree_id])
        return pa.table(
            {"tree": [tree_id]} | {name: [values] for name, values in tree.items()}
        )

    num_partitions = min(
        settings.trees, prepared_df.sparkSession.sparkContext.defaultParallelism
    )
    candidates_by_tree = (
        _sample_candidates(prepared_df, review_count, settings)
        .repartition(num_partitions, "tree")
        .groupBy("tree")
    )
    fitted_trees = (
        candidates_by_tree.applyInArrow(fit_tree, _TREE_SCHEMA)
        .toArrow()
        .sort_by("tree")
    )
    return {
        name: np.stack(fitted_trees[name].to_numpy())
        for name in ("features", "cuts", "lengths")
    }


def _fit(prepared_df: DataFrame, review_count: int, settings: ForestConfig) -> Column:
    """Fit a forest and return an expression that scores the ``prepared`` column."""
    forest = _build_forest(prepared_df, review_count, settings)
    expected_path_length = trees.expected_depth(min(review_count, settings.sample_size))

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        points = batch.flatten().to_numpy().reshape(len(batch), -1)
        return pa.array(
            2 ** (-trees.mean_path_lengths(points, **forest) / expected_path_length)
        )

    return score(F.col("prepared").cast("array<float>"))
