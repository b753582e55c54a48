"""Approximate nearest neighbours by inner product: NN-descent graph construction and greedy beam search.

NN-descent relies on the fact that a neighbour's neighbour is likely a neighbour (Dong, Charikar and Li, "Efficient
K-Nearest Neighbor Graph Construction for Generic Similarity Measures", 2011). Each round combines a node's forward
and reverse links into its *neighbourhood*, then runs a local join that compares the members pairwise.

A single distributed graph covers all vectors, and no task loads it in full. Nodes and queries are partitioned into
blocks of bounded size, and each build round or search hop consists of a few joins whose result is materialized.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.errors import GateClosed
from starsift.llm import graph_steps
from starsift.llm.columns import named
from starsift.llm.tasks import map_batches, prepare_workers
from starsift.llm.workspace import Workspace

log = logging.getLogger(__name__)

DEGREE = 32
MAX_ROUNDS = 12
# Graph construction stops once a round replaces at most this fraction of the links.
CONVERGENCE_THRESHOLD = 0.25
BEAM_WIDTH = 256
# Recall is estimated from this many queries, so the minimum includes a margin above 0.9 for sampling error.
RECALL_SAMPLE_QUERIES = 256
MIN_RECALL = 0.92

_BLOCK_NODES = 8192
_BLOCK_QUERIES = 128
_BLOCK_COMPONENTS = 1 << 19
_RANDOM_LINKS = 2
_PROPOSAL_SCHEMA = "node bigint, links binary, scores binary"


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph. ``nodes`` holds each distinct ``vector`` and its smallest ``ids``; ``links`` holds adjacency lists."""

    nodes: DataFrame
    links: DataFrame
    size: int
    dimension: int
    neighbours: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        neighbours: int,
        key: str = "vec_id",
        vector: str = "embedding",
        degree: int = DEGREE,
    ) -> NeighbourGraph:
        """Build an index for searches that return up to ``neighbours`` results per query.

        Rows are dropped if the key is null, or if the vector is null, zero, not of the most common dimension or
        has a null or non-finite component. Rows are deduplicated by key, keeping the greatest vector. Identical
        vectors share a single node. Other columns are ignored, and empty input produces an empty graph.
        """
        prepare_workers(df.sparkSession)
        workspace = Workspace(df.sparkSession, "neighbours")
        valid_df = _filter_valid_vectors(df, key, vector)
        most_common = (
            valid_df.groupBy(F.size("vector").alias("length"))
            .count()
            .orderBy(F.desc("count"), "length")
            .first()
        )
        dimension = most_common["length"] if most_common else 1
        # Ties go to the smaller id, so a search only needs the first neighbours + 1 duplicates of a vector.
        duplicate_rank = (
            F.row_number()
            .over(Window.partitionBy("vector").orderBy("id"))
            .alias("copy")
        )
        points = (
            _deduplicate_points(valid_df, dimension)
            .select("*", duplicate_rank)
            .filter(F.col("copy") <= neighbours + 1)
        )
        ids = F.sort_array(F.collect_list("id")).alias("ids")
        nodes = workspace.store(
            points.groupBy("vector").agg(F.min("node").alias("node"), ids)
        )
        num_nodes = nodes.count()
        links = _run_nn_descent(
            workspace,
            nodes.select("node", "vector"),
            num_nodes,
            _count_node_blocks(nodes, num_nodes, dimension),
            degree,
        )
        return cls(nodes, links, num_nodes, dimension, neighbours)

    def search(
        self,
        queries: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        beam_width: int = BEAM_WIDTH,
    ) -> DataFrame:
        """Return each query's approximate neighbours as ``query_id``, 1-based ``rank``, ``key`` and exact ``score``.

        Each query keeps its top ``beam_width`` nodes and expands the newly added ones until none remain. The row
        with the query's own key is excluded, and ties go to the smaller key. Queries are filtered and deduplicated
        in the same way as indexed rows.
        """
        workspace = Workspace(queries.sparkSession, "search")
        beam_width = max(beam_width, self.neighbours + 1)
        valid_queries = workspace.store(
            _deduplicate_points(
                _filter_valid_vectors(queries, key, vector), self.dimension
            )
        )
        num_pending = valid_queries.count()
        num_query_blocks = _count_blocks(valid_queries, num_pending, _BLOCK_QUERIES)
        num_node_blocks = _count_node_blocks(self.nodes, self.size, self.dimension)
        vectors = _partition_by_block(
            self.nodes.select("node", "vector"), "node", num_node_blocks
        )

        beams = workspace.store(_with_empty_links(valid_queries))
        frontier = self._entry_points(valid_queries)
        while num_pending and self.size:
            candidates = frontier.join(
                self.links.withColumnRenamed("node", "via"), "via"
            ).select("node", "links")
            active_beams = beams.filter(
                F.array_contains("fresh", True) | (F.size("links") == 0)
            )
            active_beams = active_beams.select(
                "node", "vector", _admission_threshold(beam_width), "links"
            )
            schema = StructType(
                [
                    *active_beams.schema[:3],
                    *StructType.fromDDL("target bigint, wanted binary"),
                ]
            )
            route_requests = partial(graph_steps.address_requests, num_node_blocks)
            requests = _cogroup_blocks(
                _partition_by_block(active_beams, "node", num_query_blocks),
                _partition_by_block(candidates, "node", num_query_blocks),
                route_requests,
                schema,
            )
            score_requests = partial(graph_steps.answer_requests, beam_width)
            proposals = _cogroup_blocks(
                _partition_by_block(requests, "target", num_node_blocks),
                vectors,
                score_requests,
                _PROPOSAL_SCHEMA,
            )
            previous_beams = beams
            beams = workspace.store(
                _merge_proposals(beams, proposals, num_query_blocks, beam_width)
            )
            workspace.release(previous_beams)
            frontier = beams.select(
                "node", F.inline(F.arrays_zip(F.col("links").alias("via"), "fresh"))
            ).filter("fresh")
            num_pending = _count_new_links(beams)
        return self._ranked(beams).withColumnRenamed("found_id", key)

    def audited_search(
        self,
        queries: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        min_recall: float = MIN_RECALL,
    ) -> DataFrame:
        """Run :meth:`search`, doubling the beam width until the measured :meth:`recall` reaches ``min_recall``.

        The required width depends on the number and distribution of the vectors. Raises :class:`GateClosed`
        if recall is still too low with a beam wide enough to hold every node.
        """
        workspace = Workspace(queries.sparkSession, "found")
        beam_width = BEAM_WIDTH
        while True:
            results = workspace.store(self.search(queries, key, vector, beam_width))
            recall = self.recall(queries, results, key, vector)
            log.info("a beam of %d has a recall of %.3f", beam_width, recall)
            if recall >= min_recall:
                return results
            if beam_width >= self.size:
                raise GateClosed(
                    f"the graph allows a recall of only {recall:.3f}; build it with a higher degree"
                )
            workspace.release(results)
            beam_width *= 2

    def recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> float:
        """Estimate the recall of search results from up to :data:`RECALL_SAMPLE_QUERIES` queries sampled by hash.

        Ground truth comes from a single brute-force scan. A result tied with the last true neighbour counts as a hit.
        """
        valid_queries = _deduplicate_points(
            _filter_valid_vectors(queries, key, vector), self.dimension
        )
        sampled_queries = (
            valid_queries.orderBy("node").limit(RECALL_SAMPLE_QUERIES).toArrow()
        )
        if not len(sampled_queries):
            return 1.0
        points = self.nodes.select(F.explode("ids").alias("id"), "vector")
        score_batches = partial(
            map, partial(graph_steps.best_scores, self.neighbours, sampled_queries)
        )
        scores = map_batches(
            points, score_batches, "query_id bigint, scores array<double>"
        )
        scores = scores.select("query_id", F.explode("scores").alias("true")).filter(
            F.col("true") > float("-inf")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("true"))
        )
        ground_truth = scores.withColumn("rank", rank).filter(
            F.col("rank") <= self.neighbours
        )
        kth_score = F.min("true").over(Window.partitionBy("query_id"))
        compared = ground_truth.withColumn(
            "enough", _subtract_tolerance(kth_score)
        ).join(results, ["query_id", "rank"], "left")
        hits, total = compared.selectExpr(
            "count_if(score >= enough)", "count(*)"
        ).first()
        return hits / total if total else 1.0

    def _entry_points(self, queries: DataFrame) -> DataFrame:
        """Return each query's entry point: the node with the same vector if one exists, otherwise the smallest node id."""
        default_node = F.lit(self.nodes.agg(F.min("node")).first()[0]).cast("long")
        joined = queries.join(
            self.nodes.select("vector", F.col("node").alias("own")), "vector", "left"
        )
        return joined.select("node", F.coalesce("own", default_node).alias("via"))

    def _ranked(self, beams: DataFrame) -> DataFrame:
        """Rerank the top candidates of each beam by exact inner product on the original vectors."""
        min_score = _subtract_tolerance(
            F.coalesce(F.get("scores", self.neighbours), F.lit(float("-inf")))
        )
        top_links = F.filter(
            "links", lambda _, index: F.col("scores")[index] >= min_score
        )
        candidates = beams.select("id", "vector", F.explode(top_links)).toDF(
            "query_id", "query", "node"
        )
        products = F.zip_with(
            "query",
            "vector",
            lambda left, right: left.cast("double") * right.cast("double"),
        )
        score = F.aggregate(
            products, F.lit(0.0), lambda total, product: total + product
        )
        scored = candidates.join(self.nodes, "node").select(
            "query_id", score.alias("score"), "ids"
        )
        non_self_matches = scored.withColumn("found_id", F.explode("ids")).filter(
            "found_id != query_id"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
        )
        ranked = non_self_matches.select(
            "query_id", rank.alias("rank"), "found_id", "score"
        )
        return ranked.filter(F.col("rank") <= self.neighbours)


def _run_nn_descent(
    workspace: Workspace,
    vectors: DataFrame,
    num_nodes: int,
    num_blocks: int,
    degree: int,
) -> DataFrame:
    """Build and store adjacency lists: the node itself, its forward and reverse neighbours, and a few random nodes."""
    # Initialize by assigning every node to two random neighbourhoods.
    num_groups = F.lit(max(1, num_nodes // (degree + 1)))
    group_ids = F.array(
        *(F.pmod(F.xxhash64("node", F.lit(seed)), num_groups) for seed in range(2))
    )
    assignments = vectors.select(
        "node", F.posexplode(group_ids).alias("draw", "circle")
    )
    random_groups = workspace.store(
        assignments.groupBy("draw", "circle").agg(
            F.sort_array(F.collect_list("node")).alias("members")
        )
    )
    new_flags = F.array_repeat(F.lit(True), F.size("members")).alias("fresh")
    neighbourhoods = random_groups.select(
        F.xxhash64("draw", "circle").alias("node"), "members", new_flags
    )

    graph = workspace.store(_with_empty_links(vectors))
    for round_no in range(MAX_ROUNDS if num_nodes else 0):
        neighbourhoods = workspace.store(neighbourhoods)
        # Shuffle each vector to a block only once, even if it belongs to several neighbourhoods in that block.
        block_nodes = neighbourhoods.select(
            F.pmod("node", F.lit(num_blocks)).alias("target"),
            F.explode("members").alias("node"),
        )
        members = block_nodes.distinct().join(
            graph.select("node", "vector", _admission_threshold(degree)), "node"
        )
        # While link quality is low, almost any candidate is an improvement, so early rounds propose only the best.
        local_join = partial(
            graph_steps.local_join,
            min(degree, 2**round_no) if round_no else degree,
            degree,
        )
        proposals = _cogroup_blocks(
            _partition_by_block(neighbourhoods, "node", num_blocks),
            _partition_by_block(members, "target", num_blocks),
            local_join,
            _PROPOSAL_SCHEMA,
        )
        previous_graph = graph
        graph = workspace.store(_merge_proposals(graph, proposals, num_blocks, degree))
        workspace.release(previous_graph, neighbourhoods)
        neighbourhoods = _build_neighbourhoods(graph, degree)
        if _count_new_links(graph) <= CONVERGENCE_THRESHOLD * num_nodes * degree:
            break

    # Link each initial random group in a ring so that tight clusters do not become disconnected components.
    rings = random_groups.select(
        "members", F.posexplode("members").alias("seat", "node")
    )
    random_links = rings.select(
        "node",
        F.slice(
            F.concat("members", "members"), F.col("seat") + 1, 1 + _RANDOM_LINKS
        ).alias("members"),
    )
    distinct_links = F.array_distinct(F.flatten(F.collect_list("members"))).alias(
        "links"
    )
    links = workspace.store(
        neighbourhoods.select("node", "members")
        .union(random_links)
        .groupBy("node")
        .agg(distinct_links)
    )
    workspace.release(graph, random_groups)
    return links


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Combine each node's links with its top ``degree`` reverse links. Links to hubs are pruned before the shuffle."""
    edges = graph.select(
        F.col("node").alias("source"),
        F.inline(F.arrays_zip(F.col("links").alias("node"), "scores", "fresh")),
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("scores"), "source")
    )
    top_edges = edges.withColumn("place", rank).filter(F.col("place") <= degree)
    reverse_links = top_edges.groupBy("node").agg(
        F.collect_list(F.struct("source", "fresh")).alias("inward")
    )
    merged_columns = {
        "members": F.concat("links", F.coalesce("inward.source", F.array())),
        "fresh": F.concat("fresh", F.coalesce("inward.fresh", F.array())),
    }
    return (
        graph.join(reverse_links, "node", "left")
        .withColumns(merged_columns)
        .select("node", *merged_columns)
        .filter(F.size("members") > 0)
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    is_finite = F.forall(
        "vector",
        lambda component: F.coalesce(F.abs(component) < float("inf"), F.lit(False)),
    )
    selected = df.select(
        named(key).cast("long").alias("id"), named(vector).alias("vector")
    )
    return selected.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _deduplicate_points(valid_df: DataFrame, dimension: int) -> DataFrame:
    """Filter to vectors of the given dimension and deduplicate by id.

    XXH64 is a bijection on 64-bit integers, so ``node`` is both unique and evenly distributed.
    """
    matching_df = valid_df.filter(F.size("vector") == dimension)
    return (
        matching_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("node", F.xxhash64("id"))
    )


def _with_empty_links(df: DataFrame) -> DataFrame:
    element_types = {"links": "bigint", "scores": "double", "fresh": "boolean"}
    return df.withColumns(
        {
            name: F.array().cast(f"array<{dtype}>")
            for name, dtype in element_types.items()
        }
    )


def _admission_threshold(capacity: int) -> Column:
    """Return the score a candidate must exceed to enter a neighbour list of the given capacity."""
    return F.coalesce(F.get("scores", capacity - 1), F.lit(float("-inf"))).alias(
        "floor"
    )


def _subtract_tolerance(score: Column) -> Column:
    """Lower a score slightly to allow for floating-point differences caused by summation order."""
    return score - 1e-9 * F.abs(score)


def _count_new_links(neighbour_lists: DataFrame) -> int:
    return (
        neighbour_lists.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0]
        or 0
    )


def _merge_proposals(
    neighbour_lists: DataFrame, proposals: DataFrame, num_blocks: int, capacity: int
) -> DataFrame:
    partitioned = _partition_by_block(neighbour_lists, "node", num_blocks)
    merge = partial(graph_steps.merge_proposals, capacity)
    return _cogroup_blocks(
        partitioned,
        _partition_by_block(proposals, "node", num_blocks),
        merge,
        partitioned.schema,
    ).drop("block")


def _count_node_blocks(nodes: DataFrame, num_nodes: int, dimension: int) -> int:
    return _count_blocks(
        nodes, num_nodes, max(1, min(_BLOCK_NODES, _BLOCK_COMPONENTS // dimension))
    )


def _count_blocks(df: DataFrame, num_rows: int, rows_per_block: int) -> int:
    """Choose a block count that bounds block size and uses every core, without creating nearly empty blocks."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(
            cores * -(-num_rows // (cores * rows_per_block)),
            -(-8 * num_rows // rows_per_block),
        ),
    )


def _partition_by_block(
    df: DataFrame, partition_key: str, num_blocks: int
) -> DataFrame:
    """Add a ``block`` column and repartition so that each block has its own partition."""
    return df.withColumn(
        "block", F.pmod(partition_key, F.lit(num_blocks)).cast("int")
    ).repartitionById(num_blocks, "block")


def _cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    func: Callable[..., pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two block-partitioned DataFrames and apply ``func`` to each pair of blocks."""
    # Both sides may share lineage, so re-alias the columns to avoid ambiguous self-join references.
    left, right = (side.toDF(*side.columns).groupBy("block") for side in (left, right))
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )
