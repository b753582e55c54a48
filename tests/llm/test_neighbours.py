from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from starsift.errors import GateClosed
from starsift.llm import neighbours, queries
from starsift.llm.neighbours import NeighbourGraph
from starsift.sources.frames import create_local_dataframe
from tests.llm.corpus import read_sample_column, with_extra_columns
from tests.rows import values


def embeddings(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>")


def recall(result_df, vectors):
    """Validate ranks, ordering and scores, then return recall@20 against the exact nearest neighbours."""
    vec_ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in vec_ids], np.float32).astype(
        np.float64
    )
    matches_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in values(
        result_df, "query_id", "rank", "vec_id", "score"
    ):
        matches_by_query[query_id].append((-score, vec_id))
        assert rank == len(matches_by_query[query_id])
    assert list(matches_by_query) == vec_ids[vec_ids % 20 == 0].tolist()
    hits = []
    for query_id, matches in matches_by_query.items():
        scores = dict(
            zip(
                vec_ids.tolist(),
                (matrix * matrix[np.searchsorted(vec_ids, query_id)]).sum(axis=1),
            )
        )
        del scores[query_id]
        assert matches == sorted(set(matches)) and len(matches) == 20
        assert [-score for score, _ in matches] == pytest.approx(
            [scores[vec_id] for _, vec_id in matches], abs=1e-12
        )
        hits.append(
            len(
                {vec_id for _, vec_id in matches}
                & set(sorted(scores, key=lambda vec_id: -scores[vec_id])[:20])
            )
        )
    return np.mean(hits) / 20


def test_query_achieves_high_recall(spark, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    assert (
        recall(
            queries.nearest_neighbours(spark, large_sample_dir),
            read_sample_column(large_sample_dir, "embeddings", "vec_id", "embedding"),
        )
        >= 0.97
    )


def test_recall_with_tight_clusters_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(25, 16))[rng.integers(0, 25, 4500)] + 0.2 * rng.normal(
        size=(4500, 16)
    )
    matrix *= rng.uniform(0.2, 3, (4500, 1))
    matrix[::3] = 2 * matrix[0]
    embeddings_df = embeddings(spark, enumerate(matrix.tolist()))
    graph = NeighbourGraph.build(embeddings_df, 20)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    result_df = graph.search(queries_df)
    assert recall(result_df, dict(enumerate(matrix))) >= 0.9
    assert graph.recall(queries_df, result_df.filter("rank <= 10")) == pytest.approx(
        0.5, abs=0.02
    )


def test_beam_width_increases_until_recall_target_is_met(spark, monkeypatch):
    beam_widths = []
    recalls = iter([0.5, 0.91, 0.95, 0.5, 0.5, 0.5, 0.5])
    monkeypatch.setattr(
        NeighbourGraph,
        "search",
        lambda self, queries_df, *args: beam_widths.append(args[-1]) or queries_df,
    )
    monkeypatch.setattr(NeighbourGraph, "recall", lambda *args: next(recalls))
    graph = NeighbourGraph(None, None, 8 * neighbours.BEAM_WIDTH, 2, 20)
    graph.audited_search(spark.range(1))
    assert beam_widths == [factor * neighbours.BEAM_WIDTH for factor in (1, 2, 4)]
    with pytest.raises(GateClosed):
        graph.audited_search(spark.range(1))


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 7]),
        (4, [2, -1]),
        (3, [1, 0]),
        (3, [1, 0]),
        (-2, [-1, 0]),
        (-2, [-3, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
        [9, 9, 9],
    ]
    embeddings_df = with_extra_columns(
        embeddings(
            spark,
            [*valid_rows, (None, [9, 9]), *zip(range(20, 200, 20), invalid_vectors)],
        ),
        "node",
        "vector",
        "score",
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0").unionByName(
        embeddings(spark, [(999, [0, -1])]), allowMissingColumns=True
    )
    result_df = NeighbourGraph.build(embeddings_df, 20).search(queries_df)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert values(result_df, *result_df.columns) == [
        (0, 1, 4, 2),
        (0, 2, 5, 2),
        (0, 3, 3, 1),
        (0, 4, -2, -1),
        (999, 1, 4, 1),
        (999, 2, -2, 0),
        (999, 3, 0, 0),
        (999, 4, 3, 0),
        (999, 5, 5, -7),
    ]


@pytest.mark.parametrize(("copies", "answers"), [(0, []), (1, []), (5, [1, 2])])
def test_handles_empty_single_row_and_all_duplicate_inputs(spark, copies, answers):
    embeddings_df = embeddings(spark, [(vec_id, [1, 2]) for vec_id in range(copies)])
    assert (
        values(
            NeighbourGraph.build(embeddings_df, 2).audited_search(
                embeddings_df.filter("vec_id = 0")
            ),
            "vec_id",
        )
        == answers
    )
