"""Per-task steps for building and searching a nearest-neighbour graph, each run on one block of nodes or queries."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    as_binary,
    as_lists,
    flatten_bytes,
    flatten_lists,
    positions_within_runs,
    run_starts,
)

_NEIGHBOURHOODS_PER_STEP = 64


def local_join(
    quota: int, degree: int, circles: pa.Table, members: pa.Table
) -> pa.Table:
    """Score all pairs in each neighbourhood in ``circles``, and propose each member's top matches above its threshold.

    Pairs with no fresh member were already compared and are skipped. Each neighbourhood contributes at most
    roughly ``quota`` candidates per member.
    """
    nodes = members["node"].to_numpy()
    vectors = _to_matrix(members["vector"])
    thresholds = members["floor"].to_numpy()
    (member_ids, offsets), fresh_flags = (
        flatten_lists(circles["members"]),
        flatten_lists(circles["fresh"])[0],
    )
    row_idx = _find_positions(member_ids, nodes)
    sizes = np.diff(offsets)
    size_order = np.argsort(sizes, kind="stable")
    candidates = []
    for batch_start in range(0, len(sizes), _NEIGHBOURHOODS_PER_STEP):
        batch = size_order[batch_start : batch_start + _NEIGHBOURHOODS_PER_STEP]
        width = sizes[batch[-1]]
        # Pad smaller neighbourhoods by repeating the last member; this can only produce duplicate proposals.
        padded_idx = offsets[batch, None] + np.minimum(
            np.arange(width), sizes[batch, None] - 1
        )
        batch_rows = row_idx[padded_idx]
        is_fresh = fresh_flags[padded_idx]
        batch_vectors = vectors[batch_rows]
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1).copy()
        is_candidate = (scores > thresholds[batch_rows][:, :, None]) & (
            is_fresh[:, :, None] | is_fresh[:, None, :]
        )
        is_candidate &= batch_rows[:, :, None] != batch_rows[:, None, :]
        if len(
            over_quota := np.flatnonzero(np.count_nonzero(is_candidate, axis=2) > quota)
        ):
            masked_scores = np.where(
                is_candidate.reshape(-1, width)[over_quota],
                scores.reshape(-1, width)[over_quota],
                -np.inf,
            )
            is_candidate.reshape(-1, width)[over_quota] = (
                masked_scores >= np.sort(masked_scores, axis=1)[:, -quota, None]
            )
        flat_idx = np.flatnonzero(is_candidate)
        row, column = np.divmod(flat_idx, width)
        candidates.append(
            (
                batch_rows.take(row),
                batch_rows.take(row - row % width + column),
                scores.take(flat_idx),
            )
        )

    src, dst, scores = map(np.concatenate, zip(*candidates))
    top_idx = _top_k_indices(src, dst, scores, degree)
    return _build_proposals(nodes[src[top_idx]], nodes[dst[top_idx]], scores[top_idx])


def merge_proposals(size: int, lists: pa.Table, proposals: pa.Table) -> pa.Table:
    """Merge proposals into each neighbour list, keep the top ``size`` by descending score, and mark additions ``fresh``."""
    (links, offsets), (proposal_bytes, proposal_offsets) = flatten_lists(
        lists["links"]
    ), flatten_bytes(proposals["links"])
    proposal_src = _find_positions(
        proposals["node"].to_numpy(), lists["node"].to_numpy()
    )
    sizes = np.append(np.diff(offsets), np.diff(proposal_offsets) // 8)
    src = np.repeat(np.append(np.arange(len(lists)), proposal_src), sizes)
    dst = np.append(links, proposal_bytes.view(np.int64))
    scores = np.append(
        flatten_lists(lists["scores"])[0],
        flatten_bytes(proposals["scores"])[0].view(np.float64),
    )

    top_idx = _top_k_indices(
        src, pa.array(dst).dictionary_encode().indices.to_numpy(), scores, size
    )
    merged_offsets = np.searchsorted(src[top_idx], np.arange(len(lists) + 1))
    merged = {
        "links": dst[top_idx],
        "scores": scores[top_idx],
        "fresh": top_idx >= len(links),
    }
    columns = dict(zip(lists.column_names, lists.columns))
    return pa.table(
        columns
        | {name: as_lists(values, merged_offsets) for name, values in merged.items()}
    )


def address_requests(blocks: int, beams: pa.Table, reached: pa.Table) -> pa.Table:
    """Group each query's reached nodes into one request per block, excluding nodes already in its beam."""
    reached = reached.sort_by("node")
    query_starts = run_starts(reached["node"].to_numpy())
    beams = beams.take(
        _find_positions(
            reached["node"].to_numpy()[query_starts], beams["node"].to_numpy()
        )
    )
    (nodes, node_offsets), (beam_nodes, beam_offsets) = flatten_lists(
        reached["links"]
    ), flatten_lists(beams["links"])
    candidates = []
    for node_range, beam_range in zip(
        pairwise(node_offsets[[*query_starts, -1]]), pairwise(beam_offsets)
    ):
        sorted_nodes = np.sort(nodes[slice(*node_range)])
        new_nodes = np.setdiff1d(
            sorted_nodes[run_starts(sorted_nodes)],
            beam_nodes[slice(*beam_range)],
            assume_unique=True,
        )
        candidates.append(new_nodes[np.argsort(new_nodes % blocks)])
    query_idx = np.repeat(
        np.arange(len(candidates)), np.fromiter(map(len, candidates), int)
    )
    nodes = np.concatenate([nodes[:0], *candidates])
    starts = run_starts(query_idx, nodes % blocks)
    requests = (
        beams.select(["node", "vector", "floor"])
        .take(query_idx[starts])
        .append_column("target", [nodes[starts]])
    )
    return requests.append_column(
        "wanted", as_binary(nodes, np.append(starts, len(nodes)))
    )


def answer_requests(size: int, requests: pa.Table, members: pa.Table) -> pa.Table:
    """Score the requested nodes in a block, and propose each query's top ``size`` matches above its threshold."""
    nodes = members["node"].to_numpy()
    vectors = _to_matrix(members["vector"])
    candidates, offsets = flatten_bytes(requests["wanted"])
    candidates = candidates.view(np.int64)
    offsets = offsets // 8
    row_idx = _find_positions(candidates, nodes)
    scores = np.empty(len(candidates))
    thresholds = np.nextafter(requests["floor"].to_numpy(), np.inf)
    for index, (query, (start, end)) in enumerate(
        zip(_to_matrix(requests["vector"]), pairwise(offsets))
    ):
        scores[start:end] = vectors.take(row_idx[start:end], axis=0) @ query
        if end - start > size:
            thresholds[index] = max(
                thresholds[index], np.sort(scores[start:end])[-size]
            )
    top_idx = np.flatnonzero(scores >= np.repeat(thresholds, np.diff(offsets)))
    query_ids = requests["node"].to_numpy()[
        np.searchsorted(offsets, top_idx, "right") - 1
    ]
    return _build_proposals(query_ids, candidates[top_idx], scores[top_idx])


def best_scores(size: int, queries: pa.Table, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each query's top ``size`` scores against ``rows`` by brute force. Self-matches score ``-inf``."""
    scores = _to_matrix(queries["vector"]) @ _to_matrix(rows["vector"]).T
    scores[queries["id"].to_numpy()[:, None] == rows["id"].to_numpy()] = -np.inf
    top_scores = np.sort(scores, axis=1)[:, -size:]
    offsets = np.arange(len(top_scores) + 1) * top_scores.shape[1]
    return pa.record_batch(
        {
            "query_id": queries["id"].to_numpy(),
            "scores": as_lists(top_scores.ravel(), offsets),
        }
    )


def _find_positions(lookup_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return pc.index_in(lookup_ids, pa.array(nodes)).to_numpy()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = flatten_lists(vectors)[0].astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _top_k_indices(
    src: np.ndarray, dst: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the indices of each source's top ``size`` distinct edges, ordered by source and descending score.

    ``src`` and ``dst`` must be small integers because each pair is packed into one 64-bit key.
    """
    edge_keys = src.astype(np.int64) << 32 | dst
    edge_order = np.argsort(edge_keys)
    distinct_idx = np.minimum.reduceat(edge_order, run_starts(edge_keys[edge_order]))
    score_order = distinct_idx[np.argsort(-scores[distinct_idx])]
    rank_keys = np.sort(
        src[score_order].astype(np.int64) << 32 | np.arange(len(score_order))
    )
    return score_order[
        rank_keys[positions_within_runs(np.bincount(rank_keys >> 32)) < size]
        & 0xFFFFFFFF
    ]


def _build_proposals(src: np.ndarray, dst: np.ndarray, scores: np.ndarray) -> pa.Table:
    offsets = np.append(run_starts(src), len(src))
    return pa.table(
        {
            "node": src[offsets[:-1]],
            "links": as_binary(dst, offsets),
            "scores": as_binary(scores, offsets),
        }
    )
