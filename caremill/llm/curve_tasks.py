"""Executor-side functions for :mod:`caremill.llm.curve_index`."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from caremill.llm.arrays import field, to_list_array, unnest
from caremill.llm.hilbert import HilbertCurves
from caremill.llm.vectors import to_unit_vectors

Batches = Iterator[pa.RecordBatch]
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

HITS_SCHEMA = "query_id long, vec_id long, score double"

# Number of vectors scored at once in a brute-force scan, and number of hits a task buffers before reducing them.
_SCAN_ROWS = 512
_HITS_PER_FLUSH = 500_000


def keys(curves: HilbertCurves, embeddings: pa.Array) -> pa.Array:
    return to_list_array(
        curves.keys(to_unit_vectors(embeddings, len(curves.centre))), np.int64
    )


def scan_all(
    query_ids: np.ndarray, queries: np.ndarray, k: int, batches: Batches
) -> Batches:
    """Find the ``k`` nearest neighbours of a small set of queries among all vectors in this partition."""
    chunks = (
        batch.slice(start, _SCAN_ROWS)
        for batch in batches
        for start in range(0, len(batch), _SCAN_ROWS)
    )
    blocks = (
        (
            chunk["vec_id"].to_numpy(),
            to_unit_vectors(chunk["embedding"], queries.shape[1]),
        )
        for chunk in chunks
    )
    return _reduce_hits(
        (_find_nearest(query_ids, queries, *block, k) for block in blocks), k
    )


def scan_blocks(width: int, k: int, batches: Batches) -> Batches:
    """Find each query's ``k`` nearest neighbours among the blocks it probes in this partition."""

    def unpack_vectors(list_array: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows, offsets = unnest(list_array)
        ids = field(rows, "vec_id")
        unit_vectors = to_unit_vectors(rows.field("embedding"), width)
        return (
            (ids[start:end], unit_vectors[start:end])
            for start, end in zip(offsets, offsets[1:])
        )

    cogroups = (
        pair
        for batch in batches
        for pair in zip(
            unpack_vectors(batch["queries"]), unpack_vectors(batch["vectors"])
        )
    )
    return _reduce_hits(
        (_find_nearest(*query_batch, *block, k) for query_batch, block in cogroups), k
    )


def _find_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Hits:
    """Return the top candidates for each query, excluding its own id.

    Rounding in a matrix product depends on position, so candidates are rescored pairwise to make duplicates tie exactly.
    """
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, queries @ vectors.T, -np.inf)
    n_candidates = min(k + len(ids) - len(np.unique(ids)), len(ids))
    rows, columns = np.nonzero(
        not_self
        & (
            approx_scores
            >= np.partition(approx_scores, -n_candidates)[:, -n_candidates, None]
            - 1e-12
        )
    )
    return query_ids[rows], ids[columns], (queries[rows] * vectors[columns]).sum(axis=1)


def _reduce_hits(hits: Iterable[Hits], k: int) -> Batches:
    buffer, n_buffered = [], 0
    for block_hits in hits:
        buffer.append(block_hits)
        n_buffered += len(block_hits[0])
        if n_buffered >= _HITS_PER_FLUSH:
            yield _select_top_k(buffer, k)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _select_top_k(buffer, k)


def _select_top_k(hits: list[Hits], k: int) -> pa.RecordBatch:
    """Return the ``k`` highest-scoring distinct ids for each query, breaking ties by the smaller id."""
    query_ids, ids, scores = map(np.concatenate, zip(*hits))
    order = np.lexsort((ids, -scores, query_ids))
    order = order[
        np.concatenate(
            [[True], (np.diff(query_ids[order]) != 0) | (np.diff(ids[order]) != 0)]
        )
    ]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[order], "vec_id": ids[order], "score": scores[order]}
    )
