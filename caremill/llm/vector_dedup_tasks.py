"""Configuration and executor-side functions for :mod:`caremill.llm.vector_dedup`."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caremill.llm.arrays import iter_lists, field, to_list_array, unnest
from caremill.llm.vectors import to_unit_vectors

Batches = Iterator[pa.RecordBatch]

EDGES_SCHEMA = "node long, other long, score double"
COUNTS_SCHEMA = "node long, linked long"

# Used in place of a cosine similarity to flag a node as crowded. The edge points to a node in the same component.
CROWDED_SENTINEL = 2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Vectors are linked at a cosine similarity of at least ``threshold``. Other settings affect only cost and recall.

    Neighbour lists start with capacity ``neighbours``, and a node with ``max_neighbours`` links is flagged as crowded.
    Each seeding round uses ``orderings`` random projections, split into leaves of ``leaf_rows``. Iteration stops when
    recall on a sample of ``audit_rows`` nodes reaches ``recall`` and the fraction of new links in a step is at most
    ``tolerance``, or after ``max_steps``.
    """

    threshold: float
    neighbours: int = 6
    max_neighbours: int = 48
    orderings: int = 12
    leaf_rows: int = 256
    recall: float = 0.99
    audit_rows: int = 2048
    tolerance: float = 0.01
    max_steps: int = 12
    tile_rows: int = 1024
    seed: int = 0


def unit_vectors(embeddings: pa.Array) -> pa.Array:
    return to_list_array(to_unit_vectors(embeddings), np.float64)


def hyperplane_codes(
    config: NNDescentConfig, step: int, embeddings: pa.Array
) -> pa.Array:
    """Return 64 sign bits per vector and ordering. The hyperplanes do not depend on the batch's vector dimension."""
    vectors = to_unit_vectors(embeddings)
    planes = np.random.default_rng([config.seed, step]).normal(
        size=(vectors.shape[1], config.orderings, 64)
    )
    codes = [
        np.packbits(vectors @ planes[:, ordering] > 0, axis=1)
        for ordering in range(config.orderings)
    ]
    return to_list_array(np.hstack(codes).view(np.int64), np.int64)


def proposals(config: NNDescentConfig, batches: Batches) -> Batches:
    """Run a local join on each group and yield candidate edges that could improve its members' neighbour lists."""
    for batch in batches:
        members, offsets = unnest(batch["members"])
        vectors = to_unit_vectors(members.field("embedding"))
        nodes, *states = (
            field(members, name) for name in ("node", "floor", "crowded", "fresh")
        )
        candidates = []
        for start, end in zip(offsets, offsets[1:]):
            rows, columns, scores = _local_join(
                config, *(array[start:end] for array in (vectors, nodes, *states))
            )
            candidates.append((start + rows, nodes[start + columns], scores))
        rows, targets, scores = map(np.concatenate, zip(*candidates))
        known, known_offsets = unnest(members.field("known").take(rows))
        candidate_indices = np.repeat(np.arange(len(rows)), np.diff(known_offsets))
        is_new = np.ones(len(rows), bool)
        is_new[candidate_indices[known.to_numpy() == targets[candidate_indices]]] = (
            False
        )
        is_new |= scores == CROWDED_SENTINEL
        yield pa.record_batch(
            {
                "node": nodes[rows][is_new],
                "other": targets[is_new],
                "score": scores[is_new],
            }
        )


def _local_join(
    config: NNDescentConfig,
    vectors: np.ndarray,
    nodes: np.ndarray,
    min_scores: np.ndarray,
    crowded: np.ndarray,
    fresh: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each member's links, plus its nearest neighbours unless the pair was already compared in this group.

    A crowded member instead gets a single sentinel edge to the root of its component.
    """
    cosines = np.where(nodes[:, None] != nodes, vectors @ vectors.T, -np.inf)
    linked = cosines >= config.threshold
    n_links = linked.sum(axis=1)
    crowded = crowded | (n_links >= config.max_neighbours)
    k = min(config.neighbours, len(nodes))
    in_top_k = (cosines >= np.partition(cosines, -k)[:, -k, None]) & (
        cosines > min_scores[:, None]
    )
    rows, columns = np.nonzero(
        (linked | in_top_k & (fresh[:, None] | fresh)) & ~crowded[:, None]
    )
    scores = cosines[rows, columns]
    if len(sentinel_rows := np.flatnonzero(crowded & (n_links > 0))):
        rows = np.append(rows, sentinel_rows)
        columns = np.append(columns, _find_component_roots(linked)[sentinel_rows])
        scores = np.append(scores, np.full(len(sentinel_rows), CROWDED_SENTINEL))
    return rows, columns, scores


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    return roots


def true_links(config: NNDescentConfig, sample: pa.Table, batches: Batches) -> Batches:
    """Count each sampled node's links to the nodes in this partition by brute force."""
    query_nodes = sample["node"].to_numpy()
    scopes = sample["scope"].to_numpy()
    queries = to_unit_vectors(sample["embedding"])
    counts = np.zeros(len(query_nodes), np.int64)
    for batch in batches:
        for start in range(0, len(batch), config.tile_rows):
            tile = batch.slice(start, config.tile_rows)
            comparable = (scopes[:, None] == tile["scope"].to_numpy()) & (
                query_nodes[:, None] != tile["node"].to_numpy()
            )
            cosines = queries @ to_unit_vectors(tile["embedding"], queries.shape[1]).T
            counts += (comparable & (cosines >= config.threshold)).sum(axis=1)
    yield pa.record_batch(
        {"node": query_nodes[counts > 0], "linked": counts[counts > 0]}
    )


def tile_links(config: NNDescentConfig, batches: Batches) -> Batches:
    """Sum each node's link weights per tile pair: within the tile for a self-pair, otherwise across the two tiles."""
    for batch in batches:
        same_tile = batch["low"].to_numpy() == batch["high"].to_numpy()
        for is_self_pair, members in zip(same_tile, iter_lists(batch["members"])):
            tiles, nodes, weights = (
                field(members, name) for name in ("tile", "node", "weight")
            )
            vectors = to_unit_vectors(members.field("embedding"))
            comparable = (
                nodes[:, None] != nodes if is_self_pair else tiles[:, None] != tiles
            )
            linked = comparable & (vectors @ vectors.T >= config.threshold)
            yield pa.record_batch(
                {"node": nodes, "linked": np.where(linked, weights, 0).sum(axis=1)}
            )


def within_reach(config: NNDescentConfig, batches: Batches) -> Batches:
    """For each dense cluster (``crowd``), yield the nodes of other components that triangle-inequality pruning keeps.

    Each pair of dense clusters is compared only once.
    """
    for batch in batches:
        for balls, members in zip(
            iter_lists(batch["ones"]), iter_lists(batch["others"])
        ):
            cluster_ids = field(balls, "node")
            centres = to_unit_vectors(balls.field("centre"))
            nodes, components, crowded = (
                field(members, name) for name in ("node", "component", "crowded")
            )
            max_angle = (
                np.arccos(field(balls, "rim").clip(-1, 1))
                + np.arccos(config.threshold)
                + 1e-6
            )
            cosines = (
                centres
                @ to_unit_vectors(members.field("embedding"), centres.shape[1]).T
            )
            pruned = cosines < np.cos(max_angle.clip(max=np.pi))[:, None] - 1e-9
            comparable = np.where(
                crowded,
                cluster_ids[:, None] < components,
                cluster_ids[:, None] != components,
            )
            rows, columns = np.nonzero(comparable & ~pruned)
            yield pa.record_batch({"crowd": cluster_ids[rows], "node": nodes[columns]})


def bridges(config: NNDescentConfig, batches: Batches) -> Batches:
    """Compare a tile of a dense cluster with a tile of external nodes and yield one edge per linked component."""
    for batch in batches:
        for cluster_id, members, candidates in zip(
            batch["crowd"].to_numpy(),
            iter_lists(batch["ones"]),
            iter_lists(batch["others"]),
        ):
            vectors = to_unit_vectors(members.field("embedding"))
            linked = (
                vectors
                @ to_unit_vectors(candidates.field("embedding"), vectors.shape[1]).T
                >= config.threshold
            )
            components = np.unique(field(candidates, "component")[linked.any(axis=0)])
            yield pa.record_batch(
                {"a": np.full(len(components), cluster_id), "b": components}
            )
