from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from caremill.llm import queries
from caremill.llm.vector_dedup import NNDescentConfig, near_duplicates
from tests.llm.support import embeddings, find_connected_components
from tests.support import to_multiset, make_df, rows_of

SIMILARITY_THRESHOLD = 0.93


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (unit(vectors) @ unit(vectors).T >= SIMILARITY_THRESHOLD) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), component_id, n == component_id)
        for n, component_id in components.items()
    ]


def test_pairs_chains_clusters_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(700, 32)))
    chain = [base_vectors[0]]
    for _ in range(25):
        chain.append(rotate_vectors(chain[-1], 0.95, rng))
    cluster_specs = [(1, 400, 0.96), (2, 30, 0.99), (7, 300, 0.99), (7, 60, 0.94)]
    clusters = [
        rotate_vectors(np.tile(base_vectors[n], (size, 1)), cosine, rng)
        for n, size, cosine in cluster_specs
    ]
    edge_cases = [
        rotate_vectors(base_vectors[10:60], 0.931, rng),
        rotate_vectors(base_vectors[60:110], 0.929, rng),
        np.tile(clusters[2][0], (90, 1)),
    ]
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            *clusters,
            *edge_cases,
            base_vectors[3:6] * 1e-3,
            base_vectors[120:130],
        ]
    )
    labels = np.where(np.arange(len(vectors)) < len(vectors) - 10, 0, 1)
    order = rng.permutation(len(vectors))

    result = near_duplicates(
        embeddings(vectors[order], labels[order].tolist()),
        NNDescentConfig(SIMILARITY_THRESHOLD, tile_rows=100),
        "label",
    )
    assert rows_of(result.vectors) == to_multiset(
        brute_force(vectors[order], labels[order])
    )
    assert result.recall == 1


def test_single_edge_merges_two_dense_clusters(spark):
    # Clusters are spaced along a circle so that only vectors with similar offset directions link across clusters.
    cluster_ids = np.repeat(np.arange(6), [1, 300, 300, 300, 300, 300])
    angles = cluster_ids * np.arccos(SIMILARITY_THRESHOLD)
    offsets = unit(np.random.default_rng(2).normal(size=(len(cluster_ids), 30)))
    offsets[[0, 400, 700, 1300]] = offsets[[50, 100, 500, 1000]]
    vectors = np.column_stack(
        [0.98 * np.cos(angles), 0.98 * np.sin(angles), np.sqrt(1 - 0.98**2) * offsets]
    )
    labels = (cluster_ids == 5).astype(int)

    config = NNDescentConfig(
        SIMILARITY_THRESHOLD,
        max_neighbours=12,
        orderings=3,
        leaf_rows=48,
        tile_rows=100,
    )
    result = near_duplicates(embeddings(vectors, labels.tolist()), config, "label")
    assert rows_of(result.vectors.filter("kept"), "vec_id") == to_multiset(
        [(0,), (901,), (1201,)]
    )
    assert rows_of(result.vectors) == to_multiset(brute_force(vectors, labels))


def test_nn_descent_recovers_neighbours_missed_by_poor_initialization(spark):
    rng = np.random.default_rng(1)
    vectors = rotate_vectors(
        np.repeat(unit(rng.normal(size=(8, 16))), 30, axis=0), 0.99, rng
    )
    embeddings_df = embeddings(vectors, [0] * len(vectors))
    poor_init_options = {"orderings": 2, "leaf_rows": 5, "neighbours": 3}
    with pytest.warns(UserWarning, match="audited links"):
        initial = near_duplicates(
            embeddings_df,
            NNDescentConfig(SIMILARITY_THRESHOLD, max_steps=1, **poor_init_options),
        )
    refined = near_duplicates(
        embeddings_df,
        NNDescentConfig(SIMILARITY_THRESHOLD, recall=0, **poor_init_options),
    )
    assert initial.recall < 0.3
    assert refined.recall > 0.95
    assert refined.vectors.agg(F.max("n_links")).first()[0] == 29


def test_invalid_vectors_and_null_labels_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    linked_rows = [
        (30, [1e300, 0.0], 1),
        (31, [1e-300], 1),
        (31, [1e-300], 1),
        (None, [1.0, 0.0], 1),
    ]
    embeddings_df = make_df(
        "vec_id long, embedding array<double>, label int", isolated_rows + linked_rows
    )
    conflicting_columns_df = embeddings_df.withColumns(
        dict.fromkeys(["scope", "node", "kept"], lit("mine"))
    )
    expected = [(n, 0, n, True) for n, _, _ in isolated_rows] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert rows_of(
        near_duplicates(
            conflicting_columns_df, NNDescentConfig(SIMILARITY_THRESHOLD), "label"
        ).vectors
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates(
            embeddings([], []), NNDescentConfig(SIMILARITY_THRESHOLD), "label"
        ).vectors.count()
        == 0
    )


def test_query_returns_one_row_per_vector(spark, small_data_dir):
    result_df = queries.embedding_duplicates(spark, small_data_dir)
    table = (
        spark.read.parquet(f"{small_data_dir}/embeddings.parquet")
        .toArrow()
        .sort_by("vec_id")
    )
    expected = brute_force(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy()
    )
    assert result_df.dtypes[:4] == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert rows_of(result_df, *result_df.columns[:4]) == to_multiset(expected)
