from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from caremill.llm import queries
from caremill.llm.curve_index import CurveIndex
from caremill.llm.hilbert import hilbert_keys
from tests.llm.support import embeddings
from tests.support import to_multiset, make_df, rows_of


def compute_recall(neighbours: list, vectors: np.ndarray, k: int) -> float:
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert all(
        row.score
        == pytest.approx(normalised[row.query_id] @ normalised[row.vec_id], abs=1e-12)
        for row in neighbours
    )
    ground_truth = set()
    for query_id in {row.query_id for row in neighbours}:
        ranking = np.argsort(
            -(normalised * normalised[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranking[ranking != query_id][:k]
        }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        ground_truth
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_reach_target_recall_with_small_radius(spark):
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.normal(size=(400, 48)), 20, axis=0)
        + 0.35 * rng.normal(size=(8000, 48))
        + 2
    )
    df = embeddings(vectors, [0] * len(vectors))
    result = CurveIndex.build(df, curves=8, block_rows=32).search(
        df.filter("vec_id % 20 = 0"), 5, audit_queries=100
    )
    assert result.radius <= 2
    assert result.recall >= 0.9
    assert compute_recall(result.neighbours.collect(), vectors, 5) >= 0.9


def test_radius_grows_until_random_vectors_reach_target_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 64))
    df = embeddings(vectors, [0] * len(vectors))
    index = CurveIndex.build(df, block_rows=16)
    query_df = df.filter("vec_id % 10 = 0")
    assert (
        compute_recall(index.search_within(query_df, 5, radius=1).collect(), vectors, 5)
        < 0.8
    )
    assert (
        compute_recall(
            index.search(query_df, 5, audit_queries=128).neighbours.collect(),
            vectors,
            5,
        )
        >= 0.9
    )


def test_duplicate_vectors_span_blocks_and_ties_break_by_id(spark, monkeypatch):
    monkeypatch.setattr("caremill.llm.curve_index._QUERIES_PER_PACK", 16)
    vectors = np.random.default_rng(2).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    df = embeddings(vectors, [0] * len(vectors))
    index = CurveIndex.build(df, curves=4, block_rows=16)
    assert (
        index.places.groupBy("curve", "block").count().agg(F.max("count")).first()[0]
        == 16
    )
    neighbours_df = index.search_within(
        df.filter("vec_id % 3 = 0 AND vec_id > 10"), 3, radius=1
    )
    expected = [
        (query_id, rank, 3 * (rank - 1))
        for query_id in range(12, 900, 3)
        for rank in (1, 2, 3)
    ]
    assert rows_of(neighbours_df, "query_id", "rank", "vec_id") == to_multiset(expected)


def test_near_duplicates_are_ranked_by_exact_cosine_similarity(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3600, 64))
    vectors[::3] = vectors[0] + 1e-4 * rng.normal(size=(1200, 64))
    df = embeddings(vectors, [0] * len(vectors))
    index = CurveIndex.build(df, curves=4)
    query_df = df.filter("vec_id % 120 = 0")
    assert (
        compute_recall(
            index.search_within(query_df, 5, radius=15).collect(), vectors, 5
        )
        == 1
    )
    assert (
        compute_recall(index.search(query_df, 5).neighbours.collect(), vectors, 5)
        >= 0.95
    )


def test_radius_doubles_until_min_recall_is_met(spark):
    vectors = np.random.default_rng(4).normal(size=(256, 64))
    df = embeddings(vectors, [0] * len(vectors))
    result = CurveIndex.build(df, curves=1, block_rows=8).search(
        df, 5, recall=0, min_recall=1
    )
    assert result.recall == 1
    assert compute_recall(result.neighbours.collect(), vectors, 5) == 1


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1.0, 0.0]),
        (11, [0.0, 2.0]),
        (12, [3.0]),
        (12, [3.0]),
        (None, [1.0, 1.0]),
    ]
    df = make_df("vec_id long, embedding array<float>", rows).withColumns(
        dict.fromkeys(["rank", "key"], lit("mine"))
    )
    expected = [
        (10, 1, 12, 1),
        (10, 2, 11, 0),
        (11, 1, 10, 0),
        (11, 2, 12, 0),
        (12, 1, 10, 1),
        (12, 2, 11, 0),
    ]
    assert rows_of(CurveIndex.build(df).search(df, 5).neighbours) == to_multiset(
        expected
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        CurveIndex.build(embeddings([], []))
        .search(embeddings([[1.0, 2.0]], [0]), 5)
        .neighbours.count()
        == 0
    )


def test_nearest_embeddings_returns_five_neighbours_with_exact_scores(spark, data_root):
    result = queries.nearest_embeddings(spark, str(data_root / "sf0.1"))
    table = (
        spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
        .toArrow()
        .sort_by("vec_id")
    )
    assert result.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert rows_of(result, "query_id", "rank") == to_multiset(
        product(range(0, table.num_rows, 50), range(1, 6))
    )
    assert (
        compute_recall(result.collect(), np.array(table["embedding"].to_pylist()), 5)
        >= 0.9
    )
