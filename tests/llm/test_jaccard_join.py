from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from caremill.crosscheck import load_statement
from caremill.llm import jaccard_tasks, queries
from caremill.llm.jaccard_join import JaccardJoin, deduplicate_documents
from caremill.llm.parity_sketch import Sketcher
from caremill.llm.shingles import splitmix64, shingle_set, shingle_sets
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    find_connected_components,
)
from tests.support import to_multiset, make_df, rows_of


def compute_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def build_edge_case_corpus() -> list[str | None]:
    """Build clusters straddling the threshold, a long chain, prefixes, templated texts, duplicates and edge cases."""
    rng, texts = random.Random(1), []
    for length in (6, 25, 60, 140, 400):
        base = generate_words(rng, length)
        for _ in range(30):
            edited = list(base)
            for _ in range(rng.randint(0, 1 + length // 30)):
                edited[rng.randrange(length)] = generate_words(rng, 1)[0]
            texts.append(edited)
    chain_words = generate_words(rng, 260)
    prefix_words = generate_words(rng, 100)
    template = generate_words(rng, 60)
    texts += [chain_words[start : start + 80] for start in range(0, 180, 5)]
    texts += [
        prefix_words[:length]
        for length in (
            1,
            2,
            3,
            4,
            5,
            9,
            10,
            11,
            20,
            23,
            27,
            28,
            33,
            40,
            46,
            54,
            63,
            75,
            87,
            100,
        )
    ]
    texts += [template + generate_words(rng, rng.randint(3, 14)) for _ in range(50)]
    texts += [generate_words(rng, rng.randint(1, 200)) for _ in range(40)]
    corpus = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["One  TWO", "one\ttwo", "É a", "é a", "a\xa0b", "a b"]
    )
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("width", "threshold", "tile_rows"), [(4, "0.85", 2048), (5, "0.8", 6)]
)
def test_components_and_edges_match_brute_force(spark, width, threshold, tile_rows):
    texts = build_edge_case_corpus()
    sets = [compute_shingles(text, width) for text in texts]
    edges = brute_force_similar_pairs(sets, threshold)
    join = JaccardJoin.of(documents(texts), width, float(threshold), tile_rows)

    components = find_connected_components(range(len(texts)), edges)
    assert rows_of(join.components()) == to_multiset(
        (n, len(sets[n]), root) for n, root in components.items()
    )
    rep_ids = {
        n: sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    }
    assert rows_of(join.representatives()) == to_multiset(rep_ids.items())
    rep_edges = [
        (a, b, similarity)
        for (a, b), similarity in edges.items()
        if (rep_ids[a], rep_ids[b]) == (a, b)
    ]
    assert rows_of(join.links()) == to_multiset(rep_edges)
    assert len(rep_edges) > 100


@settings(deadline=None)
@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)), st.integers(0, 12))
def test_sketch_hamming_distance_is_bounded_by_symmetric_difference(left, right, band):
    sketcher = Sketcher.for_threshold(0.85)
    hashed = [
        splitmix64(np.array(sorted(values), np.uint64)) for values in (left, right)
    ]
    assert np.bitwise_count(
        np.bitwise_xor(*(sketcher.bits(hashes, band) for hashes in hashed))
    ).sum() <= len(left ^ right)
    assert np.not_equal(
        *(sketcher.signatures(hashes, band) for hashes in hashed)
    ).sum() <= len(left ^ right)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_sql_and_python_band_counts_match(spark, threshold):
    sketcher = Sketcher.for_threshold(threshold)
    band_counts = spark.range(1, 3000).select("id", sketcher.band_count(col("id")))
    assert rows_of(band_counts) == to_multiset(
        (size, len(sketcher.bands(size))) for size in range(1, 3000)
    )


def test_row_count_is_linear_in_near_duplicate_cluster_size(spark):
    rng = random.Random(2)
    base = generate_words(rng, 150)
    cluster = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(1500)
    ]
    join = JaccardJoin.of(
        documents(cluster + [" ".join(generate_words(rng, 150)) for _ in range(500)]),
        4,
        0.85,
    )
    assert join.components().filter("component_id = 0").count() == 1500
    assert join.sets.count() == 1500
    assert join.members.count() < 15 * 1500


def test_unrelated_texts_at_band_upper_bound_are_not_candidates(spark):
    rng = random.Random(4)
    sketcher = Sketcher.for_threshold(0.8)
    max_set_size = (sketcher.band_starts[13] - 1) * 5 // 4
    footer = generate_words(rng, 200)
    texts = [
        " ".join(generate_words(rng, max_set_size + 4 - len(footer)) + footer)
        for _ in range(200)
    ]
    assert JaccardJoin.of(documents(texts), 5, 0.8).sets.count() == 0


def test_segments_are_packed_into_one_row_per_bucket():
    rng = random.Random(5)
    batch = pa.record_batch(
        {
            "doc_id": range(100),
            "text": [" ".join(generate_words(rng, 300)) for _ in range(100)],
        }
    )
    (segment_batch,) = jaccard_tasks.segments(
        Sketcher.for_threshold(0.8), 5, 7, iter([batch])
    )
    assert segment_batch["bucket"].to_pylist() == list(range(7))


def test_segments_are_serialised_as_binary_and_counted_across_batches():
    sketcher = Sketcher.for_threshold(0.8)
    text = " ".join(generate_words(random.Random(6), 300))
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id in (2**40, -(2**40))
    ]
    segment_table = pa.Table.from_batches(
        jaccard_tasks.segments(sketcher, 5, 1, iter(batches))
    )
    assert set(segment_table.schema.types[1:]) == {pa.binary()}
    shingles = shingle_set(text.encode(), 5)
    signatures = np.concatenate(
        [sketcher.signatures(shingles, band) for band in sketcher.bands(len(shingles))]
    )
    counts = (
        jaccard_tasks.tally(segment_table)
        .drop_null()
        .select(["signature", "doc_id", "n"])
        .to_pydict()
    )
    assert sorted(zip(*counts.values())) == [
        (sig, -(2**40), 2) for sig in sorted(signatures.view(np.int64))
    ]


def test_word_hash_depends_on_every_byte_but_not_on_adjacent_words():
    words = {
        "x" * before + char + "x" * after
        for before in range(42)
        for after in range(42 - before)
        for char in "xy\0\x1f!é"
    }
    words = sorted(words)
    word_hashes = np.concatenate(shingle_sets(pa.array(words), 1))
    assert len(set(word_hashes.tolist())) == len(words)
    for text_hashes in shingle_sets(
        pa.array([separator.join(words) for separator in " \t\n\v\f\r"]), 1
    ):
        assert text_hashes.tolist() == sorted(word_hashes.tolist())


def test_components_match_brute_force_with_many_buckets_and_batches(spark, monkeypatch):
    monkeypatch.setattr("caremill.llm.jaccard_join.BUCKET_TEXT_BYTES", 20_000)
    texts = build_edge_case_corpus()
    sets = [compute_shingles(text, 5) for text in texts]
    components = find_connected_components(
        range(len(texts)), brute_force_similar_pairs(sets, "0.8")
    )
    result = JaccardJoin.of(
        documents(texts).repartition(8, "doc_id"), 5, 0.8
    ).components()
    assert rows_of(result) == to_multiset(
        (n, len(sets[n]), root) for n, root in components.items()
    )


@pytest.mark.parametrize("width", [1, 5])
def test_batch_shingling_matches_per_text_shingling(width):
    for texts in (build_edge_case_corpus(), [None], ["two words"]):
        expected = [
            shingle_set((text or "").encode(), width).tolist() for text in texts
        ]
        assert [
            shingles.tolist()
            for shingles in shingle_sets(pa.array(texts, pa.string()), width)
        ] == expected


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr("caremill.llm.id_filter.MAX_BROADCAST_IDS", 0)
    text = " ".join(generate_words(random.Random(3), 100))
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (5, None),
        (6, None),
        (None, text),
        (8, "b"),
        (8, "b"),
    ]
    docs = make_df("doc_id long, text string", rows).withColumns(
        dict.fromkeys(["component_id", "size"], lit("mine"))
    )
    deduped_df = deduplicate_documents(docs)
    assert deduped_df.columns == docs.columns
    assert rows_of(deduped_df, "doc_id", "size") == to_multiset(
        (doc_id, "mine") for doc_id in (3, 5, 6, None, 8)
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin.of(make_df(DOCUMENT_SCHEMA, [])).components().count() == 0


def test_shingle_components_matches_duckdb(spark, data_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    result = queries.shingle_components(spark, data_dir)
    expected = conn.sql(load_statement("shingle_components"))
    assert result.dtypes == [(name, "bigint") for name in expected.columns]
    assert rows_of(result) == to_multiset(expected.fetchall())
