from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from caremill.llm.corpus import table
from caremill.llm.runtime import save
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
)
from tests.llm.test_jaccard_join import compute_shingles, brute_force_similar_pairs
from tests.support import make_df


@pytest.fixture(scope="module")
def results(spark, small_data_dir) -> dict[str, list]:
    """Collect each stage's output for the test documents plus edge cases, duplicates and a conflicting column name."""
    base_df = table(spark, small_data_dir, "documents")
    edge_case_df = documents(EDGE_CASE_TEXTS, first_id=10_000).union(
        make_df(DOCUMENT_SCHEMA, [(None, None, None, None, None)])
    )
    docs = (
        base_df.union(base_df.filter("doc_id < 5"))
        .union(edge_case_df)
        .withColumn("score", lit("mine"))
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = save(stage(spark, docs, small_data_dir))
        assert docs.dtypes == input_dtypes or name == "bpe"
        results[name] = docs.collect()
    return results


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_filters_keep_clean_documents_and_drop_most_others(results, small_data_dir):
    labels = pq.read_table(f"{small_data_dir}/labels.parquet").to_pylist()
    low_quality_ids = {row["doc_id"] for row in labels if not row["quality"]}
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]} - low_quality_ids
    clean_ids = {row["doc_id"] for row in labels} - low_quality_ids - toxic_ids
    assert (
        len(low_quality_ids & ids(results["quality"]).keys())
        <= len(low_quality_ids) / 5
    )
    assert len(toxic_ids & ids(results["toxicity"]).keys()) < len(toxic_ids)
    assert len(clean_ids & ids(results["toxicity"]).keys()) >= 0.97 * len(clean_ids)


def test_deduplication_keeps_one_document_per_component(results):
    rows = sorted(
        (row for row in results["toxicity"] if row.doc_id is not None),
        key=lambda row: row.doc_id,
    )
    edges = brute_force_similar_pairs(
        [compute_shingles(row.text, 5) for row in rows], "0.8"
    )
    expected_ids = {
        rows[root].doc_id
        for root in find_connected_components(range(len(rows)), edges).values()
    }
    assert edges
    assert ids(
        [row for row in results["near_duplicates"] if row.doc_id is not None]
    ) == Counter(expected_ids)


def test_mix_resamples_documents_and_every_row_is_encoded(results):
    assert set(results["mix"]) < set(results["near_duplicates"])
    assert max(ids(results["mix"]).values()) in (2, 3)
    assert ids(results["bpe"]) == ids(results["mix"])
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.ids) for row in results["bpe"]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_df(DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df("doc_id long, quality int, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_interrupted_build_resumes_from_failed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    documents(["one", "two", "three"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        fail_on_first_run = assert_true(
            (col("doc_id") < 2) | lit(stage_calls.count("second") > 1), "stopped"
        )
        return docs.filter(fail_on_first_run.isNull()).filter("doc_id > 1")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    argv = [str(tmp_path), str(tmp_path / "built")]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    assert not (tmp_path / "built" / "second").exists()
    for _ in range(2):
        capsys.readouterr()
        corpus_pipeline.main(argv)
        assert capsys.readouterr().out == "first: 2 rows\nsecond: 1 rows\n"
    assert stage_calls == ["first", "second", "second"]
