from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, upper, when

from caremill.llm import queries
from caremill.llm.quality import QualityModel
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
)
from tests.support import make_df, rows_of, collect_sorted_values

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a synthetic corpus and its labels, with low-quality text in the odd-numbered sources.

    Only sources 0 and 1 are labelled, so the "#" noise in sources 3 and 5 never appears in the labelled data.
    """
    rng, rows = random.Random(0), []
    for n in range(1800):
        source = n % 6
        text = " ".join(generate_words(rng, rng.randint(60, 90)))
        if source % 2:
            text = (
                text.replace("a", "#")
                if source > 1 and rng.random() < 0.03
                else text.upper()
            )
        rows.append((n, text, "en", f"site{source}", len(text)))
    return make_df(DOCUMENT_SCHEMA, rows), make_df(
        LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(600) if n % 6 < 2]
    )


@pytest.fixture(scope="module")
def model(corpus) -> QualityModel:
    return QualityModel.fit(*corpus, exchanges=6, confidence=0.9, pseudo_weight=5)


def test_co_training_generalizes_to_unlabelled_sources_and_noise(corpus, model):
    def compute_errors(fitted_model: QualityModel) -> tuple[float, float]:
        scored_df = fitted_model.score(corpus[0]).filter("doc_id % 6 > 1")
        true_label = 1 - col("doc_id") % 2
        unseen_noise_score = when(col("text").contains("#"), col("content_score"))
        return scored_df.agg(
            avg(F.abs(col("metadata_score") - true_label)), avg(unseen_noise_score)
        ).first()

    baseline_errors = compute_errors(QualityModel.fit(*corpus, exchanges=0))
    co_trained_errors = compute_errors(model)
    assert baseline_errors[0] > 0.3 and baseline_errors[1] > 0.5
    assert co_trained_errors[0] < 0.1 and co_trained_errors[1] < 0.5
    assert all(count > 0 for count in model.pseudo_labels[-1])


def test_edge_case_rows_get_valid_scores_and_schema_is_preserved(model):
    edge_case_df = documents(EDGE_CASE_TEXTS).union(
        make_df(
            DOCUMENT_SCHEMA, [(None, None, None, None, None), (1, "x", "", "", -5)] * 2
        )
    )
    docs_df = edge_case_df.withColumns(
        dict.fromkeys(["score", "label", "views"], lit("mine"))
    )
    scores = collect_sorted_values(model.score(docs_df), "score")
    assert len(scores) == len(EDGE_CASE_TEXTS) + 4 and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert filtered_df.count() == sum(score >= 0.5 for score in scores)
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_features_are_reused_for_training_corpus_and_recomputed_for_modified_corpus(
    corpus, model
):
    modified_df = corpus[0].withColumn("text", upper("text"))
    for docs_df, expect_recompute in ((corpus[0], False), (modified_df, True)):
        filtered_df = model.keep_good(docs_df)
        assert ("ArrowEvalPython" in get_executed_plan(filtered_df)) == expect_recompute
        assert rows_of(filtered_df) == rows_of(
            model.score(docs_df).filter("score >= 0.5").select(*docs_df.columns)
        )
    assert model.keep_good(corpus[0], threshold=0).count() == 1800


@pytest.mark.parametrize("doc_id", [None, 1200])
def test_drops_only_the_low_quality_row_when_its_id_is_null_or_duplicated(
    corpus, doc_id
):
    docs_df = corpus[0].union(
        corpus[0].filter("doc_id = 1").withColumn("doc_id", lit(doc_id).cast("long"))
    )
    fitted_model = QualityModel.fit(docs_df, corpus[1], exchanges=0)
    filtered_df = fitted_model.keep_good(docs_df).filter(
        col("doc_id").eqNullSafe(doc_id)
    )
    assert collect_sorted_values(filtered_df, "source") == (["site0"] if doc_id else [])


@pytest.mark.parametrize("labels", [[], [(0, 1), (0, 1), (3, 1), (4, None), (None, 0)]])
def test_keeps_all_documents_without_negative_labels(spark, labels):
    docs_df = documents(EDGE_CASE_TEXTS)
    fitted_model = QualityModel.fit(docs_df, make_df(LABEL_SCHEMA, labels), exchanges=1)
    assert fitted_model.keep_good(docs_df).count() == len(EDGE_CASE_TEXTS)
    assert fitted_model.score(make_df(DOCUMENT_SCHEMA, [])).count() == 0


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in rows if row.quality]) > 0.97
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1
