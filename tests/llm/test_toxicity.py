from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from caremill.llm import queries
from caremill.llm.segments import find_maximal_segments
from caremill.llm.toxicity import GumbelNullModel, ToxicityModel
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
)
from tests.support import make_df, collect_sorted_values

# Synthetic insults used as toxic terms in these tests.
INSULTS = ["grumpwit", "snerd", "blartface", "zounderkite"]
LABEL_SCHEMA = "doc_id long, toxic int"


def brute_force_best_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, -a)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, neg_length, neg_start = max(candidates, default=(0, 0, 0))
    if score <= 0:
        return []
    a, b = -neg_start, -neg_start - neg_length
    return [
        *brute_force_best_segments(scores, start, a),
        (a, b, score),
        *brute_force_best_segments(scores, b, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores)) == brute_force_best_segments(
        scores, 0, len(scores)
    )


def test_segment_scan_runs_in_linear_time_on_descending_sawtooth():
    assert len(find_maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


def test_p_values_of_clean_texts_are_calibrated_at_any_length():
    rng = np.random.default_rng(0)

    def sample_segment_scores(length: int) -> np.ndarray:
        scores = np.where(
            rng.random(length) < 0.002, 1 + rng.exponential(1.5, length), -0.3
        )
        return np.array([segment.score for segment in find_maximal_segments(scores)])

    null_model = GumbelNullModel.fit(
        sample_segment_scores(2_000_000), 2_000_000, significance=0.05
    )
    for length in (3_000, 30_000):
        false_positive_rate = np.mean(
            [
                (
                    null_model.p_values(sample_segment_scores(length), length) <= 0.05
                ).any()
                for _ in range(500)
            ]
        )
        assert 0.02 < false_positive_rate < 0.08


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model on a corpus with 300 near-duplicates of one toxic text, all containing the harmless word "teapot"."""
    rng, texts = random.Random(0), []
    for n in range(600):
        words = generate_words(rng, 120)
        if n % 6 == 0:
            words[10:100:30] = rng.sample(INSULTS, 3)
        texts.append(" ".join(words))
    duplicated_text = " ".join([*generate_words(rng, 150), "teapot", *INSULTS])
    texts += [f"{duplicated_text} {n}" for n in range(300)]
    labels = [(n, int(n % 6 == 0 or n >= 600)) for n in range(900)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (6, 1),
    ]
    return ToxicityModel.fit(
        documents(texts + EDGE_CASE_TEXTS),
        make_df(LABEL_SCHEMA, labels + [(900, 1), (901, 0)]),
    )


def test_lexicon_ranks_insults_first_and_ignores_near_duplicates(model):
    """Allow up to two false positives, since a few of the 3,000 harmless words may correlate with toxicity by chance."""
    ranking = sorted(
        model.lexicon.log_odds, key=model.lexicon.log_odds.get, reverse=True
    )
    assert set(ranking[:4]) == set(INSULTS)
    assert "teapot" not in ranking and len(ranking) <= 6


def test_flags_unseen_inflections_but_not_harmless_words_with_the_same_stem(spark):
    """Each synthetic inflection occurs only once, and "snerkel" occurs only in a few clean texts."""
    rng, texts = random.Random(0), []
    for n in range(400):
        words = generate_words(rng, 100)
        if n % 5 == 0:
            words[10:100:30] = [f"snerd{n}{suffix}" for suffix in "abc"]
        elif n % 50 == 1:
            words[10] = "snerkel"
        texts.append(" ".join(words))
    fitted_model = ToxicityModel.fit(
        documents(texts),
        make_df(LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(400)]),
    )
    docs_df = documents(
        ["you snerdy snerdish snerds", "a snerkel, a snerkel and a snerkel"]
    )
    assert collect_sorted_values(fitted_model.keep_clean(docs_df), "doc_id") == [1]
    assert "snerkel" in fitted_model.lexicon.harmless


def test_locates_all_toxic_passages_in_long_text(model):
    filler = " ".join(generate_words(random.Random(1), 30_000))
    text = f"🙂 {filler} Snerd, you GRUMPWIT! {filler} blartface and zounderkite"
    (row,) = model.score(documents([text])).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Snerd, you GRUMPWIT",
        "blartface and zounderkite",
    ]
    assert row.score > 0.9


def test_edge_case_texts_are_clean_and_schema_is_preserved(model):
    docs_df = documents(
        [*EDGE_CASE_TEXTS, "a teapot", "snerd grumpwit blartface"]
    ).withColumn("score", lit("mine"))
    assert all(
        0 <= score <= 1
        for score in collect_sorted_values(model.score(docs_df), "score")
    )
    clean_df = model.keep_clean(docs_df.union(docs_df))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(clean_df, "doc_id") == sorted(
        list(range(len(EDGE_CASE_TEXTS) + 1)) * 2
    )
    assert "Exchange" not in get_executed_plan(clean_df)


@pytest.mark.parametrize("texts", [[], ["some text", "another text"]])
def test_flags_nothing_without_toxic_labels(spark, texts):
    fitted_model = ToxicityModel.fit(documents(texts), make_df(LABEL_SCHEMA, [(0, 0)]))
    assert fitted_model.keep_clean(documents(["snerd grumpwit"])).count() == 1
    assert fitted_model.score(make_df(DOCUMENT_SCHEMA, [])).count() == 0


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    scores_df = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    rows = scores_df.join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id"
    ).collect()
    assert scores_df.dtypes[:4] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )
