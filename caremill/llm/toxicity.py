"""Detect toxic passages by maximum-scoring segment search and estimate the probability that a document is toxic.

Words are scored by their log-odds, and one linear scan finds every maximal segment. Long clean texts reach high scores
by chance, so segments are tested against the extreme-value distribution of Karlin and Altschul (PNAS, 1990): ``n``
clean words contain about ``rate * n * exp(-decay * score)`` segments that score at least as high. The significant
segments are summed into a document-level evidence score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    posexplode,
    struct,
)
from xxhash import xxh3_64_intdigest

from caremill.llm.arrays import to_numpy_arrays, to_list_array, to_utf8_bytes
from caremill.llm.labels import sample_labels
from caremill.llm.logistic import calibrate, sigmoid
from caremill.llm.runtime import apply_arrow_udf, save
from caremill.llm.segments import find_maximal_segments
from caremill.llm.shingles import splitmix64, shingle_set
from caremill.llm.toxic_lexicon import (
    MIN_LOG_ODDS,
    WORD_PATTERN,
    Lexicon,
    WordCounts,
    tokenize_batch,
)

_PREDICTION_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)

_NUM_MINHASHES = 4


@dataclass(frozen=True)
class GumbelNullModel:
    """Gumbel distribution of the top segment score in clean text, with the p-value threshold for significance."""

    decay: float
    rate: float
    significance: float

    @classmethod
    def fit(
        cls, clean_scores: np.ndarray, n_clean_words: int, significance: float
    ) -> GumbelNullModel:
        """Fit by peaks over threshold. One pseudo-observation shrinks ``decay`` to 1, its value for true log-odds."""
        decay = (len(clean_scores) + 1) / (np.sum(clean_scores - MIN_LOG_ODDS) + 1)
        decay = min(float(decay), 1.0)
        return cls(
            decay,
            (len(clean_scores) + 1)
            / (n_clean_words + 1)
            * math.exp(decay * MIN_LOG_ODDS),
            significance,
        )

    def surprise(self, scores: np.ndarray, n_words: int) -> np.ndarray:
        """Return the negative log E-value of each score. Even a very short text counts as one trial."""
        return self.decay * scores - math.log1p(self.rate * n_words)

    def p_values(self, scores: np.ndarray, n_words: int) -> np.ndarray:
        return -np.expm1(-np.exp(-self.surprise(scores, n_words)))

    def evidence(self, scores: np.ndarray, n_words: int) -> float:
        """Return the log-scaled sum of :meth:`surprise` over the top segment and all significant segments."""
        is_significant = self.p_values(scores, n_words) <= self.significance
        surprise = self.surprise(scores, n_words)
        return math.log1p(
            surprise[is_significant].sum()
            if is_significant.any()
            else surprise.max(initial=0)
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: GumbelNullModel
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labels: int = 200_000,
        max_words: int = 200_000,
        significance: float = 0.05,
    ) -> ToxicityModel:
        """Train on ``docs`` (``doc_id``, ``text``) using up to ``max_labels`` ``labels`` (``doc_id``, ``toxic``).

        Calibration uses leave-one-out scores: each example is scored as if the lexicon had been trained without it.
        If there are no toxic examples, no word is predictive and every document scores below 0.5.
        """
        sample = sample_labels(labels, "toxic", max_labels)
        examples = _drop_near_duplicates(
            docs.select("doc_id", "text").join(sample, "doc_id")
        )
        counts = WordCounts.of(examples, max_words)
        scan_fn = partial(
            _score_out_of_fold, [counts.lexicon(without=0), counts.lexicon(without=1)]
        )
        scan_col = apply_arrow_udf(
            scan_fn, "n_words long, scores array<double>", "text", "label"
        )
        scans = examples.select("doc_id", "label", scan_col.alias("scan")).select(
            "doc_id", "label", "scan.*"
        )
        scans = scans.toArrow().sort_by("doc_id")
        toxic = scans["label"].to_numpy()
        n_words = scans["n_words"].to_numpy()
        scores = scans["scores"].combine_chunks()
        null_model = GumbelNullModel.fit(
            scores.filter(toxic == 0).flatten().to_numpy(),
            n_words[toxic == 0].sum(),
            significance,
        )
        evidence = np.array(
            [
                null_model.evidence(*args)
                for args in zip(to_numpy_arrays(scores), n_words)
            ]
        )
        intercept, slope = calibrate(evidence, toxic, default=np.array([-3.0, 2.0]))
        return cls(counts.lexicon(), null_model, intercept, slope)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (0 to 1) and ``passages``, whose ``start`` and ``end`` are code point offsets.

        Only ``text`` is read, without truncation. Null and empty texts score the same as text with no predictive words.
        """
        prediction = apply_arrow_udf(self._verdicts, _PREDICTION_SCHEMA, "text")
        return docs.withColumns(
            {"score": prediction["score"], "passages": prediction["passages"]}
        )

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(apply_arrow_udf(self._scores, "double", "text") < threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        word_scores = self.lexicon.scores_of_each(tokenize_batch(texts))
        return self._probabilities(
            [
                self.chance.evidence(_segment_scores(scores), len(scores))
                for scores in word_scores
            ]
        )

    def _probabilities(self, evidence: list[float]) -> pa.Array:
        return pa.array(sigmoid(self.intercept + self.slope * np.array(evidence)))

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        results = list(
            map(
                self._judge,
                texts.to_pylist(),
                self.lexicon.scores_of_each(tokenize_batch(texts)),
            )
        )
        scores = self._probabilities([evidence for evidence, _ in results])
        passages = pa.array(
            [passages for _, passages in results], pa.list_(_PASSAGE_TYPE)
        )
        return pa.StructArray.from_arrays([scores, passages], ["score", "passages"])

    def _judge(
        self, text: str | None, word_scores: np.ndarray
    ) -> tuple[float, list[tuple]]:
        segments = find_maximal_segments(word_scores)
        scores = np.array([segment.score for segment in segments])
        p_values = self.chance.p_values(scores, len(word_scores))
        significant = [
            pair
            for pair in zip(segments, p_values)
            if pair[1] <= self.chance.significance
        ]
        spans = (
            [word.span() for word in WORD_PATTERN.finditer(text)] if significant else []
        )
        passages = [
            (spans[segment.start][0], spans[segment.end - 1][1], segment.score, p)
            for segment, p in significant
        ]
        return self.chance.evidence(scores, len(word_scores)), passages


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep only the examples that come first in every one of their MinHash buckets.

    Otherwise a toxic text with a thousand near-duplicates would make all of its words look toxic.
    """
    new_columns = {
        "example": monotonically_increasing_id(),
        "marks": apply_arrow_udf(_compute_minhashes, "array<long>", "text"),
    }
    hashed = save(examples.withColumns(new_columns))
    buckets = hashed.select("doc_id", "example", posexplode("marks")).groupBy(
        "pos", "col"
    )
    first_per_bucket = buckets.agg(
        F.min(struct("doc_id", "example"))["example"].alias("example")
    )
    representatives = (
        first_per_bucket.groupBy("example")
        .count()
        .filter(col("count") == _NUM_MINHASHES)
    )
    return hashed.join(
        broadcast(save(representatives.select("example"))), "example", "left_semi"
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    salts = np.arange(_NUM_MINHASHES, dtype=np.uint64)[:, None]
    max_hash = np.iinfo(np.uint64).max
    shingle_sets = (
        shingle_set(text, 5, xxh3_64_intdigest) for text in to_utf8_bytes(texts)
    )
    signatures = [
        splitmix64(shingles + salts).min(axis=1, initial=max_hash)
        for shingles in shingle_sets
    ]
    return to_list_array(signatures, np.int64)


def _score_out_of_fold(
    lexicons: list[Lexicon], texts: pa.Array, labels: pa.Array
) -> pa.Array:
    words = tokenize_batch(texts)
    scores_by_label = [lexicon.scores_of_each(words) for lexicon in lexicons]
    word_scores = [
        scores_by_label[label][row] for row, label in enumerate(labels.to_pylist())
    ]
    segment_scores = [_segment_scores(scores) for scores in word_scores]
    columns = [
        pa.array(map(len, word_scores), pa.int64()),
        to_list_array(segment_scores, np.float64),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "scores"])


def _segment_scores(word_scores: np.ndarray) -> np.ndarray:
    return np.array([segment.score for segment in find_maximal_segments(word_scores)])
