"""A lexicon of per-word toxicity log-odds, learned from labelled documents.

In languages with few labels, each inflection of an insult is too rare to learn individually. Words are therefore also
counted by *stem* (a fixed-length prefix), and a word inherits its stem's log-odds unless its own counts contradict it.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, sqrt, substring, when

from caremill.llm.arrays import lengths_to_offsets, unnest
from caremill.llm.logistic import sigmoid
from caremill.llm.runtime import create_broadcast_table, apply_arrow_udf, save_measured
from caremill.llm.words import TokenizedBatch, split_words

WORD_PATTERN = re.compile(r"\w+")
STEM_LENGTH = 4

# The prior on a term's toxic/clean document split is a mixture of two Dirichlet priors. Nearly all terms match the
# corpus base rate exactly. The remaining fraction, given here, follows a weak prior with these pseudo-counts.
TOXIC_WORD_PRIOR = 0.002
TOXIC_PSEUDO_COUNT, CLEAN_PSEUDO_COUNT = 3.0, 1.0

# The prior odds that a word with a toxic stem is as toxic as that stem (true of "idiots", but not of "idiom").
STEM_PRIOR_ODDS = 9.0

# Words below this threshold count as background: they mostly reflect language and topic bias in the toxic labels.
MIN_LOG_ODDS = 1.0

# Stems are counted alongside words and distinguished by this suffix, which cannot occur in a word.
_STEM_MARKER = "-"

_WORD_OR_SPACE_PATTERN = re.compile(f"{WORD_PATTERN.pattern}| ")

_stem = itemgetter(slice(STEM_LENGTH))
_lgamma = np.vectorize(math.lgamma, otypes=[float])


def tokenize_text(text: str | None) -> list[str]:
    return [word.lower() for word in WORD_PATTERN.findall(text or "")]


def tokenize_batch(texts: pa.Array) -> TokenizedBatch:
    """Batch version of :func:`tokenize_text`. Words never span whitespace, so each distinct chunk is scanned once."""
    chunks = split_words(texts)
    matches = _WORD_OR_SPACE_PATTERN.findall(
        b" ".join([b"", *chunks.vocabulary, b""]).decode()
    )
    is_word = np.fromiter(map(" ".__ne__, matches), bool, len(matches))
    vocabulary = list(map(str.lower, compress(matches, is_word.tolist())))
    codes_by_chunk = pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_word)[:-1][~is_word], np.arange(len(vocabulary))
    )
    codes, offsets = unnest(codes_by_chunk.take(chunks.codes))
    return TokenizedBatch(
        vocabulary,
        codes.to_numpy(),
        [(offsets[start], offsets[end]) for start, end in chunks.spans],
    )


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for toxic words and ``stems``, with a slightly negative ``background`` value for all other words.

    ``harmless`` lists words that have a toxic stem but score as background because of their counts in clean documents.
    """

    log_odds: dict[str, float]
    stems: dict[str, float]
    harmless: frozenset[str]
    background: float

    def scores(self, words: list[str]) -> np.ndarray:
        stem_scores = map(self.stems.get, map(_stem, words), repeat(self.background))
        return np.fromiter(map(self._known.get, words, stem_scores), float, len(words))

    def scores_of_each(self, words: TokenizedBatch) -> list[np.ndarray]:
        scores = self.scores(words.vocabulary)[words.codes]
        return [scores[start:end] for start, end in words.spans]

    @cached_property
    def _known(self) -> dict[str, float]:
        return dict.fromkeys(self.harmless, self.background) | self.log_odds


@dataclass(frozen=True)
class WordCounts:
    """Toxic and clean document frequencies of each candidate word or stem, and their totals over all words."""

    terms: list[str]
    toxic: np.ndarray
    clean: np.ndarray
    toxic_total: int
    clean_total: int

    @classmethod
    def of(cls, examples: DataFrame, max_words: int) -> WordCounts:
        """Count document frequencies for all words and stems in ``examples`` (``text``, ``label``).

        Keeps the ``max_words`` terms most strongly associated with toxicity, plus up to ``max_words`` of the most
        frequent clean words that share a selected stem.
        """
        term = col("term")
        toxic = col("toxic")
        clean = col("clean")
        is_word = ~term.endswith(_STEM_MARKER)
        terms = examples.select(
            "label",
            explode(apply_arrow_udf(_distinct_terms, "array<string>", "text")).alias(
                "term"
            ),
        )
        counts = terms.groupBy("term").agg(
            F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
        )
        counts, totals = save_measured(
            counts,
            array(*(F.sum(when(is_word, count_col)) for count_col in (toxic, clean))),
        )
        toxic_total, clean_total = ((total or 0) + 1 for total in totals)

        scaled_residual = (
            toxic - (toxic + clean) * (toxic_total / (toxic_total + clean_total))
        ) / sqrt(toxic + clean)
        is_candidate = (toxic > 1) & (
            toxic / toxic_total > clean / clean_total * math.exp(MIN_LOG_ODDS)
        )
        toxic_candidates = (
            counts.filter(is_candidate)
            .orderBy(scaled_residual.desc(), term)
            .limit(max_words)
            .toArrow()
        )
        stems = [
            (_stem(candidate),)
            for candidate in toxic_candidates["term"].to_pylist()
            if candidate.endswith(_STEM_MARKER)
        ]
        stems = create_broadcast_table(examples.sparkSession, stems, "stem string")
        stem_matches = counts.join(
            stems, substring(term, 1, STEM_LENGTH) == col("stem"), "left_semi"
        )
        clean_candidates = (
            stem_matches.filter(~is_candidate & (clean > 0))
            .orderBy(clean.desc(), term)
            .limit(max_words)
            .toArrow()
        )
        selected_terms, toxic_counts, clean_counts = pa.concat_tables(
            [toxic_candidates, clean_candidates]
        ).columns
        return cls(
            selected_terms.to_pylist(),
            toxic_counts.to_numpy(),
            clean_counts.to_numpy(),
            toxic_total,
            clean_total,
        )

    def lexicon(self, without: int | None = None) -> Lexicon:
        """Build a lexicon of posterior log-odds. For leave-one-out scoring, ``without`` is the omitted document's label."""
        toxic = np.maximum(self.toxic - (without == 1), 0)
        clean = np.maximum(self.clean - (without == 0), 0)
        base_rate = self.toxic_total / (self.toxic_total + self.clean_total)
        term_log_odds = _posterior_log_odds(toxic, clean, base_rate)
        is_word = np.array(
            [not term.endswith(_STEM_MARKER) for term in self.terms], bool
        )
        stems = {
            _stem(self.terms[i]): float(term_log_odds[i])
            for i in np.flatnonzero(~is_word & (term_log_odds >= MIN_LOG_ODDS))
        }

        stem_log_odds = np.array([stems.get(_stem(term), 0.0) for term in self.terms])
        stem_log_likelihood = _log_likelihood(
            toxic, clean, sigmoid(stem_log_odds + _logit(base_rate))
        )
        inherits_stem = stem_log_likelihood + math.log(
            STEM_PRIOR_ODDS
        ) >= _log_likelihood(toxic, clean, base_rate)
        log_odds = np.where(
            inherits_stem, np.maximum(term_log_odds, stem_log_odds), term_log_odds
        )
        harmless = frozenset(
            self.terms[i] for i in np.flatnonzero(is_word & ~inherits_stem)
        )
        toxic_indices = np.flatnonzero(is_word & (term_log_odds >= MIN_LOG_ODDS))
        background_ratio = (1 - self.toxic[toxic_indices].sum() / self.toxic_total) / (
            1 - self.clean[toxic_indices].sum() / self.clean_total
        )
        words = {self.terms[i]: float(log_odds[i]) for i in toxic_indices}
        return Lexicon(words, stems, harmless, min(math.log(background_ratio), -1e-3))


def _posterior_log_odds(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the posterior log-odds, relative to ``base_rate``, that a term with these counts is in a toxic document."""
    log_marginal = _log_beta(toxic + TOXIC_PSEUDO_COUNT, clean + CLEAN_PSEUDO_COUNT)
    log_marginal = log_marginal - _log_beta(TOXIC_PSEUDO_COUNT, CLEAN_PSEUDO_COUNT)
    mixture_weight = sigmoid(
        log_marginal
        - _log_likelihood(toxic, clean, base_rate)
        + math.log(TOXIC_WORD_PRIOR)
    )
    smoothed_rate = (toxic + TOXIC_PSEUDO_COUNT) / (
        toxic + clean + TOXIC_PSEUDO_COUNT + CLEAN_PSEUDO_COUNT
    )
    return _logit(
        mixture_weight * smoothed_rate + (1 - mixture_weight) * base_rate
    ) - _logit(base_rate)


def _log_likelihood(
    toxic: np.ndarray, clean: np.ndarray, toxic_rate: np.ndarray | float
) -> np.ndarray:
    return toxic * np.log(toxic_rate) + clean * np.log1p(-toxic_rate)


def _logit(p: np.ndarray | float) -> np.ndarray:
    return np.log(p) - np.log1p(-p)


def _log_beta(a: np.ndarray | float, b: np.ndarray | float) -> np.ndarray:
    return _lgamma(a) + _lgamma(b) - _lgamma(a + b)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    def extract_terms(text: str | None) -> list[str]:
        words = set(tokenize_text(text))
        return [
            *words,
            *(
                stem + _STEM_MARKER
                for stem in set(map(_stem, words))
                if len(stem) == STEM_LENGTH
            ),
        ]

    return pa.array(
        [extract_terms(text) for text in texts.to_pylist()], pa.list_(pa.string())
    )
