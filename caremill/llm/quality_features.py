"""Feature extraction for the quality classifier's content and metadata views. The two feature sets are disjoint."""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, pmod, xxhash64

from caremill.llm.arrays import to_utf8_bytes
from caremill.llm.words import TokenizedBatch, split_words

# Number of hash buckets used to one-hot encode each categorical metadata column.
CATEGORY_SLOTS = 32

# Byte classes whose frequencies are features: letters, digits, spaces, non-ASCII, control, and each punctuation mark.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    bytes(range(0x80, 0x100)),
    bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    *(mark.encode() for mark in string.punctuation),
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], float
)

# Counts are encoded as piecewise-linear ramps between these knots, so a linear model can penalise both extremes.
_RAMP_KNOTS = np.log1p([0, 4, 16, 64, 256, 1024, 4096, 65536])
_NUM_RAMPS = len(_RAMP_KNOTS) - 1


@dataclass(frozen=True)
class FeatureViews:
    """Extracts two feature views. The *content* view uses character and word statistics. The *metadata* view uses only
    the ``categories`` and ``quantities`` columns, and the size, line count and compressed size of the text.

    Null is a separate category. Null, negative or non-finite quantities are treated as 0, and null text as empty.
    """

    categories: Sequence[str] = ("source", "lang")
    quantities: Sequence[str] = ("n_chars",)

    def inputs(self) -> list[Column]:
        """Return the input columns for :meth:`features`: the text and an array of metadata values."""
        buckets = [
            pmod(xxhash64(name), lit(CATEGORY_SLOTS)) for name in self.categories
        ]
        numeric_cols = [
            coalesce(col(name).cast("double"), lit(0.0)) for name in self.quantities
        ]
        return [col("text"), array(*buckets, *numeric_cols).cast("array<double>")]

    def features(
        self, texts: pa.Array, entries: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the content and metadata matrices of a non-empty batch. Each starts with an intercept column."""
        encoded = to_utf8_bytes(texts)
        raw_metadata = entries.flatten().to_numpy().reshape(len(encoded), -1)
        buckets, numeric_values = np.hsplit(raw_metadata, [len(self.categories)])
        one_hot = np.eye(CATEGORY_SLOTS)[buckets.astype(int)].reshape(len(encoded), -1)
        sizes = np.array(
            [
                (len(text), text.count(b"\n") + 1, len(zlib.compress(text, 1)))
                for text in encoded
            ],
            float,
        )
        counts = np.column_stack(
            [
                np.nan_to_num(numeric_values, posinf=0).clip(0),
                sizes[:, 1],
                sizes[:, 0] / sizes[:, 1],
            ]
        )
        compression_ratio = (sizes[:, 2] / (sizes[:, 0] + 1)).clip(max=1)
        metadata = np.column_stack(
            [
                np.ones(len(encoded)),
                one_hot,
                _encode_ramps(counts),
                compression_ratio,
                compression_ratio**2,
            ]
        )
        return _extract_content_features(encoded, split_words(texts)).astype(
            np.float32
        ), metadata.astype(np.float32)


def _encode_ramps(counts: np.ndarray) -> np.ndarray:
    ramps = (np.log1p(counts)[..., None] - _RAMP_KNOTS[:-1]) / np.diff(_RAMP_KNOTS)
    return ramps.clip(0, 1).reshape(*counts.shape[:-1], counts.shape[-1] * _NUM_RAMPS)


def _extract_content_features(texts: list[bytes], words: TokenizedBatch) -> np.ndarray:
    lengths = np.fromiter(map(len, words.vocabulary), int)
    is_alphabetic = np.fromiter(map(bytes.isalpha, words.vocabulary), bool)
    word_features = np.column_stack(
        [lengths, is_alphabetic, lengths == 1, lengths <= 3, lengths > 20]
    ).astype(float)
    stats = np.array(
        [
            _compute_text_stats(text, words.codes[slice(*span)], word_features)
            for text, span in zip(texts, words.spans)
        ]
    )
    counts, ratios = np.hsplit(stats, [2])
    return np.column_stack([np.ones(len(texts)), ratios, _encode_ramps(counts)])


def _compute_text_stats(
    text: bytes, codes: np.ndarray, word_features: np.ndarray
) -> np.ndarray:
    """Return the word count, distinct word count, log mean word length, and byte-level and word-level ratios."""
    byte_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    n_words = max(len(codes), 1)
    lines = text.splitlines()
    distinct, frequencies = _value_counts(codes)
    mean_length, *feature_ratios = (
        frequencies @ word_features.take(distinct, axis=0) / n_words
    )
    word_ratios = [
        len(distinct) / n_words,
        frequencies.max(initial=0) / n_words,
        (
            1 - _count_distinct_trigrams(codes, len(word_features)) / (n_words - 2)
            if n_words > 2
            else 0
        ),
        1 - len(set(lines)) / len(lines) if lines else 0,
        *feature_ratios,
    ]
    return np.concatenate(
        [
            [len(codes), len(distinct), math.log1p(mean_length)],
            np.sqrt(byte_ratios),
            word_ratios,
        ]
    )


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    (boundaries,) = is_boundary.nonzero()
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def _count_distinct_trigrams(codes: np.ndarray, vocab_size: int) -> int:
    bigrams = codes[:-2].astype(np.int64) * vocab_size + codes[1:-1]
    if vocab_size**3 >= 1 << 63:
        bigrams = np.unique_inverse(bigrams).inverse_indices
    trigrams = np.sort(bigrams * vocab_size + codes[2:])
    return 1 + np.count_nonzero(trigrams[1:] != trigrams[:-1])
