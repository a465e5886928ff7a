"""Vectorised tokenization of text batches, so that Python only handles each batch's distinct words."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caremill.llm.arrays import lengths_to_offsets, unnest


class TokenizedBatch(NamedTuple):
    """``codes`` holds each word's index in ``vocabulary``, and ``spans`` holds each text's range within ``codes``."""

    vocabulary: list[bytes] | list[str]
    codes: np.ndarray
    spans: list[tuple[int, int]]


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace and dictionary-encode the words. A null text has no words."""
    tokens, offsets = unnest(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    spans = list(pairwise(lengths_to_offsets(is_word)[offsets].tolist()))
    vocabulary = (
        encoded.dictionary.cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return TokenizedBatch(vocabulary, encoded.indices.to_numpy()[is_word], spans)


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, using the same tokenization as :func:`split_words`."""
    tokens, offsets = unnest(pc.ascii_split_whitespace(texts))
    return pa.array(
        np.diff(lengths_to_offsets(pc.binary_length(tokens).to_numpy() > 0)[offsets])
    )
