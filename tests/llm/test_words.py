"""Test that batch tokenization matches per-text tokenization. All texts are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from caremill.llm.toxic_lexicon import tokenize_text, tokenize_batch
from caremill.llm.words import count_words
from tests.llm.support import EDGE_CASE_TEXTS

TEXT_BATCH_STRATEGY = st.lists(
    st.none() | st.text("aAİΣ_1.-漢 \t\n\x0b\x0c\r\x00\x1c\x85\xa0", max_size=12),
    min_size=1,
)


@given(TEXT_BATCH_STRATEGY)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None)
def test_batch_tokens_and_word_counts_match_per_text_results(texts):
    batch = pa.array(["before", *texts], pa.string())[1:]
    tokenized = tokenize_batch(batch)
    words_per_text = [
        [tokenized.vocabulary[code] for code in tokenized.codes[start:end]]
        for start, end in tokenized.spans
    ]
    assert words_per_text == [tokenize_text(text) for text in texts]
    assert count_words(batch).to_pylist() == [
        len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts
    ]


def test_repeated_chunk_is_tokenized_once():
    assert tokenize_batch(pa.array(["To and-fro " * 1000] * 3)).vocabulary == [
        "to",
        "and",
        "fro",
    ]
