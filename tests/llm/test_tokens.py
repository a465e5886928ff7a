"""Test BPE and token files against the output of the ``tokenizers`` library on whole texts."""

from __future__ import annotations

import hashlib
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit
from tokenizers import Tokenizer

from caremill.llm import bpe, queries, token_files
from caremill.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from caremill.llm.token_files import ParquetLayout, TokenFiles
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
)
from tests.support import to_multiset, make_df, rows_of, collect_sorted_values

FRAGMENTS = [
    *" \n\t\xa0 \x1c\x85.,'|7éΣİ́՘\U00011de0",
    "  ",
    "'s",
    "'LL",
    "a",
    "The",
    "<|endoftext|>",
    "<|",
]
TEXT_BATCH_STRATEGY = st.lists(
    st.one_of(st.none(), st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
    min_size=1,
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def word_encoder():
    return token_files.new_encoder(
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8"),
        by_word=True,
    )


@settings(max_examples=400, deadline=None)
@given(TEXT_BATCH_STRATEGY)
def test_encode_matches_reference_and_round_trips(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == [text or "" for text in texts]


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 50_300))))
def test_decode_matches_reference_for_arbitrary_ids(vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
    ]


@settings(max_examples=400, deadline=None)
@given(TEXT_BATCH_STRATEGY)
def test_word_cache_does_not_change_token_ids(word_encoder, texts):
    assert word_encoder(pa.array(texts, pa.string())).to_pylist() == [
        reference_token_ids(WORD_TOKENIZER, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr("caremill.llm.chunks.MEMO_BYTES", 0)
    text = "unremembered words, unremembered"
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(BYTE_TOKENIZER, text)
    ]


def test_edge_case_rows_round_trip_through_spark(spark):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    docs_df = documents(EDGE_CASE_TEXTS * 2).withColumn("ids", lit("mine"))
    round_trip_df = bpe.decode(bpe.encode(docs_df, tokenizer_path), tokenizer_path)
    assert rows_of(round_trip_df, "ids", "decoded") == to_multiset(
        (reference_token_ids(BYTE_TOKENIZER, text), text or "")
        for text in EDGE_CASE_TEXTS * 2
    )
    assert "Exchange" not in get_executed_plan(round_trip_df)
    assert collect_sorted_values(
        bpe.decode(
            make_df("ids array<long>", [(None,), ([None, -3, 64],)]), tokenizer_path
        ),
        "decoded",
    ) == ["", "a"]
    assert bpe.encode(make_df(DOCUMENT_SCHEMA, []), tokenizer_path).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents([]), get_tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_are_sorted_indexed_and_support_pushdown(
    spark, tmp_path, capsys, encoding, name
):
    texts = EDGE_CASE_TEXTS + [
        " ".join(f"word{n * step}" for step in range(n % 70)) for n in range(900)
    ]
    docs_df = documents(texts).orderBy(desc("doc_id")).withColumn("offset", lit("mine"))
    layout = ParquetLayout(
        encoding, row_group_bytes=8 << 10, page_bytes=1 << 10, page_rows=16
    )
    files = TokenFiles.write(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
        layout=layout,
        shards=3,
    )

    expected = [reference_token_ids(WORD_TOKENIZER, text) + [2] for text in texts]
    starts = [0, *accumulate(map(len, expected))]
    assert rows_of(files.read()) == to_multiset(
        (n, starts[n], len(ids), ids) for n, ids in enumerate(expected)
    )

    shards = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/part-*"))]
    assert [
        n for shard in shards for n in shard.read(["doc_id"])[0].to_pylist()
    ] == list(range(len(texts)))
    assert len(shards) == 3 and all(shard.num_row_groups > 1 for shard in shards)
    doc_id_metadata, ids_metadata = (
        shards[0].metadata.row_group(0).column(index) for index in (0, 4)
    )
    assert (
        name in ids_metadata.encodings
        and "DELTA_BINARY_PACKED" in doc_id_metadata.encodings
    )
    assert doc_id_metadata.has_column_index and ids_metadata.has_offset_index

    files.read().filter("doc_id = 500").select("start").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,500)" in plan and "ids" not in plan
    token_stream = [token for ids in expected for token in ids]
    for start, end in [
        (starts[200] + 3, starts[700] + 1),
        (len(token_stream) - 2, len(token_stream) + 9),
    ]:
        assert [
            token
            for row in files.read_span(start, end).orderBy("start").collect()
            for token in row.ids
        ] == token_stream[start:end]


def test_write_sorts_null_ids_first_and_keeps_duplicates(spark, tmp_path):
    docs_df = make_df("doc_id long, text string", [(5, "a"), (None, "b c"), (5, "a")])
    files = TokenFiles.write(
        docs_df,
        str(tmp_path / "odd"),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
        by_word=True,
    )
    assert rows_of(files.read(), "doc_id", "start") == to_multiset(
        [(None, 0), (5, 3), (5, 5)]
    )
    empty_files = TokenFiles.write(
        docs_df.limit(0), str(tmp_path / "empty"), get_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert empty_files.read().count() == empty_files.read_span(0, 9).count() == 0


def test_bpe_and_token_file_queries_match_reference(spark, small_data_dir):
    docs = (
        pq.read_table(f"{small_data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected_digests = []
    expected_contents = []
    start = 0
    for doc in docs:
        ids = reference_token_ids(BYTE_TOKENIZER, doc["text"])
        hashes = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"] or "")
        )
        expected_digests.append((doc["doc_id"], len(ids), *hashes))
        ids = np.array(reference_token_ids(WORD_TOKENIZER, doc["text"]) + [2], "<u4")
        expected_contents.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows_of(queries.bpe_digests(spark, small_data_dir)) == to_multiset(
        expected_digests
    )
    assert rows_of(queries.token_file_contents(spark, small_data_dir)) == to_multiset(
        expected_contents
    )
