"""Test Python worker memory usage during and after tasks. All texts are synthetic."""

from __future__ import annotations

import tracemalloc
import weakref
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, repeat, when

from caremill.llm import bpe, jaccard_tasks
from caremill.llm.chunks import ChunkCache
from caremill.llm.corpus import BYTE_TOKENIZER, get_tokenizer_path
from caremill.llm.parity_sketch import Sketcher
from caremill.llm.runtime import apply_arrow_udf
from caremill.llm.shingles import shingle_set, shingle_sets
from caremill.llm.worker_memory import call_and_release, map_and_release

MB = 1 << 20


def make_unique_word_texts(n_texts: int) -> list[str]:
    return [
        " ".join(map(str, range(start, start + 1000)))
        for start in range(0, n_texts * 1000, 1000)
    ]


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_arrow_udf_processes_whole_rows_in_size_bounded_slices(spark):
    def measure_slice(ids: pa.Array, texts: pa.Array) -> pa.Array:
        lengths = pa.array([len(text or "") for text in texts.to_pylist()])
        slice_bytes = pa.array([texts.nbytes if len(texts) > 1 else 0] * len(texts))
        return pa.StructArray.from_arrays(
            [ids, lengths, slice_bytes], ["id", "length", "held"]
        )

    text_col = when(
        col("id") != 3, repeat(lit("x"), when(col("id") == 700, 3 * MB).otherwise(8000))
    )
    stats_col = apply_arrow_udf(
        measure_slice, "id long, length long, held long", "id", text_col
    )
    rows = (
        spark.range(1000, numPartitions=1)
        .select(stats_col.alias("seen"))
        .select("seen.*")
        .collect()
    )
    assert [(row.id, row.length) for row in rows] == [
        (n, {3: 0, 700: 3 * MB}.get(n, 8000)) for n in range(1000)
    ]
    assert max(row.held for row in rows) < 1.5 * MB


def test_worker_releases_freed_memory_between_batches(spark):
    def measure_rss(ids: pa.Array) -> pa.Array:
        def read_rss_bytes() -> int:
            return (
                int(
                    Path("/proc/self/status")
                    .read_text()
                    .partition("RssAnon:")[2]
                    .split()[0]
                )
                << 10
            )

        rss_before = read_rss_bytes()
        blocks = [pa.repeat(1, MB // 8) for _ in range(100)]
        rss_during = read_rss_bytes()
        blocks.clear()
        return pa.array([[rss_before, rss_during]] * len(ids))

    rows = (
        spark.range(10_001, numPartitions=1)
        .select(apply_arrow_udf(measure_rss, "array<long>", "id"))
        .collect()
    )
    (_, rss_during_first_batch), (rss_before_second_batch, _) = rows[0][0], rows[-1][0]
    assert rss_during_first_batch - rss_before_second_batch > 80 * MB


@pytest.mark.parametrize(
    "other_work",
    [lambda: call_and_release(int), lambda: list(map_and_release(iter, []))],
)
def test_tokenizer_is_cached_across_tasks_until_unrelated_stage_runs(
    monkeypatch, other_work
):
    def start_task(stage_id: int) -> None:
        monkeypatch.setattr(
            TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage_id)
        )

    tokenizer_json = Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    start_task(1)
    vocabulary_ref = weakref.ref(
        call_and_release(bpe._get_cached_vocabulary, tokenizer_json)
    )
    other_work()
    start_task(2)
    assert (
        call_and_release(bpe._get_cached_vocabulary, tokenizer_json) is vocabulary_ref()
    )
    start_task(3)
    other_work()
    assert vocabulary_ref() is None


def test_cache_miss_does_not_copy_the_cache():
    cache_misses = []

    def encode(chunks: list[str]) -> list[list[int]]:
        cache_misses.extend(chunks)
        return [[int(chunk)] for chunk in chunks]

    cache = ChunkCache(encode, [])
    texts = make_unique_word_texts(300)
    for start in range(0, len(texts), 30):
        cache.encode(pa.array(texts[start : start + 30]))
    cache_misses.clear()
    allocated_before = pa.default_memory_pool().total_bytes_allocated()
    assert cache.encode(pa.array(["0 299999 777777 150001"])).to_pylist() == [
        [0, 299_999, 777_777, 150_001]
    ]
    assert pa.default_memory_pool().total_bytes_allocated() - allocated_before < 2 * MB
    assert cache_misses == [" 777777"]


def test_cache_slot_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("caremill.llm.chunks._SLOTS", 2)
    cache = ChunkCache(lambda chunks: [[int(chunk)] for chunk in chunks], [])
    cache.encode(pa.array(["1 2 3 4 5"]))
    assert cache.encode(pa.array(["1 9 5 8 2", None])).to_pylist() == [
        [1, 9, 5, 8, 2],
        [],
    ]


def test_shingling_peak_memory_is_a_small_multiple_of_batch_size():
    texts = [None, *make_unique_word_texts(600), ""]
    batch = pa.array(texts)
    shingles_per_text, peak_bytes = measure_peak_memory(lambda: shingle_sets(batch, 5))
    assert [shingles.tolist() for shingles in shingles_per_text] == [
        shingle_set((text or "").encode(), 5).tolist() for text in texts
    ]
    assert peak_bytes < 6 * batch.nbytes


def test_signature_counting_peak_memory_is_below_bucket_size():
    texts = (
        make_unique_word_texts(1)
        + make_unique_word_texts(300)
        + make_unique_word_texts(3)[1:]
    )
    sketcher = Sketcher.for_threshold(0.8)
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    shingles_per_text = shingle_sets(batch["text"], 5)
    signatures = np.concatenate(
        [
            sketcher.signatures(shingles, n)
            for shingles in shingles_per_text
            for n in sketcher.bands(len(shingles))
        ]
    )
    expected_counts = {
        signature: n
        for signature, n in Counter(signatures.view(np.int64).tolist()).items()
        if n > 1
    }
    bucket = pa.Table.from_batches(
        jaccard_tasks.segments(sketcher, 5, 1, [batch[:150], batch[150:]])
    )
    counts, peak_bytes = measure_peak_memory(lambda: jaccard_tasks.tally(bucket))
    assert (
        {row["signature"]: row["n"] for row in counts.drop_null().to_pylist()}
        == expected_counts
        != {}
    )
    assert peak_bytes < bucket.nbytes


def test_bucket_without_claims_or_shared_segments_returns_no_rows():
    batch = pa.record_batch({"doc_id": [7], "text": make_unique_word_texts(1)})
    buckets = pa.Table.from_batches(
        jaccard_tasks.segments(Sketcher.for_threshold(0.8), 5, 8, [batch])
    )
    bucket_counts = [
        jaccard_tasks.tally(buckets.slice(index, 1)) for index in range(len(buckets))
    ]
    assert min(map(len, bucket_counts)) == 0
    assert {
        (row["doc_id"], row["signature"])
        for row in pa.concat_tables(bucket_counts).to_pylist()
    } == {(7, None)}
