from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caremill.llm import id_filter
from caremill.llm.id_filter import mark_bloom_candidates, with_ids, without_ids
from tests.llm.support import get_executed_plan
from tests.support import to_multiset, make_df, rows_of


@pytest.mark.parametrize(
    ("broadcast_ids", "filter_bytes"), [(10**6, 1), (0, 1 << 20), (0, 1)]
)
def test_id_filter_is_exact_with_broadcast_bloom_filter_and_saturated_bloom_filter(
    spark, monkeypatch, broadcast_ids, filter_bytes
):
    monkeypatch.setattr(id_filter, "MAX_BROADCAST_IDS", broadcast_ids)
    monkeypatch.setattr(id_filter, "MAX_FILTER_BYTES", filter_bytes)
    doc_ids = [*range(-300, 3000), None, None, 3, 4]
    docs = make_df("row string, doc_id int", [("mine", doc_id) for doc_id in doc_ids])
    docs = docs.withColumns(
        dict.fromkeys(["slot", "suspect", "listed", "bitmap", "a.b"], lit("mine"))
    )
    ids = (
        spark.range(-30_000, 30_000, 3)
        .toDF("doc_id")
        .union(make_df("doc_id long", [(3,), (None,)]))
    )
    matched_df = with_ids(docs, ids, 20_002)
    unmatched_df = without_ids(docs, ids, 20_002)
    assert matched_df.dtypes == unmatched_df.dtypes == docs.dtypes
    assert rows_of(matched_df, "doc_id") == to_multiset(
        (n,) for n in doc_ids if n is not None and n % 3 == 0
    )
    assert rows_of(unmatched_df, "doc_id") == to_multiset(
        (n,) for n in doc_ids if n is None or n % 3
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    docs = spark.range(200_000).toDF("doc_id")
    ids = spark.range(0, 200_000, 10).toDF("doc_id")
    assert (
        20_000
        <= mark_bloom_candidates(docs, ids, 20_000).filter("suspect").count()
        < 20_000 + 0.04 * 180_000
    )
    assert (
        mark_bloom_candidates(docs, ids.limit(0), 0).filter("NOT suspect").count()
        == 200_000
    )


@pytest.mark.parametrize("choose", [with_ids, without_ids])
def test_bloom_filter_is_applied_before_shuffle(spark, monkeypatch, choose):
    monkeypatch.setattr(id_filter, "MAX_BROADCAST_IDS", 0)
    docs = spark.range(1000).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    plan = get_executed_plan(
        choose(docs, spark.range(10).toDF("doc_id").hint("merge"), 10)
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n(.*(Project|Filter).*\n)*.*BroadcastHashJoin \[slot",
        plan,
    )
