from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from caremill.llm import mixing, queries
from caremill.llm.mixing import SourceMix, allocate_capped_shares, assign_cyclic_weights
from caremill.llm.ordering import with_prefix_sum
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, get_executed_plan
from tests.support import to_multiset, make_df, rows_of

COLUMNS = "doc_id long, text string, source string"


def test_prefix_sum_carries_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(600).select("id", when(col("id") % 3 == 0, "few").alias("group"))
    prefix_sums = with_prefix_sum(df, "before", col("id"), "group", ["id"])
    expected = [
        (n, sum(m for m in range(n) if (m % 3 == 0) == (n % 3 == 0)))
        for n in range(600)
    ]
    assert rows_of(prefix_sums, "id", "before") == to_multiset(expected)


def compute_targets(weights: dict, caps: dict, total: int) -> dict:
    sources = make_df(
        "source string, weight double, cap long",
        [(name, weights[name], caps[name]) for name in caps],
    )
    return dict(
        allocate_capped_shares(sources, total).select("source", "target").collect()
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, "d": 0.0, None: 4.0}
    caps = {"a": 10, "b": 50, "c": 900, "d": 900, None: 0}
    assert compute_targets(weights, caps, 100) == {
        "a": 10,
        "b": 50,
        "c": 40,
        "d": 0,
        None: 0,
    }
    assert compute_targets(weights, caps, 5000) == caps | {"d": 0}


def test_invalid_weights_get_zero_target(spark):
    weights = {"a": 0.1, "b": None, "c": -1.0, "d": float("nan"), "e": float("inf")}
    assert compute_targets(weights, dict.fromkeys(weights, 90), 60) == dict.fromkeys(
        weights, 0
    ) | {"a": 60}


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        COLUMNS,
        [
            (n, "", source)
            for n, source in enumerate([None, "b", "B", "é", "s10", "s2", "b"])
        ],
    )
    expected = [
        ("B", 5.0),
        ("b", 2.0),
        ("s10", 1.0),
        ("s2", 5.0),
        ("é", 2.0),
        (None, 1.0),
    ]
    assert rows_of(assign_cyclic_weights(docs, (5, 2, 1))) == to_multiset(expected)


def test_targets_are_exact_when_sources_exceed_broadcast_limit(spark, monkeypatch):
    """The input is skewed: one source has a third of the documents, and every other source has exactly one."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 1 << 20)
    source_expr = "if(id % 3 = 0, 'hot', concat('s', id)) AS source"
    text_expr = "repeat('w ', int(id % 40)) AS text"
    docs = session.range(180_000).selectExpr("id AS doc_id", text_expr, source_expr)
    report = SourceMix.plan(docs, assign_cyclic_weights(docs, (5, 2, 1))).report()
    assert "Broadcast" not in get_executed_plan(report)
    stats = (
        report.toPandas()
        .groupby("source")
        .agg({"size": "sum", "target": "max", "taken": "sum"})
    )
    assert len(stats) == 120_001

    caps = (3 * stats["size"]).to_dict()
    uncapped, word_budget = dict(zip(sorted(caps), cycle((5, 2, 1)))), int(
        stats["size"].sum()
    )
    while True:
        scale = Fraction(word_budget, sum(uncapped.values()))
        if not (
            over_cap := {
                name for name, weight in uncapped.items() if weight * scale > caps[name]
            }
        ):
            break
        word_budget -= sum(caps[name] for name in over_cap)
        uncapped = {
            name: weight for name, weight in uncapped.items() if name not in over_cap
        }
    assert stats.target.to_dict() == caps | {
        name: float(weight * scale) for name, weight in uncapped.items()
    }
    assert (stats.taken - stats.target).abs().max() <= 20


def test_fixed_size_sample_is_proportional_to_importance(spark):
    """One in ten documents is important enough to always be sampled; the rest have probability 0.15 or 0.6."""
    rows = [
        (n, "one two", "s", 1024.0 if n % 10 == 0 else 1.0 if n % 10 < 7 else 4.0)
        for n in range(10_000)
    ]
    docs = make_df(f"{COLUMNS}, value double", rows)
    mix = SourceMix.plan(
        docs,
        {"s": 1},
        budget=1.37,
        importance=lambda _: col("value"),
        fixed_in="documents",
    )
    sample_counts = Counter(
        rows[row.doc_id][3] for row in mix.report().where("copies = 2").collect()
    )
    assert mix.report().where("copies = 1").count() == 6300
    assert (sample_counts.total(), sample_counts[1024.0]) == (3700, 1000)
    assert sample_counts[4.0] / 3000 == pytest.approx(0.6, abs=0.03)


def test_edge_case_rows_are_replicated_as_reported_without_shuffle(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 400), "hot" if n % 3 else None) for n in range(600)
    ]
    rows += [(700 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(800, "a b\xa0c", "tiny")] * 2 + [
        (None, "d", "tiny"),
        (801, None, "blank"),
        (802, "e", "unweighed"),
    ]
    docs = make_df(COLUMNS, rows).withColumns(
        dict.fromkeys(["size", "rule", "doc", "row", "copies"], lit("mine"))
    )
    weights = {"hot": 1, None: 3, "odd": 1, "tiny": 5, "blank": 2, "absent": 9}
    mix = SourceMix.plan(docs, weights)
    report = mix.report().collect()
    mixed = mix.apply(docs)

    assert mixed.dtypes == docs.dtypes
    assert rows_of(mixed, "doc_id", "size") == to_multiset(
        (row.doc_id, "mine") for row in report for _ in range(row.copies)
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed)
    assert to_multiset(
        row[1:5] for row in report if row.source == "tiny"
    ) == to_multiset([(2, 5, 15.0, 6)] * 2 + [(1, 5, 15.0, 3)])
    for source in ("hot", None):
        source_rows = [row for row in report if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 200
    assert rows_of(
        SourceMix.plan(docs.repartition(5), weights).report()
    ) == to_multiset(report)


def test_empty_input_produces_empty_mix(spark):
    docs = make_df(DOCUMENT_SCHEMA, [])
    mix = SourceMix.plan(docs, assign_cyclic_weights(docs, (1,)))
    assert mix.report().count() == mix.apply(docs).count() == 0


def test_source_mix_meets_targets_within_half_a_document(spark, data_dir):
    report = queries.source_mix(spark, data_dir)
    assert [dtype for _, dtype in report.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    report_pdf = report.toPandas()
    stats = report_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert stats.target.sum() == pytest.approx(report_pdf["size"].sum())
    assert ((stats.taken - stats.target).abs() <= stats["size"] / 2).all()
    assert (report_pdf.taken <= 3 * report_pdf["size"]).all()
