from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, collect_list, desc, lit, sort_array
from pyspark.sql.types import StructType

from caremill.dates import add_days, add_months
from caremill.operators import columns, incremental, joins, picks, totals
from caremill.operators.components import connected_components
from caremill.operators.stacking import union_with_source_tag
from tests.support import at, to_multiset, day, make_df, rows_of, collect_sorted_values

pytestmark = pytest.mark.usefixtures("spark")


def test_lookup_skips_null_keys_and_fans_out_on_duplicate_keys():
    df = make_df("k string", [("a",), ("b",), ("",), (None,)])
    lookup_df = make_df("k string, v int", [("a", 1), ("a", 2), (None, 9)])
    assert rows_of(joins.lookup(df, lookup_df, "k", {"v": 0})) == to_multiset(
        [("a", 1), ("a", 2), ("b", 0), ("", 0), (None, 0)]
    )
    assert rows_of(joins.flag_matching(df, lookup_df, "k", "f")) == to_multiset(
        [("a", 1), ("b", 0), ("", 0), (None, 0)]
    )
    assert collect_sorted_values(joins.anti_join(df, lookup_df, "k"), "k") == [
        "",
        "b",
        None,
    ]
    assert collect_sorted_values(
        joins.anti_join(df, lookup_df, "k", nulls_match=True), "k"
    ) == ["", "b"]


def test_overrides_ignore_nulls_but_corrections_apply_them():
    df = make_df("k string, v int", [("a", 1), ("b", 2), ("c", 3)])
    updates_df = make_df("k string, v int", [("a", 10), ("b", None), ("z", 99)])
    assert rows_of(joins.override_columns(df, updates_df, "k")) == to_multiset(
        [("a", 10), ("b", 2), ("c", 3)]
    )
    corrected_df = incremental.apply_corrections(df, updates_df, ["k"])
    assert rows_of(corrected_df) == to_multiset(
        [("a", 10, True), ("b", None, True), ("c", 3, False)]
    )
    assert not any(
        collect_sorted_values(
            incremental.apply_corrections(corrected_df, updates_df, ["k"]), "changed"
        )
    )


def test_dataframe_over_max_rows_is_not_broadcast(spark):
    summary_df = spark.range(5)
    assert joins.broadcast_if_small(summary_df, max_rows=4) is summary_df
    assert rows_of(joins.broadcast_if_small(summary_df, max_rows=5)) == rows_of(
        summary_df
    )
    assert joins.broadcast_if_small(summary_df.limit(0)).isEmpty()


def test_per_key_selection_respects_sort_order():
    early, late = at("2024-01-01"), at("2024-01-02")
    df = make_df(
        "k int, t timestamp_ntz, v string",
        [(1, early, "a"), (1, late, None), (1, late, "c"), (1, late, "b")],
    )
    order_by = [picks.latest_first_order("t"), *picks.nulls_last_order("v")]
    assert rows_of(picks.first_per_key(df, "k", order_by, ["v"])) == to_multiset(
        [(1, "b")]
    )
    assert rows_of(picks.get_last_per_key(df, "k", ["t", "v"], ["v"])) == to_multiset(
        [(1, "c")]
    )
    assert rows_of(
        picks.get_top_n_per_key(df, "k", [desc("v")], 2), "v", "place"
    ) == to_multiset([("c", 1), ("b", 2)])


def test_rows_are_trimmed_by_position_within_each_file():
    df = make_df(
        "f string, n int, v string",
        [("a", 1, "x"), ("a", 2, ""), ("a", 3, "y"), ("a", 4, ""), ("b", 1, "z")],
    )
    assert collect_sorted_values(
        picks.take_until(df, "f", "n", col("v") == ""), "v"
    ) == ["x", "z"]
    assert rows_of(
        picks.trim_rows_per_key(df, "f", "n", head=1, tail=2), "f", "n"
    ) == to_multiset([("a", 2)])


def test_adds_total_rows_and_zero_fills_missing_groups():
    detail_df = make_df(
        "month int, site string, n bigint", [(1, "a", 2), (1, "x", 5), (2, None, 7)]
    )
    with_totals_df = totals.add_total_rows(detail_df, ["month"], {"site": "ALL"})
    assert rows_of(with_totals_df) == rows_of(detail_df) + to_multiset(
        [(1, "ALL", 7), (2, "ALL", 7)]
    )

    sites = lit(["a", "b"])
    assert rows_of(
        totals.densify_with_totals(detail_df, ["month"], "site", sites, "ALL")
    ) == to_multiset(
        [
            (1, "a", 2),
            (1, "b", 0),
            (1, "ALL", 2),
            (2, "a", 0),
            (2, "b", 0),
            (2, "ALL", 0),
        ]
    )
    empty_df = detail_df.drop("month").limit(0)
    assert rows_of(
        totals.densify_with_totals(empty_df, [], "site", sites)
    ) == to_multiset([("a", 0), ("b", 0)])


def test_union_tags_rows_with_their_source_table():
    tables = {"x": make_df("a int", [(1,)]), "y": make_df("b int, a int", [(2, 3)])}
    assert rows_of(union_with_source_tag(tables, "origin")) == to_multiset(
        [("x", 1, None), ("y", 3, 2)]
    )


def test_conform_casts_fills_and_drops_columns_and_strips_time_zone(spark):
    input_df = spark.sql(
        "SELECT 7 AS id, 'x' AS n, TIMESTAMP '2024-06-01 10:00:00-05:00' AS ts, 1 AS extra"
    )
    schema = StructType.fromDDL("ts timestamp_ntz, id string, n int, absent date")
    assert rows_of(columns.conform(input_df, schema)) == to_multiset(
        [(at("2024-06-01 15:00"), "7", None, None)]
    )


def test_composite_keys_are_compared_column_by_column():
    existing_df = make_df("a string, b string", [("a-b", "c"), (None, "n")])
    batch_df = make_df(
        "a string, b string", [("a", "b-c"), ("a", "b-c"), (None, "n"), ("", "n")]
    )
    assert rows_of(
        incremental.new_keys(batch_df, existing_df, ["a", "b"])
    ) == to_multiset([("a", "b-c"), ("a", "b-c"), ("", "n")])


@pytest.mark.parametrize("seed", range(3))
def test_batch_deduplication_matches_sequential_loads(seed):
    rng = random.Random(seed)
    mondays = [add_days(day("2024-01-01"), 7 * week) for week in range(26)]
    run_dates = rng.choices(mondays, k=150)
    rows = [
        (
            rng.choice(["a", "b", "c", "d", "", None]),
            add_days(run_date, -rng.randint(1, 8)),
            run_date,
        )
        for run_date in run_dates
    ]
    history = [("a", day("2023-12-20"), None), (None, day("2023-10-01"), None)]

    def load_sequentially(existing_rows: list, get_lookback_start) -> list:
        loaded = []
        for run_date in mondays:
            seen_keys = {
                key
                for key, event_date, _ in existing_rows + loaded
                if event_date >= get_lookback_start(run_date)
            }
            loaded += [
                row for row in rows if row[2] == run_date and row[0] not in seen_keys
            ]
        return loaded

    batch_df, existing_df = (
        make_df("k string, day date, run_date date", records)
        for records in (rows, history)
    )
    assert rows_of(incremental.earliest_wins(batch_df, ["k"])) == to_multiset(
        load_sequentially([], lambda run_date: day("2000-01-01"))
    )
    deduplicated_df = incremental.unseen_lately(batch_df, existing_df, ["k"], "day")
    assert rows_of(deduplicated_df) == to_multiset(
        load_sequentially(history, lambda run_date: add_months(run_date, -1))
    )


@pytest.mark.parametrize("seed", range(3))
def test_deduplicate_arrivals_matches_row_by_row_reference(seed):
    rng = random.Random(seed)
    start, keys = at("2024-01-25"), ["a", "b", None]
    rows = [
        (start + timedelta(hours=12 * rng.randrange(300)), n, rng.choice(keys))
        for n in range(200)
    ]
    history = [(at("2024-01-20"), -1, "a")]
    expected = []
    for row in sorted(rows):
        if not any(
            k == row[2] and t.date() >= add_months(row[0].date(), -1)
            for t, _, k in history + expected
        ):
            expected.append(row)
    arrivals_df, existing_df = (
        make_df("t timestamp_ntz, id int, k string", records)
        for records in (rows, history)
    )
    assert rows_of(
        incremental.deduplicate_arrivals(arrivals_df, existing_df, ["k"], ["t", "id"])
    ) == to_multiset(expected)


def test_connected_components_converge_quickly_on_chain_star_and_cycle(warehouse):
    chain = [(f"c{n:04}", f"c{n + 1:04}") for n in range(400)]
    star = [("hub", f"s{n}") for n in range(100)]
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x")]
    save_calls = []

    def spy_save(df):
        save_calls.append(df)
        return warehouse.save(df)

    edges_df = make_df(
        "a string, b string",
        [*chain, *star, *cycle, ("alone", "alone"), ("half", None)],
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df, spy_save).collect():
        nodes_by_component[component].add(node)
    expected = [
        {node for edge in graph for node in edge} for graph in (cycle, star, chain)
    ]
    assert sorted(nodes_by_component.values(), key=len) == expected
    assert len(save_calls) < 50


@pytest.mark.parametrize("seed", range(2))
def test_connected_components_match_set_merging_on_random_graph(warehouse, seed):
    rng = random.Random(seed)
    edges = [tuple(map(str, rng.sample(range(150), 2))) for _ in range(90)]
    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]
    labels_df = connected_components(
        make_df("a string, b string", edges), warehouse.save
    )
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_values(components_df, "nodes") == sorted(
        map(sorted, expected)
    )
