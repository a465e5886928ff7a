"""Tests that Bloom filter pre-filtering keeps rows that cannot match a lookup out of its shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from caremill.operators import joins
from caremill.plans.lab import call_lists
from caremill.plans.population import snapshots
from tests.support import at, day, make_df, make_inputs, rows_of, collect_sorted_values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(("words", "most"), [(joins.FILTER_WORDS, 110), (1, 2002)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = make_df("k string", [(key,) for key in [None, *map(str, range(1000))] * 2])
    lookup_df = df.filter("k IS NULL OR k % 20 = 0")
    candidates, non_matches = map(
        rows_of, joins.split_by_bloom_filter(df, lookup_df, "k")
    )
    assert rows_of(lookup_df) <= candidates
    assert candidates.total() <= most
    assert candidates + non_matches == rows_of(df)


def test_bloom_filter_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        joins.split_by_bloom_filter(
            spark.range(1), spark.range(1).select(col("id").cast("int")), "id"
        )


def test_call_lists_shuffle_only_listings_of_billed_members(warehouse, monkeypatch):
    captured_dfs = []
    current_listings = snapshots.current_listings

    def spy_current_listings(members, columns):
        captured_dfs.append(members)
        return current_listings(members, columns)

    monkeypatch.setattr(snapshots, "current_listings", spy_current_listings)
    line = {
        "authorization_no": "A",
        "member_id": "7",
        "provider_id": "p",
        "file_date": day("2024-06-03"),
    }
    result = {
        "authorization_no": "A",
        "pathology": "true",
        "result": "9",
        "ref_min": "1",
    }
    inputs = make_inputs(
        lab_lines=[line | {"entered_at": "2/6/2024 08:00:00"}],
        lab_results=[result | {"validated_at": at("2024-06-03 12:00")}],
        members=[
            {"period": day("2024-05-15"), "member_id": str(n), "first_name": f"N{n}"}
            for n in range(300)
        ],
        staff=[{"provider_id": "p", "site": "NORTH", "state": "1"}],
    )
    assert collect_sorted_values(
        call_lists.export_call_lists(inputs, warehouse), "first_name"
    ) == ["N7"]
    assert [members_df.count() for members_df in captured_dfs] == [1, 1]
