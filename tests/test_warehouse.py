"""Test that warehouse writes are idempotent, lose no data and keep the ledger accurate after a failure at any step."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from caremill import DateRange, JdbcStore, Warehouse
from caremill.concurrency import map_concurrently
from caremill.runs import Weekly
from caremill.sources import rejects
from caremill.storage import Table
from caremill.storage.exports import ReportExport
from caremill.storage.folders import get_checkpoint_folder
from tests.support import (
    SimulatedCrash,
    at,
    to_multiset,
    data_files,
    day,
    make_df,
    rows_of,
    stopping,
    collect_sorted_values,
)

FACTS_TABLE = Table(
    "facts", "id int, day date, value string", mirrored=True, partition_by="day"
)
MON = day("2024-06-17")
TUE = day("2024-06-18")
WED = day("2024-06-19")
SOURCE_RECORDS = [(1, MON, "a"), (1, MON, "a"), (2, TUE, None)]
STORES = ("warehouse", "relational")


@pytest.fixture(params=["parquet", "jdbc"])
def two_stores(request, spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        JdbcStore.embedded(spark) if request.param == "jdbc" else None,
    )


def load(warehouse: Warehouse, dates, records=SOURCE_RECORDS) -> int:
    return warehouse.append(
        FACTS_TABLE,
        warehouse.due(FACTS_TABLE, dates).take(
            make_df(FACTS_TABLE.columns, records), "day"
        ),
    )


def assert_both_stores_match(
    warehouse: Warehouse, expected_records, table: Table = FACTS_TABLE
):
    for store in (warehouse.primary, warehouse.relational):
        assert rows_of(table.declared(store.read(table))) == to_multiset(
            expected_records
        )


def assert_ledger_counts(warehouse: Warehouse, expected_counts: dict):
    ledger_rows = rows_of(warehouse.ledger.read(), "store", "run_date", "row_count")
    assert ledger_rows == to_multiset(
        (store, *entry) for store in STORES for entry in expected_counts.items()
    )


def test_load_is_idempotent_and_empty_run_writes_nothing(two_stores):
    assert load(two_stores, WED) == 0
    assert not data_files(two_stores.root.uri)
    assert [
        load(two_stores, dates)
        for dates in (MON, MON, DateRange(MON, WED), DateRange())
    ] == [2, 0, 1, 0]
    assert not two_stores.due(FACTS_TABLE, DateRange(MON, TUE))
    assert_both_stores_match(two_stores, SOURCE_RECORDS)
    assert_ledger_counts(two_stores, {MON: 2, TUE: 1})


@pytest.mark.parametrize(
    "step", ["primary.append", "relational.append", "ledger.record"]
)
def test_next_run_completes_interrupted_load(two_stores, step):
    component, method = step.split(".")
    with stopping(getattr(two_stores, component), method):
        load(two_stores, DateRange(MON, WED))
    load(two_stores, DateRange(MON, WED))
    assert_both_stores_match(two_stores, SOURCE_RECORDS)
    assert_ledger_counts(two_stores, {MON: 2, TUE: 1})


def test_load_commits_nothing_when_last_task_fails(spark, warehouse):
    failing_col = when(col("id") == 7, raise_error("boom"))
    df = spark.range(8, numPartitions=8).withColumns(
        {"day": lit(MON), "run_date": lit(MON), "value": failing_col}
    )
    with pytest.raises(Exception, match="boom"):
        warehouse.append(replace(FACTS_TABLE, partition_by=None), df)
    assert not data_files(warehouse.root.uri)


def test_replace_ignores_repeated_older_and_empty_runs(two_stores):
    table = Table("dimension", "id int", Weekly(), mirrored=True)
    next_week = day("2024-06-24")
    assert two_stores.replace(table, make_df("id int", [(1,), (2,)]), WED) == 2
    assert two_stores.replace(table, make_df("id int", [(3,)]), day("2024-06-23")) == 0
    assert two_stores.replace(table, make_df("id int", []), next_week) == 0
    assert_both_stores_match(two_stores, [(1,), (2,)], table)

    with stopping(two_stores.relational, "overwrite"):
        two_stores.replace(table, make_df("id int", [(4,)]), next_week)
    two_stores.replace(table, make_df("id int", [(4,)]), next_week)
    assert two_stores.replace(table, make_df("id int", [(5,)]), day("2024-06-10")) == 0
    assert_both_stores_match(two_stores, [(4,)], table)
    assert_ledger_counts(two_stores, {WED: 2, next_week: 1})


def fill_gaps(stored):
    return stored.withColumn("changed", col("value").isNull()).fillna("filled", "value")


def test_update_rewrites_only_changed_partitions(two_stores):
    load(two_stores, DateRange())
    monday_path = f"{two_stores.primary.root.uri}/facts/load_no=1/day={MON}"
    files_before = data_files(monday_path)
    assert two_stores.update(FACTS_TABLE, fill_gaps) == 1
    assert data_files(monday_path) == files_before != set()
    files_after_update = data_files(two_stores.root.uri)
    assert two_stores.update(FACTS_TABLE, fill_gaps) == 0
    assert data_files(two_stores.root.uri) == files_after_update
    assert_both_stores_match(two_stores, [*SOURCE_RECORDS[:2], (2, TUE, "filled")])


def test_update_preserves_other_loads_in_same_partition(two_stores):
    loads = [[(1, MON, "kept"), (2, None, "kept")], [(3, MON, None), (4, None, None)]]
    for records in loads:
        two_stores.append(
            FACTS_TABLE,
            make_df(FACTS_TABLE.columns, records).withColumn("run_date", lit(WED)),
        )
    first_load_path = f"{two_stores.primary.root.uri}/facts/load_no=1"
    files_before = data_files(first_load_path)
    assert two_stores.update(FACTS_TABLE, fill_gaps) == 2
    assert data_files(first_load_path) == files_before
    assert_both_stores_match(
        two_stores, [*loads[0], (3, MON, "filled"), (4, None, "filled")]
    )


def test_recover_completes_update_interrupted_during_partition_overwrite(two_stores):
    load(two_stores, DateRange())
    with stopping(two_stores.primary, "overwrite"):
        two_stores.update(FACTS_TABLE, fill_gaps)
    for file in data_files(f"{two_stores.primary.root.uri}/facts/load_no=1/day={TUE}"):
        file.unlink()
    two_stores.recover(FACTS_TABLE)
    assert_both_stores_match(two_stores, [*SOURCE_RECORDS[:2], (2, TUE, "filled")])

    two_stores.update(
        FACTS_TABLE,
        lambda stored: stored.withColumns(
            {"value": lit("newer"), "changed": lit(True)}
        ),
    )
    two_stores.recover(FACTS_TABLE)
    assert set(collect_sorted_values(two_stores.read(FACTS_TABLE), "value")) == {
        "newer"
    }


def test_rejected_record_is_stored_and_logged_once(warehouse, caplog):
    files_df = make_df("file_path string, ok boolean", [("good", True), ("bad", False)])
    parsed_df = files_df.select("file_path", rejects.reject_file(~col("ok")))
    for _ in range(2):
        assert collect_sorted_values(
            warehouse.set_aside("job", parsed_df), "file_path"
        ) == ["good"]
    assert rows_of(warehouse.rejects("job")) == to_multiset(
        [("bad", None, "unreadable file", None)]
    )
    assert caplog.text.count("set aside 1 ") == 1


@pytest.mark.parametrize("method", ["write", "write_and_check"])
def test_exports_round_trip_and_overwrite_only_written_partitions(warehouse, method):
    export = ReportExport(
        "report",
        "day date, note string, at timestamp_ntz, value decimal(9,2)",
        ("day",),
    )
    notes = [
        None,
        "",
        " padded ",
        "007",
        'a;"b"',
        "two\nlines",
        "cr\r",
        "crlf\r\n",
        "\\",
        "#",
        '""',
        "ñ",
        "null",
    ]
    monday_records = [
        (MON, note, at("2023-09-03 00:30:00.000001"), Decimal("7.10")) for note in notes
    ]
    for records in (
        [*monday_records, (TUE, "old", None, None)],
        [(TUE, None, None, None)],
        [],
    ):
        getattr(export, method)(warehouse.exports, make_df(export.columns, records))
    assert rows_of(warehouse.read_export(export)) == to_multiset(
        [*monday_records, (TUE, None, None, None)]
    )
    (file,) = data_files(f"{warehouse.exports.uri}/report/day={TUE}")
    assert file.read_text() == "note;at;value\n;;\n"


def test_staging_table_is_dropped_after_use(spark, warehouse):
    with warehouse.staging_table(spark.range(3)) as (staged_df, row_count):
        assert staged_df.count() == row_count == 3
    assert not data_files(warehouse.root.uri)


def test_scratch_warehouse_uses_checkpoint_dir_required_on_cluster(spark):
    assert Path(Warehouse.scratch(spark).root.uri).parent == Path(
        get_checkpoint_folder(spark).uri
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    def double_or_fail(number: int) -> int:
        if number == 3:
            raise SimulatedCrash
        return number * 2

    assert map_concurrently(spark, double_or_fail, [2, 1, 0]) == [4, 2, 0]
    with pytest.raises(SimulatedCrash):
        map_concurrently(spark, double_or_fail, range(40))


def test_update_rewrites_only_changed_load_partition_pairs(two_stores):
    loads = [[(1, MON, None), (2, TUE, "kept")], [(3, MON, "kept"), (4, TUE, None)]]
    for records in loads:
        two_stores.append(
            FACTS_TABLE,
            make_df(FACTS_TABLE.columns, records).withColumn("run_date", lit(WED)),
        )
    unchanged_paths = [
        f"{two_stores.primary.root.uri}/facts/load_no={load_no}/day={partition_date}"
        for load_no, partition_date in ((1, TUE), (2, MON))
    ]
    files_before = list(map(data_files, unchanged_paths))
    assert two_stores.update(FACTS_TABLE, fill_gaps) == 2
    assert list(map(data_files, unchanged_paths)) == files_before
    assert_both_stores_match(
        two_stores,
        [(1, MON, "filled"), (2, TUE, "kept"), (3, MON, "kept"), (4, TUE, "filled")],
    )

    two_stores.withdraw(FACTS_TABLE, 1, TUE)
    assert_both_stores_match(
        two_stores, [(1, MON, "filled"), (3, MON, "kept"), (4, TUE, "filled")]
    )


def test_run_reads_only_ledger_entries_for_its_dates_and_latest_load(
    warehouse, monkeypatch
):
    load(warehouse, MON)
    load(warehouse, TUE)
    get_entries = warehouse.ledger.entries
    fetched_entries = []
    monkeypatch.setattr(
        warehouse.ledger,
        "entries",
        lambda *args: fetched_entries.extend(get_entries(*args)) or get_entries(*args),
    )
    assert warehouse.due(FACTS_TABLE, WED)
    assert {entry.run_date for entry in fetched_entries} == {TUE}
