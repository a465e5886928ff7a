"""Encounter audit loads skip completed months and do not sort rows before writing."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from unittest import mock

import pytest

from caremill import DateRange, Inputs, Warehouse
from caremill.crosscheck import load_statement
from caremill.operators import incremental
from caremill.plans.closes import marts
from caremill.plans.encounters import audit, facts
from caremill.plans.maternal import prenatal
from caremill.storage import Table, parquet
from tests.support import (
    at,
    to_multiset,
    data_files,
    day,
    connect_duckdb,
    make_df,
    make_inputs,
    track_rows_read,
    rows_of,
    collect_sorted_values,
)

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

MIRRORED_TABLE = Table(
    "facts", "id int, day date, value string", mirrored=True, partition_by="day"
)
RECORDS = [
    (1, day("2024-06-17"), "a"),
    (1, day("2024-06-17"), "a"),
    (2, day("2024-06-18"), None),
    (3, None, ""),
]


def make_service(order_no: str, month: int, arrival_day: int = 3) -> dict:
    return {
        "order_no": order_no,
        "ts": at(f"2024-0{month}-02"),
        "loaded_at": at(f"2024-0{month}-{arrival_day:02}"),
    }


def test_cumulative_load_checks_only_months_with_new_records(warehouse):
    inputs = make_inputs(
        encounters=[
            make_service("a", 3),
            make_service("b", 6),
            make_service("b", 6, 20),
            make_service("c", 6, 20),
        ]
    )
    audit.load_encounter_audit(inputs, warehouse, DateRange(last=day("2024-06-05")))
    with mock.patch.object(audit, "new_keys", wraps=audit.new_keys) as new_keys_spy:
        audit.load_encounter_audit(inputs, warehouse, DateRange(last=day("2024-07-05")))
    _, stored_df, _ = new_keys_spy.call_args.args
    assert collect_sorted_values(stored_df, "order_no") == ["b"]
    assert sorted(
        collect_sorted_values(warehouse.read(audit.ENCOUNTER_AUDIT), "encounter_id")
    ) == [1, 2, 4]


def test_clustered_load_enables_concurrent_writers_unless_already_configured(
    spark, tmp_path
):
    session = spark.newSession()
    table = Table(
        "facts", "id bigint, period date", partition_by="period", clustered=True
    )
    df = session.sql(
        "SELECT 1L AS id, DATE '2024-06-15' AS period, DATE '2024-06-03' AS run_date"
    )
    session.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    Warehouse(session, str(tmp_path)).append(table, df)
    assert int(session.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 0
    session.conf.set(MAX_CONCURRENT_WRITERS_KEY, "0")
    Warehouse(session, str(tmp_path)).append(table, df)
    assert session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


def test_only_duplicate_services_are_joined(warehouse):
    inputs = make_inputs(
        encounters=[
            *(make_service(str(n), 6) for n in range(200)),
            make_service("7", 6, 20),
        ]
    )
    with mock.patch.object(
        incremental, "splittable_join", wraps=incremental.splittable_join
    ) as join_spy:
        assert audit.load_encounter_audit(inputs, warehouse) == 200
    assert collect_sorted_values(join_spy.call_args.args[0], "order_no") == ["7", "7"]


def test_hash_collisions_are_not_treated_as_duplicates(warehouse):
    keys = [*product(["x", None], repeat=2), ("y", "y"), (None, None), ("y", "y")]
    batch_df = make_df(
        "a string, b string, turn int",
        [(*key, index) for index, key in enumerate(keys)] * 2,
    )
    deduplicated_df = incremental.deduplicate_sparse(
        batch_df, ["a", "b"], warehouse.save, "turn"
    )
    assert rows_of(deduplicated_df) == rows_of(batch_df.filter("turn < 5"))


def test_only_duplicate_candidates_are_joined_with_stored_services(warehouse):
    new_services = [make_service(str(n), 6, 20) for n in range(200)]
    inputs = make_inputs(
        encounters=[
            make_service("7", 6),
            make_service("other", 6),
            *new_services,
            make_service("8", 6, 21),
        ]
    )
    audit.load_encounter_audit(inputs, warehouse, DateRange(last=day("2024-06-05")))
    with mock.patch.object(audit, "new_keys", wraps=audit.new_keys) as new_keys_spy:
        assert audit.load_encounter_audit(inputs, warehouse) == 199
    assert collect_sorted_values(new_keys_spy.call_args.args[0], "order_no") == [
        "7",
        "8",
    ]


def test_service_is_loaded_despite_hash_collision_with_stored_key(warehouse):
    colliding_service = make_service(None, 6, 20) | {"service_code": "x"}
    duplicate_services = [
        make_service(order_no, 6, arrival_day)
        for arrival_day, order_no in product([3, 20], ["x", None])
    ]
    inputs = make_inputs(encounters=[*duplicate_services, colliding_service])
    audit.load_encounter_audit(inputs, warehouse, DateRange(last=day("2024-06-05")))
    audit.load_encounter_audit(inputs, warehouse)
    assert collect_sorted_values(
        warehouse.read(audit.ENCOUNTER_AUDIT), "encounter_id"
    ) == [1, 2, 5]


def test_stored_key_type_mismatch_raises(warehouse):
    batch_df = make_df("k int, turn int", [(1, 1)])
    stored_df = make_df("k bigint", [(1,)])
    with pytest.raises(TypeError, match="different types"):
        incremental.split_duplicate_candidates(
            batch_df, ["k"], warehouse.save, "turn", stored_df
        )


def test_incremental_build_passes_only_required_months_to_each_mart(warehouse):
    visit = {"site_code": "1", "member_id": "a"}
    months = ["2023-01", "2024-05", "2024-06"]
    encounters = [
        visit
        | {
            "service_code": code,
            "ts": at(f"{month}-19"),
            "loaded_at": at(f"{month}-20"),
        }
        for month, code in product(months, ["50110", "70100"])
    ]
    inputs = make_inputs(encounters=encounters)
    marts.build_marts(inputs, warehouse, day("2024-06-05"))
    with (
        mock.patch.object(
            facts, "load_diagnosis_facts", wraps=facts.load_diagnosis_facts
        ) as diagnoses_spy,
        mock.patch.object(
            prenatal, "load_summary", wraps=prenatal.load_summary
        ) as summary_spy,
        mock.patch.object(
            prenatal, "load_ratio", wraps=prenatal.load_ratio
        ) as ratio_spy,
    ):
        marts.build_marts(inputs, warehouse, day("2024-07-05"))
    for spy, expected_months in (
        (diagnoses_spy, months[2:]),
        (summary_spy, months[2:]),
        (ratio_spy, months[1:]),
    ):
        assert {
            f"{ts:%Y-%m}"
            for ts in collect_sorted_values(spy.call_args.args[0].encounters, "ts")
        } == set(expected_months)
    assert collect_sorted_values(warehouse.read(marts.DIAGNOSES), "encounter_id") == [
        1,
        3,
        5,
    ]


@pytest.mark.parametrize(
    "run_dates", [day("2024-06-20"), DateRange(last=day("2024-07-05"))]
)
def test_incremental_load_reads_encounters_and_rosters_once(warehouse, run_dates):
    inputs = make_inputs(
        encounters=[
            make_service("a", 3),
            make_service("b", 6),
            make_service("b", 6, 20),
            make_service("c", 6, 20),
        ],
        members=[{"period": day("2024-06-15"), "site_code": "1"}],
    )
    audit.load_encounter_audit(inputs, warehouse, DateRange(last=day("2024-06-05")))
    encounters_df, encounters_read = track_rows_read(inputs.encounters)
    members_df, members_read = track_rows_read(inputs.members)
    tracked_inputs = inputs.with_tables(encounters=encounters_df, members=members_df)
    assert audit.load_encounter_audit(tracked_inputs, warehouse, run_dates) == 1
    assert (encounters_read.value, members_read.value) == (4, 1)


def test_incremental_load_keeps_null_keys_and_duplicate_ids_and_quarantines_out_of_period_rows(
    warehouse,
):
    duplicate = make_service(None, 6, 20) | {"encounter_id": 9}
    edge_cases = [
        make_service("b", 6, 20) | overrides
        for overrides in ({"ts": at("2024-05-02")}, {"ts": None}, {"loaded_at": None})
    ]
    inputs = make_inputs(
        encounters=[make_service("a", 6), *edge_cases, duplicate, duplicate]
    )
    loads = [day("2024-06-03"), day("2024-06-10"), DateRange()]
    assert [
        audit.load_encounter_audit(inputs, warehouse, run_dates) for run_dates in loads
    ] == [1, 0, 2]
    assert collect_sorted_values(
        warehouse.read(audit.ENCOUNTER_AUDIT), "encounter_id"
    ) == [1, 9, 9]
    assert collect_sorted_values(
        warehouse.read(audit.OUT_OF_PERIOD_ENCOUNTERS), "encounter_id"
    ) == [2, 3]


def test_backfill_also_repairs_later_months(warehouse):
    encounters = [make_service("a", month) | {"site_code": "1"} for month in (3, 6)]
    members = [
        {"period": day(f"2024-0{month}-15"), "site_code": "1"} for month in (2, 6, 6)
    ]
    audit.load_encounter_audit(
        make_inputs(encounters=encounters), warehouse, day("2024-06-03")
    )
    audit.load_encounter_audit(
        make_inputs(encounters=encounters, members=members),
        warehouse,
        day("2024-03-03"),
    )
    assert rows_of(
        warehouse.read(audit.ENCOUNTER_AUDIT), "encounter_id", "site_population"
    ) == to_multiset([(1, 1), (2, 2)])


def test_months_with_new_diagnoses_are_found_without_scanning_audit(warehouse):
    visit = {"site_code": "1", "service_code": "50110"}
    date_pairs = [("2024-05-19", "2024-05-20"), ("2024-06-30", "2024-07-01")]
    inputs = make_inputs(
        encounters=[
            visit | {"ts": at(visit_date), "loaded_at": at(load_date)}
            for visit_date, load_date in date_pairs
        ],
        code_lists=[{"list_name": "diabetes_visit", "code": "50110"}],
    )
    marts.build_marts(inputs, warehouse, day("2024-06-05"))
    audit.load_encounter_audit(inputs, warehouse, day("2024-07-01"))
    audit_df, rows_read = track_rows_read(warehouse.read(audit.ENCOUNTER_AUDIT))
    with (
        mock.patch.object(audit, "load_encounter_audit", return_value=0),
        mock.patch.object(warehouse, "read", return_value=audit_df),
    ):
        marts.build_marts(inputs, warehouse, day("2024-07-05"))
    assert collect_sorted_values(warehouse.read(marts.DIAGNOSES), "encounter_id") == [
        1,
        2,
    ]
    # Building each of the four tables scans the audit once.
    assert rows_read.value == 4 * len(date_pairs)


def append_records(warehouse: Warehouse) -> int:
    df = make_df(
        f"{MIRRORED_TABLE.columns}, run_date date",
        [(*record, day("2024-06-19")) for record in RECORDS],
    )
    return warehouse.append(MIRRORED_TABLE, df)


def assert_mirrored(warehouse: Warehouse):
    assert rows_of(
        MIRRORED_TABLE.declared(warehouse.relational.read(MIRRORED_TABLE))
    ) == to_multiset(RECORDS)
    assert rows_of(warehouse.ledger.read(), "store", "row_count") == to_multiset(
        [("warehouse", 4), ("relational", 4)]
    )


@pytest.fixture
def every_load_is_large(monkeypatch):
    monkeypatch.setattr(parquet, "MIN_COPIED_BYTES", 0, raising=False)


def test_large_load_is_encoded_once_for_both_stores(
    spark, tmp_path, every_load_is_large
):
    def read_files(root: str) -> dict[Path, bytes]:
        return {
            file.relative_to(root): file.read_bytes()
            for file in Path(root, "facts").rglob("*")
            if file.is_file()
        }

    warehouse = Warehouse(spark, f"file://{tmp_path}/año 1")
    assert append_records(warehouse) == 4
    assert (
        read_files(f"{tmp_path}/año 1/relational")
        == read_files(f"{tmp_path}/año 1/tables")
        != {}
    )
    for file in data_files(f"{tmp_path}/año 1/tables"):
        file.write_bytes(b"")
    assert_mirrored(warehouse)


def test_truncated_copy_is_not_published_and_is_retried_on_recovery(
    warehouse, every_load_is_large
):
    copy_files = parquet.copy_files

    def copy_and_truncate(spark, source: str, target: str) -> None:
        copy_files(spark, source, target)
        # Simulate corruption by truncating one of the copied files.
        file = min(data_files(target))
        file.write_bytes(file.read_bytes()[:20])

    with (
        mock.patch.object(parquet, "copy_files", copy_and_truncate),
        pytest.raises(Exception, match="FAILED_READ_FILE"),
    ):
        append_records(warehouse)
    assert not data_files(warehouse.relational.root.uri)
    warehouse.recover(MIRRORED_TABLE)
    assert_mirrored(warehouse)


def test_large_load_is_mirrored_on_hadoop_only_filesystem(
    spark, tmp_path, every_load_is_large
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mirrored.link./data", tmp_path.as_uri()
    )
    warehouse = Warehouse(spark, "viewfs://mirrored/data/warehouse")
    assert append_records(warehouse) == 4
    assert_mirrored(warehouse)


def test_audit_loaded_and_mirrored_in_two_batches_matches_reference_sql(
    spark, data_dir, warehouse, every_load_is_large
):
    for run_dates in (DateRange(last=day("2024-06-05")), DateRange()):
        audit.load_encounter_audit(Inputs(spark, data_dir), warehouse, run_dates)
    expected = to_multiset(
        connect_duckdb(data_dir).sql(load_statement("encounter_audit")).fetchall()
    )
    for store in (warehouse.primary, warehouse.relational):
        assert (
            rows_of(audit.ENCOUNTER_AUDIT.declared(store.read(audit.ENCOUNTER_AUDIT)))
            == expected
        )
