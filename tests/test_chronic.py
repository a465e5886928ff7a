from __future__ import annotations

from datetime import timedelta

from caremill import Inputs, JdbcStore, Warehouse
from caremill.crosscheck import load_statement
from caremill.plans.chronic import cohort_files, publish, queries
from caremill.plans.chronic.glycemia import HBA1C_TEST_NAME
from tests.support import (
    at,
    to_multiset,
    day,
    connect_duckdb,
    make_inputs,
    rows_of,
    stopping,
    collect_sorted_values,
)

JUNE = day("2024-06-15")
JULY = day("2024-07-15")
RUN_DATE = day("2024-07-05")

# Each case is (age, first reading, last reading, hours between readings, expected outcome).
CONTROL_CASES = [
    (64, None, "7.0", 0, "on_target"),
    (64, None, "7.1", 0, "uncontrolled"),
    (65, None, "8.0", 0, "on_target"),
    (None, None, "6.0", 0, "uncontrolled"),
    (50, None, "MEMO", 0, "untested"),
    (50, "11.0", "9.0", 335 * 24, "improving"),
    (50, "11.0", "9.0", 335 * 24 - 1, "uncontrolled"),
    (50, "10.1", "9.0", 340 * 24, "uncontrolled"),
    (50, "10.0", "9.0", 340 * 24, "improving"),
    (50, "8.2", "7.2", 340 * 24, "improving"),
    (50, "7.9", "7.4", 340 * 24, "improving"),
    (50, "7.9", "7.5", 340 * 24, "uncontrolled"),
    (50, ">14.00", "12", 340 * 24, "improving"),
    (50, "14.0", "9.0", 400 * 24, "uncontrolled"),
    (50, "9.0", "6.5", 0, "uncontrolled"),
]


def test_glycemic_thresholds(spark):
    members = []
    lab_results = []
    end_ts = at("2024-06-30 23:00")
    for index, (age, first_reading, last_reading, hours_apart, _) in enumerate(
        CONTROL_CASES
    ):
        members.append(
            {"period": JUNE, "member_id": str(index), "age": age, "diabetes": 1}
        )
        for value, ts in (
            (first_reading, end_ts - timedelta(hours=hours_apart)),
            (last_reading, end_ts),
        ):
            lab_results.append(
                {
                    "member_id": str(index),
                    "test_name": HBA1C_TEST_NAME,
                    "result": value,
                    "validated_at": ts,
                }
            )
    diabetics_df = publish.MonthlyResults(
        make_inputs(members=members, lab_results=lab_results), RUN_DATE
    ).diabetics
    expected = to_multiset(
        (str(index), case[-1]) for index, case in enumerate(CONTROL_CASES)
    )
    assert rows_of(diabetics_df, "member_id", "outcome") == expected


def test_coverage_window_end_is_exclusive_for_diabetes_and_inclusive_for_hypertension(
    spark,
):
    timestamps = [
        "2023-11-03 00:00",
        "2023-11-03 00:01",
        "2024-06-01 00:00",
        "2024-06-01 00:01",
    ]
    inputs = make_inputs(
        members=[
            {"period": JUNE, "member_id": ts, "diabetes": 1, "hypertension": 1}
            for ts in timestamps
        ],
        encounters=[
            {"member_id": ts, "ts": at(ts), "service_code": "v"} for ts in timestamps
        ],
        code_lists=[
            {"list_name": name, "code": "v"}
            for name in ("diabetes_visit", "hypertension_visit")
        ],
    )
    monthly_results = publish.MonthlyResults(inputs, RUN_DATE)
    assert (
        collect_sorted_values(
            monthly_results.diabetes_registry.filter("covered = 1"), "member_id"
        )
        == timestamps[1:2]
    )
    assert (
        collect_sorted_values(
            monthly_results.hypertension_registry.filter("covered = 1"), "member_id"
        )
        == timestamps[1:3]
    )


def test_single_month_cohort_diff_still_compares_with_previous_month(spark, data_dir):
    expected = (
        connect_duckdb(data_dir)
        .sql(load_statement("cohort_snapshot_diff"))
        .filter(f"period = '{JUNE}'")
        .fetchall()
    )
    assert rows_of(queries.cohort_snapshot_diff(spark, data_dir, JUNE)) == to_multiset(
        expected
    )


def test_jdbc_publish_resumes_after_failed_write(spark, small_data_dir, tmp_path):
    inputs = Inputs(spark, small_data_dir)
    warehouse = Warehouse(spark, str(tmp_path), JdbcStore.embedded(spark))
    with stopping(
        warehouse.relational,
        "append",
        lambda table, *_: table is publish.DIABETES_TOTALS,
    ):
        publish.publish_chronic_care(inputs, warehouse, RUN_DATE)
    publish.publish_chronic_care(inputs, warehouse, RUN_DATE)
    expected = (
        connect_duckdb(small_data_dir)
        .sql(load_statement("chronic_care_publish"))
        .select("* EXCLUDE (write_mode)")
    )
    assert rows_of(warehouse.inventory(publish.TABLES)) == to_multiset(
        expected.fetchall()
    )
    cohort_df = warehouse.read_export(cohort_files.DIABETIC_COHORT)
    assert collect_sorted_values(cohort_df, "member_id") == collect_sorted_values(
        warehouse.read(publish.DIABETES_REGISTRY), "member_id"
    )


def test_next_month_overwrites_registries_and_appends_only_new_periods(warehouse):
    visit = {
        "site_code": "1",
        "service_code": "70302",
        "provider_name": "ÑUÑO",
        "member_id": "june",
    }
    members = [
        {"period": JUNE, "member_id": "june", "diabetes": 1},
        {"period": JULY, "member_id": "july", "diabetes": 1},
    ]
    code_lists = [{"list_name": "diabetes_visit", "code": "70302"}]
    visits_by_run_date = {
        RUN_DATE: ["2024-06-03"],
        day("2024-08-05"): ["2024-06-03", "2024-06-04", "2024-07-20"],
    }
    for run_date, visit_dates in visits_by_run_date.items():
        encounters = [visit | {"ts": at(visit_date)} for visit_date in visit_dates]
        monthly_results = publish.MonthlyResults(
            make_inputs(members=members, encounters=encounters, code_lists=code_lists),
            run_date,
        )
        for table in (publish.SCREENING, publish.UTILIZATION):
            monthly_results.publish(table, warehouse)
    assert collect_sorted_values(warehouse.read(publish.SCREENING), "member_id") == [
        "july"
    ]
    assert rows_of(
        warehouse.read(publish.UTILIZATION), "period", "provider_name", "nurse_visits"
    ) == to_multiset(
        [(JUNE, "NUNO", 1), (JUNE, "", 1), (JULY, "NUNO", 1), (JULY, "", 1)]
    )
