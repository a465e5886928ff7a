"""Tests that repeated runs over point-in-time views of growing sources cause no data loss or stale rows."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, datediff, lit, signum, to_date

from caremill import DateRange, Inputs, Warehouse, cli
from caremill.crosscheck import load_statement
from caremill.plans.chronic import cohort_files, publish
from caremill.plans.chronic.glycemia import HBA1C_TEST_NAME
from caremill.plans.closes import jobs, marts
from caremill.plans.closes import queries as closes
from caremill.plans.encounters import facts
from caremill.plans.feeds import clinical
from caremill.plans.population import queries as population
from caremill.plans.population import roster_files
from tests.support import (
    archive,
    at,
    to_multiset,
    data_files,
    day,
    connect_duckdb,
    make_inputs,
    landed,
    roster,
    rows_of,
    stopping,
    collect_sorted_values,
)

MAY = day("2024-05-15")
JUNE = day("2024-06-15")
JULY = day("2024-07-15")
ARRIVAL_TIME_COLUMNS = {
    "encounters": "loaded_at",
    "authorizations": "printed_at",
    "lab_results": "inserted_at",
    "dental_records": "visit_date",
    "hospital_events": "loaded_at",
}


def get_inputs_as_of(inputs: Inputs, as_of_date: date) -> Inputs:
    date_range = DateRange(last=as_of_date)
    return inputs.with_tables(
        **{
            name: inputs.table(name).filter(date_range.covers(time_col))
            for name, time_col in ARRIVAL_TIME_COLUMNS.items()
        }
    )


@pytest.mark.parametrize(
    "feed",
    [clinical.ADMISSIONS, clinical.EMERGENCIES],
    ids=lambda feed: feed.table.name,
)
def test_midweek_run_does_not_mark_week_complete(spark, data_dir, warehouse, feed):
    run_ranges = [
        DateRange(last=day("2024-05-08")),
        day("2024-05-10"),
        DateRange(day("2024-05-09"), day("2024-06-12")),
    ]
    for dates in run_ranges:
        feed.load(
            get_inputs_as_of(Inputs(spark, data_dir), DateRange.of(dates).last),
            warehouse,
            dates,
        )
    assert max(warehouse.ledger.run_dates(feed.table.name, "warehouse")) == day(
        "2024-06-09"
    )
    feed.load(Inputs(spark, data_dir), warehouse, DateRange(day("2024-06-13")))
    assert rows_of(warehouse.read(feed.table)) == to_multiset(
        connect_duckdb(data_dir).sql(load_statement(feed.table.name)).fetchall()
    )


def test_weekly_close_recovers_from_failure_and_loads_new_data(
    spark, small_data_dir, warehouse
):
    inputs, (first_run, _, sunday_run, last_run) = (
        Inputs(spark, small_data_dir),
        closes.DEFAULT_WEEKLY_RUNS,
    )
    with stopping(
        warehouse.primary,
        "append",
        lambda table, *_: table is clinical.ADMISSIONS.table,
    ):
        jobs.close_week(
            get_inputs_as_of(inputs, first_run), warehouse.in_call(first_run), first_run
        )
    for run_date in (first_run, sunday_run, last_run):
        jobs.close_week(
            get_inputs_as_of(inputs, run_date), warehouse.in_call(run_date), run_date
        )
    ledger_df = warehouse.ledger.read().select(
        "target", "run_date", to_date("call"), "row_count"
    )
    assert rows_of(ledger_df) == to_multiset(
        connect_duckdb(small_data_dir).sql(load_statement("weekly_close")).fetchall()
    )


def test_monthly_job_run_on_the_fifth_loads_previous_month(
    spark, small_data_dir, warehouse
):
    path_args = ["--inputs", small_data_dir, "--warehouse", warehouse.root.uri]
    with mock.patch.object(cli, "build_session", lambda: spark):
        cli.main(["encounter_demographics", *path_args, "--date", "2024-06-05"])
        cli.main(["encounter_demographics", *path_args, "--period", "2024-02"])
    assert set(
        collect_sorted_values(warehouse.read(facts.ENCOUNTER_DEMOGRAPHICS), "period")
    ) == {day("2024-02-15"), MAY}


def test_next_utilization_run_completes_partial_month(spark, data_dir, warehouse):
    inputs = Inputs(spark, data_dir)
    publish.MonthlyResults(
        get_inputs_as_of(inputs, day("2024-06-05")), day("2024-06-05")
    ).publish(publish.UTILIZATION, warehouse)
    july_run = publish.MonthlyResults(inputs, day("2024-07-05"))
    with stopping(warehouse.primary, "clear"):
        july_run.publish(publish.UTILIZATION, warehouse)
    july_run.publish(publish.UTILIZATION, warehouse)
    expected = (
        connect_duckdb(data_dir)
        .sql(load_statement("chronic_utilization"))
        .filter("period >= '2024-06-15'")
        .fetchall()
    )
    for store in (warehouse.primary, warehouse.relational):
        stored_df = publish.UTILIZATION.declared(store.read(publish.UTILIZATION))
        assert rows_of(stored_df.filter(col("period") >= JUNE)) == to_multiset(expected)


def test_marts_are_consistent_across_stores_after_failure_and_rerun(
    spark, small_data_dir, warehouse
):
    inputs, (june_run, july_run) = (
        Inputs(spark, small_data_dir),
        closes.DEFAULT_MART_RUNS,
    )
    marts.build_marts(get_inputs_as_of(inputs, june_run), warehouse, june_run)
    with stopping(
        warehouse.relational,
        "append",
        lambda table, *_: table is marts.PRENATAL_SUMMARY,
    ):
        marts.build_marts(inputs, warehouse, july_run)
    assert set(
        collect_sorted_values(warehouse.read(marts.PRENATAL_RATIO), "period")
    ) == {MAY}
    inputs_without_encounters = inputs.with_tables(
        encounters=inputs.encounters.limit(0)
    )
    assert (
        marts.build_marts(inputs_without_encounters, warehouse, july_run)
        > marts.build_marts(inputs, warehouse, july_run)
        == 0
    )
    expected = to_multiset(
        connect_duckdb(small_data_dir).sql(load_statement("audit_marts")).fetchall()
    )
    for store in (warehouse.primary, warehouse.relational):
        assert rows_of(marts.compute_control_totals(store)) == expected


def test_saving_empty_cohort_clears_existing_period(warehouse):
    def make_member_inputs(*diabetes_flags: int) -> Inputs:
        return make_inputs(
            members=[
                {"period": period, "member_id": "a", "diabetes": flag}
                for period, flag in zip((MAY, JUNE), diabetes_flags)
            ]
        )

    cohort_files.save_cohorts(make_member_inputs(1, 1), warehouse)
    cohort_files.save_cohorts(make_member_inputs(0, 0), warehouse, JUNE)
    assert collect_sorted_values(
        warehouse.read_export(cohort_files.DIABETIC_COHORT), "period"
    ) == [MAY]
    cohort_files.save_cohorts(make_member_inputs(0, 1), warehouse)
    assert collect_sorted_values(
        warehouse.read_export(cohort_files.DIABETIC_COHORT), "period"
    ) == [JUNE]


def test_outreach_list_is_cleared_when_only_member_meets_hba1c_target(warehouse):
    members = [
        {"period": period, "member_id": "a", "diabetes": 1, "age": 75}
        for period in (MAY, JUNE)
    ]
    hba1c_record = {
        "member_id": "a",
        "test_name": HBA1C_TEST_NAME,
        "entered_at": at("2024-05-02"),
        "validated_at": at("2024-05-02"),
    }
    for run_date, result in (
        ("2024-06-05", "12"),
        ("2024-07-05", "12"),
        ("2024-07-05", "6"),
    ):
        monthly_results = publish.MonthlyResults(
            make_inputs(
                members=members, lab_results=[hba1c_record | {"result": result}]
            ),
            day(run_date),
        )
        monthly_results.export_outreach(warehouse)
    outreach_rows = rows_of(
        warehouse.read_export(publish.OUTREACH_LISTS),
        "period",
        "outreach",
        "last_value",
    )
    assert outreach_rows == to_multiset(
        [(MAY, "over_70", 12), (MAY, "uncontrolled", 12), (JUNE, "over_70", 6)]
    )


def test_empty_corrected_roster_clears_only_its_partition(warehouse):
    original_files = {
        "roster/2024-05/a.txt": roster("NET NORTH", "m"),
        "roster/2024-06/a.txt": roster("NET NORTH", "j"),
    }
    roster_files.load_roster_members(
        make_inputs(landed_files=landed(original_files)), warehouse
    )
    may_partition = (
        f"{warehouse.primary.root.uri}/roster_members/load_no=0/period={MAY}"
    )
    files_before = data_files(may_partition)
    roster_files.load_roster_members(
        make_inputs(landed_files=landed({"roster/2024-06/a.txt": roster("")})),
        warehouse,
    )
    assert collect_sorted_values(
        warehouse.read(roster_files.ROSTER_MEMBERS), "member_id"
    ) == ["m"]
    assert data_files(may_partition) == files_before


MIXED_DELIVERY = {
    "roster/2024-06/north.txt": roster("NET NORTH", "a"),
    "roster/2024-06/south.txt": None,
    "archive/2024-06/all.zip": archive(
        ("n.txt", roster("NET NORTH", *"bcd")), ("s.txt", roster("NET SOUTH, B", *"ef"))
    ),
    "roster/2024-07/north.txt": b"",
    "archive/2024-07/all.zip": archive(("n.txt", roster("NET NORTH", *"ghij"))),
}


def test_site_with_failed_download_falls_back_to_archive(warehouse):
    inputs = make_inputs(landed_files=landed(MIXED_DELIVERY))
    roster_files.unpack_roster_archives(inputs, warehouse)
    roster_files.load_roster_members(inputs, warehouse)
    roster_files.load_population_bands(inputs, warehouse)
    counts = rows_of(
        warehouse.read(roster_files.POPULATION_BANDS), "period", "site_code", "all_any"
    )
    assert counts == to_multiset(
        [
            (JUNE, "1", 1),
            (JUNE, "2", 2),
            (JUNE, "ALL", 3),
            (JULY, "1", 4),
            (JULY, "2", 0),
            (JULY, "ALL", 4),
        ]
    )
    assert [
        roster_files.all_sites_delivered(inputs, warehouse, period)
        for period in (JUNE, JULY)
    ] == [True, False]


def test_archived_bands_exclude_months_with_both_roster_files_and_archives(
    spark, tmp_path
):
    inputs = make_inputs(landed_files=landed(MIXED_DELIVERY))
    for name in ("landed_files", "sites", "code_lists"):
        inputs.table(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert set(
        collect_sorted_values(
            population.archived_population_bands(spark, str(tmp_path)), "period"
        )
    ) == {JULY}


def test_daily_small_feed_runs_match_full_backfill(spark, data_dir):
    backfill_warehouse = Warehouse.scratch(spark)
    jobs.close_small_feeds(Inputs(spark, data_dir), backfill_warehouse)
    call_no = 2 + signum(datediff("run_date", lit(day("2024-06-27"))))
    expected = rows_of(
        backfill_warehouse.ledger.read().select(
            "target", "run_date", call_no, "row_count"
        )
    )
    assert rows_of(closes.feed_daily_close(spark, data_dir)) == expected
    assert len({row[0] for row in expected}) == 9 and {row[2] for row in expected} == {
        1,
        2,
        3,
    }
