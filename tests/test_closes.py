from __future__ import annotations

from unittest import mock

import pytest

from caremill import Inputs, cli
from caremill.crosscheck import load_statement
from caremill.plans.chronic import publish
from caremill.plans.closes import jobs
from caremill.plans.encounters import facts, referrals
from caremill.plans.feeds import clinical
from caremill.plans.population import roster_files
from tests.support import (
    to_multiset,
    day,
    connect_duckdb,
    rows_of,
    stopping,
    collect_sorted_values,
)

RUN_DATE = day("2024-07-05")


def test_failed_daily_job_blocks_downstream_job_and_rerun_completes_ledger(
    spark, small_data_dir, warehouse
):
    inputs = Inputs(spark, small_data_dir)
    with stopping(
        warehouse.ledger, "record", lambda target, *_: target == "encounter_audit"
    ):
        jobs.close_day(inputs, warehouse)
    assert warehouse.read(facts.DIAGNOSIS_FACTS).isEmpty()

    assert (
        jobs.close_day(inputs, warehouse)
        == warehouse.read(facts.DIAGNOSIS_FACTS).count()
    )
    ledger_df = warehouse.ledger.read()
    daily_entries_df = ledger_df.filter(
        ledger_df.target.isin([table.name for table in jobs.DAILY_TABLES])
        & (ledger_df.store == "warehouse")
    )
    expected = (
        connect_duckdb(small_data_dir)
        .sql(load_statement("encounter_daily_close"))
        .fetchall()
    )
    assert rows_of(daily_entries_df, "target", "run_date", "row_count") == to_multiset(
        expected
    )


def test_monthly_close_resumes_after_failure_and_writes_reporting_month(
    spark, small_data_dir, warehouse
):
    inputs = Inputs(spark, small_data_dir)
    with stopping(
        warehouse.relational,
        "append",
        lambda table, *_: table is referrals.REFERRAL_FACTS,
    ):
        jobs.close_month(inputs, warehouse, RUN_DATE)
    assert warehouse.read(publish.DIABETES_TOTALS).isEmpty()

    jobs.close_month(inputs, warehouse, RUN_DATE)
    assert set(
        collect_sorted_values(
            warehouse.ledger.read().groupBy("target", "store", "run_date").count(),
            "count",
        )
    ) == {1}
    june_filter = "period = '2024-06-15'"
    for table in jobs.MONTHLY_TABLES[
        jobs.MONTHLY_TABLES.index(roster_files.POPULATION_BANDS) :
    ]:
        expected = (
            connect_duckdb(small_data_dir)
            .sql(load_statement(table.name))
            .filter(june_filter)
            .fetchall()
        )
        assert rows_of(warehouse.read(table).filter(june_filter)) == to_multiset(
            expected
        ), table.name


def test_cli_runs_job(spark, small_data_dir, warehouse, tmp_path):
    (tmp_path / "roster" / "2024-06").mkdir(parents=True)
    (tmp_path / "roster" / "2024-06" / "a.txt").write_text(
        "header\n007,a,b,F,1/1/2000,x,\nTOTAL\nEND\n"
    )
    path_args = ["--inputs", small_data_dir, "--warehouse", warehouse.root.uri]
    with mock.patch.object(cli, "build_session", lambda: spark):
        cli.main(
            [
                "roster_members",
                *path_args,
                "--landed",
                str(tmp_path),
                "--date",
                "2024-06-01",
            ]
        )
        cli.main(
            ["feed_lab_results", *path_args, "--range", "2024-01-03", "2024-01-10"]
        )
    assert collect_sorted_values(
        warehouse.read(roster_files.ROSTER_MEMBERS), "member_id"
    ) == ["007"]
    loaded_dates = warehouse.ledger.run_dates(
        clinical.LAB_RESULTS.table.name, "warehouse"
    )
    assert loaded_dates and loaded_dates <= {day("2024-01-01"), day("2024-01-08")}


@pytest.mark.parametrize(
    "arguments",
    [
        ["chronic_care", "--range", "2024-01-01", "2024-02-01"],
        ["lab_invoice", "--range", "2024-02-01", "2024-01-01"],
        ["lab_invoice"],
        ["lab_invoice", "--period", "2024-06"],
        ["referral_facts", "--date", "2024-06-16"],
        ["monthly_close", "--date", "2024-06-30"],
        ["no_such_job", "--date", "2024-01-01"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.parse_arguments([*arguments, "--inputs", "in", "--warehouse", "out"])
