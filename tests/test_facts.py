"""Tests for edge cases and incremental loads of the encounter, population and lab jobs."""

from __future__ import annotations

import pytest

from caremill import DateRange, Inputs
from caremill.concurrency import map_concurrently
from caremill.crosscheck import load_statement
from caremill.plans.dental import facts as dental
from caremill.plans.encounters import audit, facts, referrals
from caremill.plans.lab import followup, invoice, price_review
from caremill.plans.maternal import prenatal
from caremill.plans.population import denominators, roster_files, snapshots
from caremill.plans.population.bands import AgeBand
from tests.support import (
    archive,
    at,
    to_multiset,
    data_files,
    day,
    connect_duckdb,
    make_inputs,
    landed,
    rows_of,
    collect_sorted_values,
    make_workbook,
)

APRIL = day("2024-04-15")
MAY = day("2024-05-15")
JUNE = day("2024-06-15")

JOBS = {
    invoice.LAB_INVOICE: invoice.load_lab_invoice,
    audit.ENCOUNTER_AUDIT: audit.load_encounter_audit,
    facts.DIAGNOSIS_FACTS: facts.load_diagnosis_facts,
    facts.ENCOUNTER_DEMOGRAPHICS: facts.load_demographics,
    referrals.REFERRAL_FACTS: referrals.load_referrals,
    dental.DENTAL_ACTIVITY: dental.load_activity,
    dental.DENTAL_CONTROLLED: dental.load_finished_treatments,
    prenatal.PRENATAL_SUMMARY: prenatal.load_summary,
    roster_files.POPULATION_BANDS: roster_files.load_population_bands,
}
# The range boundaries fall in a month without a roster and between two months with one, forcing a lookback.
INCREMENTAL_RANGES = (
    DateRange(last=day("2023-09-20")),
    DateRange(day("2023-09-21"), day("2024-05-31")),
    DateRange(MAY),
)


def test_incremental_loads_match_full_backfill_in_both_stores(
    spark, data_dir, warehouse
):
    inputs = Inputs(spark, data_dir)
    map_concurrently(
        spark,
        lambda job: [job(inputs, warehouse, dates) for dates in INCREMENTAL_RANGES],
        JOBS.values(),
    )
    for table in JOBS:
        expected = to_multiset(
            connect_duckdb(data_dir).sql(load_statement(table.name)).fetchall()
        )
        for store in (warehouse.primary, warehouse.relational):
            assert rows_of(table.declared(store.read(table))) == expected, table.name


def make_roster_records(period, *site_codes: str) -> list[dict]:
    return [
        {"period": period, "site_code": code, "member_id": f"m{index}"}
        for index, code in enumerate(site_codes)
    ]


def test_audit_falls_back_to_previous_roster_until_current_one_arrives(warehouse):
    first_load = at("2024-06-04 05:00")
    second_load = at("2024-06-05 05:00")
    encounters = [
        {
            "ts": at("2024-06-03"),
            "order_no": "a",
            "site_code": "1",
            "loaded_at": first_load,
        },
        {
            "ts": at("2024-06-03"),
            "order_no": "b",
            "site_code": "9",
            "loaded_at": first_load,
        },
        {
            "ts": at("2024-05-03"),
            "order_no": "late",
            "site_code": "1",
            "loaded_at": first_load,
        },
        {
            "ts": at("2024-06-03 09:00"),
            "order_no": "a",
            "site_code": "1",
            "loaded_at": second_load,
        },
    ]
    columns = ("encounter_id", "site_population", "overall_population")
    members = make_roster_records(MAY, "1", "2")
    audit.load_encounter_audit(
        make_inputs(encounters=encounters, members=members),
        warehouse,
        first_load.date(),
    )
    assert rows_of(warehouse.read(audit.ENCOUNTER_AUDIT), *columns) == to_multiset(
        [(1, 1, 2), (2, 2101, 2)]
    )

    members += make_roster_records(JUNE, "1", "1", "2", "9")
    audit.load_encounter_audit(
        make_inputs(encounters=encounters, members=members),
        warehouse,
        second_load.date(),
    )
    assert rows_of(
        warehouse.relational.read(audit.ENCOUNTER_AUDIT), *columns
    ) == to_multiset([(1, 2, 3), (2, 2101, 2)])
    assert collect_sorted_values(
        warehouse.read(audit.OUT_OF_PERIOD_ENCOUNTERS), "order_no"
    ) == ["late"]


def test_lists_only_rosters_effective_in_date_range(spark):
    members = make_inputs(
        members=[{"period": period} for period in (day("2024-01-15"), APRIL, JUNE)]
    ).members
    assert snapshots.list_effective_rosters(
        members, DateRange(day("2024-05-02"), day("2024-06-01"))
    ) == [APRIL, JUNE]
    assert (
        snapshots.list_effective_rosters(members, DateRange.of(day("2023-12-31"))) == []
    )


def test_parses_age_bands_and_counts_requested_populations(spark):
    assert AgeBand.parse("<5 M") == AgeBand("<5 M", None, 4, "M")
    assert AgeBand.parse("5..19") == AgeBand("5..19", 5, 19)
    with pytest.raises(ValueError, match="unknown age test"):
        AgeBand.parse("~5")
    birth_date_field = {"birth_date": day("2006-06-15")}
    inputs = make_inputs(
        members=[
            row | birth_date_field
            for period in (APRIL, MAY, JUNE)
            for row in make_roster_records(period, "1")
        ]
    )
    counts_df = denominators.count_requested_populations(
        inputs.members, inputs.codebook, ["=18"], DateRange(MAY, JUNE)
    )
    assert rows_of(
        counts_df.filter("site_code = 'ALL'"), "period", "population"
    ) == to_multiset([(MAY, 0), (JUNE, 1)])


def roster(*member_ids: str) -> bytes:
    lines = (f"{member_id},a,b,F,20/6/2024,NET NORTH," for member_id in member_ids)
    return "\n".join(["header", *lines, "TOTAL,1,,,,NET NORTH,", "END"]).encode()


def test_falls_back_to_archives_only_for_months_without_roster_files(warehouse):
    files = {
        "roster/2024-05/a.txt": roster("stays"),
        "archive/2024-05/a.zip": archive(("a.txt", roster("joins"))),
        "archive/2024-06/a.zip": archive(("a.txt", roster("stays", "joins"))),
    }
    inputs = make_inputs(landed_files=landed(files))
    roster_files.unpack_roster_archives(inputs, warehouse)
    roster_files.load_new_member_bands(inputs, warehouse, JUNE)
    new_member_counts = rows_of(
        warehouse.read(roster_files.NEW_MEMBER_BANDS), "site_code", "all_any"
    )
    assert new_member_counts == to_multiset([("1", 1), ("2", 0), ("ALL", 1)])


def test_reloading_roster_month_overwrites_it(warehouse):
    original_files = {
        "roster/2024-05/a.txt": roster("may"),
        "roster/2024-06/a.txt": roster("wrong"),
    }
    resent_files = {
        "roster/2024-05/a.txt": roster("ignored"),
        "roster/2024-06/a.txt": roster("june"),
    }
    roster_files.load_roster_members(
        make_inputs(landed_files=landed(original_files)), warehouse
    )
    roster_files.load_roster_members(
        make_inputs(landed_files=landed(resent_files)), warehouse, JUNE
    )
    assert rows_of(
        warehouse.read(roster_files.ROSTER_MEMBERS),
        "member_id",
        "site_code",
        "age_years",
    ) == to_multiset([("may", "1", -1), ("june", "1", -1)])


def test_overall_prenatal_ratio_is_ratio_of_sums(spark):
    services = (
        [("1", "70100")] * 2
        + [("1", "70101")] * 4
        + [("2", "70101"), ("unknown", "70100")]
    )
    inputs = make_inputs(
        encounters=[
            {"site_code": site, "service_code": code, "ts": at("2023-10-01")}
            for site, code in services
        ]
    )
    report_df = prenatal.compute_visits_per_intake(
        inputs.encounters, inputs.codebook, JUNE
    )
    assert rows_of(report_df, "site_code", "ratio") == to_multiset(
        [("1", 3.0), ("2", None), ("ALL", 3.5)]
    )


def test_lab_invoice_validates_required_columns_and_logs_unpriced_lines(
    spark, warehouse, caplog
):
    lines = [
        {"file_date": JUNE, "test_code": "known"},
        {"file_date": JUNE, "test_code": "new"},
        {"file_date": JUNE},
    ]
    inputs = make_inputs(
        lab_lines=lines,
        code_lists=[{"list_name": "tariff", "code": "known", "amount": 5}],
    )
    with pytest.raises(ValueError, match="lacks the required columns site"):
        invoice.load_lab_invoice(
            Inputs(spark, lab_lines=inputs.lab_lines.drop("site")), warehouse
        )
    assert invoice.load_lab_invoice(inputs, warehouse, day("2024-06-16")) == 2
    assert "1 lines have no price" in caplog.text


def test_followup_export_requires_daily_lab_invoice_load(warehouse):
    lab_result = {
        "authorization_no": "A",
        "result": "9",
        "ref_min": "1",
        "validated_at": at("2024-06-03 10:00"),
    }
    inputs = make_inputs(
        lab_results=[
            lab_result | {"pathology": "true"},
            lab_result | {"pathology": "false"},
        ],
        lab_lines=[
            {
                "file_date": day("2024-06-03"),
                "authorization_no": "A",
                "member_id": "m0",
                "provider_id": "p",
            }
        ],
        members=make_roster_records(MAY, "1"),
        staff=[{"provider_id": "p", "site": "NORTH"}],
    )
    run_date = day("2024-06-04")
    assert followup.export_reports(inputs, warehouse, run_date).isEmpty()
    assert not warehouse.exports.exists()

    invoice.load_lab_invoice(inputs, warehouse, run_date)
    exported_df = followup.export_reports(
        inputs, warehouse, run_date, [followup.ABNORMAL]
    )
    assert collect_sorted_values(exported_df, "pathology") == ["true"]
    assert rows_of(warehouse.read_export(followup.FOLLOWUP_REPORT)) == rows_of(
        exported_df
    )
    with pytest.raises(ValueError, match="pathology"):
        followup.export_reports(inputs, warehouse, run_date, ["yes"])


def test_rejects_entire_correction_workbook_with_duplicate_key(warehouse):
    header = ["price", "order_no", "authorization_no", "test_code"]
    workbooks = {
        "corrections/1.xlsx": make_workbook(
            T=[header, [10, 1, "A", 7], [20, 2, "A", 7], [30, 99, "A", 7]]
        ),
        "corrections/2.xlsx": make_workbook(
            T=[header, [None, 2, "A", 7], [40, 3, None, 7], [40, 3, None, 7]]
        ),
        "corrections/3.xlsx": make_workbook(
            T=[header, [50, 1, "A", 7], [60, 3, "A", 7], [60, 3, "A", 7]]
        ),
        "corrections/4.xlsx": None,
    }
    lines = [
        {
            "file_date": JUNE,
            "order_no": order_no,
            "authorization_no": "A",
            "test_code": "7",
        }
        for order_no in "123"
    ]
    price_review.load_line_prices(make_inputs(lab_lines=lines), warehouse)
    files_before = data_files(warehouse.root.uri)
    assert (
        price_review.apply_price_corrections(
            make_inputs(), warehouse, price_review.LINE_PRICES
        )
        == 0
    )
    assert data_files(warehouse.root.uri) == files_before

    for expected_updates in (2, 0):
        inputs = make_inputs(landed_files=landed(workbooks))
        assert (
            price_review.apply_price_corrections(
                inputs, warehouse, price_review.LINE_PRICES, "corrected"
            )
            == expected_updates
        )
        assert rows_of(
            warehouse.read(price_review.LINE_PRICES), "order_no", "price", "corrected"
        ) == to_multiset([("1", 10, True), ("2", None, True), ("3", 0, False)])
    assert rows_of(
        warehouse.rejects(price_review.CORRECTIONS_JOB), "source", "reason"
    ) == to_multiset(
        [
            ("corrections/3.xlsx", "repeated key"),
            ("corrections/4.xlsx", "unreadable file"),
        ]
    )
