"""Tests that a lab invoice load computes its lines, rosters and billed-member filter only once each."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from caremill import DateRange, Inputs
from caremill.plans.lab import billing_files, invoice
from caremill.plans.lab.billing_files import BILLING_HEADERS, LAB_BILLING
from caremill.sources import rejects, sheets
from tests.support import (
    at,
    to_multiset,
    data_files,
    day,
    make_inputs,
    landed,
    track_rows_read,
    rows_of,
    make_workbook,
)


def billing(*member_ids: str | None) -> bytes:
    """Build a synthetic billing workbook with one line per member, plus a line containing only a note."""
    lines = [{"member_id": member_id, "provider_id": "p"} for member_id in member_ids]
    rows = [
        ["note", *(line.get(name) for name in BILLING_HEADERS)] for line in (*lines, {})
    ]
    return make_workbook(Hoja=[["Notas", *BILLING_HEADERS.values()], *rows])


def test_parsed_billing_lines_are_materialized_before_invoicing(warehouse):
    inputs = make_inputs(lab_files=landed({"billing/2024-06-03/a.xlsx": billing("a")}))
    with mock.patch.object(invoice, "invoiced", wraps=invoice.invoiced) as invoiced_spy:
        assert billing_files.load_billing(inputs, warehouse) == 1
    lines_df = invoiced_spy.call_args.args[0]
    assert not re.search(
        "Join|MapInArrow", lines_df._jdf.queryExecution().analyzed().toString()
    )
    assert not data_files((warehouse.root / "_staging").uri)


def test_backfill_lists_and_counts_rosters_in_single_scan(warehouse):
    inputs = make_inputs(
        lab_lines=[{"file_date": day("2024-06-03"), "member_id": "a"}],
        members=[{"period": day("2024-06-15"), "member_id": "a", "site_code": "1"}],
    )
    members_df, rows_read = track_rows_read(inputs.members)
    assert (
        invoice.load_lab_invoice(inputs.with_tables(members=members_df), warehouse) == 1
    )
    # The second scan looks up the billed members.
    assert rows_read.value == 2


def test_roster_records_and_encounters_reuse_billed_member_filter(
    spark, small_data_dir
):
    inputs = Inputs(spark, small_data_dir)
    empty_sheets_df = rejects.get_valid_records(
        sheets.read_sheets(inputs.landed_files.limit(0))
    )
    facts_df = invoice.invoiced(
        inputs.lab_lines,
        ["line_id"],
        inputs,
        empty_sheets_df,
        inputs.codebook,
        DateRange(),
    )
    facts_df.toArrow()
    final_plan = (
        facts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("partial_bit_or") == 1


@pytest.mark.parametrize("first_run", [None, day("2024-05-04")])
def test_billing_handles_missing_rosters_null_members_and_duplicates(
    warehouse, first_run
):
    roster_rows = [
        ("03", "a", "1"),
        ("04", "a", "1"),
        ("04", "a", "2"),
        ("04", None, "2"),
        ("06", "a", "9"),
    ]
    inputs = make_inputs(
        lab_files=landed(
            {
                "billing/2024-05-03/a.xlsx": billing("a", "a", None),
                "billing/2024-06-03/a.xlsx": billing("a"),
            }
        ),
        members=[
            {
                "period": day(f"2024-{month}-15"),
                "member_id": member_id,
                "site_code": site_code,
            }
            for month, member_id, site_code in roster_rows
        ],
        encounters=[
            {"ts": at(f"2024-{month}-20"), "member_id": member_id, "provider_id": "p"}
            for month, member_id in [
                ("04", "a"),
                ("05", "a"),
                ("05", "a"),
                ("05", None),
            ]
        ],
    )
    billing_files.load_billing(inputs, warehouse, DateRange(first_run))
    columns = (
        "member_id",
        "attended",
        "enrolled_site",
        "site_population",
        "overall_population",
    )
    expected = [("a", "SI", "SOUTH", 2, 3)] * 2 + [
        (None, "NO", None, 0, 3),
        ("a", "NO", "ANNEX", 0, 0),
    ]
    assert rows_of(warehouse.read(LAB_BILLING), *columns) == to_multiset(expected)


@pytest.mark.parametrize("delivery", [{}, {"billing/2024-06-03/a.xlsx": billing()}])
def test_empty_delivery_writes_no_rows_or_ledger_entries(warehouse, delivery):
    assert (
        billing_files.load_billing(make_inputs(lab_files=landed(delivery)), warehouse)
        == 0
    )
    assert not warehouse.has_rows(LAB_BILLING)
    assert warehouse.ledger.read().isEmpty()
