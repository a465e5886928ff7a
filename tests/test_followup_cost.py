"""Tests that follow-up reports shuffle only the lab lines, roster records and results that can appear in the output."""

from __future__ import annotations

from unittest import mock

import pytest

from caremill import Inputs
from caremill.plans.lab import followup
from caremill.plans.population import snapshots
from tests.support import (
    at,
    to_multiset,
    day,
    make_inputs,
    rows_of,
    collect_sorted_values,
)

# All people, contact details and results are synthetic test data.
LAB_RESULT = {
    "authorization_no": "A",
    "pathology": "true",
    "result": "9",
    "ref_min": "1",
    "validated_at": at("2024-06-10"),
}
LAB_LINE = {
    "authorization_no": "A",
    "member_id": "m",
    "provider_id": "p",
    "file_date": day("2024-06-03"),
}
MEMBER_RECORD = {"period": day("2024-05-15"), "member_id": "m", "mobile": "1"}
SINGLE_ORDER_TABLES = {
    "lab_results": [LAB_RESULT],
    "lab_lines": [LAB_LINE],
    "members": [MEMBER_RECORD],
    "staff": [
        {"provider_id": "p", "site": "NORTH"},
        {"provider_id": None, "site": "NORTH"},
    ],
}


def build_reports(inputs: Inputs):
    return followup.reports(
        inputs.lab_results, inputs.lab_lines, inputs.members, inputs.staff
    )


def test_filters_unmatched_rows_before_joins(warehouse):
    unmatched_keys = [str(number) for number in range(100, 150)]
    inputs = make_inputs(
        lab_results=[
            LAB_RESULT,
            *(
                LAB_RESULT | {"authorization_no": f"unbilled {key}"}
                for key in unmatched_keys
            ),
        ],
        lab_lines=[
            LAB_LINE,
            *(
                LAB_LINE | {"authorization_no": key, "member_id": key}
                for key in unmatched_keys
            ),
        ],
        members=[
            MEMBER_RECORD,
            *(MEMBER_RECORD | {"member_id": key} for key in unmatched_keys),
        ],
        staff=SINGLE_ORDER_TABLES["staff"],
    )
    with (
        mock.patch.object(
            followup, "splittable_join", wraps=followup.splittable_join
        ) as join_spy,
        mock.patch.object(
            snapshots, "current_listings", wraps=snapshots.current_listings
        ) as listings_spy,
    ):
        followup.export_reports(inputs, warehouse)
    assert collect_sorted_values(listings_spy.call_args.args[0], "member_id") == ["m"]
    assert [
        collect_sorted_values(call.args[0], "authorization_no")
        for call in join_spy.call_args_list
    ] == [["A"]] * 3


def test_ignores_null_join_keys_and_removes_duplicates():
    invalid_keys = [
        {"authorization_no": None},
        {"authorization_no": followup.NO_AUTHORIZATION},
    ]
    results = [
        LAB_RESULT | overrides
        for overrides in (
            {},
            {},
            {"validated_at": None},
            {"result": None},
            *invalid_keys,
        )
    ]
    lines = [
        LAB_LINE | overrides
        for overrides in (
            {},
            {},
            {"member_id": None},
            {"provider_id": None},
            *invalid_keys,
        )
    ]
    members = [
        MEMBER_RECORD,
        MEMBER_RECORD | {"mobile": None, "email": "m@example.org"},
        MEMBER_RECORD | {"member_id": None},
    ]
    reports_df = build_reports(
        make_inputs(
            lab_results=results,
            lab_lines=lines,
            members=members,
            staff=SINGLE_ORDER_TABLES["staff"],
        )
    )
    expected = [("A", "m", None, "M@EXAMPLE.ORG")]
    assert rows_of(
        reports_df, "authorization_no", "member_id", "mobile", "email"
    ) == to_multiset(expected)


def test_line_matches_next_month_results_using_roster_as_of_report_date():
    validation_dates = ["2024-06-02", "2024-06-03", "2024-07-03", "2024-07-04"]
    overrides = {
        "lab_results": [
            LAB_RESULT | {"validated_at": at(validated_on)}
            for validated_on in validation_dates
        ],
        "members": [
            MEMBER_RECORD,
            MEMBER_RECORD | {"period": day("2024-07-15"), "mobile": "2"},
        ],
    }
    reports_df = build_reports(make_inputs(**SINGLE_ORDER_TABLES | overrides))
    assert rows_of(reports_df, "report_date", "mobile") == to_multiset(
        [(day("2024-06-03"), "1"), (day("2024-07-03"), "2")]
    )


@pytest.mark.parametrize("empty", SINGLE_ORDER_TABLES)
def test_empty_input_table_produces_no_reports(warehouse, caplog, empty):
    assert followup.export_reports(
        make_inputs(**SINGLE_ORDER_TABLES | {empty: []}), warehouse
    ).isEmpty()
    assert "held back" not in caplog.text
