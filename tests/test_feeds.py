"""Tests that incremental, repeated and interrupted feed loads produce the same tables as a full backfill."""

from __future__ import annotations

import pytest

from caremill import DateRange
from caremill.plans.feeds import catch_up, clinical, files
from caremill.plans.intake import completeness, mail
from tests.support import (
    at,
    to_multiset,
    day,
    make_inputs,
    landed,
    rows_of,
    sheet,
    stopping,
    collect_sorted_values,
)

# A backfill, a single-day run, a range that overlaps both, and then a full rerun.
INCREMENTAL_RANGES = (
    DateRange(last=day("2023-12-10")),
    day("2023-12-11"),
    DateRange(day("2023-12-01")),
    DateRange(),
)


def test_backfill_handles_min_and_max_dates(warehouse):
    timestamps = [at("0001-01-01"), at("2024-06-04"), at("9999-12-31")]
    inputs = make_inputs(authorizations=[{"printed_at": ts} for ts in timestamps])
    assert [clinical.AUTHORIZATIONS.load(inputs, warehouse) for _ in range(2)] == [2, 0]


def make_cytology_record(cytology_id: str, recorded_on: str) -> dict:
    return {"cytology_id": cytology_id, "recorded_at": f"{recorded_on} 08:00:00"}


def test_staff_refresh_overwrites_tables_unless_source_is_empty(warehouse):
    clinical.refresh_staff(
        make_inputs(staff=[{"state": "1"}, {"state": "1"}]),
        warehouse,
        day("2024-06-03"),
    )
    updated_staff = [
        {"staff_id": 7, "state": "1", "children": "2.9"},
        {"staff_id": 8, "children": "3000000000"},
    ]
    clinical.refresh_staff(
        make_inputs(staff=updated_staff), warehouse, day("2024-06-10")
    )
    clinical.refresh_staff(make_inputs(), warehouse, day("2024-06-17"))
    assert collect_sorted_values(warehouse.read(clinical.ACTIVE_STAFF), "staff_id") == [
        7
    ]
    assert rows_of(
        warehouse.read(clinical.HISTORICAL_STAFF), "children", "salary"
    ) == to_multiset([(2, 0), (0, 0)])
    assert warehouse.ledger.read().count() == 4


def test_chart_audit_parsing_stops_at_first_blank_row(warehouse):
    headers = ["score", "date", "exam"]
    audit_files = {
        "audits/x/Ana.json": sheet(
            headers,
            ["85%", "2024-01-02", ""],
            ["1%", "", None],
            ["2%", "2024-01-03", "draft"],
        ),
        "audits/x/Bo.json": sheet(headers, ["", "soon", "exam"]),
    }
    files.refresh_chart_audits(
        make_inputs(landed_files=landed(audit_files)), warehouse, day("2024-06-03")
    )
    assert rows_of(
        warehouse.read(files.CHART_AUDITS), "auditor", "visit_date", "score", "year"
    ) == to_multiset([("Ana", day("2024-01-02"), 0.85, 0), ("Bo", None, 0.0, 0)])


def test_high_water_mark_load_backfills_missed_days(warehouse):
    arrival_times = [
        at("2023-09-03 00:30:00.000001"),
        at("2023-09-04"),
        at("2023-09-09"),
        None,
    ]
    for source_count, expected_count in ((1, 1), (4, 2), (4, 0)):
        inputs = make_inputs(
            encounters=[{"loaded_at": ts} for ts in arrival_times[:source_count]]
        )
        assert (
            catch_up.load_new_arrivals(inputs, warehouse, day("2023-09-10"))
            == expected_count
        )
    assert rows_of(
        warehouse.read(catch_up.ENCOUNTER_ARRIVALS), "encounter_id", "run_no", "mark"
    ) == to_multiset([(1, 1, None), (2, 2, arrival_times[0]), (3, 2, arrival_times[0])])
    assert collect_sorted_values(warehouse.ledger.read(), "row_count") == [1, 2]


@pytest.mark.parametrize(
    "table", [mail.DETECTIONS, mail.CHECKED_MESSAGES], ids=lambda table: table.name
)
def test_email_is_detected_exactly_once_after_either_write_fails(warehouse, table):
    messages_json = b'[{"id": "m1", "subject": "RV: Egresos junio 2024"}, {"id": "m2", "subject": "egresos junio 2024"}]'
    inputs = make_inputs(
        landed_files=landed({"mail/2024-06-03/a.json": messages_json}),
        code_lists=[
            {
                "list_name": "mail_subject",
                "code": "7",
                "caption": "Egresos",
                "amount": 1,
            }
        ]
        * 2,
    )
    with stopping(warehouse, "append", lambda target, _: target is table):
        mail.detect_deliveries(inputs, warehouse)
    mail.detect_deliveries(inputs, warehouse)
    assert rows_of(
        warehouse.read(mail.DETECTIONS), "subject_id", "message_id"
    ) == to_multiset([("7", "m1")])
    assert collect_sorted_values(
        warehouse.read(mail.CHECKED_MESSAGES), "message_id"
    ) == ["m1", "m2"]


def test_publishes_only_non_null_columns_for_each_month(warehouse):
    may, june = day("2024-05-15"), day("2024-06-15")
    members = [
        {"period": may, "sex": "", "age": 0},
        {"period": june, "sex": "F", "age": 1},
        {"period": june, "age": 2},
    ]
    completeness.publish_complete_rosters(make_inputs(members=members), warehouse)
    assert completeness.read_complete_roster(warehouse, may).columns == [
        "row_id",
        "period",
        "sex",
        "age",
    ]
    assert rows_of(completeness.read_complete_roster(warehouse, june)) == to_multiset(
        [(2, june, 1), (3, june, 2)]
    )
