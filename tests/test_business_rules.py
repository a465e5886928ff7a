"""Tests for tie-breaking, null handling and window boundaries, using hand-computed expected rows."""

from __future__ import annotations

from caremill import Inputs
from caremill.plans.dental import facts as dental
from caremill.plans.encounters import referrals, reports
from caremill.plans.finance import budget
from caremill.plans.lab import attribution, placement, pricing
from caremill.plans.maternal import family_planning, prenatal
from caremill.plans.population import snapshots
from caremill.sources import rejects
from tests.support import (
    at,
    to_multiset,
    day,
    make_inputs,
    landed,
    make_payloads,
    rows_of,
    sheet,
)

APRIL = day("2024-04-15")
MAY = day("2024-05-15")
JUNE = day("2024-06-15")
NET_INCOME = "Total Ingresos Netos"
IMAGING = "Ingreso Imágenes"


def records(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def make_budget_sheet(*rows: list) -> bytes:
    return sheet(["item", "month_name", "amount"], *rows)


def attainment(inputs: Inputs):
    return budget.compute_attainment(
        rejects.get_valid_records(budget.read_budget_sheets(inputs.landed_files)),
        inputs.codebook,
    )


def test_specialty_with_two_codes_has_one_referral_rate(spark):
    codes = [
        ("50380", "OBSTETRICS"),
        ("50382", "OBSTETRICS"),
        ("50130", "CHILDREN"),
        ("7", "SKIN"),
    ]
    referral_rows = [
        ("1", "50380"),
        ("1", "50382"),
        ("1", "50382"),
        ("1", "50130"),
        ("1", "7"),
        ("2", "7"),
        ("9", "7"),
        ("1", "x"),
    ]
    inputs = make_inputs(
        code_lists=[
            *records("code caption", *codes, list_name="specialty"),
            {"list_name": "maternity_visit", "code": "m"},
        ],
        authorizations=records(
            "site_code service_code", *referral_rows, printed_at=at("2024-06-30 23:59")
        ),
        members=records(
            "birth_date",
            (day("2006-06-16"),),
            *[(day("2006-06-15"),)] * 3,
            period=JUNE,
            site_code="1",
        ),
        encounters=records(
            "member_id",
            "a",
            "a",
            "b",
            site_code="1",
            service_code="m",
            ts=at("2024-06-01"),
        ),
    )
    rates_df = referrals.compute_referral_rates(
        referrals.referrals(
            inputs.authorizations,
            inputs.encounters,
            inputs.members,
            inputs.staff,
            inputs.codebook,
        ),
        inputs.codebook,
    )
    assert rows_of(rates_df.drop("period")) == to_multiset(
        [
            ("1", "OBSTETRICS", 3, 2, 1500),
            ("1", "CHILDREN", 1, 1, 1000),
            ("1", "SKIN", 1, 4, 250),
            ("2", "SKIN", 1, 0, None),
        ]
    )


def test_member_already_in_prenatal_care_is_not_flagged_for_call(spark):
    intakes = {
        "84 before": "03-09",
        "85 before": "03-08",
        "same day": "06-01",
        "84 after": "08-24",
        "85 after": "08-25",
    }
    pregnancy_tests = [
        (member, at(ts))
        for member in [*intakes, "0", None]
        for ts in ("2024-06-01 18:00", "2024-06-20")
    ]
    inputs = make_inputs(
        lab_results=records(
            "member_id validated_at",
            *pregnancy_tests,
            test_name=prenatal.PREGNANCY_TEST_NAME,
            result="POSITIVO",
        ),
        encounters=[
            {
                "member_id": member,
                "ts": at(f"2024-{month_day}"),
                "service_code": "70100",
            }
            for member, month_day in intakes.items()
        ],
    )
    delays_df = prenatal.match_tests_to_intakes(inputs.lab_results, inputs.encounters)
    assert rows_of(
        delays_df, "member_id", "days_to_intake", "already_in_care", "to_call"
    ) == to_multiset(
        [
            ("84 before", None, True, False),
            ("85 before", None, False, True),
            ("same day", 0, False, False),
            ("84 after", 84, False, False),
            ("85 after", None, False, True),
        ]
    )


def test_family_planning_cohort_eligibility_and_flags(warehouse):
    age_cases = [
        ("13", 13, 0),
        ("14", 14, 0),
        ("18", 18, 0),
        ("19", 19, 0),
        ("49", 49, 1),
        ("50", 50, 1),
        (None, 15, 0),
    ]
    other_cases = [("relisted", 30, 1), ("relisted", 30, 0), ("epilepsy", 30, 0)]
    diagnoses = [("epilepsy", "F", "G409"), ("19", "F", "G407"), ("19", "M", "G400")]
    nurse_visits = [("14", at("2023-06-15 00:00")), ("18", at("2023-06-15 00:01"))]
    inactive_reasons = [("14", "Vasectomia"), ("18", "moved"), ("49", None)]
    contacts = [
        ("14", "2024-06-30 23:59:59"),
        ("18", "2024-06-14 23:59:59"),
        ("49", "2024-06-15 00:00:00"),
    ]
    inputs = make_inputs(
        members=records(
            "member_id age renal", *age_cases, *other_cases, sex="F", period=JUNE
        )
        + records(
            "member_id sex period", ("male", "M", JUNE), ("may", "F", MAY), age=15
        ),
        encounters=records("member_id sex diagnosis", *diagnoses)
        + records("member_id ts", *nurse_visits, sex="F", provider_id="n"),
        staff=records("title", ("ENFERMERA ASISTENCIAL",), ("JEFE",), provider_id="n"),
        feed_records=make_payloads(
            "planning_inactive",
            "cut off {",
            *records("member_id reason", *inactive_reasons),
        )
        + make_payloads(
            "planning_contact", *records("member_id contacted_at", *contacts)
        ),
    )
    family_planning.load_cohort(inputs, warehouse, day("2024-07-05"))
    cohort_df = warehouse.read(family_planning.FAMILY_PLANNING_COHORT)
    assert rows_of(
        cohort_df,
        "member_id",
        "mental_health",
        "last_nurse_visit",
        "inactive",
        "managed",
    ) == to_multiset(
        [
            ("14", 0, None, 0, 1),
            ("18", 0, nurse_visits[1][1], 1, 0),
            ("49", 0, None, 0, 1),
            ("epilepsy", 1, None, 0, 0),
        ]
    )


def test_budget_totals_exclude_imaging_only_for_diagnostics_centre(spark):
    budget_files = {
        "budget/a/1.json": make_budget_sheet(
            [NET_INCOME, "ENERO", "1.000"],
            [NET_INCOME, "enero", "#REF!"],
            [IMAGING, "enero", "7"],
        ),
        "budget/b/1.json": make_budget_sheet(
            [NET_INCOME, "Enero", "-200"], [NET_INCOME, "January", "5"]
        ),
        "budget/a/9.json": make_budget_sheet(
            [NET_INCOME, "enero", "50"],
            [NET_INCOME, "marzo", None],
            ["Gastos", "abril", "9"],
        ),
        "budget/a/diagnostics.json": make_budget_sheet(
            [NET_INCOME, "enero", "300"], [IMAGING, "enero", "120"]
        ),
    }
    totals_df = attainment(make_inputs(landed_files=landed(budget_files)))
    assert rows_of(
        totals_df,
        "centre",
        "month_no",
        "net_income",
        "overall_total",
        "main_sites_total",
    ) == to_multiset(
        [
            ("1", 1, 800, 1030, 800),
            ("9", 1, 50, 1030, 800),
            ("diagnostics", 1, 300, 1030, 800),
            ("9", 3, 0, 0, 0),
        ]
    )


def test_dental_activity_prefers_member_main_site_over_visit_key(warehouse):
    procedures = [
        (1, "a", "p", "p-2-a", -1),
        (2, "b", "q", "x-y-2z-1", 90_000),
        (3, None, "p", None, None),
        (4, "0", "p", "", 0),
    ]
    roster_rows = [
        ("a", "2", 9, None),
        ("a", "1", 4, day("2021-06-15")),
        ("b", "9", None, None),
        (None, "1", 1, None),
    ]
    hours = [
        ("p", "6", "10"),
        ("p", "6", "12.5"),
        ("p", "5", "99"),
        ("q", "6", "8"),
        ("q", "6", "NaN"),
    ]
    inputs = make_inputs(
        dental_records=records(
            "detail_id member_id provider_id visit_key starts_s",
            *procedures,
            kind="procedure",
            visit_date=JUNE,
        ),
        members=records(
            "member_id site_code age birth_date",
            *roster_rows,
            ("c", "1", 2, day("2021-06-16")),
            period=JUNE,
        ),
        feed_records=make_payloads(
            "clinic_hours", *records("provider_id month hours", *hours, year="2024")
        ),
    )
    dental.load_activity(inputs, warehouse)
    columns = (
        "detail_id",
        "starts",
        "hours",
        "site_code",
        "age",
        "site_population",
        "over_2",
        "up_to_4",
        "from_3_to_15",
    )
    assert rows_of(warehouse.read(dental.DENTAL_ACTIVITY), *columns) == to_multiset(
        [
            (1, "23:59:59", 12.5, "1", 4, 2, 1, 2, 1),
            (2, "01:00:00", None, "2", 0, 1, 0, 0, 0),
            (3, None, 12.5, None, 0, 0, 0, 0, 0),
        ]
    )


def test_finished_treatment_counts_distinct_visit_days_in_three_month_window(warehouse):
    visit_dates = [
        "2024-03-31",
        "2024-04-01",
        "2024-04-01",
        "2024-06-30",
        "2024-07-01",
        "2024-04-31",
    ]
    visit_keys = [
        (f"p-1-a-{visit_date}-{n}",) for n, visit_date in enumerate(visit_dates)
    ] + [("p-1-00-2024-06-01-1",)]
    visits = [
        ("a", "p", "1"),
        ("00", None, "1"),
        ("a", "", "1"),
        ("0", "p", "1"),
        ("b", "p", "0"),
    ]
    inputs = make_inputs(
        dental_records=records("visit_key", *visit_keys, kind="procedure")
        + records(
            "member_id provider_id controlled",
            *visits,
            kind="visit",
            visit_date=day("2024-06-02"),
        ),
        staff=records(
            "state first_names title",
            ("1", "Old", "A"),
            ("1", "Eva", None),
            ("2", "Gone", "B"),
            provider_id="p",
        ),
    )
    dental.load_finished_treatments(inputs, warehouse)
    finished_treatments = rows_of(
        warehouse.read(dental.DENTAL_CONTROLLED),
        "member_id",
        "provider_name",
        "provider_title",
        "visit_days",
    )
    assert finished_treatments == to_multiset([("a", "Eva ", "", 2), ("00", "", "", 0)])


def test_allergen_charges_override_price_but_not_cost(spark):
    tariffs = records(
        "code amount", ("t", 10), ("t", 30), ("906812", 70), list_name="tariff"
    )
    costs = records(
        "caption amount",
        ("B", 4),
        ("A", None),
        (None, 6),
        list_name="test_cost",
        code="t",
    )
    charge_rows = [
        ["5.0", "2024-06-01", "906812.0", amount] for amount in ("100", "11")
    ]
    billed_rows = [
        ("t", "5", JUNE),
        ("906812", "5", JUNE),
        ("906812", "5", JUNE),
        ("906812", "5", MAY),
        (None, "5", JUNE),
    ]
    inputs = make_inputs(
        lab_lines=records(
            "test_code order_no file_date", *billed_rows, (None, None, JUNE)
        ),
        code_lists=tariffs + costs,
        landed_files=landed(
            {
                "allergens/a.json": sheet(
                    ["order_no", "entered_on", "test_code", "amount"], *charge_rows
                )
            }
        ),
    )
    charges_df = pricing.compute_allergen_charges(
        rejects.get_valid_records(pricing.read_allergen_sheets(inputs.landed_files))
    )
    lines_df = pricing.price_lines(
        pricing.billed_lines(inputs.lab_lines), charges_df, inputs.codebook
    )
    outsourced = "EXAMENES REMISIONADO"
    assert rows_of(
        lines_df, "line_id", "tariff", "price", "cost", "section"
    ) == to_multiset(
        [
            (1, 30, 30, 6, "A"),
            (2, 70, 111, 70, outsourced),
            (3, 70, 111, 70, outsourced),
            (4, 70, 70, 70, outsourced),
            (5, 0, 0, 0, "N.A"),
        ]
    )


def test_lab_line_uses_latest_authorization_in_same_year(spark):
    authorizations = [
        ("A", "2024-01-01", "A00", "early"),
        ("A", "2024-12-31", None, "a"),
        ("A", "2024-12-31", "E11", "p"),
    ]
    authorizations += [
        ("A", "2024-12-31", "E11", None),
        ("A", "2025-01-01", "Z99", "next"),
        ("B", "2024-02-01", None, None),
    ]
    line_fields = {
        "member_id": "m",
        "test_code": "t",
        "diagnosis_text": "free",
        "provider_id": "own",
        "provider_name": "dr. ñ",
    }
    inputs = make_inputs(
        lab_lines=records(
            "authorization_no", "A", "B", (None,), file_date=JUNE, **line_fields
        ),
        authorizations=[
            row | {"printed_at": at(row["printed_at"])}
            for row in records(
                "authorization_no printed_at diagnosis referrer_id",
                *authorizations,
                member_id="m",
                service_code="t",
            )
        ],
        encounters=records(
            "provider_id ts",
            ("p", at("2024-06-30 23:59")),
            ("own", at("2024-07-01")),
            member_id="m",
        ),
        code_lists=records(
            "list_name caption",
            ("icd10", "b"),
            ("icd10", "a"),
            ("condition", "DM"),
            code="E11",
        ),
    )
    lines_df = attribution.attribute_lines(
        pricing.billed_lines(inputs.lab_lines),
        inputs.authorizations,
        inputs.encounters,
        inputs.codebook,
    )
    columns = (
        "line_id",
        "diagnosis",
        "diagnosis_name",
        "health_condition",
        "provider_id",
        "provider_name",
        "attended",
    )
    fallback_values = ("free", "free", "OTRAS PATOLOGIAS", "own", "DR. Ñ", "NO")
    assert rows_of(lines_df, *columns) == to_multiset(
        [
            (1, "E11", "a", "DM", "p", "DR. Ñ", "SI"),
            (2, *fallback_values),
            (3, *fallback_values),
        ]
    )


def test_lab_line_uses_latest_roster_as_of_its_month(spark):
    roster_rows = [
        (APRIL, "m", "1"),
        (APRIL, "m", "2"),
        (APRIL, None, "2"),
        (APRIL, "x", "9"),
        (day("2024-07-15"), "m", "1"),
    ]
    billed_rows = [
        ("m", " net north ", day("2024-06-30")),
        ("m", "north", day("2023-06-01")),
        ("unlisted", None, APRIL),
    ]
    risks = [
        ("m", "10"),
        ("m", "57.5"),
        ("unlisted", "3"),
        ("x", "9"),
        ("x", "NaN"),
        (None, "1"),
    ]
    inputs = make_inputs(
        lab_lines=records(
            "member_id site file_date",
            *billed_rows,
            ("x", "?", JUNE),
            (None, "?", JUNE),
        ),
        members=records("period member_id site_code", *roster_rows),
        feed_records=make_payloads("risk", *records("member_id percentile", *risks)),
        landed_files=landed(
            {
                f"budget/a/{site}.json": make_budget_sheet([NET_INCOME, "junio", "40"])
                for site in "12"
            }
        ),
    )
    lines_df = placement.enrich_lines(
        pricing.billed_lines(inputs.lab_lines),
        inputs.members,
        attainment(inputs),
        inputs.feed_records,
        inputs.codebook,
    )
    metric_columns = (
        "site_population",
        "overall_population",
        "site_income",
        "overall_income",
        "risk_percentile",
    )
    assert rows_of(
        lines_df, "line_id", "site", "enrolled_site", *metric_columns
    ) == to_multiset(
        [
            (1, "NORTH", "SOUTH", 2, 3, 40, 80, 57.5),
            (2, "NORTH", "NORTH", 0, 0, 0, 0, 57.5),
            (3, None, None, 0, 3, 0, 0, 3),
            (4, "?", "ANNEX", 0, 3, 0, 80, 0),
            (5, "?", "?", 0, 3, 0, 80, 0),
        ]
    )


def test_churn_compares_only_consecutive_months_using_latest_roster_record(spark):
    april = records(
        "member_id site_code",
        ("stays", "1"),
        ("moves", "1"),
        ("leaves", None),
        (None, "1"),
        period=APRIL,
    )
    may = records(
        "member_id site_code",
        ("stays", "2"),
        ("stays", "1"),
        ("moves", "2"),
        ("joins", "2"),
        period=MAY,
    )
    record_after_gap = {
        "period": day("2024-07-15"),
        "member_id": "stays",
        "site_code": "1",
    }
    assert rows_of(
        snapshots.compute_churn(
            make_inputs(members=[*april, *may, record_after_gap]).members
        )
    ) == to_multiset(
        [
            (MAY, "1", 0, 1, 0, 1, 0),
            (MAY, "2", 1, 0, 1, 0, 0),
            (MAY, "UNKNOWN", 0, 0, 0, 0, 1),
        ]
    )


def test_utilization_forward_fills_roster_for_one_month_only(spark):
    visits = [
        ("1", "2024-04-30 23:59"),
        ("1", "2024-05-01"),
        ("2", "2024-05-01"),
        ("9", "2024-05-01"),
        ("1", "2024-06-01"),
    ]
    inputs = make_inputs(
        encounters=[
            {"site_code": "1"},
            *({"site_code": site, "ts": at(ts)} for site, ts in visits),
        ],
        members=records("period site_code", *[(APRIL, "1")] * 4, (MAY, "9")),
    )
    rates_df = reports.compute_utilization(
        inputs.encounters, inputs.members, inputs.codebook
    )
    assert rows_of(
        rates_df,
        "period",
        "site_code",
        "visits",
        "roster_period",
        "population",
        "per_thousand",
    ) == to_multiset(
        [
            *[(APRIL, site, 1, APRIL, 4, 250) for site in ("1", "ALL")],
            (MAY, "1", 1, APRIL, 4, 250),
            (MAY, "2", 1, APRIL, 0, None),
            (MAY, "ALL", 2, APRIL, 4, 500),
            *[(JUNE, site, 1, None, 0, None) for site in ("1", "ALL")],
        ]
    )
