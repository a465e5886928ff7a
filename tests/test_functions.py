from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, to_timestamp

from caremill.functions import codes, numbers, text, times
from tests.support import at, day, make_df

pytestmark = pytest.mark.usefixtures("spark")


def evaluate(function, values: list, data_type: str = "string") -> list:
    return (
        make_df(f"v {data_type}", [(value,) for value in values])
        .select(function("v"))
        .toArrow()[0]
        .to_pylist()
    )


TEXT_CASES = {
    numbers.digits: {
        "42": 42,
        "007": 7,
        "nul": None,
        "-1": None,
        "4.0": None,
        " 37": None,
        "5\n": None,
        "9" * 10: None,
    },
    numbers.digits_within: {
        "34 Años": 34,
        "39A": 39,
        "1 y 2": 12,
        "Años": None,
        "9" * 10: None,
        "٣": None,
    },
    numbers.signed_integer: {"-5": -5, "+5": 5, "5.0": None, "": None},
    numbers.grouped_integer: {"1.234.567": 1234567, "-8.000": -8000, "#REF!": None},
    numbers.decimal_number: {
        "57.5": 57.5,
        "1e2": 100.0,
        ".5": 0.5,
        "NaN": None,
        "Infinity": None,
        "1d": None,
    },
    numbers.truncated_or_zero: {
        "12.7": 12,
        "-12.7": -12,
        "1e3": 1000,
        "1.99e1": 19,
        "-.5": 0,
        "x": 0,
        "": 0,
        "NaN": 0,
        None: 0,
        "1e30": 0,
        "0." + "9" * 30: 0,
        "9007199254740993.5": 9007199254740993,
        "1e-999999999": 0,
        "1e0003": 1000,
        "9.99999999999999999999e0": 9,
        "-0.00012E+5": -12,
        "0e5": 0,
        "1e" + "9" * 30: 0,
        "+.5e1": 5,
        "0." + "0" * 2000 + "7e2001": 7,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": 0,
    },
    numbers.percent_or_zero: {
        "85%": 0.85,
        "90": 0.9,
        "": 0.0,
        "#DIV/0!": 0.0,
        None: 0.0,
    },
    numbers.lab_reading: {
        ">14.00": Decimal("14"),
        "<0.5": Decimal("0.5"),
        "7,2": None,
        "MEMO": None,
        "7.123": None,
        "<<1": None,
    },
    times.iso_date: {
        "2024-02-29": day("2024-02-29"),
        "2023-02-29": None,
        "0000-00-00": None,
        "0000-01-01": None,
        "2024-2-1": None,
        "2024-02-01 10:00:00": None,
    },
    times.iso_timestamp: {
        "2023-09-03 00:30:00": at("2023-09-03 00:30"),
        "2024-02-01": None,
        "2024-02-01 24:00:00": None,
    },
    times.day_first_date: {
        "1/2/2024": day("2024-02-01"),
        "31/02/2024": None,
        "1985-03-04": None,
        "1/2/24": None,
    },
    times.day_first_timestamp: {
        "3/9/2023 00:30:00": at("2023-09-03 00:30"),
        "3/9/2023": None,
    },
    times.workbook_date: {
        "45058": day("2023-05-12"),
        "2023-05-12": day("2023-05-12"),
        "0": None,
        "999999999": None,
        "ayer": None,
    },
    times.month_number: {
        "Enero": 1,
        "MAYO": 5,
        "diciembre": 12,
        "May": None,
        None: None,
    },
    text.strip_float_suffix: {
        "123.0": "123",
        "123.00": "123",
        "10.05": "10.05",
        "100": "100",
    },
    text.digits_after_hyphen: {
        "88-2960-77": "2960",
        "a-b-12x": "12",
        "sin-clave": None,
    },
    text.fold_accents: {"ÁÉÍÓÚÑ á": "AEIOUN á"},
    text.column_name: {
        "Sede - Año Toma": "sede_ano_toma",
        "A   B": "a__b",
        "AÑO": "ano",
    },
    codes.is_real_member: {
        "0071": True,
        "00": False,
        "": False,
        "Noencontrado": False,
        None: False,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_parsing(function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(function, list(cases)))) == cases


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0123456789.+-eE ", max_size=8), min_size=40, max_size=60))
def test_truncation_matches_decimal_arithmetic(values):
    def compute_expected(value: str) -> int:
        truncated = (
            int(Decimal(value))
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?", value)
            else 0
        )
        return truncated if abs(truncated) < 2**63 else 0

    assert evaluate(numbers.truncated_or_zero, values) == [
        compute_expected(value) for value in values
    ]


def test_age_counts_completed_years_and_calendar_months():
    period = lit(day("2024-06-15"))
    birth_dates = [
        day("2006-06-15"),
        day("2006-06-16"),
        day("2024-06-20"),
        day("2024-05-31"),
        None,
    ]
    assert evaluate(
        lambda birth_date: times.completed_years(birth_date, period),
        birth_dates,
        "date",
    ) == [18, 17, -1, 0, None]
    assert evaluate(
        lambda birth_date: times.calendar_months(birth_date, period),
        birth_dates,
        "date",
    ) == [216, 216, 0, 1, None]
    assert evaluate(
        lambda birth_date: times.completed_months(birth_date, period),
        birth_dates,
        "date",
    ) == [216, 215, -1, 0, None]


def test_period_and_month_name():
    timestamps = [at("2024-01-31 23:59:59.999999"), at("2024-02-01"), None]
    assert evaluate(times.period_of, timestamps, "timestamp_ntz") == [
        date(2024, 1, 15),
        date(2024, 2, 15),
        None,
    ]
    assert evaluate(times.month_name, [day("2024-09-01"), None], "date") == [
        "septiembre",
        None,
    ]


def test_elapsed_time_ignores_day_boundaries_and_dst_transitions():
    intervals_df = make_df(
        "a timestamp_ntz, b timestamp_ntz",
        [(at("2023-09-02 12:00:00.5"), at("2023-09-04 12:00"))],
    )
    assert tuple(
        intervals_df.select(
            times.elapsed_days("a", "b"), times.elapsed_seconds("a", "b")
        ).first()
    ) == (1, 172_799)


def test_drop_time_zone_keeps_ambiguous_dst_timestamps_distinct():
    instants = ["2024-04-07 02:30:00Z", "2024-04-07 03:30:00Z"]
    utc_timestamps = evaluate(lambda v: times.drop_time_zone(to_timestamp(v)), instants)
    assert utc_timestamps == [at("2024-04-07 02:30"), at("2024-04-07 03:30")]


def test_duration_formatting():
    assert evaluate(times.clock_text, [0, 86_399, 90_061, -1, None], "int") == [
        "00:00:00",
        "23:59:59",
        "01:01:01",
        "23:59:59",
        None,
    ]
    assert evaluate(times.duration_text, [93_784, 10**18 - 1, None], "bigint") == [
        "1  02:03:04",
        "11574074074074  01:46:39",
        None,
    ]


def test_age_groups():
    ages = [-1, 0, 5, 6, 14, 15, 44, 45, 59, 60, None]
    expected = [
        None,
        "0-5",
        "0-5",
        "6-14",
        "6-14",
        "15-44",
        "15-44",
        "45-59",
        "45-59",
        "60+",
        None,
    ]
    assert evaluate(codes.age_group, ages, "int") == expected


def test_classify_and_recode():
    values = ["a", "b", "c", None]
    assert evaluate(
        lambda v: codes.classify(v, {"x": ["a"], "y": ["a", "b"]}), values
    ) == ["x", "y", None, None]
    assert evaluate(lambda v: codes.recode(v, {"a": "A"}), values) == [
        "A",
        None,
        None,
        None,
    ]
    assert evaluate(
        lambda v: codes.recode(v, {"a": "A"}, keep_unknown=True), values
    ) == ["A", "b", "c", None]


def test_split_part():
    assert evaluate(
        lambda v: text.split_part(v, " ", 2), ["CC 123", "123", "CC  1", None]
    ) == ["123", None, "", None]
