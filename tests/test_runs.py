from __future__ import annotations

import pytest

from caremill.dates import ALL_DATES, DateRange, add_days, add_months, reporting_period
from caremill.runs import MONDAY, SUNDAY, Daily, Monthly, RunSchedule, Weekly
from tests.support import at, to_multiset, day, make_df, rows_of, collect_sorted_values

DAYS = [add_days(day("2023-12-01"), offset) for offset in range(120)]


def test_add_months_matches_spark_semantics():
    assert add_months(day("2024-03-31"), -1) == day("2024-02-29")
    assert add_months(day("2024-01-15"), -13) == day("2022-12-15")


def test_date_arithmetic_clamps_to_min_and_max_dates():
    min_date = day("0001-01-01")
    max_date = day("9999-12-31")
    assert (add_days(min_date, -1), add_months(min_date, -1)) == (min_date, min_date)
    assert (add_days(max_date, 1), add_months(max_date, 1)) == (max_date, max_date)


def test_reporting_period_is_previous_month_through_the_15th():
    assert reporting_period(day("2024-07-15")) == day("2024-06-15")
    assert reporting_period(day("2024-07-16")) == day("2024-07-15")


def test_date_range_rejects_strings_and_reversed_bounds():
    with pytest.raises(TypeError):
        DateRange.of("2024-02-01")
    with pytest.raises(ValueError):
        DateRange(day("2024-02-01"), day("2024-01-01"))


def test_date_range_includes_entire_last_day(spark):
    timestamps = [
        at("2024-05-31 23:59:59"),
        at("2024-06-01"),
        at("2024-06-30 23:59:59.9"),
        at("2024-07-01"),
        None,
    ]
    df = make_df("ts timestamp_ntz", [(ts,) for ts in timestamps])
    june = DateRange.of(day("2024-06-15")).whole_months()
    assert collect_sorted_values(df.filter(june.covers("ts")), "ts") == timestamps[1:3]


@pytest.mark.parametrize(
    ("cadence", "first", "last"),
    [
        (Daily(), "2024-01-17", "2024-01-17"),
        (Daily(lag=1), "2024-01-16", "2024-01-16"),
        (Weekly(MONDAY, span=7, lag=1), "2024-01-08", "2024-01-14"),
        (Weekly(MONDAY, span=8, lag=1), "2024-01-07", "2024-01-14"),
        (Weekly(SUNDAY, span=8, lag=0), "2024-01-14", "2024-01-21"),
        (Monthly(), "2024-01-01", "2024-01-31"),
    ],
)
def test_backfill_selects_same_rows_as_individual_runs(spark, cadence, first, last):
    assert RunSchedule.of(cadence, day("2024-01-17")).days == DateRange(
        day(first), day(last)
    )

    requested_range = DateRange(day("2024-01-10"), day("2024-02-20"))
    run_dates = {
        cadence.run_date(requested_date)
        for requested_date in DAYS
        if requested_date in requested_range
    }
    run_dates = {run_date for run_date in run_dates if run_date <= requested_range.last}
    expected = [
        (data_date, run_date)
        for run_date in run_dates
        for data_date in DAYS
        if data_date in RunSchedule.of(cadence, run_date).days
    ]
    df = make_df("day date", [(value,) for value in [*DAYS, None]])
    assert rows_of(
        RunSchedule.of(cadence, requested_range).take(df, "day")
    ) == to_multiset(expected)


def test_load_on_any_day_marks_its_monday_to_sunday_week_complete():
    schedule = RunSchedule.of(Weekly(), day("2024-06-17"))
    assert not schedule.without([day("2024-06-23")])
    assert schedule.without([day("2024-06-16"), day("2024-06-24")])
    assert RunSchedule.of(Weekly(), ALL_DATES).without([day("2024-06-23")])
