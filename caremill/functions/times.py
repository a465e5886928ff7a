"""Date, time, period, age and duration expressions. Timestamps have no time zone; unparseable strings become null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat,
    date_add,
    dayofmonth,
    expr,
    floor,
    get,
    lit,
    lower,
    lpad,
    month,
    pmod,
    regexp_replace,
    timestamp_add,
    trunc,
    unix_micros,
    when,
    year,
)

from caremill.dates import PERIOD_DAY
from caremill.functions.base import ColumnOrName, as_column, flag, null_unless_matches
from caremill.functions.numbers import digits

# Month names as they appear in budget spreadsheets and email subjects.
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

EXCEL_EPOCH = date(1899, 12, 30)
SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_DAY_FIRST_PATTERN = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return null_unless_matches(text, _ISO_DATE_PATTERN).try_cast("date")


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return null_unless_matches(text, f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def day_first_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``d/M/yyyy`` format."""
    return _to_year_first(null_unless_matches(text, _DAY_FIRST_PATTERN)).try_cast(
        "date"
    )


def day_first_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``d/M/yyyy HH:mm:ss`` format."""
    return _to_year_first(
        null_unless_matches(text, f"{_DAY_FIRST_PATTERN} {_TIME_PATTERN}")
    ).try_cast("timestamp_ntz")


def _to_year_first(text: Column) -> Column:
    return regexp_replace(text, rf"\A{_DAY_FIRST_PATTERN}", "$3-$2-$1")


def workbook_date(cell: ColumnOrName) -> Column:
    """Parse a workbook cell containing either a positive Excel serial date or a ``yyyy-MM-dd`` string."""
    serial = digits(cell)
    is_valid_serial = serial.between(1, (date.max - EXCEL_EPOCH).days)
    return when(is_valid_serial, date_add(lit(EXCEL_EPOCH), serial)).otherwise(
        iso_date(cell)
    )


def drop_time_zone(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def period_of(time: ColumnOrName) -> Column:
    """Return the period (the 15th of the month) for a date or timestamp."""
    return date_add(trunc(as_column(time).cast("date"), "month"), PERIOD_DAY - 1)


def month_name(day: ColumnOrName) -> Column:
    return get(lit(list(SPANISH_MONTHS)), month(day) - 1)


def month_number(name: ColumnOrName) -> Column:
    """Map a Spanish month name (case-insensitive) to 1-12, or null if it is not recognised."""
    position = array_position(lit(list(SPANISH_MONTHS)), lower(name))
    return when(position > 0, position).cast("int")


def calendar_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, ignoring the day of the month: 31 May to 15 June is 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def completed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    return calendar_months(start, end) - flag(dayofmonth(end) < dayofmonth(start))


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the age in whole years. A birth date a few days after ``end`` gives -1."""
    return floor(completed_months(start, end) / 12).cast("int")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds between two timestamps."""
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL 1 SECOND")
    )


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full 24-hour days between two timestamps; ``datediff`` counts date boundaries instead."""
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL 1 DAY")
    )


def clock_text(seconds: ColumnOrName) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``, modulo 24 hours."""
    day_secs = pmod(as_column(seconds), lit(SECONDS_PER_DAY))
    hours, minutes, secs = (
        lpad(part.cast("int").cast("string"), 2, "0")
        for part in (day_secs / 3600, day_secs % 3600 / 60, day_secs % 60)
    )
    return concat(hours, lit(":"), minutes, lit(":"), secs)


def duration_text(seconds: ColumnOrName) -> Column:
    """Format seconds as whole days, two spaces and ``HH:mm:ss``: 93784 gives ``'1  02:03:04'``."""
    days = call_function("div", as_column(seconds), lit(SECONDS_PER_DAY))
    return concat(days.cast("string"), lit("  "), clock_text(seconds))
