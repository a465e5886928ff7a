"""Reporting periods and date ranges used as job parameters.

A *period* is a reporting month, represented by its 15th. Nothing here reads the system clock, so any date can be rerun.
"""

from __future__ import annotations

import calendar
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

PERIOD_DAY = 15
REPORTING_LAG_DAYS = 15


def period_of(day: date) -> date:
    return day.replace(day=PERIOD_DAY)


def month_start(day: date) -> date:
    return day.replace(day=1)


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def add_days(day: date, days: int) -> date:
    """Add days, clamping to ``date.min`` and ``date.max``, which source systems use as sentinels for "never"."""
    return date.fromordinal(
        min(max(day.toordinal() + days, date.min.toordinal()), date.max.toordinal())
    )


def add_months(day: date, months: int) -> date:
    """Add calendar months, clamping to the last day of a shorter month as Spark does."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    if not date.min.year <= year <= date.max.year:
        return date.min if months < 0 else date.max
    last_day = month_end(date(year, month + 1, 1))
    return last_day.replace(day=min(day.day, last_day.day))


def reporting_period(run_date: date) -> date:
    """Return the reporting period for a run date. Runs on or before the 15th report on the previous month."""
    return period_of(add_days(run_date, -REPORTING_LAG_DAYS))


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Build an ``isin`` predicate for a date column in a single JVM call, regardless of the number of dates."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"`{column}` IN ({literals})" if literals else "false")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. A bound of ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        for bound in (self.first, self.last):
            if bound is not None and type(bound) is not date:
                raise TypeError(f"a range runs between dates, not {bound!r}")
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def of(cls, dates: Dates) -> DateRange:
        return dates if isinstance(dates, DateRange) else cls(dates, dates)

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def map(
        self,
        first_fn: Callable[[date], date],
        last_fn: Callable[[date], date] | None = None,
    ) -> DateRange:
        """Transform both bounds, with one shared function or one per bound. Unbounded sides stay unbounded."""
        return DateRange(
            self.first and first_fn(self.first),
            self.last and (last_fn or first_fn)(self.last),
        )

    def shifted(self, days: int) -> DateRange:
        return self.map(lambda day: add_days(day, days))

    def whole_months(self, months_before: int = 0) -> DateRange:
        """Expand to whole calendar months, plus a lookback of ``months_before`` months."""
        return self.map(
            lambda day: add_months(month_start(day), -months_before), month_end
        )

    def whole_years(self) -> DateRange:
        return self.map(
            lambda day: date(day.year, 1, 1), lambda day: date(day.year, 12, 31)
        )

    def covers(self, column: str) -> Column:
        """Build an in-range predicate for a date or timestamp. It compares the raw column to allow pushdown."""
        return expr(" AND ".join([f"`{column}` IS NOT NULL", *self._bounds(column)]))

    def misses(self, column: str) -> Column:
        """Build an out-of-range predicate. It never matches nulls, which improves data skipping."""
        return expr(f"NOT ({' AND '.join(['true', *self._bounds(column)])})")

    def _bounds(self, column: str) -> Iterator[str]:
        if self.first:
            yield f"`{column}` >= DATE '{self.first}'"
        if self.last:
            yield f"`{column}` < date_add(DATE '{self.last}', 1)"


Dates = date | DateRange
ALL_DATES = DateRange()
