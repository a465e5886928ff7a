"""Run cadences and schedules, which determine the rows that each run processes.

Jobs never loop over dates. Each source row is tagged with the ``run_date`` of the run that processes it, so the same
Spark plan handles both a nightly run and a multi-year backfill, and both produce the same table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, explode, expr, lit, pmod, sequence, to_date

from caremill import dates
from caremill.dates import DateRange, Dates
from caremill.functions import times

MONDAY, SUNDAY = 0, 6


@dataclass(frozen=True)
class Daily:
    """Daily cadence: each run processes the rows dated ``lag`` days before its run date."""

    lag: int = 0

    def run_date(self, day: date) -> date:
        return day

    def opens(self, day: date) -> date:
        """Return the earliest date on which a load counts as the run for ``day``."""
        return day

    def days_taken(self, run_dates: DateRange) -> DateRange:
        return run_dates.shifted(-self.lag)

    def taken_on(self, day: Column) -> Column:
        return date_add(day, self.lag)


@dataclass(frozen=True)
class Weekly:
    """Weekly cadence: each run on ``weekday`` processes a window of ``span`` days ending ``lag`` days earlier.

    A missed run can be caught up on any later day of the same Monday-to-Sunday week, but cannot run early. If ``span``
    exceeds seven days, consecutive windows overlap and rows in the overlap are assigned to both runs.
    """

    weekday: int = MONDAY
    span: int = 7
    lag: int = 1

    def __post_init__(self) -> None:
        if not 7 <= self.span <= 14:
            raise ValueError(
                "a weekly run takes at least its own week, and at most the week before as well"
            )

    def run_date(self, day: date) -> date:
        return dates.add_days(day, self.weekday - day.weekday())

    def opens(self, day: date) -> date:
        return dates.add_days(day, -day.weekday())

    def days_taken(self, run_dates: DateRange) -> DateRange:
        return run_dates.shifted(-self.lag).map(
            lambda day: dates.add_days(day, 1 - self.span), lambda day: day
        )

    def taken_on(self, day: Column) -> Column:
        earliest_date = date_add(day, self.lag)
        first_run_date = date_add(
            earliest_date, pmod(self.weekday - F.weekday(earliest_date), lit(7))
        )
        latest_date = date_add(earliest_date, self.span - 1)
        return explode(sequence(first_run_date, latest_date, expr("INTERVAL 7 DAYS")))


@dataclass(frozen=True)
class Monthly:
    """Monthly cadence: each run processes one calendar month and uses that month's period as its run date."""

    def run_date(self, day: date) -> date:
        return dates.period_of(day)

    def opens(self, day: date) -> date:
        return dates.month_start(day)

    def days_taken(self, run_dates: DateRange) -> DateRange:
        return run_dates.whole_months()

    def taken_on(self, day: Column) -> Column:
        return times.period_of(day)


Cadence = Daily | Weekly | Monthly


@dataclass(frozen=True)
class RunSchedule:
    """The runs of a cadence within ``run_dates``, excluding those in ``left_out``. Falsy if no runs remain."""

    cadence: Cadence
    run_dates: DateRange
    left_out: frozenset[date] = frozenset()

    @classmethod
    def of(cls, cadence: Cadence, requested_dates: Dates) -> RunSchedule:
        """Build a schedule. A weekly run not yet due is excluded, as it would close its week on incomplete data."""
        requested_dates = DateRange.of(requested_dates)
        run_dates = requested_dates.map(cadence.run_date)
        not_yet_due = (
            isinstance(cadence, Weekly)
            and requested_dates.last
            and run_dates.last > requested_dates.last
        )
        return cls(
            cadence, run_dates, frozenset([run_dates.last] if not_yet_due else [])
        )

    def without(self, days: Iterable[date]) -> RunSchedule:
        """Return a copy that excludes each run whose day, week or month contains one of ``days``."""
        excluded_run_dates = {self.cadence.run_date(day) for day in days}
        return replace(
            self,
            left_out=self.left_out
            | {day for day in excluded_run_dates if day in self.run_dates},
        )

    def __bool__(self) -> bool:
        first = self.run_dates.first
        last = self.run_dates.last
        if first is None or last is None:
            return True
        days = (
            dates.add_days(first, offset) for offset in range((last - first).days + 1)
        )
        return any(self.cadence.run_date(day) not in self.left_out for day in days)

    @property
    def is_single(self) -> bool:
        return (
            self.run_dates.first is not None
            and self.run_dates.first == self.run_dates.last
        )

    @property
    def days(self) -> DateRange:
        """The date range of the data that these runs cover."""
        return self.cadence.days_taken(self.run_dates)

    def take(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter on ``time_col`` to the rows these runs process, and tag each row with its ``run_date``."""
        if skippable_days := self._settled_days():
            df = df.filter(skippable_days.misses(time_col))
        candidates_df = df.filter(self.days.covers(time_col)).withColumn(
            "run_date", self.cadence.taken_on(to_date(time_col))
        )
        bounded_run_dates = DateRange(
            self.run_dates.first, self.run_dates.last or date.max
        )
        return candidates_df.filter(
            bounded_run_dates.covers("run_date")
            & ~dates.is_in_dates("run_date", self.left_out)
        )

    def _settled_days(self) -> DateRange | None:
        """Return the date range inside the latest contiguous sequence of excluded runs, which the scan can skip.

        This makes requesting all runs to date as cheap as requesting only the new ones. The first and last runs of the
        sequence are not skipped, because their windows may overlap with other runs.
        """
        contiguous_runs: list[date] = []
        for run_date in sorted(self.left_out, reverse=True):
            if contiguous_runs and run_date != self.cadence.run_date(
                dates.add_days(self.cadence.opens(contiguous_runs[-1]), -1)
            ):
                break
            contiguous_runs.append(run_date)
        return (
            self.cadence.days_taken(DateRange(contiguous_runs[-2], contiguous_runs[1]))
            if len(contiguous_runs) > 2
            else None
        )
