"""Generic loader for declarative feeds, each defined by its source, time column and deduplication key."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from caremill.dates import ALL_DATES, DateRange, Dates, add_months
from caremill.operators import incremental
from caremill.plans.feeds.decoding import Decoder, Transform
from caremill.runs import RunSchedule
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse


@dataclass(frozen=True)
class Feed:
    """A recurring load into ``table``.

    ``source`` reads the rows and may use the load's date range to prune the scan. Any rows it flags as rejects are
    quarantined. ``shape`` then renames and casts the columns, and the ``time`` column assigns each row to a run.
    A source of undated raw records uses ``decoding`` instead, which parses each record only once.

    With a deduplication ``key`` (column names or SQL expressions), a row is loaded only if its key is not already in
    the table. ``memory_months`` limits that check to a lookback window before the run. If a run contains several
    deliveries, the ``turn`` column orders them. ``unique`` declares that source keys are unique, avoiding a shuffle.
    """

    table: Table
    source: Callable[[Inputs, DateRange], DataFrame]
    time: str
    shape: Transform | None = None
    key: tuple[str, ...] = ()
    memory_months: int | None = None
    turn: str = "run_date"
    unique: bool = False
    decoding: Decoder | None = None

    def load(
        self, inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
    ) -> int:
        """Execute all pending runs within ``run_dates`` and return the number of rows appended."""
        runs = warehouse.due(self.table, run_dates)
        if not runs:
            return 0
        source_df = self.source(inputs, runs.days)
        if self.decoding:
            source_df = self.decoding.rows(
                self.table.name, source_df, warehouse, self.time, runs.days
            )
        with (
            warehouse.screened(self.table.name, source_df)
            if "reject" in source_df.columns
            else nullcontext(source_df)
        ) as valid_df:
            batch_df = runs.take(
                self.shape(valid_df) if self.shape else valid_df, self.time
            )
            return warehouse.append(
                self.table,
                self._unseen(batch_df, warehouse, runs) if self.key else batch_df,
            )

    def without_key_check(self) -> Feed:
        """Return a copy without deduplication. Enables the ledger check, the only remaining guard against reloading."""
        return replace(self, key=(), table=replace(self.table, gated=True))

    def _unseen(
        self, batch_df: DataFrame, warehouse: Warehouse, runs: RunSchedule
    ) -> DataFrame:
        existing_df = warehouse.primary.read(self.table)
        if self.memory_months:
            lookback_range = DateRange(runs.run_dates.first).map(
                lambda day: add_months(day, -self.memory_months)
            )
            # A row is never dated after the run that loaded it, so older runs have no rows in the lookback window.
            recent_df = existing_df.filter(lookback_range.covers("run_date"))
            return incremental.unseen_lately(
                batch_df, recent_df, self.key, self.time, self.memory_months
            )
        is_single_delivery = runs.is_single and self.turn == "run_date"
        candidate_df = (
            batch_df
            if self.unique or is_single_delivery
            else incremental.earliest_wins(batch_df, self.key, self.turn)
        )
        if not warehouse.has_rows(self.table):
            return candidate_df
        return incremental.new_keys(
            candidate_df,
            incremental.filter_to_key_range(existing_df, batch_df, self.key[0]),
            self.key,
        )
