"""Determine which loads are due for every target in a load ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, to_date, trunc, when

from caremill.dates import DateRange
from caremill.functions.base import or_default
from caremill.functions.times import iso_timestamp
from caremill.sources.payloads import PayloadSchema, as_text

# Schema of the load ledger exported by external systems.
EXPORTED_LEDGER = PayloadSchema(
    "load_ledger",
    {"target": as_text, "sink": as_text, "loaded_at": iso_timestamp},
    required=("target", "sink"),
)


def build_due_report(ledger_entries: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the latest load time and daily, weekly and monthly due flags per ``target``, ``sink`` and run date.

    ``upstream_ready`` is true once the target has loaded on the run date, meaning that a dependent export can run.
    """
    as_of_structs = (
        struct(
            lit(run_date).alias("run_date"),
            F.max(
                when(DateRange(last=run_date).covers("loaded_at"), col("loaded_at"))
            ).alias("last_loaded_at"),
        )
        for run_date in run_dates
    )
    latest_loads = ledger_entries.groupBy("target", "sink").agg(
        array(*as_of_structs).alias("as_of")
    )

    def has_no_load_since(start: Column) -> Column:
        return or_default(to_date("last_loaded_at") < start, True)

    return latest_loads.select("target", "sink", inline("as_of")).withColumns(
        {
            "due_daily": has_no_load_since(col("run_date")),
            "due_weekly": has_no_load_since(trunc("run_date", "week")),
            "due_monthly": has_no_load_since(trunc("run_date", "month")),
            "upstream_ready": ~has_no_load_since(col("run_date")),
        }
    )
