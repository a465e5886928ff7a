"""Encounter audit with denominators from the stored population table, backfilled when a roster arrives late.

Facts loaded before their month's counts exist fall back to the previous month. ``population_period`` records which
month was used.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from caremill.dates import (
    ALL_DATES,
    DateRange,
    Dates,
    add_days,
    add_months,
    month_start,
)
from caremill.functions.base import or_default
from caremill.plans.encounters import audit
from caremill.plans.population.denominators import add_populations
from caremill.plans.population.stored_counts import SITE_POPULATIONS, store_populations
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse

ROSTER_AUDIT = replace(
    audit.ENCOUNTER_AUDIT,
    name="roster_audit",
    columns=f"{audit.ENCOUNTER_AUDIT.columns}, population_period date",
)
OTHER_MONTHS = replace(audit.OUT_OF_PERIOD_ENCOUNTERS, name="roster_audit_other_months")

_POPULATION_COLUMNS = ("site_population", "overall_population", "population_period")


@dataclass(frozen=True)
class RosterArrival:
    """A late delivery: rosters from ``first_period`` onward arrive on ``day``, before that day's audit run.

    Earlier rosters are treated as always available.
    """

    day: date
    first_period: date


def load_audit(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Append each day's new encounters to both stores, using the currently stored populations."""
    runs = warehouse.due(ROSTER_AUDIT, run_dates)
    if not runs:
        return 0
    batch = audit.extract_new_services(
        inputs, warehouse, runs, ROSTER_AUDIT, OTHER_MONTHS
    )
    facts = audit.audited(
        batch, warehouse.read(SITE_POPULATIONS), inputs.staff, inputs.codebook
    )
    return warehouse.append(
        ROSTER_AUDIT, facts.withColumnRenamed("roster_period", "population_period")
    )


def backfill_populations(
    facts: DataFrame, populations: DataFrame, codebook: Codebook
) -> DataFrame:
    """Update main-site facts to their own month's populations if the site count differs, flagging them ``changed``."""
    stored_cols = {name: f"stored_{name}" for name in _POPULATION_COLUMNS}
    same_month_populations = populations.withColumn("roster_period", col("period"))
    with_populations = add_populations(
        facts.withColumnsRenamed(stored_cols), same_month_populations
    )
    with_main_flag = codebook.with_site(
        with_populations.withColumnRenamed("roster_period", "population_period"),
        "is_main",
    )
    population_differs = ~col("site_population").eqNullSafe(
        col("stored_site_population")
    )
    is_stale = (
        or_default("is_main", False)
        & col("population_period").isNotNull()
        & population_differs
    )
    updates = {
        name: when(is_stale, col(name)).otherwise(col(stored_name))
        for name, stored_name in stored_cols.items()
    }
    return with_main_flag.withColumns({**updates, "changed": is_stale})


def ingest_rosters(
    inputs: Inputs, warehouse: Warehouse, day: date, months: DateRange
) -> int:
    """Store population counts for the delivered rosters in ``months`` and backfill their facts in both stores."""
    store_populations(inputs, warehouse, day, months)

    def backfill_months(facts: DataFrame) -> DataFrame:
        facts_in_range = facts.filter(months.whole_months().covers("period"))
        return backfill_populations(
            facts_in_range, warehouse.read(SITE_POPULATIONS), inputs.codebook
        )

    return (
        warehouse.update(ROSTER_AUDIT, backfill_months)
        if warehouse.has_rows(ROSTER_AUDIT)
        else 0
    )


def audit_day(inputs: Inputs, warehouse: Warehouse, run_date: date) -> int:
    """Run the nightly job: ingest the current or previous month's roster if delivered, then load the day's audit."""
    ingest_rosters(
        inputs,
        warehouse,
        run_date,
        DateRange.of(add_days(run_date, -1)).whole_months(months_before=1),
    )
    return load_audit(inputs, warehouse, run_date)


def replay(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates, arrival: RosterArrival
) -> int:
    """Replay the nightly job for a date or date range, simulating a late roster's ``arrival``."""
    requested = DateRange.of(run_dates)
    day_before_arrival = add_days(arrival.day, -1)
    earlier_months = DateRange(last=add_months(arrival.first_period, -1))
    store_populations(
        inputs,
        warehouse,
        requested.first or month_start(earlier_months.last),
        earlier_months,
    )
    rows_written = 0
    if (requested.first or day_before_arrival) <= day_before_arrival:
        rows_written += load_audit(
            inputs,
            warehouse,
            DateRange(
                requested.first,
                min(requested.last or day_before_arrival, day_before_arrival),
            ),
        )
    if (requested.last or arrival.day) >= arrival.day:
        ingest_rosters(inputs, warehouse, arrival.day, DateRange(arrival.first_period))
        rows_written += load_audit(
            inputs,
            warehouse,
            DateRange(max(requested.first or arrival.day, arrival.day), requested.last),
        )
    return rows_written
