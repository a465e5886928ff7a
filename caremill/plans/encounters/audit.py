"""Load the daily encounter fact table, which feeds most dashboards, and refresh its population denominators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from caremill.dates import ALL_DATES, DateRange, Dates, add_months
from caremill.functions import times
from caremill.functions.base import or_default
from caremill.operators.caching import cached
from caremill.operators.incremental import (
    earliest_wins,
    new_keys,
    split_duplicate_candidates,
    filter_to_key_range,
    deduplicate_sparse,
)
from caremill.operators.joins import broadcast_if_small
from caremill.plans.encounters import visits
from caremill.plans.population import denominators
from caremill.plans.workforce.providers import (
    get_current_positions,
    join_provider_profile,
)
from caremill.runs import RunSchedule
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.sources.schemas import SCHEMAS
from caremill.storage import Table, Warehouse

ENCOUNTER_AUDIT = Table(
    "encounter_audit",
    """encounter_id bigint, period date, ts timestamp_ntz, order_no string, site_code string, site_name string,
    member_id string, sex string, age_years int, provider_id string, provider_name string, service_code string,
    diagnosis string, visit_class string, site_population bigint, overall_population bigint, provider_site string,
    provider_title string, loaded_at timestamp_ntz""",
    mirrored=True,
    partition_by="period",
    clustered=True,
)
OUT_OF_PERIOD_ENCOUNTERS = Table("encounter_audit_other_months", SCHEMAS["encounters"])


def enrich_encounters(
    encounters: DataFrame, provider_positions: DataFrame, codebook: Codebook
) -> DataFrame:
    """Add the period, visit class, site name, projected site population and provider position to each encounter."""
    projected_population = denominators.projected_population().alias(
        "projected_population"
    )
    with_site = codebook.with_site(
        encounters.withColumn("period", times.period_of("ts")),
        "site_name",
        projected_population,
    )
    return join_provider_profile(
        visits.add_visit_class(with_site, codebook),
        provider_positions,
        "provider_site",
        "provider_title",
    )


def audited(
    encounters: DataFrame, populations: DataFrame, staff: DataFrame, codebook: Codebook
) -> DataFrame:
    """Apply :func:`enrich_encounters`, then add the encounter month's populations and their source ``roster_period``.

    The previous month's roster is forward-filled until the current one arrives. Sites that never have a roster use
    their projected population.
    """
    enriched = enrich_encounters(
        encounters, broadcast_if_small(get_current_positions(staff)), codebook
    )
    with_populations = denominators.add_populations(
        enriched, denominators.forward_fill_one_month(populations)
    )
    derived_columns = {
        "site_population": coalesce("projected_population", "site_population"),
        "age_years": or_default(visits.parse_reported_age(), 0),
    }
    return with_populations.withColumns(derived_columns)


def get_open_months(runs: RunSchedule) -> DateRange:
    return runs.days.shifted(-1).whole_months()


def extract_new_services(
    inputs: Inputs,
    warehouse: Warehouse,
    runs: RunSchedule,
    table: Table,
    side_table: Table,
) -> DataFrame:
    """Return the runs' encounters that are not yet in ``table``, deduplicated by service key.

    Encounters outside the open period are appended to ``side_table``.
    """
    side_runs = warehouse.due(side_table, runs.run_dates).without(runs.left_out)
    batch = runs.take(inputs.encounters, "loaded_at")
    if warehouse.has_rows(table):
        # Materialize the batch: Spark cannot skip files on timestamp_ntz, so each pass below would rescan loaded days.
        batch, _ = warehouse.save(batch)
    warehouse.append(
        side_table,
        side_runs.take(batch, "loaded_at").filter(~visits.is_in_open_period()),
    )
    incoming = batch.filter(visits.is_in_open_period())
    if not warehouse.has_rows(table):
        return (
            incoming
            if runs.is_single
            else deduplicate_sparse(incoming, visits.SERVICE_KEY, warehouse.save)
        )
    # The key includes the service date, so only the open months' partitions can contain matches.
    existing = warehouse.read(table).filter(get_open_months(runs).covers("period"))
    if runs.is_single:
        return new_keys(incoming, existing, visits.SERVICE_KEY)
    # Prune further, because a range such as "all runs to date" also spans months that are already loaded.
    existing = filter_to_key_range(
        existing, incoming.select(visits.open_period().alias("period")), "period"
    )
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        incoming, visits.SERVICE_KEY, warehouse.save, stored=existing
    )
    return unique_rows.unionByName(
        new_keys(
            earliest_wins(duplicate_candidates, visits.SERVICE_KEY),
            existing,
            visits.SERVICE_KEY,
        )
    )


def load_encounter_audit(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Append each day's encounters to both stores, deduplicated by service key. Out-of-period rows go to a side table."""
    runs = warehouse.due(ENCOUNTER_AUDIT, run_dates)
    if not runs:
        return 0
    roster_months = get_open_months(runs).whole_months(months_before=1)
    needs_refresh = warehouse.has_rows(ENCOUNTER_AUDIT)
    # Compute populations once for both the load and the refresh, which also covers any stored months after the runs.
    members = inputs.members.filter(
        (DateRange(roster_months.first) if needs_refresh else roster_months).covers(
            "period"
        )
    )
    with cached(denominators.site_populations(members, inputs.codebook)) as populations:
        if needs_refresh:
            refresh_denominators(
                inputs, warehouse, runs.run_dates, populations=populations
            )
        batch = extract_new_services(
            inputs, warehouse, runs, ENCOUNTER_AUDIT, OUT_OF_PERIOD_ENCOUNTERS
        )
        return warehouse.append(
            ENCOUNTER_AUDIT, audited(batch, populations, inputs.staff, inputs.codebook)
        )


def refresh_populations(facts: DataFrame, populations: DataFrame) -> DataFrame:
    """Update both population columns on rows whose site population is stale, and flag those rows as ``changed``."""
    stored_names = {
        name: f"stored_{name}" for name in ("site_population", "overall_population")
    }
    joined = denominators.add_populations(
        facts.withColumnsRenamed(stored_names), populations
    )
    is_stale = (col("site_population") > 0) & ~col("site_population").eqNullSafe(
        col("stored_site_population")
    )
    updated_columns = {
        name: when(is_stale, col(name)).otherwise(col(stored_name))
        for name, stored_name in stored_names.items()
    }
    return joined.withColumns({**updated_columns, "changed": is_stale}).drop(
        *stored_names.values()
    )


def refresh_denominators(
    inputs: Inputs,
    warehouse: Warehouse,
    run_dates: Dates,
    table: Table = ENCOUNTER_AUDIT,
    marker: str | None = None,
    populations: DataFrame | None = None,
) -> int:
    """Refresh the stored populations for all periods starting one month before the first run date.

    Facts loaded before their month's roster arrived carry the previous month's populations. Older periods are closed
    and are not read. Returns the number of rows changed; ``marker`` names a boolean column that flags updated rows.
    Pass precomputed ``populations`` for those periods to avoid aggregating the rosters again.
    """
    in_refresh_window = (
        DateRange(DateRange.of(run_dates).first)
        .map(lambda day: add_months(day, -1))
        .covers("period")
    )
    if populations is None:
        populations = denominators.site_populations(
            inputs.members.filter(in_refresh_window), inputs.codebook
        )

    def apply_refresh(facts: DataFrame) -> DataFrame:
        refreshed = refresh_populations(facts.filter(in_refresh_window), populations)
        return (
            refreshed.withColumn(marker, col(marker) | col("changed"))
            if marker
            else refreshed
        )

    return warehouse.update(table, apply_refresh)
