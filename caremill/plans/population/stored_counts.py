"""Precomputed population counts per month and main site, so that daily jobs never have to read a roster."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import lit

from caremill.dates import ALL_DATES, DateRange, is_in_dates
from caremill.operators.joins import anti_join
from caremill.plans.population import roster_files
from caremill.plans.population.bands import AgeBand, count_by_band
from caremill.plans.population.snapshots import list_roster_periods
from caremill.sources import landed
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

SITE_POPULATIONS = Table(
    "site_populations",
    "period date, site_code string, site_population bigint",
    gated=False,
)

_TOTAL_POPULATION_BANDS = (AgeBand("site_population"),)


def store_populations(
    inputs: Inputs, warehouse: Warehouse, run_date: date, months: DateRange = ALL_DATES
) -> int:
    """Append counts for every main site, plus all-site totals, for the ``months`` missing from the table.

    Each site is counted from its roster file, falling back to the mailed archives. A month with neither is counted from
    the member table. Files for months that are already stored are not read.
    """
    warehouse.recover(SITE_POPULATIONS)
    codebook = inputs.codebook
    is_missing_period = ~is_in_dates(
        "period", list_roster_periods(warehouse.read(SITE_POPULATIONS))
    )
    files = (
        inputs.landed_files.withColumn("period", landed.parse_folder_period())
        .filter(is_missing_period)
        .drop("period")
    )
    pending_inputs = inputs.with_tables(landed_files=files)
    roster_files.unpack_roster_archives(pending_inputs, warehouse, months)
    parsed_df = roster_files.read_delivered_rosters(
        pending_inputs, warehouse, months
    ).filter(is_missing_period)
    with warehouse.screened(
        SITE_POPULATIONS.name, parsed_df.select(*roster_files.BAND_INPUT_COLUMNS)
    ) as valid_df:
        roster_counts_df = roster_files.count_bands_by_site(
            valid_df, codebook, _TOTAL_POPULATION_BANDS
        )
        members = inputs.members.filter(
            months.whole_months().covers("period") & is_missing_period
        )
        member_counts_df = codebook.at_sites(
            count_by_band(members, ["period", "site_code"], _TOTAL_POPULATION_BANDS),
            main_only=True,
        )
        fallback_counts_df = anti_join(
            codebook.site_report(member_counts_df, ["period"], main_only=True),
            roster_counts_df,
            "period",
        )
        return warehouse.append(
            SITE_POPULATIONS,
            roster_counts_df.unionByName(fallback_counts_df).withColumn(
                "run_date", lit(run_date)
            ),
        )
