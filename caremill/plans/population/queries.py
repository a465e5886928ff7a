"""Population queries that run against a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caremill.dates import ALL_DATES, Dates, reporting_period
from caremill.operators.joins import anti_join
from caremill.plans.population import denominators, roster_files, snapshots
from caremill.plans.population.households import resolve_households
from caremill.plans.scratch import DEFAULT_RUN_DATE, run
from caremill.sources import landed, rejects
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse

DEFAULT_REQUESTS = ("5..19", "=1", ">64", "<18", "<=4", ">=18 F", "<5 M")


def population_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members in the roster files per month and main site, in 45 overlapping age and sex bands."""
    return run(roster_files.load_population_bands, spark, data_dir).read(
        roster_files.POPULATION_BANDS
    )


def new_member_bands(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count members who were not on any roster in the previous month, in the 45 report bands."""
    warehouse = run(
        roster_files.load_new_member_bands, spark, data_dir, reporting_period(run_date)
    )
    return warehouse.read(roster_files.NEW_MEMBER_BANDS)


def dental_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per month and main site in the five dental program age bands."""
    return run(roster_files.load_dental_population, spark, data_dir).read(
        roster_files.DENTAL_POPULATION
    )


def roster_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all roster files into a single typed member table with age columns."""
    return run(roster_files.load_roster_members, spark, data_dir).read(
        roster_files.ROSTER_MEMBERS
    )


def roster_archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text lines from every valid roster archive."""
    return run(roster_files.unpack_roster_archives, spark, data_dir).read(
        roster_files.ROSTER_ARCHIVE_LINES
    )


def archived_population_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 45 band counts for months whose rosters were delivered only as mailed ZIP archives."""
    warehouse = run(roster_files.unpack_roster_archives, spark, data_dir)
    files = Inputs(spark, data_dir).landed_files
    roster_files.load_population_bands(
        Inputs(
            spark, data_dir, landed_files=landed.filter_by_folders(files, "archive")
        ),
        warehouse,
    )
    file_records_df = rejects.get_valid_records(roster_files.read_rosters(files))
    return anti_join(
        warehouse.read(roster_files.POPULATION_BANDS), file_records_df, "period"
    )


def population_query(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[str] = DEFAULT_REQUESTS,
    periods: Dates = ALL_DATES,
) -> DataFrame:
    """Return ad hoc population counts by age condition and optional sex, over a range of months."""
    inputs = Inputs(spark, data_dir)
    return denominators.count_requested_populations(
        inputs.members, inputs.codebook, requests, periods
    )


def projected_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly denominator for every site, including sites with no roster from the insurer."""
    inputs = Inputs(spark, data_dir)
    return denominators.compute_denominators(inputs.members, inputs.codebook)


def roster_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members who joined, stayed, moved or left at each site between consecutive rosters."""
    return snapshots.compute_churn(Inputs(spark, data_dir).members)


def policy_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each member's household by following policy holder links across all roster files."""
    records = rejects.get_valid_records(
        roster_files.read_rosters(Inputs(spark, data_dir).landed_files)
    )
    return resolve_households(records, Warehouse.scratch(spark).save)
