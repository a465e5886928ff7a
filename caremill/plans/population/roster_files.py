"""Ingest the insurer's monthly roster files for each site and compute population counts from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from caremill.dates import (
    ALL_DATES,
    DateRange,
    Dates,
    add_months,
    is_in_dates,
    period_of,
)
from caremill.functions import times
from caremill.operators.joins import (
    broadcast_if_small,
    anti_join,
    lookup,
    splittable_join,
)
from caremill.operators.picks import trim_rows_per_key
from caremill.plans.population.bands import (
    DENTAL_BANDS,
    REPORT_BANDS,
    AgeBand,
    band_columns_ddl,
    count_by_band,
)
from caremill.plans.population.snapshots import list_roster_periods
from caremill.runs import Monthly
from caremill.sources import archives, delimited, landed, rejects
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

ROSTER_ENCODING = "ISO-8859-1"
HEADER_LINES, TRAILER_LINES = 1, 2
ROSTER_FIELDS = (
    "member_id",
    "name",
    "last_name",
    "sex",
    "birth_date",
    "roster_name",
    "policy_holder_id",
)
BOTH_SEXES = "M - F"

# Band counts need only these columns of a parsed roster, so the rest are pruned before caching.
BAND_INPUT_COLUMNS = ("period", "roster_name", "sex", "birth_date", "reject")
_SITE_MONTH_KEY = ["period", "roster_name"]

ROSTER_MEMBERS = Table(
    "roster_members",
    """file_path string, line_no bigint, period date, member_id string, name string, last_name string, sex string,
    birth_date date, roster_name string, site_code string, policy_holder_id string, age_years int, age_months int""",
    Monthly(),
    partition_by="period",
    clustered=True,
)
ROSTER_ARCHIVE_LINES = Table(
    "roster_archive_lines",
    "file_path string, entry string, line_no bigint, period date, line string",
    Monthly(),
    partition_by="period",
    clustered=True,
)
POPULATION_BANDS = Table(
    "population_bands",
    f"period date, site_code string, {band_columns_ddl(REPORT_BANDS)}",
    Monthly(),
    mirrored=True,
)
NEW_MEMBER_BANDS = Table(
    "new_member_bands", POPULATION_BANDS.columns, Monthly(), mirrored=True
)
DENTAL_POPULATION = Table(
    "dental_population",
    f"period date, site_code string, sex string, {band_columns_ddl(DENTAL_BANDS)}",
    Monthly(),
)


def read_rosters(
    files: DataFrame,
    months: DateRange = ALL_DATES,
    archive_lines: DataFrame | None = None,
) -> DataFrame:
    """Parse member records from the roster files for ``months``, skipping each file's header and two trailer lines.

    A site with no valid records in a month's files falls back to ``archive_lines``, the lines extracted from roster
    archives, so a failed download does not mask the archived data.
    """
    roster_files_df = select_roster_files(files, months)
    if archive_lines is None:
        return _parse_roster_lines(_read_roster_lines(roster_files_df))
    archive_lines_df = archive_lines.filter(months.whole_months().covers("period"))
    entry_lines_df = archive_lines_df.withColumn(
        "file_path", concat_ws("/", "file_path", "entry")
    ).drop("entry")
    archive_records_df = _parse_roster_lines(
        trim_rows_per_key(
            entry_lines_df, "file_path", "line_no", HEADER_LINES, TRAILER_LINES
        )
    )
    file_records_df = rejects.get_valid_records(
        _parse_roster_lines(
            _read_roster_lines(
                roster_files_df.filter(
                    is_in_dates("period", list_roster_periods(archive_lines_df))
                )
            )
        )
    )
    delivered_keys_df = broadcast_if_small(
        file_records_df.select(*_SITE_MONTH_KEY).distinct()
    )
    fallback_df = splittable_join(
        archive_records_df,
        delivered_keys_df,
        _SITE_MONTH_KEY,
        "left_anti",
        nulls_match=True,
    )
    return _parse_roster_lines(_read_roster_lines(roster_files_df)).unionByName(
        fallback_df
    )


def select_roster_files(
    files: DataFrame, months: DateRange = ALL_DATES, folder: str = "roster"
) -> DataFrame:
    return landed.filter_by_month_folders(files, folder, months).withColumn(
        "period", landed.parse_folder_period()
    )


def _read_roster_lines(files: DataFrame) -> DataFrame:
    return delimited.read_lines(
        files, ROSTER_ENCODING, header=HEADER_LINES, trailer=TRAILER_LINES
    )


def _parse_roster_lines(lines: DataFrame) -> DataFrame:
    return delimited.parse_lines(lines, ROSTER_FIELDS).withColumn(
        "birth_date", times.day_first_date("birth_date")
    )


def _get_periods_to_overwrite(files: DataFrame, periods: Dates) -> list[date]:
    """Return the months a load overwrites: the single requested month, or the months in a range that have files."""
    return (
        [period_of(periods)]
        if isinstance(periods, date)
        else list_roster_periods(files)
    )


def read_delivered_rosters(
    inputs: Inputs, warehouse: Warehouse, months: DateRange
) -> DataFrame:
    archive_lines = (
        warehouse.read(ROSTER_ARCHIVE_LINES)
        if warehouse.has_rows(ROSTER_ARCHIVE_LINES)
        else None
    )
    return read_rosters(inputs.landed_files, months, archive_lines)


def add_site_code(records: DataFrame, codebook: Codebook) -> DataFrame:
    """Look up the main site's ``site_code`` by the insurer's ``roster_name``. Unmatched names get null."""
    sites_df = (
        codebook.sites.filter("is_main")
        .groupBy("roster_name")
        .agg(F.min("site_code").alias("site_code"))
    )
    return lookup(records, codebook.side(sites_df), "roster_name")


def build_roster_members(records: DataFrame, codebook: Codebook) -> DataFrame:
    """Enrich roster records with their site code and their age as of the period, in years and in calendar months."""
    return add_site_code(records, codebook).withColumns(
        {
            "age_years": times.completed_years("birth_date", "period"),
            "age_months": times.calendar_months("birth_date", "period"),
        }
    )


def count_bands_by_site(
    records: DataFrame,
    codebook: Codebook,
    bands: Sequence[AgeBand] = REPORT_BANDS,
    keys: Sequence[str] = ("period",),
) -> DataFrame:
    """Count roster records by band for every main site, plus all-site totals."""
    matched_df = add_site_code(records, codebook).filter(col("site_code").isNotNull())
    return codebook.site_report(
        count_by_band(matched_df, [*keys, "site_code"], bands), keys, main_only=True
    )


def find_new_members(records: DataFrame, period: date) -> DataFrame:
    """Return the period's records for members absent from all of the previous month's rosters. Transfers aren't new."""
    previous_month_df = records.filter(col("period") == add_months(period, -1))
    return anti_join(
        records.filter(col("period") == period), previous_month_df, "member_id"
    )


def load_roster_members(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Load rosters into one typed table. Reloading a month overwrites its partition, even if the new data is empty."""
    parsed_df = read_delivered_rosters(inputs, warehouse, DateRange.of(periods))
    with warehouse.screened(ROSTER_MEMBERS.name, parsed_df) as valid_df:
        members_df = build_roster_members(valid_df, inputs.codebook).withColumn(
            "run_date", col("period")
        )
        overwrite_periods = _get_periods_to_overwrite(
            select_roster_files(inputs.landed_files, DateRange.of(periods)), periods
        )
        return warehouse.replace_partitions(
            ROSTER_MEMBERS, members_df, overwrite_periods
        )


def unpack_roster_archives(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Extract and store the text lines of rosters mailed as ZIP archives, overwriting each month's partition."""
    files = select_roster_files(inputs.landed_files, DateRange.of(periods), "archive")
    with warehouse.screened(
        ROSTER_ARCHIVE_LINES.name, archives.read_archives(files)
    ) as blocks:
        lines_df = archives.explode_entry_lines(
            blocks.withColumn("period", landed.parse_folder_period()), ROSTER_ENCODING
        )
        output_df = lines_df.withColumn("run_date", col("period"))
        return warehouse.replace_partitions(
            ROSTER_ARCHIVE_LINES, output_df, _get_periods_to_overwrite(files, periods)
        )


def all_sites_delivered(inputs: Inputs, warehouse: Warehouse, period: date) -> bool:
    """Return whether the stored roster for the month has members at every main site."""
    loaded_sites_df = (
        warehouse.read(ROSTER_MEMBERS)
        .filter(col("period") == period)
        .select("site_code")
        .distinct()
    )
    return (
        inputs.codebook.sites.filter("is_main")
        .join(loaded_sites_df, "site_code", "left_anti")
        .isEmpty()
    )


def load_population_bands(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Append each month's population report: 45 age and sex bands per site."""
    pending_runs = warehouse.due(POPULATION_BANDS, periods)
    if not pending_runs:
        return 0
    parsed_df = read_delivered_rosters(inputs, warehouse, pending_runs.days)
    with warehouse.screened(
        POPULATION_BANDS.name, parsed_df.select(*BAND_INPUT_COLUMNS)
    ) as valid_df:
        return warehouse.append(
            POPULATION_BANDS,
            pending_runs.take(count_bands_by_site(valid_df, inputs.codebook), "period"),
        )


def load_new_member_bands(inputs: Inputs, warehouse: Warehouse, period: date) -> int:
    """Append one month's population report, restricted to newly enrolled members."""
    period = period_of(period)
    pending_runs = warehouse.due(NEW_MEMBER_BANDS, period)
    if not pending_runs:
        return 0
    parsed_df = read_delivered_rosters(
        inputs, warehouse, pending_runs.days.whole_months(months_before=1)
    )
    with warehouse.screened(
        NEW_MEMBER_BANDS.name, parsed_df.select("member_id", *BAND_INPUT_COLUMNS)
    ) as valid_df:
        report_df = count_bands_by_site(
            find_new_members(valid_df, period), inputs.codebook, keys=[]
        ).withColumn("period", lit(period))
        return warehouse.append(
            NEW_MEMBER_BANDS, pending_runs.take(report_df, "period")
        )


def load_dental_population(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Append monthly member counts per site for the five dental program age bands, excluding null member IDs."""
    pending_runs = warehouse.due(DENTAL_POPULATION, periods)
    if not pending_runs:
        return 0
    parsed_df = read_delivered_rosters(inputs, warehouse, pending_runs.days)
    with warehouse.screened(
        DENTAL_POPULATION.name, parsed_df.select("member_id", *BAND_INPUT_COLUMNS)
    ) as valid_df:
        report_df = count_bands_by_site(
            valid_df.filter(col("member_id").isNotNull()), inputs.codebook, DENTAL_BANDS
        )
        return warehouse.append(
            DENTAL_POPULATION,
            pending_runs.take(report_df.withColumn("sex", lit(BOTH_SEXES)), "period"),
        )
