"""Monthly file snapshots of the diabetic cohort, retained even after the source roster is removed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit

from caremill.dates import ALL_DATES, DateRange, Dates, period_of
from caremill.plans.population.snapshots import current_listings, list_roster_periods
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse
from caremill.storage.exports import ReportExport

DIABETIC_COHORT = ReportExport(
    "diabetic_cohort",
    "period date, member_id string, site_code string",
    folders=("period",),
)


def save_cohorts(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Write each period's diabetic members. A rerun overwrites only that partition, even if the result is empty.

    When ``periods`` is a range, months that no longer have a roster keep their existing snapshot.
    """
    members_df = inputs.members.filter(
        DateRange.of(periods).whole_months().covers("period")
    )
    diabetics_df = current_listings(members_df, ["site_code", "diabetes"]).filter(
        col("diabetes") == 1
    )
    periods_to_overwrite = (
        [period_of(periods)]
        if isinstance(periods, date)
        else list_roster_periods(members_df)
    )
    return warehouse.export(
        DIABETIC_COHORT,
        diabetics_df,
        owned=[(period,) for period in periods_to_overwrite],
    )


def add_new_member_flag(cohorts_df: DataFrame) -> DataFrame:
    """Add ``is_new``: 0 if the member was in the previous month's cohort at any site, otherwise 1."""
    previous_cohorts_df = cohorts_df.select(
        add_months("period", 1).alias("period"), "member_id", lit(0).alias("is_new")
    )
    return cohorts_df.join(previous_cohorts_df, ["period", "member_id"], "left").fillna(
        1, "is_new"
    )
