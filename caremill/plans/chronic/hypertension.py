"""The monthly hypertension registry and its totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caremill.plans.chronic import programme
from caremill.sources.codebook import Codebook

_FLAG_COLUMNS = ("covered", "admitted", "emergency")


def registry(
    members_df: DataFrame,
    encounters_df: DataFrame,
    hospital_events_df: DataFrame,
    codebook: Codebook,
    period: date,
) -> DataFrame:
    """Return the period's hypertensive members with coverage and hospital flags.

    ``covered`` indicates a programme visit in the prior seven months. The hospital flags refer to the period itself.
    """
    windows = programme.ReportingWindows(period)
    prior_encounters_df = encounters_df.filter(
        (col("ts") > windows.coverage_start) & (col("ts") <= windows.start)
    )
    covered_members_df = (
        programme.filter_program_visits(
            prior_encounters_df, codebook, windows, "hypertension_visit"
        )
        .select("member_id")
        .distinct()
    )
    return (
        programme.select_cohort(
            members_df, period, ["hypertension"], programme.CONTACT_COLUMNS
        )
        .join(covered_members_df.withColumn("covered", lit(1)), "member_id", "left")
        .join(
            programme.compute_hospital_flags(
                hospital_events_df, codebook, windows, "hypertension_dx"
            ),
            "member_id",
            "left",
        )
        .fillna(0, _FLAG_COLUMNS)
    )


def totals(registry_df: DataFrame, codebook: Codebook, period: date) -> DataFrame:
    """Aggregate the registry per site and overall."""
    measures = {
        name: col(name) for name in _FLAG_COLUMNS
    } | programme.hospital_measures_by_coverage()
    return programme.aggregate_by_site(registry_df, measures, codebook, period)
