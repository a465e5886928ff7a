"""The monthly diabetes registry, its totals and the lists of members to call."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from caremill.dates import add_months
from caremill.functions.base import flag
from caremill.plans.chronic import programme
from caremill.plans.chronic.glycemia import add_glycemic_control
from caremill.sources.codebook import Codebook

OUTREACH_AGE_THRESHOLD = 70
OUTREACH_LISTS = ELDERLY, UNCONTROLLED = "over_70", "uncontrolled"

_VISIT_COUNT_COLUMNS = (
    "month_nurse",
    "month_doctor",
    "year_nurse",
    "year_doctor",
    "year_visits",
)


def assess_diabetic_members(
    members_df: DataFrame, lab_results_df: DataFrame, period: date
) -> DataFrame:
    """Return the period's diabetic members with their HbA1c outcome."""
    diabetics_df = programme.select_cohort(
        members_df, period, ["diabetes"], ["age", "site_code", "mobile"]
    )
    return add_glycemic_control(diabetics_df, lab_results_df, period)


def count_program_visits(
    encounters_df: DataFrame, codebook: Codebook, windows: programme.ReportingWindows
) -> DataFrame:
    """Compute each member's ``covered`` flag and monthly and yearly counts of nurse and doctor programme visits."""
    ts = col("ts")
    is_in_month = windows.month.covers("ts")
    is_nurse_visit = col("service_code").isin(*programme.DIABETES_NURSE_VISIT_CODES)
    return (
        programme.filter_program_visits(
            encounters_df, codebook, windows, "diabetes_visit"
        )
        .groupBy("member_id")
        .agg(
            F.max(flag((ts > windows.coverage_start) & (ts < windows.start))).alias(
                "covered"
            ),
            count_if(is_in_month & is_nurse_visit).alias("month_nurse"),
            count_if(is_in_month & ~is_nurse_visit).alias("month_doctor"),
            count_if(col("service_code") == programme.DIABETES_NURSE_VISIT_CODE).alias(
                "year_nurse"
            ),
            count_if(~is_nurse_visit).alias("year_doctor"),
            count("*").alias("year_visits"),
        )
    )


def build_registry(
    diabetics_df: DataFrame,
    members_df: DataFrame,
    encounters_df: DataFrame,
    hospital_events_df: DataFrame,
    codebook: Codebook,
    period: date,
) -> DataFrame:
    """Add ``is_new``, coverage, visit counts and hospital flags to the output of :func:`assess_diabetic_members`."""
    windows = programme.ReportingWindows(period)
    previous_cohort_df = programme.select_cohort(
        members_df, add_months(period, -1), ["diabetes"], []
    )
    return (
        diabetics_df.join(
            previous_cohort_df.select("member_id", lit(0).alias("is_new")),
            "member_id",
            "left",
        )
        .join(
            count_program_visits(encounters_df, codebook, windows), "member_id", "left"
        )
        .join(
            programme.compute_hospital_flags(
                hospital_events_df, codebook, windows, "diabetes_dx"
            ),
            "member_id",
            "left",
        )
        .fillna(
            {
                "is_new": 1,
                **dict.fromkeys(
                    ("covered", *_VISIT_COUNT_COLUMNS, "admitted", "emergency"), 0
                ),
            }
        )
    )


def aggregate_registry(
    registry_df: DataFrame, members_df: DataFrame, codebook: Codebook, period: date
) -> DataFrame:
    """Aggregate the registry per site and overall, including the adult population count."""
    base_measures = {
        name: col(name)
        for name in (
            "tested",
            "covered",
            "controlled",
            *_VISIT_COUNT_COLUMNS,
            "admitted",
            "emergency",
        )
    }
    controlled_measures = {
        f"{name}_controlled": col(name) * col("controlled")
        for name in ("month_nurse", "month_doctor")
    }
    return programme.aggregate_by_site(
        registry_df,
        base_measures | controlled_measures | programme.hospital_measures_by_coverage(),
        codebook,
        period,
        members_df,
    )


def outreach(
    diabetics_df: DataFrame, encounters_df: DataFrame, codebook: Codebook, period: date
) -> DataFrame:
    """Return members with no recent programme contact, with one row per outreach list they qualify for.

    ``diabetics_df`` is the output of :func:`assess_diabetic_members`. ``over_70`` lists members over 70 who have a
    reading, and ``uncontrolled`` lists those who were recently tested and are not controlled.
    """
    windows = programme.ReportingWindows(period)
    is_qualifying_contact = ~col("service_code").isin(
        *programme.REMOTE_VISIT_CODES
    ) | windows.remote_contacts.covers("ts")
    contacted_df = (
        programme.filter_program_visits(encounters_df, codebook, windows)
        .filter(is_qualifying_contact)
        .select("member_id")
    )
    outreach_lists = array(
        when(
            (col("age") > OUTREACH_AGE_THRESHOLD) & col("last_value").isNotNull(),
            ELDERLY,
        ),
        when((col("controlled") == 0) & (col("tested") == 1), UNCONTROLLED),
    )
    uncontacted_df = diabetics_df.join(
        contacted_df.distinct(), "member_id", "left_anti"
    )
    return uncontacted_df.withColumn("outreach", explode(array_compact(outreach_lists)))
