"""Shared rules for the chronic-care indicators: time windows, visit codes and cohorts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from caremill.dates import DateRange, add_days, add_months, month_end, month_start
from caremill.functions.base import any_of, flag
from caremill.operators.stacking import union_by_name
from caremill.plans.population.bands import ADULTS, count_by_band
from caremill.plans.population.snapshots import get_roster_snapshot
from caremill.sources.codebook import Codebook

# Service codes for programme visits, by provider type.
DIABETES_NURSE_VISIT_CODE = "70302"
DIABETES_NURSE_VISIT_CODES = (DIABETES_NURSE_VISIT_CODE, "8903056")
NURSE_VISIT_CODES = ("70202", "70302", "8903056")
DOCTOR_VISIT_CODES = (
    "70200",
    "70201",
    "70300",
    "70301",
    "3000052",
    "3000054",
    "8902031",
    "8903018",
)
REMOTE_VISIT_CODES = ("3000052", "3000053", "3000054")

# Lookback windows, in days before the first day of the reporting month.
LAB_LOOKBACK_DAYS = 365
COVERAGE_LOOKBACK_DAYS = 211
REMOTE_CONTACT_LOOKBACK_DAYS = 152

CONTACT_COLUMNS = (
    "first_name",
    "last_name",
    "sex",
    "age",
    "site_code",
    "phone",
    "mobile",
)


@dataclass(frozen=True)
class ReportingWindows:
    """The time windows of one reporting period."""

    period: date

    @property
    def start(self) -> date:
        return month_start(self.period)

    @property
    def month(self) -> DateRange:
        return self._back(0)

    @property
    def labs(self) -> DateRange:
        return self._back(LAB_LOOKBACK_DAYS)

    @property
    def recent_tests(self) -> DateRange:
        return self._back(COVERAGE_LOOKBACK_DAYS)

    @property
    def coverage_start(self) -> date:
        """Start of the coverage window, which precedes the reporting month and excludes it."""
        return add_days(self.start, -COVERAGE_LOOKBACK_DAYS)

    @property
    def visits(self) -> DateRange:
        """Window starting 12 months before the period. It is open-ended, so visits after the period also count."""
        return DateRange(add_months(self.start, -12))

    @property
    def remote_contacts(self) -> DateRange:
        return DateRange(add_days(self.start, -REMOTE_CONTACT_LOOKBACK_DAYS))

    def _back(self, lookback_days: int) -> DateRange:
        return DateRange(add_days(self.start, -lookback_days), month_end(self.period))


def select_cohort(
    members_df: DataFrame,
    period: date,
    flag_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``member_id``, ``period``, ``flag_cols`` and ``columns`` for the period's members with any flag set."""
    return get_roster_snapshot(members_df, period, [*columns, *flag_cols]).filter(
        any_of(col(flag_col) == 1 for flag_col in flag_cols)
    )


def filter_program_visits(
    encounters_df: DataFrame,
    codebook: Codebook,
    windows: ReportingWindows,
    *code_lists: str,
) -> DataFrame:
    """Filter encounters to the visit window and the services in ``code_lists``, defaulting to both programmes."""
    recent_df = encounters_df.filter(windows.visits.covers("ts"))
    return codebook.in_list(
        recent_df,
        "service_code",
        *(code_lists or ("diabetes_visit", "hypertension_visit")),
    )


def compute_hospital_flags(
    hospital_events_df: DataFrame,
    codebook: Codebook,
    windows: ReportingWindows,
    diagnosis_list: str,
) -> DataFrame:
    """Compute per-member ``admitted`` and ``emergency`` flags for the diagnoses in ``diagnosis_list``.

    They indicate a discharge and an emergency visit, respectively, during the reporting month.
    """
    is_admission = (col("kind") == "admission") & windows.month.covers("discharged_at")
    is_emergency = (col("kind") == "emergency") & windows.month.covers("authorized_at")
    events_df = codebook.in_list(
        hospital_events_df.filter(is_admission | is_emergency),
        "diagnosis",
        diagnosis_list,
    )
    return events_df.groupBy("member_id").agg(
        F.max(flag(is_admission)).alias("admitted"),
        F.max(flag(is_emergency)).alias("emergency"),
    )


def hospital_measures_by_coverage() -> dict[str, Column]:
    """Build hospital utilisation measures split by coverage, which are used to evaluate the programme's effect."""
    covered = col("covered")
    uncovered = 1 - col("covered")
    return {
        f"{event}_{group}": col(event) * group_flag
        for group, group_flag in {"covered": covered, "uncovered": uncovered}.items()
        for event in ("admitted", "emergency")
    }


def aggregate_by_site(
    patients_df: DataFrame,
    measures: dict[str, Column],
    codebook: Codebook,
    period: date,
    members_df: DataFrame | None = None,
) -> DataFrame:
    """Count ``patients`` and sum each measure, per site and overall. Adds ``adults`` if ``members_df`` is given."""
    sum_exprs = (F.sum(measure).alias(name) for name, measure in measures.items())
    per_site_df = patients_df.groupBy("site_code").agg(
        count("*").alias("patients"), *sum_exprs
    )
    if members_df is not None:
        enrolled_df = codebook.at_sites(
            members_df.filter(col("period") == period), main_only=True
        )
        per_site_df = union_by_name(
            [per_site_df, count_by_band(enrolled_df, ["site_code"], [ADULTS])]
        )
    return codebook.site_report(per_site_df, []).select(
        lit(period).alias("period"), "*"
    )
