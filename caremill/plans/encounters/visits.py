"""Shared definitions of an encounter's period, visit class, age and deduplication key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, to_date

from caremill.functions import numbers, times
from caremill.functions.base import or_default
from caremill.functions.codes import classify
from caremill.sources.codebook import CaptionLookup, Codebook

# Deduplication key: a resent service gets a new ID but keeps its date, order number and service code.
SERVICE_KEY = ("date(ts)", "order_no", "service_code")

OTHER_VISIT_CLASS = "OTRO"

# Service codes of the consultations included in diagnosis reports, by visit class.
DIAGNOSIS_VISIT_CODES = {
    "CONSULTA MEDICINA GENERAL": ("50110", "7000026"),
    "CONSULTA NO PROGRAMADA": ("3000056", "50114"),
}


def filter_dated_encounters(encounters: DataFrame) -> DataFrame:
    """Keep encounters with a non-null service timestamp and add its ``period``."""
    return encounters.filter(col("ts").isNotNull()).withColumn(
        "period", times.period_of("ts")
    )


def filter_by_service_codes(
    encounters: DataFrame, code_sets: dict[str, tuple[str, ...]], label_col: str
) -> DataFrame:
    """Keep encounters whose service code is in one of ``code_sets`` and add that set's name as ``label_col``."""
    included_codes = [code for code_set in code_sets.values() for code in code_set]
    return encounters.filter(col("service_code").isin(included_codes)).withColumn(
        label_col, classify("service_code", code_sets)
    )


def open_period() -> Column:
    """Return an encounter's expected period: the month of the day before its load, since services arrive overnight."""
    return times.period_of(date_sub(to_date("loaded_at"), 1))


def is_in_open_period() -> Column:
    """Check whether a service is in the open period. A missing timestamp yields false rather than null."""
    return or_default(times.period_of("ts") == open_period(), False)


def parse_reported_age() -> Column:
    """Parse the age in years entered by the clinic, returning null unless it contains only digits."""
    return numbers.digits("age_years", max_length=9)


def add_visit_class(df: DataFrame, codebook: Codebook) -> DataFrame:
    return codebook.with_listed(
        df, "service_code", visit_class=CaptionLookup("visit_class", OTHER_VISIT_CLASS)
    )
