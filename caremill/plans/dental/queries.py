"""Dental fact queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremill.dates import ALL_DATES, Dates
from caremill.plans.dental import facts
from caremill.plans.scratch import run


def dental_activity(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return dental procedures with the provider's clinic hours, the member's site and age, and six denominators."""
    return run(facts.load_activity, spark, data_dir, periods).read(
        facts.DENTAL_ACTIVITY
    )


def dental_controlled(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return completed dental treatments with the member's distinct visit days over a three-month window."""
    return run(facts.load_finished_treatments, spark, data_dir, periods).read(
        facts.DENTAL_CONTROLLED
    )
