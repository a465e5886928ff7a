"""Maternal health queries that run against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caremill.dates import ALL_DATES, Dates
from caremill.plans.maternal import family_planning, prenatal
from caremill.plans.scratch import DEFAULT_RUN_DATE, run
from caremill.sources.inputs import Inputs


def prenatal_summary(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return prenatal visit counts per month, site and program, with all-site subtotals."""
    return run(prenatal.load_summary, spark, data_dir, periods).read(
        prenatal.PRENATAL_SUMMARY
    )


def prenatal_ratio(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the ratio of prenatal visits to intake visits over the last nine months, by site and overall."""
    return run(prenatal.load_ratio, spark, data_dir, run_date).read(
        prenatal.PRENATAL_RATIO
    )


def maternity_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pregnant members per month, attributing each to the site of their first maternity visit."""
    inputs = Inputs(spark, data_dir)
    return prenatal.count_maternity_patients(inputs.encounters, inputs.codebook)


def positive_pregnancy_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive pregnancy tests for each month."""
    return prenatal.filter_positive_tests(Inputs(spark, data_dir).lab_results)


def prenatal_intake_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether and how soon prenatal care began for each member with a positive pregnancy test."""
    inputs = Inputs(spark, data_dir)
    return prenatal.match_tests_to_intakes(inputs.lab_results, inputs.encounters)


def family_planning_cohort(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return women aged 14 to 49 who are young or at risk, with their last nurse visit and follow-up flags."""
    return run(family_planning.load_cohort, spark, data_dir, run_date).read(
        family_planning.FAMILY_PLANNING_COHORT
    )
