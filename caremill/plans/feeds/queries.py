"""Queries that backfill each feed from a data directory and return its table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caremill.dates import ALL_DATES, Dates
from caremill.operators.stacking import union_by_name, union_with_source_tag
from caremill.plans.feeds import clinical, files
from caremill.plans.feeds.feed import Feed
from caremill.plans.scratch import DEFAULT_RUN_DATE, run
from caremill.sources.inputs import Inputs
from caremill.storage import JdbcStore


def _load_and_read(
    feed: Feed, spark: SparkSession, data_dir: str, run_dates: Dates
) -> DataFrame:
    return run(feed.load, spark, data_dir, run_dates).read(feed.table)


def feed_encounters(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return delivered services, loaded on their arrival date and deduplicated by ID, with parsed ages."""
    return _load_and_read(clinical.ENCOUNTERS, spark, data_dir, run_dates)


def feed_authorizations(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return authorizations, loaded each Monday, with reprints deduplicated over a one-month lookback."""
    return _load_and_read(clinical.AUTHORIZATIONS, spark, data_dir, run_dates)


def feed_lab_results(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return single-test lab results, loaded each Monday. They have no key, so each week is loaded exactly once."""
    return _load_and_read(clinical.LAB_RESULTS, spark, data_dir, run_dates)


def feed_admissions(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return hospital admissions, loaded each Sunday and deduplicated over a one-month lookback."""
    return _load_and_read(clinical.ADMISSIONS, spark, data_dir, run_dates)


def feed_emergencies(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return emergency visits, loaded each Sunday and deduplicated over a one-month lookback."""
    return _load_and_read(clinical.EMERGENCIES, spark, data_dir, run_dates)


def feed_dental(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return the union of the dental visit and dental procedure tables."""
    warehouse = run(clinical.load_dental, spark, data_dir, run_dates)
    return union_by_name(warehouse.read(feed.table) for feed in clinical.DENTAL_FEEDS)


def feed_staff(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Refresh the active and historical staff tables and return their union."""
    warehouse = run(clinical.refresh_staff, spark, data_dir, run_date)
    tables = {"active": clinical.ACTIVE_STAFF, "historical": clinical.HISTORICAL_STAFF}
    return union_with_source_tag(
        {name: warehouse.read(table) for name, table in tables.items()}, "target"
    )


def feed_member_marks(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return the insurer's parsed risk-mark records, with insulin users flagged."""
    return run(files.load_member_marks, spark, data_dir, periods).read(
        files.MEMBER_MARKS
    )


def feed_member_history(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return the monthly member workbooks, conformed to a single 30-column schema."""
    return _load_and_read(files.MEMBER_HISTORY, spark, data_dir, periods)


def feed_appointments(
    spark: SparkSession, data_dir: str, visit_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return appointments deduplicated by member, date and time, keeping the first workbook's record."""
    return _load_and_read(files.APPOINTMENTS, spark, data_dir, visit_dates)


def feed_program_visits(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return the visits from the care programme's monthly workbooks."""
    return _load_and_read(files.PROGRAM_VISITS, spark, data_dir, periods)


def feed_chart_audits(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the completed chart audits from all auditors."""
    return run(files.refresh_chart_audits, spark, data_dir, run_date).read(
        files.CHART_AUDITS
    )
