"""Queries that run the closes over a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from caremill.dates import ALL_DATES, DateRange, Dates
from caremill.plans.closes import due, jobs, marts
from caremill.plans.scratch import DEFAULT_RUN_DATE, run
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse

# A midweek day, the Sunday that ends its week, and a Monday that also starts a month.
DEFAULT_CHECK_DATES = (date(2024, 6, 19), date(2024, 6, 23), date(2024, 7, 1))
# Three days of one week, ending on its Sunday, and a Monday after a three-week gap.
DEFAULT_WEEKLY_RUNS = (
    date(2024, 6, 12),
    date(2024, 6, 14),
    date(2024, 6, 16),
    date(2024, 7, 8),
)
# A backfill, a regular nightly run, and a catch-up run.
DEFAULT_DAILY_RUNS = (
    DateRange(last=date(2024, 6, 26)),
    date(2024, 6, 27),
    DateRange(date(2024, 6, 28)),
)
DEFAULT_MART_RUNS = (date(2024, 6, 5), DEFAULT_RUN_DATE)


def encounter_daily_close(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Run the daily close, rerun the last loaded day, and return the three daily tables' primary-store ledger entries."""
    warehouse = run(jobs.close_day, spark, data_dir, run_dates)
    table_names = [table.name for table in jobs.DAILY_TABLES]
    store_name = warehouse.primary.name
    if loaded_dates := warehouse.ledger.run_dates(table_names[0], store_name):
        jobs.close_day(Inputs(spark, data_dir), warehouse, max(loaded_dates))
    ledger_entries = warehouse.ledger.read().filter(
        col("target").isin(table_names) & (col("store") == store_name)
    )
    return ledger_entries.select("target", "run_date", "row_count")


def feed_daily_close(
    spark: SparkSession, data_dir: str, calls: Sequence[Dates] = DEFAULT_DAILY_RUNS
) -> DataFrame:
    """Run the small-feed close once per call and return its nine tables' ledger entries, each with its call number."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for call_no, run_dates in enumerate(calls, 1):
        jobs.close_small_feeds(inputs, warehouse.in_call(call_no), run_dates)
    return warehouse.ledger.read().select(
        "target", "run_date", col("call").cast("int").alias("call_no"), "row_count"
    )


def weekly_close(
    spark: SparkSession, data_dir: str, days: Sequence[date] = DEFAULT_WEEKLY_RUNS
) -> DataFrame:
    """Run the weekly close on each of ``days`` and return its nine tables' ledger entries, each with its call date."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for day in days:
        jobs.close_week(inputs, warehouse.in_call(day), day)
    return warehouse.ledger.read().select(
        "target", "run_date", to_date("call").alias("called_on"), "row_count"
    )


def audit_marts(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = DEFAULT_MART_RUNS
) -> DataFrame:
    """Build the four encounter audit marts for each monthly run date and return their control totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for run_date in run_dates:
        marts.build_marts(inputs, warehouse, run_date)
    return marts.compute_control_totals(warehouse.primary)


def monthly_close(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the monthly close and return each monthly table's row count and ledger entry count per store."""
    return run(jobs.close_month, spark, data_dir, run_date).inventory(
        jobs.MONTHLY_TABLES
    )


def loads_due(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = DEFAULT_CHECK_DATES
) -> DataFrame:
    """Report which targets in the external systems' ledger are due to load or ready for export on each run date."""
    return due.build_due_report(
        due.EXPORTED_LEDGER.read(Inputs(spark, data_dir).feed_records), run_dates
    )
