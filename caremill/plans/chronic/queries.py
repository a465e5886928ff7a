"""Chronic-care queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from caremill.dates import ALL_DATES, DateRange, Dates
from caremill.plans.chronic import cohort_files, glycemia, publish
from caremill.plans.scratch import DEFAULT_RUN_DATE, run
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse


def _publish_and_read(
    table: Table, spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    publish.MonthlyResults(Inputs(spark, data_dir), run_date).publish(table, warehouse)
    return warehouse.read(table)


def chronic_screening(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return completion flags for the three annual kidney tests per diabetic or hypertensive member."""
    return _publish_and_read(publish.SCREENING, spark, data_dir, run_date)


def chronic_screening_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return kidney screening counts per site, with the overall total and the adult population."""
    return _publish_and_read(publish.SCREENING_TOTALS, spark, data_dir, run_date)


def diabetes_registry(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return diabetic members with status flags (new, tested, covered, controlled), visit counts and hospital flags."""
    return _publish_and_read(publish.DIABETES_REGISTRY, spark, data_dir, run_date)


def diabetes_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the 17 diabetes care measures per site, with the overall total and the adult population."""
    return _publish_and_read(publish.DIABETES_TOTALS, spark, data_dir, run_date)


def hypertension_registry(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return hypertensive members with coverage, admission and emergency flags."""
    return _publish_and_read(publish.HYPERTENSION_REGISTRY, spark, data_dir, run_date)


def hypertension_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the eight hypertension care measures per site, with the overall total."""
    return _publish_and_read(publish.HYPERTENSION_TOTALS, spark, data_dir, run_date)


def chronic_utilization(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one year of nurse and doctor chronic-care visit counts by month, site and provider name."""
    return _publish_and_read(publish.UTILIZATION, spark, data_dir, run_date)


def glycemic_control(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return whether each diabetic member's HbA1c is on target or improving."""
    diabetics = publish.MonthlyResults(Inputs(spark, data_dir), run_date).diabetics
    return diabetics.select(
        "member_id",
        "age",
        "first_value",
        "last_value",
        "last_at",
        "outcome",
        "controlled",
    )


def glycemic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diabetes control indicator for every roster month."""
    inputs = Inputs(spark, data_dir)
    return glycemia.compute_control_trend(inputs.members, inputs.lab_results)


def outreach_lists(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export the outreach lists of diabetic members to call and read them back."""
    warehouse = Warehouse.scratch(spark)
    publish.MonthlyResults(Inputs(spark, data_dir), run_date).export_outreach(warehouse)
    return warehouse.read_export(publish.OUTREACH_LISTS).drop("period")


def cohort_snapshot_diff(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return the exported monthly diabetic cohort snapshots, flagging members absent from the previous month."""
    months = DateRange.of(periods).whole_months()
    warehouse = run(
        cohort_files.save_cohorts, spark, data_dir, months.whole_months(months_before=1)
    )
    snapshots = warehouse.read_export(cohort_files.DIABETIC_COHORT)
    return cohort_files.add_new_member_flag(snapshots).filter(months.covers("period"))


def chronic_care_publish(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the monthly job twice and return each table's write mode, row count and ledger row count per store."""
    warehouse = run(publish.publish_chronic_care, spark, data_dir, run_date)
    publish.publish_chronic_care(Inputs(spark, data_dir), warehouse, run_date)
    is_registry = col("target").isin([table.name for table in publish.REGISTRY_TABLES])
    write_mode = when(is_registry, "replace").otherwise("append").alias("write_mode")
    return warehouse.inventory(publish.TABLES).select(
        "target", "store", write_mode, "row_count", "ledger_rows"
    )
