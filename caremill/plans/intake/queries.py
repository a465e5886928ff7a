"""Queries for inspecting the deliveries in an entire data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caremill.dates import ALL_DATES, Dates
from caremill.plans.intake import completeness, mail
from caremill.plans.scratch import run
from caremill.sources import sheets, workbooks
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all tabs in all workbooks, with cells as strings."""
    files = Inputs(spark, data_dir).landed_files.filter(
        col("file_path").endswith(".xlsx")
    )
    warehouse = Warehouse.scratch(spark)
    parsed_df, _ = warehouse.save(workbooks.read_workbooks(files))
    return warehouse.set_aside("workbook_scan", parsed_df).drop("tab_no")


def sheet_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every landed spreadsheet, regardless of layout, with a normalised column name."""
    files = sheets.exclude_json_arrays(
        Inputs(spark, data_dir).landed_files.filter(col("file_path").endswith(".json"))
    )
    return sheets.cells(
        Warehouse.scratch(spark).set_aside(
            "sheet_payload_scan", sheets.read_sheets(files)
        )
    )


def expected_deliveries(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return the earliest messages matching each expected monthly delivery."""
    return run(mail.detect_deliveries, spark, data_dir, run_dates).read(mail.DETECTIONS)


def complete_columns(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return the null count per month and roster column, and whether the published roster includes that column."""
    return completeness.publish_complete_rosters(
        Inputs(spark, data_dir), Warehouse.scratch(spark), periods
    )
