"""The weekly price review: export lines as a report, and apply manual price corrections from workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caremill.dates import ALL_DATES, Dates
from caremill.functions import numbers, times
from caremill.functions.base import evaluate_once
from caremill.operators.incremental import apply_corrections
from caremill.operators.joins import anti_join, flag_matching
from caremill.operators.picks import get_last_per_key
from caremill.plans.lab import pricing
from caremill.plans.lab.invoice import LAB_INVOICE
from caremill.runs import MONDAY, Daily, RunSchedule, Weekly
from caremill.sources import landed, rejects, workbooks
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse
from caremill.storage.exports import ReportExport

REVIEW_WEEK = Weekly(MONDAY, span=8, lag=1)
WEEKLY_REPORT = ReportExport(
    "lab_week",
    """report_date date, line_id bigint, order_no string, authorization_no string, member_id string, birth_date date,
    test_code string, test_name string, entered_at timestamp_ntz, price bigint""",
    folders=("report_date",),
)

# A narrow table of billed line prices, for reviewing prices without the full invoice fact.
LINE_PRICES = Table(
    "lab_line_prices",
    """line_id bigint, period date, order_no string, authorization_no string, test_code string, price bigint,
    corrected boolean""",
    Daily(lag=1),
    partition_by="period",
)

CORRECTION_KEY = ["order_no", "authorization_no", "test_code"]
CORRECTIONS_JOB = "lab_price_correction"


def build_weekly_reports(
    lab_lines: DataFrame, codebook: Codebook, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return the priced lines for each Monday's report. Reports span Sunday to Sunday, so Sunday lines appear in two."""
    parsed_lines = lab_lines.withColumn(
        "entered_at", evaluate_once(times.day_first_timestamp("entered_at"))
    )
    weekly_lines = (
        RunSchedule.of(REVIEW_WEEK, run_dates)
        .take(parsed_lines, "entered_at")
        .withColumnRenamed("run_date", "report_date")
    )
    priced_lines = codebook.with_listed(weekly_lines, "test_code", price=pricing.TARIFF)
    return priced_lines.withColumn("birth_date", times.day_first_date("birth_date"))


def export_week(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Write one report per week that has lines. Re-exporting a week overwrites only that week."""
    return warehouse.export(
        WEEKLY_REPORT,
        build_weekly_reports(inputs.lab_lines, inputs.codebook, run_dates),
    )


def load_line_prices(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Append the billed lines for the day before each run date, priced at their tariff."""
    runs = warehouse.due(LINE_PRICES, run_dates)
    if not runs:
        return 0
    lines = pricing.billed_lines(runs.take(inputs.lab_lines, "file_date"))
    priced_lines = inputs.codebook.with_listed(lines, "test_code", price=pricing.TARIFF)
    return warehouse.append(
        LINE_PRICES, priced_lines.withColumn("corrected", lit(False))
    )


def parse_price_corrections(workbook_rows: DataFrame) -> DataFrame:
    """Parse the correction workbook rows that have a complete key. Empty or unparseable prices become null.

    Corrections are read from the first tab, and from any other tab that has all four headers.
    """
    headers = [*CORRECTION_KEY, "price"]
    flagged_rows = flag_matching(
        workbook_rows,
        workbooks.find_tabs_with_headers(workbook_rows, headers),
        ["file_path", "tab_no"],
        "whole",
    )
    rows = workbooks.select_by_header(
        flagged_rows.filter("tab_no = 1 OR whole = 1"), headers
    )
    return rows.dropna(subset=CORRECTION_KEY).withColumn(
        "price", numbers.signed_integer("price")
    )


def find_duplicate_key_workbooks(corrections: DataFrame) -> DataFrame:
    """Return a reject record for each workbook with a duplicate key. The entire workbook is rejected."""
    duplicate_keys = (
        corrections.groupBy("file_path", *CORRECTION_KEY)
        .count()
        .filter(col("count") > 1)
    )
    return (
        duplicate_keys.select("file_path")
        .distinct()
        .select("*", rejects.reject(lit("repeated key"), "file_path"))
    )


def apply_price_corrections(
    inputs: Inputs,
    warehouse: Warehouse,
    table: Table = LAB_INVOICE,
    marker: str | None = None,
) -> int:
    """Update the stored lines with corrected prices, and return the number of lines changed. No rows are inserted.

    Workbooks are applied in path order, so the last one takes precedence. ``marker`` names an optional column that
    flags the corrected lines.
    """
    parsed_workbooks = workbooks.read_workbooks(
        landed.filter_by_folders(inputs.landed_files, "corrections")
    )
    with warehouse.screened(CORRECTIONS_JOB, parsed_workbooks) as workbook_rows:
        corrections = parse_price_corrections(workbook_rows)
        rejected_workbooks = find_duplicate_key_workbooks(corrections)
        warehouse.set_aside(CORRECTIONS_JOB, rejected_workbooks)
        latest_corrections = get_last_per_key(
            anti_join(corrections, rejected_workbooks, "file_path"),
            CORRECTION_KEY,
            "file_path",
            ["price"],
        )
        with warehouse.staging_table(latest_corrections) as (
            staged_corrections,
            row_count,
        ):
            if not row_count:
                return 0
            return warehouse.update(
                table,
                lambda lines: apply_corrections(
                    lines, staged_corrections, CORRECTION_KEY, marker
                ),
            )
