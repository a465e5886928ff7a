"""Net income per cost centre and month. A centre is a site code, ``dental_`` plus a site code, or ``diagnostics``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from caremill.functions import numbers, times
from caremill.functions.base import or_default
from caremill.sources import landed, sheets
from caremill.sources.codebook import Codebook

FOLDER = "budget"

# The sheets contain month names only; this is the year they cover.
BUDGET_YEAR = 2024

NET_INCOME_ITEM = "Total Ingresos Netos"
IMAGING_ITEM = "Ingreso Imágenes"
IMAGING_CENTRE = "diagnostics"


def read_budget_sheets(files: DataFrame) -> DataFrame:
    return sheets.read_sheets(landed.filter_by_folders(files, FOLDER))


def compute_attainment(budget_sheets: DataFrame, codebook: Codebook) -> DataFrame:
    """Return monthly ``net_income`` per centre, with the month's total net of imaging and its main-site total."""
    line_items = sheets.extract_rows_by_header(
        budget_sheets, ["item", "month_name", "amount"]
    ).select(
        landed.file_stem().alias("site_code"),
        times.month_number("month_name").alias("month_no"),
        "item",
        or_default(numbers.grouped_integer("amount"), 0).alias("amount"),
    )
    is_imaging = (col("item") == IMAGING_ITEM) & (col("site_code") == IMAGING_CENTRE)
    centre_income = (
        line_items.filter(col("month_no").isNotNull())
        .groupBy("site_code", "month_no")
        .agg(
            F.sum(when(col("item") == NET_INCOME_ITEM, col("amount"))).alias(
                "net_income"
            ),
            F.sum(when(is_imaging, col("amount")).otherwise(0)).alias("imaging"),
        )
    )
    month_window = Window.partitionBy("month_no")
    with_totals = codebook.with_site(centre_income, "is_main").select(
        col("site_code").alias("centre"),
        "month_no",
        "net_income",
        (
            F.sum("net_income").over(month_window) - F.sum("imaging").over(month_window)
        ).alias("overall_total"),
        or_default(
            F.sum(when(col("is_main"), col("net_income"))).over(month_window), 0
        ).alias("main_sites_total"),
    )
    return with_totals.filter(col("net_income").isNotNull())
