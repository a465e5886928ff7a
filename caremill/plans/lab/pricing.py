"""Price and cost calculation for billed lab lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from caremill.functions import numbers, text, times
from caremill.functions.base import evaluate_once, or_default
from caremill.operators.joins import lookup
from caremill.sources import landed, sheets
from caremill.sources.codebook import AmountLookup, CaptionLookup, Codebook

FOLDER = "allergens"

TARIFF = AmountLookup("tariff", default=0)
COST = AmountLookup("test_cost")
SECTION = CaptionLookup("test_cost")

# The columns of the billing workbook.
LINE_COLUMNS = (
    "order_no",
    "authorization_no",
    "member_id",
    "sex",
    "birth_date",
    "age_text",
    "entered_at",
    "site",
    "diagnosis_text",
    "provider_id",
    "provider_name",
    "test_code",
    "test_name",
    "result",
)

# Tests referred to an external lab, which bills them at the tariff.
REFERRED_OUT_TESTS = ("906812", "906834", "908412")
REFERRED_OUT_SECTION = "EXAMENES REMISIONADO"
NO_SECTION = "N.A"


def billed_lines(lab_lines: DataFrame) -> DataFrame:
    """Drop blank workbook rows and add the ``period`` of the workbook's file date."""
    return lab_lines.dropna(how="all", subset=LINE_COLUMNS).withColumn(
        "period", times.period_of("file_date")
    )


def read_allergen_sheets(files: DataFrame) -> DataFrame:
    return sheets.read_sheets(landed.filter_by_folders(files, FOLDER))


def compute_allergen_charges(allergen_sheets: DataFrame) -> DataFrame:
    """Return the ``total`` charge per month, order and test. Allergy panels are billed per allergen on manual sheets."""
    rows = sheets.extract_rows_by_header(
        allergen_sheets, ["order_no", "entered_on", "test_code", "amount"]
    )
    charge = struct(
        times.period_of(times.iso_date("entered_on")).alias("period"),
        text.null_if_in(text.strip_float_suffix("order_no"), ["", "nan"]).alias(
            "order_no"
        ),
        text.strip_float_suffix("test_code").alias("test_code"),
        or_default(numbers.signed_integer("amount"), 0).alias("amount"),
    )
    charges = (
        rows.select(evaluate_once(charge).alias("charge")).select("charge.*").dropna()
    )
    return charges.groupBy("period", "order_no", "test_code").agg(
        F.sum("amount").alias("total")
    )


def price_lines(lines: DataFrame, charges: DataFrame, codebook: Codebook) -> DataFrame:
    """Add ``tariff``, ``price``, ``cost`` and ``section``. Allergen charges override the price, but never the cost."""
    return add_prices(join_allergen_charges(lines, charges), codebook)


def join_allergen_charges(lines: DataFrame, charges: DataFrame) -> DataFrame:
    """Add each line's allergen ``charge``. This is the step of :func:`price_lines` that needs a shuffle."""
    return lookup(
        lines,
        charges.withColumnRenamed("total", "charge"),
        ["period", "order_no", "test_code"],
    )


def add_prices(lines: DataFrame, codebook: Codebook) -> DataFrame:
    """Add ``tariff``, ``price``, ``cost`` and ``section`` to the output of :func:`join_allergen_charges`."""
    enriched_lines = codebook.with_listed(
        lines, "test_code", tariff=TARIFF, cost=COST, section=SECTION
    )
    is_referred_out = col("test_code").isin(*REFERRED_OUT_TESTS)
    return enriched_lines.withColumns(
        {
            "price": coalesce("charge", "tariff"),
            "cost": coalesce("cost", when(is_referred_out, col("tariff")).otherwise(0)),
            "section": coalesce(
                "section",
                when(is_referred_out, REFERRED_OUT_SECTION).otherwise(NO_SECTION),
            ),
        }
    )
