"""Laboratory queries that run over an entire data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremill.dates import ALL_DATES, Dates
from caremill.plans.finance import budget
from caremill.plans.lab import (
    attribution,
    billing_files,
    invoice,
    placement,
    price_review,
    pricing,
    results,
    spend,
)
from caremill.plans.lab.call_lists import export_call_lists
from caremill.plans.scratch import run
from caremill.sources import rejects
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse


def lab_invoice(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return the invoice fact: the lab's billing lines with price, cost and attribution."""
    return run(invoice.load_lab_invoice, spark, data_dir, run_dates).read(
        invoice.LAB_INVOICE
    )


def lab_billing_load(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return the invoice fact built from the lab's raw billing workbooks and cost list."""
    return run(billing_files.load_billing, spark, data_dir, run_dates).read(
        billing_files.LAB_BILLING
    )


def lab_call_lists(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return the nurses' named call lists, built from the stored invoice, with each day's export status."""
    return export_call_lists(
        Inputs(spark, data_dir), Warehouse.scratch(spark), run_dates
    )


def lab_line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and cost of each lab line, based on tariffs, the cost list and allergen charges."""
    inputs = Inputs(spark, data_dir)
    charges = pricing.compute_allergen_charges(
        rejects.get_valid_records(pricing.read_allergen_sheets(inputs.landed_files))
    )
    lines = pricing.price_lines(
        pricing.billed_lines(inputs.lab_lines), charges, inputs.codebook
    )
    return lines.select(
        "line_id",
        "period",
        "order_no",
        "test_code",
        "tariff",
        "price",
        "cost",
        "section",
    )


def lab_line_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab line's diagnosis and ordering provider, and whether that provider saw the member."""
    inputs = Inputs(spark, data_dir)
    lines = pricing.billed_lines(inputs.lab_lines)
    return attribution.attribute_lines(
        lines, inputs.authorizations, inputs.encounters, inputs.codebook
    ).select(
        "line_id",
        "member_id",
        "diagnosis",
        "diagnosis_name",
        "health_condition",
        "provider_id",
        "provider_name",
        "attended",
    )


def lab_line_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab line's site and enrolment site, with populations, budget income and risk percentile."""
    inputs = Inputs(spark, data_dir)
    attainment = budget.compute_attainment(
        rejects.get_valid_records(budget.read_budget_sheets(inputs.landed_files)),
        inputs.codebook,
    )
    lines = pricing.billed_lines(inputs.lab_lines)
    return placement.enrich_lines(
        lines, inputs.members, attainment, inputs.feed_records, inputs.codebook
    ).select(
        "line_id",
        "site",
        "enrolled_site",
        "site_population",
        "overall_population",
        "site_income",
        "overall_income",
        "risk_percentile",
    )


def allergen_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually entered allergen charges, summed per month, order and test."""
    parsed_sheets = pricing.read_allergen_sheets(Inputs(spark, data_dir).landed_files)
    return pricing.compute_allergen_charges(
        Warehouse.scratch(spark).set_aside("allergen_totals", parsed_sheets)
    )


def lab_week_export(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Export each Monday's price review report and read it back from the exported files."""
    return run(price_review.export_week, spark, data_dir, run_dates).read_export(
        price_review.WEEKLY_REPORT
    )


def lab_price_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored lab lines after applying manual price corrections."""
    warehouse = run(price_review.load_line_prices, spark, data_dir)
    price_review.apply_price_corrections(
        Inputs(spark, data_dir), warehouse, price_review.LINE_PRICES, marker="corrected"
    )
    return warehouse.read(price_review.LINE_PRICES).drop("period")


def lab_invoice_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full invoice fact from the relational store after applying manual price corrections."""
    warehouse = run(invoice.load_lab_invoice, spark, data_dir)
    price_review.apply_price_corrections(Inputs(spark, data_dir), warehouse)
    return invoice.LAB_INVOICE.declared(warehouse.relational.read(invoice.LAB_INVOICE))


def latest_lab_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's latest numeric result for each non-panel lab test."""
    return results.get_latest_readings(Inputs(spark, data_dir).lab_results)


def approx_lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail turnaround times from lab order to validated result, per month and test."""
    return results.estimate_turnaround_quantiles(Inputs(spark, data_dir).lab_results)


def lab_spend_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly lab spend per ordering provider, relative to the services that provider delivered."""
    inputs = Inputs(spark, data_dir)
    return spend.compute_spend_by_provider(
        inputs.lab_lines, inputs.encounters, inputs.codebook
    )
