"""Nurse and doctor utilization for the diabetes and hypertension programmes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from caremill.functions.text import fold_accents
from caremill.operators.totals import add_total_rows
from caremill.plans.chronic import programme
from caremill.plans.encounters.visits import filter_dated_encounters
from caremill.sources.codebook import ALL_SITES, Codebook


def count_visits_by_provider(
    encounters: DataFrame, codebook: Codebook, period: date
) -> DataFrame:
    """Count one year of programme visits by month, site and provider name, with one total row per month."""
    with_provider = encounters.filter(col("provider_name").isNotNull())
    visits = codebook.at_sites(
        programme.filter_program_visits(
            with_provider, codebook, programme.ReportingWindows(period)
        )
    )
    counts = (
        filter_dated_encounters(visits)
        .groupBy(
            "period", "site_code", fold_accents("provider_name").alias("provider_name")
        )
        .agg(
            count_if(col("service_code").isin(*programme.NURSE_VISIT_CODES)).alias(
                "nurse_visits"
            ),
            count_if(col("service_code").isin(*programme.DOCTOR_VISIT_CODES)).alias(
                "doctor_visits"
            ),
            count("member_id").alias("all_visits"),
        )
    )
    return add_total_rows(
        counts, ["period"], {"site_code": ALL_SITES, "provider_name": ""}
    )
