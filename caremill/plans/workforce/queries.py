"""Workforce queries that run against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caremill.plans.scratch import DEFAULT_RUN_DATE
from caremill.plans.workforce import providers, roles
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse


def provider_directory(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one row per provider found in encounters, with employment status, site, title and tenure."""
    inputs = Inputs(spark, data_dir)
    return providers.directory(inputs.encounters, inputs.staff, run_date)


def clinical_staff_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff with a clinical job title and the number of services each delivered."""
    inputs = Inputs(spark, data_dir)
    return providers.compute_clinical_activity(inputs.staff, inputs.encounters)


def role_holders(
    spark: SparkSession, data_dir: str, role: str = "Cronicos"
) -> DataFrame:
    """Return the providers assigned to ``role`` (chronic care by default) at each site."""
    parsed_df = roles.read_role_sheets(Inputs(spark, data_dir).landed_files)
    return roles.holders(
        Warehouse.scratch(spark).set_aside("role_holders", parsed_df), role
    )
