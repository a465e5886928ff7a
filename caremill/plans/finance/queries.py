"""Finance queries over an entire data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremill.plans.finance import budget
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse


def budget_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net income per cost centre and month, with the overall total net of imaging and the main-site total."""
    inputs = Inputs(spark, data_dir)
    budget_sheets = budget.read_budget_sheets(inputs.landed_files)
    return budget.compute_attainment(
        Warehouse.scratch(spark).set_aside("budget_attainment", budget_sheets),
        inputs.codebook,
    )
