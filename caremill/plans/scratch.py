"""Run a job once against a scratch warehouse to inspect its output without touching a real one."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from caremill.dates import ALL_DATES, Dates
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse

Job = Callable[[Inputs, Warehouse, Dates], object]

# Default run date for queries whose jobs require one. Its reporting period is June 2024.
DEFAULT_RUN_DATE = date(2024, 7, 5)


def run(
    job: Job, spark: SparkSession, data_dir: str, dates: Dates = ALL_DATES
) -> Warehouse:
    """Run the job on the tables in ``data_dir``, writing to an empty scratch warehouse, and return that warehouse."""
    warehouse = Warehouse.scratch(spark)
    job(Inputs(spark, data_dir), warehouse, dates)
    return warehouse
