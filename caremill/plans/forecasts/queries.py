"""Backtests of both models on the latest months with known outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caremill.dates import add_months, reporting_period
from caremill.plans.forecasts import demand, hospital_risk
from caremill.plans.scratch import DEFAULT_RUN_DATE, run


def hospital_risk_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each member's predicted risk of a hospital event in the quarter just ended, with the actual outcome."""
    period = add_months(reporting_period(run_date), -hospital_risk.HORIZON_MONTHS)
    return (
        run(hospital_risk.rank_members, spark, data_dir, period)
        .read(hospital_risk.HOSPITAL_RISK)
        .drop("period")
    )


def visit_demand_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return forecast and actual daily service counts per main site for the month just ended."""
    warehouse = run(demand.forecast_month, spark, data_dir, reporting_period(run_date))
    return warehouse.read(demand.VISIT_FORECAST).drop("period", "baseline")
