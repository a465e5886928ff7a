"""Forecast daily service volume per main site for an upcoming month.

Demand is a site's level times a day-of-week seasonal pattern. Both are recency-weighted medians over all earlier weeks,
so they are robust to bulk entries under a single date. The level has a short half-life so that it tracks growth. The
pattern has a long half-life and is pooled across all sites, since a small site alone is too noisy.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    get,
    lit,
    percentile,
    sequence,
    to_date,
    when,
)

from caremill.dates import DateRange, month_end, month_start, period_of
from caremill.functions.base import or_default
from caremill.plans.forecasts import quality
from caremill.runs import Monthly
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

VISIT_FORECAST = Table(
    "visit_forecast",
    "period date, site_code string, visit_date date, actual bigint, forecast double, baseline double",
    Monthly(),
    partition_by="period",
)
FORECAST_QUALITY = Table(
    "visit_forecast_quality",
    "period date, forecast_error double, baseline_error double",
    Monthly(),
    partition_by="period",
)

LEVEL_HALF_LIFE_WEEKS = 4
PATTERN_HALF_LIFE_WEEKS = 26
BASELINE_WEEKS = 4

# F.percentile requires integer weights. They decay from this value for the latest week to a minimum of 1.
_FULL_WEIGHT = 1 << 40


def count_daily_services(
    encounters: DataFrame, codebook: Codebook, period: date
) -> DataFrame:
    """Count ``services`` per main site and ``visit_date``, over all history up to the end of the month."""
    encounters_to_date = encounters.filter(
        DateRange(last=month_end(period)).covers("ts")
    )
    counts = encounters_to_date.groupBy(
        "site_code", to_date("ts").alias("visit_date")
    ).agg(F.count("*").alias("services"))
    return codebook.at_sites(counts, main_only=True)


def forecast(
    daily_counts: DataFrame,
    codebook: Codebook,
    period: date,
    level_half_life: float = LEVEL_HALF_LIFE_WEEKS,
    pattern_half_life: float = PATTERN_HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return the ``forecast``, a flat ``baseline`` and the ``actual`` count for each main site and day of the month.

    The forecast uses only data from before the month. Weeks with no services after a site's first one are zero-filled.
    """
    start = month_start(period)
    services = col("services")
    age_weeks = floor((datediff(lit(start), "visit_date") - 1) / 7)
    history = daily_counts.filter(col("visit_date") < start).withColumn(
        "age", age_weeks
    )

    def weighted_median(value: Column, half_life: float) -> Column:
        return percentile(
            value, 0.5, 1 + floor(_FULL_WEIGHT * F.pow(0.5, col("age") / half_life))
        )

    week_spine = history.groupBy("site_code").agg(
        explode(sequence(lit(0), F.max("age"))).alias("age")
    )
    site_weeks = history.unionByName(
        week_spine.withColumn("services", lit(0)), allowMissingColumns=True
    )
    levels = (
        site_weeks.groupBy("site_code", "age")
        .agg(F.sum(services).alias("services"))
        .groupBy("site_code")
        .agg(
            (weighted_median(services, level_half_life) / 7).alias("level"),
            (
                F.sum(when(col("age") < BASELINE_WEEKS, services))
                / (7 * BASELINE_WEEKS)
            ).alias("baseline"),
        )
    )
    weekday_totals = (
        F.sum(when(F.weekday("visit_date") == weekday, services).otherwise(0))
        for weekday in range(7)
    )
    weekday_shares = history.groupBy("age").agg(
        array(*(7 * count / F.sum(services) for count in weekday_totals)).alias(
            "shares"
        )
    )
    pattern = weekday_shares.agg(
        array(
            *(
                weighted_median(col("shares")[day], pattern_half_life)
                for day in range(7)
            )
        )
    ).scalar()
    forecast_dates = explode(sequence(lit(start), lit(month_end(period)))).alias(
        "visit_date"
    )
    site_dates = codebook.site_report(levels, [], main_only=True, total=None).select(
        "*", forecast_dates
    )
    return site_dates.join(daily_counts, ["site_code", "visit_date"], "left").select(
        "site_code",
        "visit_date",
        or_default("services", 0).alias("actual"),
        or_default(col("level") * get(pattern, F.weekday("visit_date")), 0.0).alias(
            "forecast"
        ),
        "baseline",
    )


def forecast_month(inputs: Inputs, warehouse: Warehouse, period: date) -> int:
    """Write the month's forecast, and record the total absolute error to date of both the forecast and the baseline."""
    period = period_of(period)
    with warehouse.staging_table(
        count_daily_services(inputs.encounters, inputs.codebook, period)
    ) as (daily_counts, _):
        rows_written = warehouse.replace_period(
            VISIT_FORECAST, forecast(daily_counts, inputs.codebook, period), period
        )
    stored_forecast = warehouse.read(VISIT_FORECAST).filter(col("period") == period)
    error_aggs = (
        F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    quality.report(
        warehouse,
        FORECAST_QUALITY,
        period,
        **stored_forecast.agg(*error_aggs).first().asDict(),
    )
    return rows_written
