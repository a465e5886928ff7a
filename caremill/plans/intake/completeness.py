"""Monthly rosters restricted to columns with no nulls, for consumers that cannot handle missing values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from caremill.concurrency import map_concurrently
from caremill.dates import ALL_DATES, DateRange, Dates
from caremill.operators.columns import count_nulls
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse


def publish_complete_rosters(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> DataFrame:
    """Write each period's roster with only its null-free columns. Return each column's null count and ``kept`` flag."""
    members = inputs.members.filter(
        DateRange.of(periods).whole_months().covers("period")
    )
    column_stats, _ = warehouse.save(
        count_nulls(members, "period").withColumn("kept", col("null_count") == 0)
    )
    columns_by_period = dict(
        column_stats.filter("kept")
        .groupBy("period")
        .agg(collect_set("column_name"))
        .collect()
    )

    # The schema varies by month, so each month is written as a separate table.
    def write_roster(period: date) -> None:
        columns = [
            name for name in members.columns if name in columns_by_period[period]
        ]
        roster = members.filter(col("period") == period).select(columns)
        roster.write.mode("overwrite").parquet(_path(warehouse, period))

    map_concurrently(inputs.spark, write_roster, columns_by_period)
    return column_stats


def read_complete_roster(warehouse: Warehouse, period: date) -> DataFrame:
    return warehouse.spark.read.parquet(_path(warehouse, period))


def _path(warehouse: Warehouse, period: date) -> str:
    return f"{warehouse.exports.uri}/complete_rosters/{period}"
