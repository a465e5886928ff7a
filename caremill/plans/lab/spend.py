"""Lab spend per ordering provider, relative to the services they deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from caremill.functions import times
from caremill.functions.base import or_default
from caremill.operators.joins import lookup
from caremill.plans.encounters import visits
from caremill.plans.lab.pricing import TARIFF
from caremill.sources.codebook import Codebook

MISSING_PROVIDER_IDS = ("", "0")


def compute_spend_by_provider(
    lab_lines: DataFrame, encounters: DataFrame, codebook: Codebook
) -> DataFrame:
    """Compute each ordering provider's monthly spend at tariff, spend per service and share of the monthly total."""
    keys = ["period", "provider_id"]
    lines_with_provider = lab_lines.filter(
        ~col("provider_id").isin(*MISSING_PROVIDER_IDS)
    )
    lines = codebook.with_listed(
        lines_with_provider, "test_code", tariff=TARIFF
    ).withColumn("period", times.period_of("file_date"))
    spend = lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        count_distinct("order_no").alias("order_count"),
        F.sum("tariff").alias("spend"),
    )
    service_counts = (
        visits.filter_dated_encounters(encounters)
        .groupBy(*keys)
        .agg(count("*").alias("services"))
    )
    # Aggregate and join: a window partitioned by month would put all of that month's providers in one task.
    monthly_totals = lines.groupBy("period").agg(F.sum("tariff").alias("month_spend"))
    return lookup(
        spend.join(service_counts, keys, "left"), monthly_totals, "period"
    ).select(
        *keys,
        "line_count",
        "order_count",
        "spend",
        or_default("services", 0).alias("services"),
        try_divide("spend", "services").alias("spend_per_service"),
        try_divide("spend", "month_spend").alias("share"),
    )
