"""Daily data quality counts of encounter rows that downstream jobs would drop, fill with defaults or double-count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, to_date

from caremill.functions import times
from caremill.functions.base import is_full_match, or_default
from caremill.functions.codes import is_real_member
from caremill.operators.joins import flag_matching
from caremill.operators.stacking import union_by_name
from caremill.plans.encounters import visits
from caremill.sources.codebook import Codebook

UNKNOWN_DAY = "UNKNOWN"


def run_daily_quality_checks(
    encounters: DataFrame, staff: DataFrame, codebook: Codebook
) -> DataFrame:
    """Count total rows and failures of each check per load date. A row may fail several checks."""
    with_load_date = encounters.withColumn("day", to_date("loaded_at"))
    by_provider = (
        codebook.with_site(with_load_date, lit(True).alias("known_site"))
        .groupBy("day", "provider_id")
        .agg(
            count("*").alias("row_count"),
            count_if(col("ts").isNull()).alias("no_time"),
            count_if(times.period_of("ts") != visits.open_period()).alias(
                "other_month"
            ),
            count_if(~is_real_member("member_id")).alias("bad_member"),
            count_if(col("known_site").isNull()).alias("unknown_site"),
            count_if(~or_default(is_full_match("age_years", "[0-9]+"), False)).alias(
                "bad_age"
            ),
        )
    )
    unknown_provider_count = col("row_count") * (1 - col("on_staff"))
    row_checks = flag_matching(
        by_provider, staff, "provider_id", "on_staff"
    ).withColumn("unknown_provider", unknown_provider_count)
    # Duplicates are total rows minus first occurrences of each service key, which avoids a join back to the encounters.
    services = with_load_date.groupBy(*map(expr, visits.SERVICE_KEY)).agg(
        min_by("day", "encounter_id").alias("day")
    )
    first_occurrences = services.select("day", lit(1).alias("first_sent"))

    def sum_or_zero(name: str) -> Column:
        return or_default(F.sum(name), 0)

    metric_cols = (
        "row_count",
        "no_time",
        "other_month",
        "bad_member",
        "unknown_site",
        "unknown_provider",
        "bad_age",
    )
    per_day = (
        union_by_name([row_checks, first_occurrences])
        .groupBy("day")
        .agg(
            *(sum_or_zero(name).alias(name) for name in metric_cols),
            (sum_or_zero("row_count") - sum_or_zero("first_sent")).alias("repeated"),
        )
    )
    return per_day.select(
        or_default(col("day").cast("string"), UNKNOWN_DAY).alias("load_date"),
        *metric_cols,
        "repeated",
    )
