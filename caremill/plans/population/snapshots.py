"""Monthly snapshots of the member table, deduplicated by member, and month-over-month churn."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    when,
)

from caremill.dates import ALL_DATES, DateRange, add_months, is_in_dates, period_of
from caremill.functions.base import or_default
from caremill.operators.picks import get_last_per_key

UNKNOWN_SITE = "UNKNOWN"


def current_listings(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by ``period`` and ``member_id``, returning those keys and ``columns`` from the last loaded record."""
    return get_last_per_key(
        members.filter(col("member_id").isNotNull()),
        ["period", "member_id"],
        "row_id",
        columns,
    )


def get_roster_snapshot(
    members: DataFrame, period: date, columns: Sequence[str]
) -> DataFrame:
    """Return :func:`current_listings` for one period, partitioned by member only so member joins reuse the shuffle."""
    period_df = members.filter((col("period") == period) & col("member_id").isNotNull())
    return get_last_per_key(period_df, "member_id", "row_id", columns).withColumn(
        "period", lit(period)
    )


def list_roster_periods(members: DataFrame) -> list[date]:
    """Return the months that have a roster, in ascending order."""
    return sorted(
        period for (period,) in members.select("period").dropna().distinct().collect()
    )


def list_effective_rosters(
    members: DataFrame, days: DateRange = ALL_DATES
) -> list[date]:
    """Return the roster periods in effect in any month of ``days``. A roster applies until a newer one arrives."""
    months = days.map(period_of)
    available_periods = list_roster_periods(
        members.filter(DateRange(last=months.last).covers("period"))
    )
    periods_up_to_start = [
        period
        for period in available_periods
        if months.first and period <= months.first
    ]
    return available_periods[max(len(periods_up_to_start) - 1, 0) :]


def effective_roster_period(roster_periods: Sequence[date], period: Column) -> Column:
    """Return the latest roster period on or before ``period``, or null. This is an as-of join as an expression."""
    cases_descending = (
        when(period >= roster_period, lit(roster_period))
        for roster_period in sorted(roster_periods, reverse=True)
    )
    return coalesce(*cases_descending, lit(None).cast("date"))


def compute_churn(members: DataFrame) -> DataFrame:
    """Count members who joined, stayed, moved in, moved out or left since the previous month, per month and site.

    A month is included only if the previous month has a roster. Each record is exploded into its own month and the
    next, so a single shuffle aligns both months without a self-join.
    """
    periods = list_roster_periods(members)
    comparable_periods = [
        period for period in periods if add_months(period, -1) in periods
    ]
    exploded_df = members.filter(col("member_id").isNotNull()).withColumn(
        "lag", explode(lit([0, 1]))
    )
    aligned_df = exploded_df.withColumn("period", F.add_months("period", "lag")).filter(
        is_in_dates("period", comparable_periods)
    )

    def get_site_at_lag(lag: int) -> Column:
        return max_by(
            or_default("site_code", UNKNOWN_SITE),
            when(col("lag") == lag, col("row_id")),
        )

    transitions_df = aligned_df.groupBy("period", "member_id").agg(
        get_site_at_lag(0).alias("now"), get_site_at_lag(1).alias("before")
    )
    transition_counts_df = transitions_df.groupBy("period", "now", "before").count()
    current_site = col("now")
    previous_site = col("before")
    site = col("site_code")
    per_site_df = transition_counts_df.withColumn(
        "site_code",
        explode(array_distinct(array_compact(array(current_site, previous_site)))),
    )
    churn_conditions = {
        "joined": previous_site.isNull(),
        "stayed": current_site == previous_site,
        "moved_in": (current_site == site) & (previous_site != site),
        "moved_out": (previous_site == site) & (current_site != site),
        "departed": current_site.isNull(),
    }
    agg_exprs = (
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in churn_conditions.items()
    )
    return per_site_df.groupBy("period", "site_code").agg(*agg_exprs)
