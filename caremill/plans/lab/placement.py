"""Enrich lab lines with the member's enrolment site, and with population, income and risk metrics for price analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    map_from_entries,
    max_by,
    month,
    struct,
    trim,
    upper,
    when,
    year,
)

from caremill.dates import ALL_DATES, DateRange, is_in_dates
from caremill.functions.numbers import decimal_number
from caremill.operators.caching import cached
from caremill.operators.joins import (
    broadcast_if_small,
    lookup,
    override_columns,
    split_by_bloom_filter,
)
from caremill.operators.stacking import union_by_name
from caremill.plans.finance.budget import BUDGET_YEAR
from caremill.plans.population import snapshots
from caremill.plans.population.bands import AgeBand, count_by_band
from caremill.plans.population.denominators import site_populations, add_populations
from caremill.sources.codebook import Codebook
from caremill.sources.payloads import PayloadSchema, as_text

RISK_PAYLOAD = PayloadSchema(
    "risk", {"member_id": as_text, "percentile": decimal_number}
)


def normalize_site(lines: DataFrame, codebook: Codebook) -> DataFrame:
    """Trim and uppercase the ``site`` entered by the lab, and map the insurer's site names to internal ones."""
    site_name_mapping = codebook.sites.groupBy("roster_name").agg(
        F.min("site_name").alias("site")
    )
    normalized_site = upper(trim("site"))
    normalized_lines = lines.withColumns(
        {"site": normalized_site, "roster_name": normalized_site}
    )
    return override_columns(
        normalized_lines, codebook.side(site_name_mapping), "roster_name"
    ).drop("roster_name")


def get_rosters_and_populations(
    members: DataFrame, codebook: Codebook, days: DateRange
) -> tuple[list[date], DataFrame]:
    """Return the roster periods in effect on ``days``, and their :func:`site_populations`.

    The populations are derived from counts per month and site, which also show which months have a roster. The counts
    are cached so that one scan serves both. For earlier rosters no longer in effect, only ``period`` is read.
    """
    months = days.whole_months()
    members_in_range = members.filter(months.covers("period"))
    members_out_of_range = members.filter(months.misses("period"))
    with cached(
        count_by_band(
            members_in_range, ["period", "site_code"], [AgeBand("site_population")]
        )
    ) as counts:
        roster_periods = snapshots.list_effective_rosters(
            union_by_name([counts, members_out_of_range]), days
        )
        earlier_members = members.filter(
            is_in_dates(
                "period", [period for period in roster_periods if period not in months]
            )
        )
        return roster_periods, broadcast_if_small(
            union_by_name(
                site_populations(df, codebook)
                for df in (members_in_range, earlier_members)
            )
        )


def get_billed_member_keys(
    lines: DataFrame, roster_periods: Sequence[date]
) -> DataFrame:
    """Return ``(period, member_id)`` keys for each line's own period and for its effective roster period."""
    periods = array_distinct(
        array(
            "period", snapshots.effective_roster_period(roster_periods, col("period"))
        )
    )
    return lines.select(explode(periods).alias("period"), "member_id").dropna()


def join_member_details(
    lines: DataFrame,
    members: DataFrame,
    feed_records: DataFrame,
    roster_periods: Sequence[date],
    billed_member_keys: DataFrame,
) -> DataFrame:
    """Add the effective ``roster_period``, the member's ``site_code`` in it, and their latest ``risk_percentile`` or 0.

    Roster rows and risk scores are aggregated per member first, so that the lines are shuffled only once for both.
    ``billed_member_keys`` is the output of :func:`get_billed_member_keys` for ``lines``.
    """
    lines_with_period = lines.withColumn(
        "roster_period",
        snapshots.effective_roster_period(roster_periods, col("period")),
    )
    candidate_members, _ = split_by_bloom_filter(
        members.filter(is_in_dates("period", roster_periods)),
        billed_member_keys,
        ["period", "member_id"],
    )
    member_sites = snapshots.current_listings(candidate_members, ["site_code"])
    member_records = union_by_name([member_sites, RISK_PAYLOAD.read(feed_records)])
    member_details = member_records.groupBy("member_id").agg(
        collect_list(
            when(col("period").isNotNull(), struct("period", "site_code"))
        ).alias("sites"),
        max_by("percentile", "record_id").alias("risk_percentile"),
    )
    enriched_lines = lookup(
        lines_with_period, member_details, "member_id", {"risk_percentile": 0.0}
    )
    return enriched_lines.withColumn(
        "site_code", map_from_entries("sites")[col("roster_period")]
    ).drop("sites")


def add_net_income(
    lines: DataFrame, attainment: DataFrame, codebook: Codebook
) -> DataFrame:
    """Add the monthly net income for the line's ``site`` and for all sites. Both are 0 outside the budget year."""
    centres = codebook.sites.groupBy(col("site_name").alias("site")).agg(
        F.min("site_code").alias("centre")
    )
    by_site = lookup(attainment, codebook.side(centres), "centre").groupBy(
        "month_no", "site"
    )
    incomes = broadcast_if_small(
        by_site.agg(
            F.sum("net_income").alias("site_income"),
            F.max("overall_total").alias("overall_income"),
        )
    )
    lines_with_month = lines.withColumn(
        "month_no", when(year("period") == BUDGET_YEAR, month("period"))
    )
    lines_with_income = lookup(
        lines_with_month,
        incomes.drop("overall_income"),
        ["month_no", "site"],
        {"site_income": 0},
    )
    overall_incomes = incomes.select("month_no", "overall_income").distinct()
    return lookup(
        lines_with_income, overall_incomes, "month_no", {"overall_income": 0}
    ).drop("month_no")


def add_site_metrics(
    lines: DataFrame, populations: DataFrame, attainment: DataFrame, codebook: Codebook
) -> DataFrame:
    """Add site names, populations and income to the output of :func:`join_member_details`. All lookup tables are small."""
    lines_with_site = codebook.with_site(normalize_site(lines, codebook), "site_name")
    lines_with_populations = add_populations(
        lines_with_site, populations, "roster_period"
    )
    return add_net_income(
        lines_with_populations.withColumn(
            "enrolled_site", coalesce("site_name", "site")
        ),
        attainment,
        codebook,
    )


def enrich_lines(
    lines: DataFrame,
    members: DataFrame,
    attainment: DataFrame,
    feed_records: DataFrame,
    codebook: Codebook,
) -> DataFrame:
    """Enrich billed lines with site, enrolment, population, income and risk columns."""
    roster_periods, populations = get_rosters_and_populations(
        members, codebook, ALL_DATES
    )
    lines_with_member = join_member_details(
        lines,
        members,
        feed_records,
        roster_periods,
        get_billed_member_keys(lines, roster_periods),
    )
    return add_site_metrics(lines_with_member, populations, attainment, codebook)
