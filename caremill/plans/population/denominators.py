"""Population counts from the member table, used as denominators in fact tables and rates.

Counts are of roster records, because the insurer pays per record, so a member listed twice is counted twice. Every
result has at most one row per month and site, regardless of roster size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from caremill.dates import ALL_DATES, DateRange, Dates
from caremill.operators.joins import broadcast_if_small, lookup
from caremill.plans.population.bands import AgeBand, count_by_band
from caremill.sources.codebook import ALL_SITES, Codebook, add_all_sites_totals

# Assumed growth since the last manual headcount, for sites that have no roster.
PROJECTED_GROWTH_PERCENT = 5


def site_populations(
    members: DataFrame, codebook: Codebook, bands: Sequence[AgeBand] = ()
) -> DataFrame:
    """Return ``site_population`` and one column per band for each ``period`` and main site, plus all-site totals."""
    counts_df = count_by_band(
        members, ["period", "site_code"], [AgeBand("site_population"), *bands]
    )
    return add_all_sites_totals(
        codebook.at_sites(counts_df, main_only=True), ["period"]
    )


def forward_fill_one_month(populations: DataFrame) -> DataFrame:
    """Forward-fill months that have no roster, by at most one month. ``roster_period`` holds the source month."""
    candidates_df = populations.withColumnRenamed("period", "roster_period").withColumn(
        "period", explode(array("roster_period", add_months("roster_period", 1)))
    )
    latest_period = F.max("roster_period").over(Window.partitionBy("period"))
    return (
        candidates_df.withColumn("_newest", latest_period)
        .filter(col("roster_period") == col("_newest"))
        .drop("_newest")
    )


def add_populations(
    df: DataFrame, populations: DataFrame, period_col: str = "period"
) -> DataFrame:
    """Join population counts by month and site, defaulting to 0 for unmatched rows.

    ``overall_population`` and ``roster_period`` (if present) are joined on month only, so they are also populated for
    rows whose site has no counts.
    """
    populations = broadcast_if_small(
        populations.withColumnRenamed("period", period_col)
    )
    join_keys = [period_col, "site_code"]
    is_total = col("site_code") == ALL_SITES
    monthly_cols = [
        name
        for name in populations.columns
        if name == "roster_period" and name != period_col
    ]
    per_site_df = populations.filter(~is_total).drop(*monthly_cols)
    defaults = {name: 0 for name in per_site_df.columns if name not in join_keys}
    overall_df = populations.filter(is_total).select(
        period_col, *monthly_cols, col("site_population").alias("overall_population")
    )
    return lookup(
        lookup(df, per_site_df, join_keys, defaults),
        overall_df,
        period_col,
        {"overall_population": 0},
    )


def projected_population() -> Column:
    """Project the population of a ``sites`` row with no roster: its last manual headcount plus growth, rounded down."""
    last_headcount = try_element_at("population_history", lit(-1))["headcount"].cast(
        "decimal(20,0)"
    )
    return when(
        ~col("is_main"),
        floor(last_headcount * (100 + PROJECTED_GROWTH_PERCENT) / 100).cast("bigint"),
    )


def compute_denominators(members: DataFrame, codebook: Codebook) -> DataFrame:
    """Return a denominator per month and site: the roster count for main sites, otherwise a projection from history."""
    counts_df = members.groupBy("period", "site_code").agg(count("*").alias("listed"))
    all_sites_df = codebook.site_report(counts_df, ["period"], total=None)
    sites_df = codebook.with_site(
        all_sites_df, "is_main", projected_population().alias("projected")
    )
    roster_count = when(col("is_main"), col("listed"))
    return sites_df.select(
        "period",
        "site_code",
        when(col("is_main"), "roster").otherwise("projected").alias("source"),
        coalesce(roster_count, "projected").alias("population"),
        F.sum(roster_count.otherwise(0))
        .over(Window.partitionBy("period"))
        .alias("overall_population"),
    ).dropna(subset="population")


def count_requested_populations(
    members: DataFrame,
    codebook: Codebook,
    requests: Sequence[str],
    periods: Dates = ALL_DATES,
) -> DataFrame:
    """Count the ``population`` of each ``request`` (see :meth:`AgeBand.parse`) per month, by main site and overall."""
    if not requests:
        raise ValueError("name at least one age test")
    bands = {
        request: replace(AgeBand.parse(request), name=f"_band_{index}")
        for index, request in enumerate(requests)
    }
    filtered_df = members.filter(DateRange.of(periods).whole_months().covers("period"))
    # A record with a null member_id must not match any age condition, but its month must still be reported.
    masked_df = filtered_df.withColumn(
        "birth_date", when(col("member_id").isNotNull(), col("birth_date"))
    )
    counts_df = count_by_band(masked_df, ["period", "site_code"], list(bands.values()))
    result_structs = [
        struct(lit(request).alias("request"), col(band.name).alias("population"))
        for request, band in bands.items()
    ]
    return codebook.site_report(counts_df, ["period"], main_only=True).select(
        "period", "site_code", inline(array(*result_structs))
    )
