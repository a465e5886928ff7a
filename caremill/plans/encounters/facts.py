"""Fact tables for the morbidity and demographic dashboards: visits by diagnosis and by age band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from caremill.dates import ALL_DATES, Dates
from caremill.functions.base import evaluate_once, or_default
from caremill.functions.codes import age_group
from caremill.operators.joins import broadcast_if_small, lookup, splittable_join
from caremill.plans.encounters import visits
from caremill.plans.population.bands import AgeBand, count_by_band
from caremill.plans.workforce.providers import (
    build_provider_profiles,
    join_provider_profile,
)
from caremill.runs import Monthly
from caremill.sources.codebook import CaptionLookup, Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

DIAGNOSIS_FACTS = Table(
    "diagnosis_facts",
    """encounter_id bigint, period date, site_code string, member_id string, sex string, age_years int,
    provider_id string, provider_name string, provider_state string, visit_class string, diagnosis string,
    diagnosis_name string""",
    mirrored=True,
    partition_by="period",
    clustered=True,
)
ENCOUNTER_DEMOGRAPHICS = Table(
    "encounter_demographics",
    """encounter_id bigint, period date, site_code string, member_id string, sex string, age_years int,
    service_code string, diagnosis string, visit_class string, age_band string, band_sex_population bigint,
    band_population bigint""",
    Monthly(),
    mirrored=True,
    partition_by="period",
)

# Age groups on the demographic dashboard, each with the member age range used as its denominator. Ages 6 to 14 are not
# shown. Visits at age 5 use the under-5 denominator because the population report has no band that ends at 5.
DEMOGRAPHIC_BANDS = (
    AgeBand("0-5", oldest=4),
    AgeBand("15-44", 15, 44),
    AgeBand("45-59", 45, 59),
    AgeBand("60+", youngest=60),
)
SITES_WITHOUT_DEMOGRAPHICS = ("137705", "136420")


def build_diagnosis_facts(
    encounters: DataFrame, staff: DataFrame, codebook: Codebook
) -> DataFrame:
    """Return general and unscheduled visits at main sites, with one row per matching ICD-10 catalogue entry."""
    consultations = visits.filter_by_service_codes(
        visits.filter_dated_encounters(encounters),
        visits.DIAGNOSIS_VISIT_CODES,
        "visit_class",
    )
    with_provider = join_provider_profile(
        codebook.at_sites(consultations, main_only=True),
        build_provider_profiles(staff),
        "provider_state",
    )
    icd10_lookup = (
        codebook.entries("icd10")
        .select("code", "caption")
        .toDF("diagnosis", "diagnosis_name")
    )
    with_diagnosis_name = lookup(
        with_provider, codebook.side(icd10_lookup), "diagnosis"
    )
    return with_diagnosis_name.withColumn(
        "age_years", or_default(visits.parse_reported_age(), 0)
    )


def load_diagnosis_facts(
    inputs: Inputs,
    warehouse: Warehouse,
    run_dates: Dates = ALL_DATES,
    table: Table = DIAGNOSIS_FACTS,
) -> int:
    """Append diagnosis facts for each day's new encounters in the open period to both stores."""
    runs = warehouse.due(table, run_dates)
    if not runs:
        return 0
    new_encounters = runs.take(inputs.encounters, "loaded_at").filter(
        visits.is_in_open_period()
    )
    return warehouse.append(
        table, build_diagnosis_facts(new_encounters, inputs.staff, inputs.codebook)
    )


def compute_band_populations(
    members: DataFrame, codebook: Codebook, bands: Sequence[AgeBand]
) -> DataFrame:
    """Count total, female and male members per period, main site and ``age_band``."""
    counts = count_by_band(members, ["period", "site_code", "sex"], bands)
    unpivoted = counts.unpivot(
        ["period", "site_code", "sex"], None, "age_band", "listed"
    )

    def sum_for_sex(sex: str) -> Column:
        return F.sum(when(col("sex") == sex, col("listed")).otherwise(0))

    per_band = codebook.at_sites(unpivoted, main_only=True).groupBy(
        "period", "site_code", "age_band"
    )
    return per_band.agg(
        F.sum("listed").alias("band_population"),
        sum_for_sex("F").alias("women"),
        sum_for_sex("M").alias("men"),
    )


def build_demographic_facts(
    encounters: DataFrame,
    members: DataFrame,
    codebook: Codebook,
    bands: Sequence[AgeBand] = DEMOGRAPHIC_BANDS,
    excluded_sites: Sequence[str] = SITES_WITHOUT_DEMOGRAPHICS,
) -> DataFrame:
    """Join classified visits with sex F or M to the site's population by age band, and by age band and sex."""
    is_included_site = col("site_code").isNotNull() & ~col("site_code").isin(
        *excluded_sites
    )
    eligible = visits.filter_dated_encounters(encounters).filter(
        col("sex").isin("F", "M") & is_included_site
    )
    with_age_band = eligible.withColumn(
        "age_years", evaluate_once(visits.parse_reported_age())
    ).withColumn("age_band", age_group("age_years"))
    in_bands = with_age_band.filter(col("age_band").isin([band.name for band in bands]))
    visit_classes = codebook.per_code(
        "service_code", visit_class=CaptionLookup("visit_class")
    )
    populations = broadcast_if_small(compute_band_populations(members, codebook, bands))
    defaults = dict.fromkeys(("band_population", "women", "men"), 0)
    classified = splittable_join(in_bands, visit_classes, "service_code", "inner")
    with_populations = lookup(
        classified, populations, ["period", "site_code", "age_band"], defaults
    )
    band_sex_population = when(col("sex") == "F", col("women")).otherwise(col("men"))
    return with_populations.withColumn("band_sex_population", band_sex_population).drop(
        "women", "men"
    )


def load_demographics(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Append each month's classified visits, with their age band's population, to both stores."""
    runs = warehouse.due(ENCOUNTER_DEMOGRAPHICS, periods)
    if not runs:
        return 0
    members = inputs.members.filter(runs.days.covers("period"))
    facts = build_demographic_facts(
        runs.take(inputs.encounters, "ts"), members, inputs.codebook
    )
    return warehouse.append(ENCOUNTER_DEMOGRAPHICS, facts)
