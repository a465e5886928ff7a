"""Specialist referrals joined to the population each specialty serves, for comparing referral rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, try_divide, when

from caremill.dates import ALL_DATES, Dates
from caremill.functions import numbers, times
from caremill.operators.joins import broadcast_if_small, lookup, splittable_join
from caremill.plans.maternal.prenatal import count_first_visits_per_site
from caremill.plans.population.bands import ADULTS, AgeBand
from caremill.plans.population.denominators import site_populations, add_populations
from caremill.plans.workforce.providers import (
    build_provider_profiles,
    join_provider_profile,
)
from caremill.runs import Monthly
from caremill.sources.codebook import CaptionLookup, Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

REFERRAL_FACTS = Table(
    "referral_facts",
    """period date, authorization_no string, printed_at timestamp_ntz, site_code string, member_id string, sex string,
    age int, service_code string, specialty string, diagnosis string, referrer_id string, site_population bigint,
    minors bigint, adults bigint, adult_women bigint, maternity bigint, overall_population bigint,
    provider_status string, provider_site string, provider_title string""",
    Monthly(),
    mirrored=True,
    partition_by="period",
    clustered=True,
)

# Denominators for paediatrics, internal medicine and gynaecology. Obstetrics uses the month's maternity patients.
SERVED_POPULATION_BANDS = (
    AgeBand("minors", oldest=17),
    ADULTS,
    AgeBand("adult_women", youngest=18, sex="F"),
)

# Referral codes of those specialties, keyed by denominator column. Other specialties use the total site population.
SPECIALTY_CODES_BY_POPULATION = {
    "minors": ("50130",),
    "adults": ("50120",),
    "adult_women": ("50140",),
    "maternity": ("50380", "50382"),
}


def referrals(
    authorizations: DataFrame,
    encounters: DataFrame,
    members: DataFrame,
    staff: DataFrame,
    codebook: Codebook,
) -> DataFrame:
    """Return referrals enriched with specialty, monthly site denominators and referrer status."""
    specialties = codebook.per_code(
        "service_code", specialty=CaptionLookup("specialty")
    )
    printed_authorizations = authorizations.filter(col("printed_at").isNotNull())
    specialist_referrals = splittable_join(
        printed_authorizations, specialties, "service_code", "inner"
    ).withColumns(
        {
            "period": times.period_of("printed_at"),
            "age": numbers.digits_within("age_text"),
            "provider_id": col("referrer_id"),
        }
    )
    first_visits = count_first_visits_per_site(
        codebook.in_list(encounters, "service_code", "maternity_visit")
    )
    maternity_counts = codebook.at_sites(
        first_visits, main_only=True
    ).withColumnRenamed("patients", "maternity")
    with_populations = add_populations(
        specialist_referrals,
        site_populations(members, codebook, SERVED_POPULATION_BANDS),
    )
    with_populations = lookup(
        with_populations,
        broadcast_if_small(maternity_counts),
        ["period", "site_code"],
        {"maternity": 0},
    )
    return join_provider_profile(
        with_populations,
        build_provider_profiles(staff),
        "provider_status",
        "provider_site",
        "provider_title",
    )


def compute_referral_rates(referral_facts: DataFrame, codebook: Codebook) -> DataFrame:
    """Compute referrals per thousand people served by month, main site and specialty, combining its service codes."""
    specialty_populations = (
        when(col("service_code").isin(*codes), col(population_col))
        for population_col, codes in SPECIALTY_CODES_BY_POPULATION.items()
    )
    at_main_sites = codebook.at_sites(referral_facts, main_only=True)
    counts = at_main_sites.groupBy("period", "site_code", "specialty").agg(
        count("*").alias("referrals"),
        coalesce(*map(F.max, specialty_populations), F.max("site_population")).alias(
            "population"
        ),
    )
    return counts.withColumn(
        "per_thousand", try_divide(col("referrals") * 1000, "population")
    )


def load_referrals(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Append each month's specialist referrals to both stores."""
    runs = warehouse.due(REFERRAL_FACTS, periods)
    if not runs:
        return 0
    facts = referrals(
        runs.take(inputs.authorizations, "printed_at"),
        inputs.encounters.filter(runs.days.covers("ts")),
        inputs.members.filter(runs.days.covers("period")),
        inputs.staff,
        inputs.codebook,
    )
    return warehouse.append(REFERRAL_FACTS, facts)
