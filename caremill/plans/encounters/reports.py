"""Monthly service volume reports.

Encounters are aggregated by raw code first, so captions, totals and populations are only added to the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    substring,
    try_divide,
)

from caremill.functions.base import or_default
from caremill.functions.codes import age_group, is_real_member
from caremill.operators.joins import broadcast_if_small, lookup
from caremill.operators.picks import get_top_n_per_key
from caremill.plans.encounters import visits
from caremill.plans.population import denominators
from caremill.sources.codebook import (
    ALL_SITES,
    CaptionLookup,
    Codebook,
    add_all_sites_totals,
)

# Service codes by consultation type.
CONSULTATION_CODES = {
    "Consulta General": ("50110",),
    "Consulta Prioritaria": ("50114",),
    "Consulta Especialidades Basicas": (
        "50120",
        "50130",
        "50140",
        "50150",
        "50190",
        "50380",
    ),
}

MISSING_DIAGNOSIS_VALUES = ("", "nul")
ALL_MONTHS = "ALL"

# Sketches of 2^15 registers have a standard error of about 0.6%, and take at most 32 KB each.
HLL_LG_CONFIG_K = 15


def compute_attendance(encounters: DataFrame, codebook: Codebook) -> DataFrame:
    """Count services per month, site and provider, with each provider's total across sites."""
    keys = ["period", "provider_id", "provider_name"]
    valid_encounters = codebook.at_sites(
        visits.filter_dated_encounters(encounters).dropna(
            subset=["provider_id", "provider_name"]
        )
    )
    counts = valid_encounters.groupBy(*keys, "site_code").agg(
        F.count("service_code").alias("attended")
    )
    return add_all_sites_totals(counts, keys).select(
        "period", "site_code", "provider_id", "provider_name", "attended"
    )


def compute_consultation_mix(encounters: DataFrame, codebook: Codebook) -> DataFrame:
    """Count consultations per month, site, type and age band, with a column for each sex."""
    consultations = codebook.at_sites(
        visits.filter_by_service_codes(
            visits.filter_dated_encounters(encounters),
            CONSULTATION_CODES,
            "consultation",
        )
    )
    with_age = consultations.withColumn("age", visits.parse_reported_age())
    age_band = or_default(age_group("age"), "unknown").alias("age_band")
    sex = or_default("sex", "")
    return with_age.groupBy("period", "site_code", "consultation", age_band).agg(
        count_if(sex == "F").alias("female"),
        count_if(sex == "M").alias("male"),
        count_if(~sex.isin("F", "M")).alias("other_sex"),
    )


def compute_utilization(
    encounters: DataFrame, members: DataFrame, codebook: Codebook
) -> DataFrame:
    """Compute visits per thousand enrolled members by month, main site and visit class, with main-site totals."""
    by_code = (
        visits.filter_dated_encounters(encounters)
        .groupBy("period", "site_code", "service_code")
        .count()
    )
    classified = visits.add_visit_class(
        codebook.at_sites(by_code, main_only=True), codebook
    )
    by_class = classified.groupBy("period", "visit_class", "site_code").agg(
        F.sum("count").alias("visits")
    )

    populations = broadcast_if_small(
        denominators.forward_fill_one_month(
            denominators.site_populations(members, codebook)
        )
    )
    roster_periods = populations.filter(col("site_code") == ALL_SITES).select(
        "period", "roster_period"
    )
    report = lookup(
        add_all_sites_totals(by_class, ["period", "visit_class"]),
        roster_periods,
        "period",
    )
    return lookup(
        report, populations.drop("roster_period"), ["period", "site_code"]
    ).select(
        "period",
        "site_code",
        "visit_class",
        "visits",
        "roster_period",
        or_default("site_population", 0).alias("population"),
        try_divide(col("visits") * 1000, "site_population").alias("per_thousand"),
    )


def rank_top_diagnoses(
    encounters: DataFrame, codebook: Codebook, count: int = 10
) -> DataFrame:
    """Rank the most frequent diagnoses of general and unscheduled visits per month and main site, with their share."""
    keys = ["period", "site_code"]
    consultations = visits.filter_by_service_codes(
        visits.filter_dated_encounters(encounters),
        visits.DIAGNOSIS_VISIT_CODES,
        "visit_class",
    )
    diagnosed_visits = codebook.at_sites(
        consultations.filter(~col("diagnosis").isin(*MISSING_DIAGNOSIS_VALUES)),
        main_only=True,
    )
    per_diagnosis = diagnosed_visits.groupBy(*keys, "diagnosis").agg(
        F.count("*").alias("visits"), count_distinct("member_id").alias("patients")
    )
    top_diagnoses = get_top_n_per_key(
        per_diagnosis, keys, [desc("visits"), asc("diagnosis")], count
    )
    with_share = top_diagnoses.join(
        diagnosed_visits.groupBy(*keys).count(), keys
    ).withColumn("share", col("visits") / col("count"))
    with_diagnosis_name = codebook.with_listed(
        with_share, "diagnosis", diagnosis_name=CaptionLookup("icd10")
    )
    return with_diagnosis_name.select(
        *keys, "place", "diagnosis", "diagnosis_name", "visits", "patients", "share"
    )


def members_served(encounters: DataFrame, codebook: Codebook) -> DataFrame:
    """Count services and approximate distinct members per month and site, with subtotals and a grand total.

    One HyperLogLog sketch is built per month and site. Totals merge the sketches, so member IDs are never shuffled.
    """
    member_encounters = codebook.at_sites(
        visits.filter_dated_encounters(encounters).filter(is_real_member("member_id"))
    )
    sketches = member_encounters.groupBy("period", "site_code").agg(
        F.count("*").alias("services"),
        hll_sketch_agg("member_id", HLL_LG_CONFIG_K).alias("sketch"),
    )
    with_month_label = sketches.withColumn(
        "span", substring(col("period").cast("string"), 1, len("yyyy-MM"))
    )
    cube = with_month_label.cube("span", "site_code").agg(
        F.sum("services").alias("services"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("members_served"),
    )
    return cube.fillna({"span": ALL_MONTHS, "site_code": ALL_SITES})
