"""Entry points that build encounter facts and reports from a data directory."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caremill.dates import ALL_DATES, Dates
from caremill.plans.encounters import audit, facts, quality, referrals, reports
from caremill.plans.encounters.roster_audit import ROSTER_AUDIT, RosterArrival, replay
from caremill.plans.scratch import run
from caremill.sources.inputs import Inputs

JULY_ROSTER_ARRIVAL = RosterArrival(
    day=date(2024, 7, 4), first_period=date(2024, 7, 15)
)


def encounter_audit(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return deduplicated services with period, site, visit class, populations and provider."""
    return run(audit.load_encounter_audit, spark, data_dir, run_dates).read(
        audit.ENCOUNTER_AUDIT
    )


def diagnosis_facts(
    spark: SparkSession, data_dir: str, run_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return general and unscheduled visits at main sites, with provider state and ICD-10 diagnosis name."""
    return run(facts.load_diagnosis_facts, spark, data_dir, run_dates).read(
        facts.DIAGNOSIS_FACTS
    )


def encounter_demographics(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return classified visits with their age band and that band's population at the site."""
    return run(facts.load_demographics, spark, data_dir, periods).read(
        facts.ENCOUNTER_DEMOGRAPHICS
    )


def referral_facts(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return specialist referrals with specialty, site denominators, maternity count and referrer status."""
    return run(referrals.load_referrals, spark, data_dir, periods).read(
        referrals.REFERRAL_FACTS
    )


def referral_rates(
    spark: SparkSession, data_dir: str, periods: Dates = ALL_DATES
) -> DataFrame:
    """Return referrals per thousand of each specialty's served population, from the referral fact table."""
    return referrals.compute_referral_rates(
        referral_facts(spark, data_dir, periods), Inputs(spark, data_dir).codebook
    )


def roster_to_audit(
    spark: SparkSession,
    data_dir: str,
    run_dates: Dates = ALL_DATES,
    arrival: RosterArrival = JULY_ROSTER_ARRIVAL,
) -> DataFrame:
    """Return the encounter audit with denominators from delivered rosters, backfilled when late rosters arrive."""
    return run(partial(replay, arrival=arrival), spark, data_dir, run_dates).read(
        ROSTER_AUDIT
    )


def provider_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attended service counts per month, site and provider, with each provider's total."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_attendance(inputs.encounters, inputs.codebook)


def consultation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consultation counts by type, age band and sex, per month and site."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_consultation_mix(inputs.encounters, inputs.codebook)


def utilization_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits per thousand enrolled members. A missing roster falls back to the previous month's."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_utilization(
        inputs.encounters, inputs.members, inputs.codebook
    )


def top_diagnoses(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequent diagnoses of general and unscheduled visits per month and main site."""
    inputs = Inputs(spark, data_dir)
    return reports.rank_top_diagnoses(inputs.encounters, inputs.codebook, count)


def approx_members_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of members served per site, by month and over all time."""
    inputs = Inputs(spark, data_dir)
    return reports.members_served(inputs.encounters, inputs.codebook)


def encounter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per load date of encounters that downstream jobs would drop, fill with defaults or double-count."""
    inputs = Inputs(spark, data_dir)
    return quality.run_daily_quality_checks(
        inputs.encounters, inputs.staff, inputs.codebook
    )
