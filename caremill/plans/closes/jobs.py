"""Daily, weekly and monthly closes. Each job skips completed runs, so a failed close can safely be rerun."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from caremill.concurrency import map_concurrently
from caremill.dates import ALL_DATES, DateRange, Dates, period_of, reporting_period
from caremill.plans.chronic import publish
from caremill.plans.dental import facts as dental
from caremill.plans.encounters import audit, facts, referrals
from caremill.plans.feeds import clinical, files, systems
from caremill.plans.maternal import family_planning, prenatal
from caremill.plans.population import roster_files
from caremill.plans.scratch import Job
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse

DAILY_TABLES = (clinical.ENCOUNTERS.table, audit.ENCOUNTER_AUDIT, facts.DIAGNOSIS_FACTS)

SMALL_DAILY_FEEDS = (
    systems.CYTOLOGY,
    systems.PAYMENTS,
    systems.INVOICES,
    systems.QUEUE_TICKETS,
    files.APPOINTMENTS,
)

WEEKLY_FEEDS = (
    clinical.AUTHORIZATIONS,
    clinical.LAB_RESULTS,
    *clinical.DENTAL_FEEDS,
    clinical.ADMISSIONS,
    clinical.EMERGENCIES,
)

MONTHLY_TABLES = (
    roster_files.ROSTER_ARCHIVE_LINES,
    roster_files.ROSTER_MEMBERS,
    files.MEMBER_MARKS,
    files.MEMBER_HISTORY.table,
    files.PROGRAM_VISITS.table,
    systems.SICK_LEAVE.table,
    roster_files.POPULATION_BANDS,
    roster_files.NEW_MEMBER_BANDS,
    roster_files.DENTAL_POPULATION,
    facts.ENCOUNTER_DEMOGRAPHICS,
    referrals.REFERRAL_FACTS,
    dental.DENTAL_ACTIVITY,
    dental.DENTAL_CONTROLLED,
    prenatal.PRENATAL_SUMMARY,
    prenatal.PRENATAL_RATIO,
    family_planning.FAMILY_PLANNING_COHORT,
    *publish.TABLES,
)


def close_day(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Load the daily encounters and the two fact tables derived from them, stopping at the first failure."""
    jobs = (
        clinical.ENCOUNTERS.load,
        audit.load_encounter_audit,
        facts.load_diagnosis_facts,
    )
    return sum(job(inputs, warehouse, run_dates) for job in jobs)


def close_small_feeds(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Run the daily loads for all small source systems, parsing only new records and workbooks."""
    jobs = [*(feed.load for feed in SMALL_DAILY_FEEDS), systems.load_imaging_star]
    return _run_steps_concurrently(
        inputs, warehouse, [(job, run_dates) for job in jobs]
    )


def close_week(inputs: Inputs, warehouse: Warehouse, today: date) -> int:
    """Run every weekly load due by ``today``, which can be any day of the week. A week is never closed early.

    The first call in a Monday-to-Sunday week also overwrites the staff and chart-audit tables.
    """
    append_steps = [(feed.load, DateRange(last=today)) for feed in WEEKLY_FEEDS]
    overwrite_steps = [
        (clinical.refresh_staff, today),
        (files.refresh_chart_audits, today),
    ]
    return _run_steps_concurrently(inputs, warehouse, append_steps + overwrite_steps)


def close_month(inputs: Inputs, warehouse: Warehouse, run_date: date) -> int:
    """Close the reporting month in stages: file ingestion, populations, facts, then indicators.

    The insurer sends member lists at the start of the month they cover, so those for the run date's month are also
    ingested. That month's populations are computed only if every site's list has arrived, otherwise by the next close.
    Jobs within a stage run concurrently, and a failure stops later stages. Returns the number of rows written.
    """
    period = reporting_period(run_date)
    ingest_range = DateRange(period, max(period, run_date))
    ingest_steps = (
        (roster_files.unpack_roster_archives, ingest_range),
        (files.load_member_marks, ingest_range),
        (files.MEMBER_HISTORY.load, ingest_range),
        (files.PROGRAM_VISITS.load, period),
        (systems.load_sick_leave, run_date),
    )
    rows_written = _run_steps_concurrently(
        inputs, warehouse, ingest_steps
    ) + roster_files.load_roster_members(inputs, warehouse, ingest_range)
    population_periods = (
        ingest_range
        if roster_files.all_sites_delivered(inputs, warehouse, period_of(run_date))
        else period
    )
    population_steps = (
        (roster_files.load_population_bands, population_periods),
        (roster_files.load_new_member_bands, period),
        (roster_files.load_dental_population, population_periods),
        (audit.refresh_denominators, run_date),
    )
    fact_steps = (
        (facts.load_demographics, period),
        (referrals.load_referrals, period),
        (dental.load_activity, period),
        (dental.load_finished_treatments, period),
    )
    indicator_steps = (
        (publish.publish_chronic_care, run_date),
        (prenatal.load_summary, period),
        (prenatal.load_ratio, run_date),
        (family_planning.load_cohort, run_date),
    )
    return rows_written + sum(
        _run_steps_concurrently(inputs, warehouse, stage)
        for stage in (population_steps, fact_steps, indicator_steps)
    )


def _run_steps_concurrently(
    inputs: Inputs, warehouse: Warehouse, steps: Iterable[tuple[Job, Dates]]
) -> int:
    def run_step(step: tuple[Job, Dates]) -> int:
        job, dates = step
        return job(inputs, warehouse, dates)

    return sum(map_concurrently(inputs.spark, run_step, steps))
