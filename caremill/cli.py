"""Run one job from the command line, for a scheduler to call."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from caremill.dates import DateRange, Dates, month_end, period_of, reporting_period
from caremill.plans.chronic import cohort_files, publish
from caremill.plans.closes import jobs as closes
from caremill.plans.closes import marts
from caremill.plans.dental import facts as dental
from caremill.plans.encounters import audit, facts, referrals, roster_audit
from caremill.plans.feeds import catch_up, clinical, files, systems
from caremill.plans.forecasts import demand, hospital_risk
from caremill.plans.intake import completeness, mail
from caremill.plans.lab import (
    billing_files,
    call_lists,
    followup,
    invoice,
    price_review,
)
from caremill.plans.maternal import family_planning, prenatal
from caremill.plans.population import roster_files
from caremill.plans.scratch import Job
from caremill.session import build_session
from caremill.sources import landed
from caremill.sources.inputs import Inputs
from caremill.storage import JdbcStore, Warehouse

RANGE_JOBS: dict[str, Job] = {
    "daily_close": closes.close_day,
    "feed_daily_close": closes.close_small_feeds,
    "feed_encounters": clinical.ENCOUNTERS.load,
    "feed_authorizations": clinical.AUTHORIZATIONS.load,
    "feed_lab_results": clinical.LAB_RESULTS.load,
    "feed_admissions": clinical.ADMISSIONS.load,
    "feed_emergencies": clinical.EMERGENCIES.load,
    "feed_dental": clinical.load_dental,
    "feed_cytology": systems.CYTOLOGY.load,
    "feed_queue_tickets": systems.QUEUE_TICKETS.load,
    "feed_payments": systems.load_payments,
    "feed_payments_unkeyed": partial(systems.load_payments, check_keys=False),
    "feed_invoices": systems.INVOICES.load,
    "feed_imaging_star": systems.load_imaging_star,
    "feed_sick_leave": systems.load_sick_leave,
    "feed_member_marks": files.load_member_marks,
    "feed_member_history": files.MEMBER_HISTORY.load,
    "feed_appointments": files.APPOINTMENTS.load,
    "expected_deliveries": mail.detect_deliveries,
    "complete_rosters": completeness.publish_complete_rosters,
    "roster_archives": roster_files.unpack_roster_archives,
    "roster_members": roster_files.load_roster_members,
    "population_bands": roster_files.load_population_bands,
    "dental_population": roster_files.load_dental_population,
    "encounter_audit": audit.load_encounter_audit,
    "refresh_denominators": audit.refresh_denominators,
    "diagnosis_facts": facts.load_diagnosis_facts,
    "lab_invoice": invoice.load_lab_invoice,
    "lab_followup_abnormal": partial(
        followup.export_reports, pathologies=[followup.ABNORMAL]
    ),
    "lab_followup_normal": partial(
        followup.export_reports, pathologies=[followup.NORMAL]
    ),
    "lab_billing": billing_files.load_billing,
    "lab_call_lists_abnormal": partial(
        call_lists.export_call_lists, pathologies=[followup.ABNORMAL]
    ),
    "lab_call_lists_normal": partial(
        call_lists.export_call_lists, pathologies=[followup.NORMAL]
    ),
    "lab_week_export": price_review.export_week,
    "lab_price_correction": lambda inputs, warehouse, _: price_review.apply_price_corrections(
        inputs, warehouse
    ),
    "diabetic_cohorts": cohort_files.save_cohorts,
}

# These jobs take reporting periods, which the CLI derives from the run dates.
PERIOD_JOBS: dict[str, Job] = {
    "feed_program_visits": files.PROGRAM_VISITS.load,
    "encounter_demographics": facts.load_demographics,
    "referral_facts": referrals.load_referrals,
    "prenatal_summary": prenatal.load_summary,
    "dental_activity": dental.load_activity,
    "dental_controlled": dental.load_finished_treatments,
}

SINGLE_DATE_JOBS: dict[str, Job] = {
    "weekly_close": closes.close_week,
    "audit_marts": marts.build_marts,
    "roster_audit": roster_audit.audit_day,
    "monthly_close": closes.close_month,
    "feed_staff": clinical.refresh_staff,
    "feed_chart_audits": files.refresh_chart_audits,
    "encounter_arrivals": catch_up.load_new_arrivals,
    "new_member_bands": roster_files.load_new_member_bands,
    "prenatal_ratio": prenatal.load_ratio,
    "family_planning_cohort": family_planning.load_cohort,
    "chronic_care": publish.publish_chronic_care,
    "hospital_risk": hospital_risk.rank_members,
    "visit_forecast": demand.forecast_month,
}

JOBS = RANGE_JOBS | PERIOD_JOBS | SINGLE_DATE_JOBS

# These jobs must run after month end: once a reporting month is written, the ledger blocks further loads for it.
PREVIOUS_PERIOD_JOBS = {
    *PERIOD_JOBS,
    "feed_sick_leave",
    "monthly_close",
    "audit_marts",
    "prenatal_ratio",
    "chronic_care",
}


def _parse_period(text: str) -> date:
    return period_of(date.fromisoformat(f"{text}-01"))


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="caremill", description=__doc__)
    parser.add_argument(
        "job", choices=sorted(JOBS), metavar="JOB", help=", ".join(sorted(JOBS))
    )
    parser.add_argument(
        "--inputs",
        required=True,
        metavar="FOLDER",
        help="holds the source tables as NAME.parquet",
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="receives tables, ledger and exports",
    )
    parser.add_argument(
        "--landed",
        metavar="FOLDER",
        help="a tree of delivered files, instead of landed_files.parquet",
    )
    date_group = parser.add_mutually_exclusive_group(required=True)
    date_group.add_argument(
        "--date",
        type=date.fromisoformat,
        metavar="DAY",
        help="make the run of this day",
    )
    date_group.add_argument(
        "--range",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="make all its runs",
    )
    date_group.add_argument(
        "--period",
        type=_parse_period,
        metavar="YYYY-MM",
        help=f"a month to load: {', '.join(PERIOD_JOBS)}",
    )
    parser.add_argument(
        "--call", metavar="NAME", help="marks the ledger entries of this invocation"
    )
    args = parser.parse_args(argv)
    if args.period and args.job not in PERIOD_JOBS:
        parser.error(f"{args.job} takes run dates, not --period")
    end_date = args.range[1] if args.range else args.date
    if (
        end_date
        and args.job in PREVIOUS_PERIOD_JOBS
        and month_end(reporting_period(end_date)) >= end_date
    ):
        parser.error(
            f"a run on {end_date} would close {end_date:%Y-%m} before it has ended; run by the 15th of the next month"
        )
    if args.range and args.job in SINGLE_DATE_JOBS:
        parser.error(f"{args.job} takes --date, not --range")
    if args.range and args.range[0] > args.range[1]:
        parser.error("the range ends before it starts")
    return args


def dates_for_job(args: argparse.Namespace) -> Dates:
    if args.period:
        return args.period
    run_dates = args.date or DateRange(*args.range)
    return (
        DateRange.of(run_dates).map(reporting_period)
        if args.job in PERIOD_JOBS
        else run_dates
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caremill").setLevel(logging.INFO)
    spark = build_session()
    overrides = (
        {"landed_files": landed.read_folder(spark, args.landed)} if args.landed else {}
    )
    inputs = Inputs(spark, args.inputs, **overrides)
    warehouse = Warehouse(spark, args.warehouse, JdbcStore.configured(spark))
    if args.call:
        warehouse = warehouse.in_call(args.call)
    JOBS[args.job](inputs, warehouse, dates_for_job(args))
