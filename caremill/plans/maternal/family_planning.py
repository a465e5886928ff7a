"""The family planning cohort for nurse outreach: young women, and women for whom pregnancy is high risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caremill.dates import DateRange, add_months, month_end, reporting_period
from caremill.functions.base import any_of
from caremill.functions.times import iso_timestamp
from caremill.operators.joins import splittable_join
from caremill.operators.stacking import union_by_name
from caremill.plans.population.snapshots import get_roster_snapshot
from caremill.runs import Monthly
from caremill.sources.inputs import Inputs
from caremill.sources.payloads import PayloadSchema, as_text
from caremill.storage import Table, Warehouse

YOUNGEST = 14
OLDEST = 49
ALWAYS_INCLUDED_UP_TO = 18

# Risk flags that qualify a woman over 18 for the cohort.
RISK_MARKS = (
    "chronic",
    "hypertension",
    "diabetes",
    "renal",
    "autoimmune",
    "coagulation",
    "copd",
    "cervical_cancer",
    "breast_cancer",
    "rce",
    "suspected_abuse",
)
# The ICD-10 codes (epilepsy) that the programme classifies as mental health.
MENTAL_HEALTH_DIAGNOSES = (
    "G400",
    "G401",
    "G402",
    "G403",
    "G404",
    "G405",
    "G406",
    "G409",
)
NURSE_TITLE = "ENFERMERA ASISTENCIAL"
# A partner's vasectomy is recorded on the inactive list, but does not end the follow-up.
EXEMPT_INACTIVE_REASON = "Vasectomia"

INACTIVE_LIST = PayloadSchema(
    "planning_inactive", {"member_id": as_text, "reason": as_text}
)
CONTACT_LIST = PayloadSchema(
    "planning_contact", {"member_id": as_text, "contacted_at": iso_timestamp}
)

FAMILY_PLANNING_COHORT = Table(
    "family_planning_cohort",
    """member_id string, period date, first_name string, last_name string, age int, site_code string, phone string,
    mobile string, mental_health int, last_nurse_visit timestamp_ntz, inactive int, managed int""",
    Monthly(),
    mirrored=True,
)

_FLAG_COLUMNS = ("mental_health", "inactive", "managed")


def build_cohort(
    members: DataFrame,
    encounters: DataFrame,
    staff: DataFrame,
    feed_records: DataFrame,
    period: date,
) -> DataFrame:
    """Build the period's cohort, with each woman's last nurse visit and whether she is inactive or already contacted."""
    member_columns = ["first_name", "last_name", "age", "site_code", "phone", "mobile"]
    roster = get_roster_snapshot(members, period, [*member_columns, "sex", *RISK_MARKS])
    women = roster.filter((col("sex") == "F") & col("age").between(YOUNGEST, OLDEST))
    women_with_history = women.join(
        _aggregate_member_history(encounters, staff, feed_records, period),
        "member_id",
        "left",
    ).fillna(0, _FLAG_COLUMNS)
    is_at_risk = any_of(col(flag) == 1 for flag in ("mental_health", *RISK_MARKS))
    cohort = women_with_history.filter(
        (col("age") <= ALWAYS_INCLUDED_UP_TO) | is_at_risk
    )
    return cohort.select(
        "member_id", "period", *member_columns, "last_nurse_visit", *_FLAG_COLUMNS
    )


def _aggregate_member_history(
    encounters: DataFrame, staff: DataFrame, feed_records: DataFrame, period: date
) -> DataFrame:
    """Aggregate the flags and last nurse visit per member. The four sources are unioned so that they share one shuffle."""
    female_encounters = encounters.filter(col("sex") == "F")
    nurses = staff.filter(col("title") == NURSE_TITLE).select("provider_id").distinct()
    nurse_visits = splittable_join(
        female_encounters.filter(col("ts") > add_months(period, -12)),
        nurses,
        "provider_id",
        "left_semi",
    )
    rows_by_flag = {
        "mental_health": female_encounters.filter(
            col("diagnosis").isin(*MENTAL_HEALTH_DIAGNOSES)
        ),
        "inactive": INACTIVE_LIST.read(feed_records).filter(
            col("reason") != EXEMPT_INACTIVE_REASON
        ),
        "managed": CONTACT_LIST.read(feed_records).filter(
            DateRange(period, month_end(period)).covers("contacted_at")
        ),
    }
    history_dfs = [
        rows.select("member_id", lit(1).alias(name))
        for name, rows in rows_by_flag.items()
    ]
    history_dfs.append(
        nurse_visits.select("member_id", col("ts").alias("last_nurse_visit"))
    )
    aggregations = (
        F.max(name).alias(name) for name in ("last_nurse_visit", *_FLAG_COLUMNS)
    )
    return union_by_name(history_dfs).groupBy("member_id").agg(*aggregations)


def load_cohort(inputs: Inputs, warehouse: Warehouse, run_date: date) -> int:
    """Append the reporting month's cohort to both stores."""
    period = reporting_period(run_date)
    runs = warehouse.due(FAMILY_PLANNING_COHORT, period)
    if not runs:
        return 0
    cohort = build_cohort(
        inputs.members, inputs.encounters, inputs.staff, inputs.feed_records, period
    )
    return warehouse.append(FAMILY_PLANNING_COHORT, runs.take(cohort, "period"))
