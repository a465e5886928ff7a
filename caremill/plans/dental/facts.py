"""The two monthly dental fact tables. ``visit_key`` has the format ``provider-site-member-yyyy-MM-dd-suffix``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    bit_count,
    bit_or,
    call_function,
    col,
    dayofmonth,
    explode,
    get,
    lit,
    split,
    when,
    year,
)

from caremill.dates import ALL_DATES, DateRange, Dates
from caremill.functions import numbers, text, times
from caremill.functions.base import evaluate_once
from caremill.functions.codes import is_real_member
from caremill.operators.joins import lookup
from caremill.operators.picks import get_last_per_key
from caremill.plans.feeds.clinical import with_clock_times
from caremill.plans.population.bands import DENTAL_BANDS, band_columns_ddl
from caremill.plans.population.denominators import site_populations, add_populations
from caremill.plans.population.snapshots import current_listings
from caremill.plans.workforce.providers import ACTIVE_STATE, build_provider_profiles
from caremill.runs import Monthly
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.sources.payloads import PayloadSchema, as_text
from caremill.storage import Table, Warehouse

DENTAL_ACTIVITY = Table(
    "dental_activity",
    f"""detail_id bigint, period date, visit_key string, member_id string, provider_id string, visit_date date,
    procedure_code string, starts string, ends string, hours double, site_code string, age int,
    site_population bigint, {band_columns_ddl(DENTAL_BANDS)}""",
    Monthly(),
    mirrored=True,
    partition_by="period",
    clustered=True,
)
DENTAL_CONTROLLED = Table(
    "dental_controlled",
    """period date, visit_key string, member_id string, provider_id string, provider_name string,
    provider_title string, visit_date date, site_code string, visit_days bigint""",
    Monthly(),
    mirrored=True,
)

CLINIC_HOURS = PayloadSchema(
    "clinic_hours",
    {
        "provider_id": as_text,
        "year": numbers.decimal_number,
        "month": numbers.decimal_number,
        "hours": numbers.decimal_number,
    },
)

# Placeholder member ID that the dental system uses for chair time booked without a patient.
NO_PATIENT_ID = "0"
# A treatment's visits are counted over its completion month and this many preceding months.
TREATMENT_LOOKBACK_MONTHS = 2


def _filter_patient_records(dental_records: DataFrame, kind: str) -> DataFrame:
    patient_records = dental_records.filter(
        (col("kind") == kind) & ~col("member_id").eqNullSafe(NO_PATIENT_ID)
    )
    return patient_records.filter(col("visit_date").isNotNull()).withColumn(
        "period", times.period_of("visit_date")
    )


def build_dental_activity(
    dental_records: DataFrame,
    members: DataFrame,
    feed_records: DataFrame,
    codebook: Codebook,
) -> DataFrame:
    """Enrich each procedure with the provider's clinic hours, the member's site and age, and the site's populations.

    If the member is not enrolled at a main site that month, the site falls back to the one in the visit key.
    """
    procedures = with_clock_times(
        _filter_patient_records(dental_records, "procedure")
    ).drop("site_code")
    clinic_hours = get_last_per_key(
        CLINIC_HOURS.read(feed_records),
        ["provider_id", "year", "month"],
        "record_id",
        ["hours"],
    )
    with_year_month = procedures.withColumns(
        {"year": year("period"), "month": F.month("period")}
    )
    with_hours = lookup(with_year_month, clinic_hours, ["provider_id", "year", "month"])

    with_enrollment = lookup(
        with_hours,
        current_listings(members, ["site_code", "age"]),
        ["period", "member_id"],
        {"age": 0},
    )
    site_code = when(col("is_main"), col("site_code")).otherwise(
        text.digits_after_hyphen("visit_key")
    )
    with_site = (
        codebook.with_site(with_enrollment, "is_main")
        .withColumn("site_code", site_code)
        .drop("year", "month", "is_main")
    )
    members_with_id = members.filter(col("member_id").isNotNull())
    return add_populations(
        with_site, site_populations(members_with_id, codebook, DENTAL_BANDS)
    ).drop("overall_population")


def visit_days(dental_records: DataFrame, periods: DateRange = ALL_DATES) -> DataFrame:
    """Count distinct procedure days per member and period, over that month and the preceding lookback months.

    The member ID and date are parsed from the visit key. Each monthly count is exploded to every period whose
    lookback window includes it and then summed, which avoids a range join.
    """
    key_parts = dental_records.filter(col("kind") == "procedure").select(
        evaluate_once(split("visit_key", "-")).alias("pieces")
    )
    visit_date = times.iso_date(array_join(F.slice("pieces", 4, 3), "-"))
    parsed_visits = key_parts.select(
        get("pieces", 2).alias("member_id"), evaluate_once(visit_date).alias("day")
    )
    valid_visits = parsed_visits.filter(
        is_real_member("member_id")
        & periods.whole_months(TREATMENT_LOOKBACK_MONTHS).covers("day")
    )
    # Encode each month's days as a bitmask so that counting distinct days needs no extra shuffle.
    day_bitmask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), dayofmonth("day"))
    )
    month = times.period_of("day").alias("month")
    monthly_counts = valid_visits.groupBy("member_id", month).agg(
        bit_count(day_bitmask).alias("days")
    )
    target_periods = array(
        *(
            add_months("month", offset)
            for offset in range(TREATMENT_LOOKBACK_MONTHS + 1)
        )
    )
    exploded_counts = monthly_counts.select(
        "member_id", explode(target_periods).alias("period"), "days"
    )
    counts_in_range = exploded_counts.filter(periods.whole_months().covers("period"))
    return counts_in_range.groupBy("member_id", "period").agg(
        F.sum("days").alias("visit_days")
    )


def build_completed_treatments(
    dental_records: DataFrame, member_visit_days: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return visits that complete a treatment, with the member's :func:`visit_days` and active providers' details."""
    completion_visits = _filter_patient_records(dental_records, "visit").filter(
        col("controlled") == "1"
    )
    valid_visits = completion_visits.filter(~col("provider_id").eqNullSafe(""))
    active_providers = build_provider_profiles(
        staff.filter(col("state") == ACTIVE_STATE)
    ).select(
        "provider_id",
        col("provider_full_name").alias("provider_name"),
        "provider_title",
    )
    with_provider = lookup(
        valid_visits,
        active_providers,
        "provider_id",
        {"provider_name": "", "provider_title": ""},
    )
    return lookup(
        with_provider, member_visit_days, ["member_id", "period"], {"visit_days": 0}
    )


def load_activity(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Append each month's dental procedures to both stores."""
    runs = warehouse.due(DENTAL_ACTIVITY, periods)
    if not runs:
        return 0
    members = inputs.members.filter(runs.days.covers("period"))
    facts = build_dental_activity(
        runs.take(inputs.dental_records, "visit_date"),
        members,
        inputs.feed_records,
        inputs.codebook,
    )
    return warehouse.append(DENTAL_ACTIVITY, facts)


def load_finished_treatments(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Append each month's completed treatments to both stores."""
    runs = warehouse.due(DENTAL_CONTROLLED, periods)
    if not runs:
        return 0
    member_visit_days = visit_days(inputs.dental_records, runs.days)
    facts = build_completed_treatments(
        runs.take(inputs.dental_records, "visit_date"), member_visit_days, inputs.staff
    )
    return warehouse.append(DENTAL_CONTROLLED, facts)
