"""Feeds from the clinical systems and the insurer, which arrive as typed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caremill.concurrency import map_concurrently
from caremill.dates import ALL_DATES, Dates
from caremill.functions import numbers, times
from caremill.plans.feeds.feed import Feed
from caremill.plans.workforce.providers import ACTIVE_STATE
from caremill.runs import MONDAY, SUNDAY, Daily, Weekly
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

# Keyed weekly feeds read Sunday to Sunday to pick up late entries from the first Sunday. Deduplication by key keeps the
# overlapping day from loading twice; a feed without a key must read exactly seven days.
LAST_WEEK = Weekly(MONDAY, span=7, lag=1)
LAST_WEEK_FROM_SUNDAY = Weekly(MONDAY, span=8, lag=1)
THIS_WEEK_FROM_SUNDAY = Weekly(SUNDAY, span=8, lag=0)


def typed_encounters(encounters: DataFrame) -> DataFrame:
    """Add ``period`` and parse the age columns as integers where they contain only digits."""
    age_cols = {
        name: numbers.digits(name) for name in ("age_years", "age_months", "age_days")
    }
    return encounters.withColumns({"period": times.period_of("ts"), **age_cols})


def with_clock_times(dental_records: DataFrame) -> DataFrame:
    return dental_records.withColumns(
        {"starts": times.clock_text("starts_s"), "ends": times.clock_text("ends_s")}
    )


# Delivered services. Deduplicated by ID alone, so a day can be rerun to pick up late-arriving rows.
ENCOUNTERS = Feed(
    Table(
        "feed_encounters",
        """encounter_id bigint, period date, ts timestamp_ntz, order_no string, site_code string, member_id string,
        sex string, birth_date date, age_years int, age_months int, age_days int, provider_id string,
        provider_name string, service_code string, procedure_code string, diagnosis string, remark string,
        loaded_at timestamp_ntz""",
        Daily(),
        gated=False,
        partition_by="period",
    ),
    source=lambda inputs, _: inputs.encounters,
    shape=typed_encounters,
    time="loaded_at",
    key=("encounter_id",),
    unique=True,
)

# Authorized tests and referrals. A reprint within a month is a duplicate; a later one is a renewal.
AUTHORIZATIONS = Feed(
    Table(
        "feed_authorizations",
        """run_date date, authorization_no string, service_code string, member_id string, diagnosis string,
        printed_at timestamp_ntz, expires_at timestamp_ntz, referrer_id string, referrer_name string, quantity int,
        site_code string""",
        LAST_WEEK_FROM_SUNDAY,
    ),
    source=lambda inputs, _: inputs.authorizations.fillna(0, "quantity"),
    time="printed_at",
    key=("authorization_no", "service_code"),
    memory_months=1,
)

# Single-test lab results. Identical rows may be separate results, so there is no deduplication key and only the ledger
# check prevents duplicate loads.
LAB_RESULTS = Feed(
    Table(
        "feed_lab_results",
        """run_date date, order_no string, member_id string, test_name string, result string, unit string,
        ref_min string, ref_max string, pathology string, entered_at timestamp_ntz, validated_at timestamp_ntz,
        inserted_at timestamp_ntz, authorization_no string, provider_name string, remark string""",
        LAST_WEEK,
    ),
    source=lambda inputs, _: inputs.lab_results.filter(col("panel").isNull()),
    time="inserted_at",
)

# Hospital stays and emergency visits, which the insurer often resends in the following weeks.
ADMISSIONS = Feed(
    Table(
        "feed_admissions",
        """run_date date, member_id string, event_no string, admitted_at timestamp_ntz, discharged_at timestamp_ntz,
        diagnosis string, stay_days int, icu_days int, step_down_days int, loaded_at timestamp_ntz""",
        THIS_WEEK_FROM_SUNDAY,
    ),
    source=lambda inputs, _: inputs.hospital_events.filter(col("kind") == "admission"),
    shape=lambda df: df.fillna(0, ["stay_days", "icu_days", "step_down_days"]),
    time="loaded_at",
    key=("date(discharged_at)", "member_id", "event_no"),
    memory_months=1,
)

EMERGENCIES = Feed(
    Table(
        "feed_emergencies",
        "run_date date, member_id string, authorized_at timestamp_ntz, diagnosis string, loaded_at timestamp_ntz",
        THIS_WEEK_FROM_SUNDAY,
    ),
    source=lambda inputs, _: inputs.hospital_events.filter(col("kind") == "emergency"),
    time="loaded_at",
    key=("date(authorized_at)", "member_id", "diagnosis"),
    memory_months=1,
)


def _define_dental_feed(kind: str, key_col: str) -> Feed:
    schema = """kind string, run_date date, detail_id bigint, visit_key string, member_id string, provider_id string,
        visit_date date, site_code string, controlled string, procedure_code string, starts string, ends string"""
    return Feed(
        Table(f"dental_{kind}s", schema, LAST_WEEK_FROM_SUNDAY),
        source=lambda inputs, _: inputs.dental_records.filter(col("kind") == kind),
        shape=with_clock_times,
        time="visit_date",
        key=(key_col,),
    )


DENTAL_FEEDS = (
    _define_dental_feed("visit", "visit_key"),
    _define_dental_feed("procedure", "detail_id"),
)


def load_dental(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Load last week's dental visits and procedures into separate tables."""
    return sum(
        map_concurrently(
            inputs.spark,
            lambda feed: feed.load(inputs, warehouse, run_dates),
            DENTAL_FEEDS,
        )
    )


_STAFF_COLUMNS = """staff_id bigint, provider_id string, first_names string, last_names string, state string,
    site string, title string, hired_on date, left_on date, email string, children int, salary bigint"""
ACTIVE_STAFF = Table("staff_active", _STAFF_COLUMNS, Weekly())
HISTORICAL_STAFF = Table("staff_historical", _STAFF_COLUMNS, Weekly())


def refresh_staff(inputs: Inputs, warehouse: Warehouse, run_date: date) -> int:
    """Overwrite the active and historical staff tables once a week."""
    staff = inputs.staff.withColumn(
        "children", numbers.truncated_or_zero("children", "int")
    ).fillna(0, "salary")
    active_staff = staff.filter(col("state") == ACTIVE_STATE)
    return warehouse.replace(ACTIVE_STAFF, active_staff, run_date) + warehouse.replace(
        HISTORICAL_STAFF, staff, run_date
    )
