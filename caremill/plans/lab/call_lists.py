"""Daily lab result call lists for nurses, with the patient and ordering provider resolved from the stored invoice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, to_date, upper

from caremill.dates import ALL_DATES, DateRange, Dates, add_months, is_in_dates
from caremill.functions import times
from caremill.operators.joins import lookup, split_by_bloom_filter, splittable_join
from caremill.operators.picks import first_per_key, get_last_per_key
from caremill.plans.lab.followup import (
    ABNORMAL,
    NO_AUTHORIZATION,
    NORMAL,
    export_invoiced_days,
    get_reportable_results,
)
from caremill.plans.lab.invoice import LAB_INVOICE, load_lab_invoice
from caremill.plans.population import snapshots
from caremill.plans.workforce.providers import ACTIVE_STATE, EXTERNAL
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse
from caremill.storage.exports import ReportExport

CALL_LISTS = ReportExport(
    "lab_call_lists",
    """report_date date, pathology string, member_id string, first_name string, last_name string, mobile string,
    email string, order_no string, test_name string, result string, ref_min string, ref_max string,
    validated_at timestamp_ntz, entered_at timestamp_ntz, authorization_no string, provider_id string,
    provider_name string, provider_title string, provider_site string, provider_email string, role string""",
    folders=("report_date", "pathology"),
)

_ORDER_KEY = ["authorization_no", "member_id", "provider_id"]
_PROVIDER_COLUMNS = ["provider_name", "provider_title", "provider_site", "role"]
_REPORT_KEY = ["authorization_no", "report_date"]
_ROSTER_KEY = ["period", "member_id"]


def find_ordering_providers(results: DataFrame, invoice: DataFrame) -> DataFrame:
    """Return, per authorization and report date, each member and in-house provider with a recent order billed by then.

    Provider attributes come from the first matching line. Both sides are deduplicated to daily grain before the join.
    """
    in_house_lines = invoice.filter(
        (col("provider_site") != EXTERNAL)
        & (col("authorization_no") != NO_AUTHORIZATION)
    )
    dated_lines = in_house_lines.withColumn("entered_on", to_date("entered_at"))
    orders = first_per_key(
        dated_lines,
        [*_ORDER_KEY, "file_date", "entered_on"],
        ["line_id"],
        ["line_id", *_PROVIDER_COLUMNS],
    )
    in_lookback = (col("file_date") <= col("report_date")) & (
        col("entered_on") >= F.add_months("report_date", -1)
    )
    matches = splittable_join(
        orders, results.select(*_REPORT_KEY).distinct(), "authorization_no", "inner"
    ).filter(in_lookback)
    return first_per_key(
        matches, [*_ORDER_KEY, "report_date"], "line_id", _PROVIDER_COLUMNS
    )


def build_call_lists(
    inputs: Inputs,
    warehouse: Warehouse,
    invoice: DataFrame,
    days: DateRange,
    pathologies: Sequence[str],
) -> DataFrame:
    """Return the results validated on ``days``, with one row per enrolled member and provider matched in ``invoice``.

    Orders are materialised first, so that only their members' contact details are shuffled rather than entire rosters.
    """
    results = get_reportable_results(
        inputs.lab_results.filter(days.covers("validated_at")),
        pathologies,
        "entered_at",
    )
    roster_periods = snapshots.list_effective_rosters(inputs.members, days)
    effective_period = snapshots.effective_roster_period(
        roster_periods, times.period_of("report_date")
    )
    orders, _ = warehouse.save(
        find_ordering_providers(results, invoice).withColumn("period", effective_period)
    )

    members = inputs.members.filter(is_in_dates("period", roster_periods)).withColumn(
        "email", upper("email")
    )
    candidate_members, _ = split_by_bloom_filter(members, orders, _ROSTER_KEY)
    contacts = snapshots.current_listings(
        candidate_members, ["first_name", "last_name", "mobile", "email"]
    )
    active_staff = inputs.staff.filter(col("state") == ACTIVE_STATE).withColumnRenamed(
        "email", "provider_email"
    )

    orders = splittable_join(orders, contacts, _ROSTER_KEY, "inner")
    orders = lookup(
        orders,
        get_last_per_key(active_staff, "provider_id", "staff_id", ["provider_email"]),
        "provider_id",
    )
    return splittable_join(results, orders, _REPORT_KEY, "inner").select(
        *CALL_LISTS.schema.names
    )


def export_call_lists(
    inputs: Inputs,
    warehouse: Warehouse,
    run_dates: Dates = ALL_DATES,
    pathologies: Sequence[str] = (ABNORMAL, NORMAL),
) -> DataFrame:
    """Load the invoice for the run dates, then export the call lists for the day before each. Return all rows found."""
    load_lab_invoice(inputs, warehouse, run_dates)
    days = DateRange.of(run_dates).shifted(-1)
    lookback_range = DateRange(days.first).map(lambda day: add_months(day, -1))
    stored_invoice = warehouse.primary.read(LAB_INVOICE).filter(
        lookback_range.covers("entered_at")
    )
    invoice = stored_invoice.withColumn(
        "file_date", date_sub("run_date", LAB_INVOICE.cadence.lag)
    )
    return export_invoiced_days(
        warehouse,
        CALL_LISTS,
        build_call_lists(inputs, warehouse, invoice, days, pathologies),
        days,
    )
