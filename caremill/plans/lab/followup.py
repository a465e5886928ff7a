"""Daily lab result reports, with the contact details a nurse needs for the member and the ordering provider."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exists,
    explode,
    to_date,
    upper,
    when,
)

from caremill.dates import (
    ALL_DATES,
    DateRange,
    Dates,
    add_days,
    add_months,
    is_in_dates,
)
from caremill.functions import times
from caremill.operators.components import CheckpointFn
from caremill.operators.joins import split_by_bloom_filter, splittable_join
from caremill.plans.lab.invoice import LAB_INVOICE
from caremill.plans.population import snapshots
from caremill.plans.workforce.providers import (
    ACTIVE_STATE,
    EXTERNAL,
    build_provider_profiles,
)
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse
from caremill.storage.exports import ReportExport

log = logging.getLogger(__name__)

ABNORMAL, NORMAL = "true", "false"

# The lab's sentinel values for a result sent as an attachment, a missing reference range and a missing authorization.
NO_RESULT = "MEMO"
NO_RANGE = "undefined"
NO_AUTHORIZATION = "1"

FOLLOWUP_REPORT = ReportExport(
    "lab_followup",
    """report_date date, pathology string, order_no string, authorization_no string, test_name string, result string,
    ref_min string, ref_max string, validated_at timestamp_ntz, member_id string, mobile string, email string,
    provider_id string, provider_site string, provider_title string, provider_email string""",
    folders=("report_date", "pathology"),
)

_RESULT_COLUMNS = (
    "pathology",
    "order_no",
    "authorization_no",
    "test_name",
    "result",
    "ref_min",
    "ref_max",
    "validated_at",
)
_REPORT_KEY = ["month", "authorization_no"]
_ROSTER_KEY = ["period", "member_id"]


def get_reportable_results(
    lab_results: DataFrame, pathologies: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return distinct results from both feeds that have a value and a reference range, adding ``report_date``."""
    invalid_pathologies = set(pathologies) - {ABNORMAL, NORMAL}
    if invalid_pathologies:
        raise ValueError(
            f"pathology is {ABNORMAL!r} or {NORMAL!r}, not {sorted(invalid_pathologies)}"
        )
    is_valid = (
        (col("result") != NO_RESULT)
        & (col("ref_min") != NO_RANGE)
        & col("validated_at").isNotNull()
    )
    is_in_scope = col("pathology").isin(*pathologies) & (
        col("authorization_no") != NO_AUTHORIZATION
    )
    results = (
        lab_results.filter(is_valid & is_in_scope)
        .select(*_RESULT_COLUMNS, *extra_columns)
        .distinct()
    )
    return results.withColumn("report_date", to_date("validated_at"))


def find_followup_orders(
    lab_lines: DataFrame,
    members: DataFrame,
    staff: DataFrame,
    days: DateRange,
    results: DataFrame,
) -> DataFrame:
    """Return the billing dates per report ``month``, authorization, enrolled member and in-house provider.

    An order has one line per test and one result per value. To limit join fan-out, the lines are filtered and
    aggregated first, and keyed by the two report months they can match. To reduce the shuffle, Bloom filters
    restrict the lines to the months and authorizations in ``results``, and the rosters to the members on those
    lines.
    """
    billed_lines = lab_lines.filter(
        days.map(lambda day: add_months(day, -1), lambda day: day).covers("file_date")
    )
    billing_month = times.period_of("file_date")
    monthly_lines = billed_lines.withColumn(
        "month", explode(array(billing_month, F.add_months(billing_month, 1)))
    )
    candidate_lines, _ = split_by_bloom_filter(
        monthly_lines.filter(days.whole_months().covers("month")), results, _REPORT_KEY
    )
    orders = candidate_lines.groupBy(*_REPORT_KEY, "member_id", "provider_id").agg(
        collect_set("file_date").alias("billed_on")
    )
    work_email = when(
        col("provider_state") == ACTIVE_STATE, col("provider_email")
    ).alias("provider_email")
    in_house_profiles = build_provider_profiles(staff).filter(
        col("provider_site") != EXTERNAL
    )
    providers = in_house_profiles.select(
        "provider_id", "provider_site", "provider_title", work_email
    )
    roster_periods = snapshots.list_effective_rosters(members, days)
    effective_period = snapshots.effective_roster_period(roster_periods, col("month"))
    candidate_members, _ = split_by_bloom_filter(
        members.filter(is_in_dates("period", roster_periods)),
        candidate_lines.withColumn("period", effective_period),
        _ROSTER_KEY,
    )
    member_contacts = snapshots.current_listings(candidate_members, ["mobile", "email"])
    provider_orders = splittable_join(
        orders, providers, "provider_id", "inner"
    ).withColumn("period", effective_period)
    return splittable_join(
        provider_orders,
        member_contacts.withColumn("email", upper("email")),
        _ROSTER_KEY,
        "inner",
    )


def reports(
    lab_results: DataFrame,
    lab_lines: DataFrame,
    members: DataFrame,
    staff: DataFrame,
    days: DateRange = ALL_DATES,
    pathologies: Sequence[str] = (ABNORMAL, NORMAL),
    checkpoint_fn: CheckpointFn | None = None,
) -> DataFrame:
    """Return results validated on ``days`` that an in-house provider ordered for an enrolled member within a month.

    The orders are used twice: to pre-filter the results and to join to them. Pass ``checkpoint_fn`` to compute them
    only once.
    """
    validated_results = lab_results.filter(days.covers("validated_at")).withColumn(
        "month", times.period_of("validated_at")
    )
    orders = find_followup_orders(
        lab_lines,
        members,
        staff,
        days,
        get_reportable_results(validated_results, pathologies, "month"),
    )
    if checkpoint_fn:
        orders, _ = checkpoint_fn(orders)
    candidate_results, _ = split_by_bloom_filter(validated_results, orders, _REPORT_KEY)
    reportable_results = get_reportable_results(
        candidate_results, pathologies
    ).withColumn("month", times.period_of("report_date"))
    is_recently_billed = exists(
        "billed_on",
        lambda day: day.between(F.add_months("report_date", -1), col("report_date")),
    )
    matched_results = splittable_join(
        reportable_results, orders, _REPORT_KEY, "inner"
    ).filter(is_recently_billed)
    return matched_results.select(*FOLLOWUP_REPORT.schema.names)


def export_reports(
    inputs: Inputs,
    warehouse: Warehouse,
    run_dates: Dates = ALL_DATES,
    pathologies: Sequence[str] = (ABNORMAL, NORMAL),
) -> DataFrame:
    """Export the reports for the day before each run date, if that day is invoiced, and return the exported rows."""
    days = DateRange.of(run_dates).shifted(-1)
    report_rows = reports(
        inputs.lab_results,
        inputs.lab_lines,
        inputs.members,
        inputs.staff,
        days,
        pathologies,
        warehouse.save,
    )
    return (
        export_invoiced_days(warehouse, FOLLOWUP_REPORT, report_rows, days)
        .filter("exported")
        .drop("exported")
    )


def export_invoiced_days(
    warehouse: Warehouse, export: ReportExport, rows: DataFrame, days: DateRange
) -> DataFrame:
    """Export the report rows for the invoiced ``days``, and return all rows with an ``exported`` flag.

    A day is exported only once its lab invoice is in the ledger, since its orders are incomplete until then. Pending
    days are logged and counted by :func:`count_unexported_rows`. No report is written for a day without rows.
    """
    invoice_run_dates = warehouse.ledger.run_dates(
        LAB_INVOICE.name, warehouse.primary.name, days.shifted(1)
    )
    is_invoiced = is_in_dates(
        "report_date", (add_days(run_date, -1) for run_date in invoice_run_dates)
    )
    rows, _ = warehouse.save(rows.withColumn("exported", is_invoiced))
    export.write_and_check(warehouse.exports, rows.filter("exported"))
    if unexported_counts := count_unexported_rows(rows).collect():
        summary = ", ".join(f"{day} ({count} rows)" for day, count in unexported_counts)
        log.warning(
            "%s: held back until the lab invoice is loaded: %s", export.name, summary
        )
    return rows


def count_unexported_rows(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``report_date`` that was not exported."""
    unexported_rows = rows.filter(~col("exported"))
    return (
        unexported_rows.groupBy("report_date")
        .agg(F.count("*").alias("row_count"))
        .sort("report_date")
    )
