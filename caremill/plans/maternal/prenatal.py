"""Prenatal care metrics: intakes and follow-up visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exists,
    lit,
    to_date,
    try_divide,
)

from caremill.dates import ALL_DATES, DateRange, Dates, reporting_period
from caremill.functions import times
from caremill.functions.base import or_default
from caremill.functions.codes import is_real_member
from caremill.operators.joins import lookup
from caremill.operators.picks import first_per_key
from caremill.plans.encounters import visits
from caremill.runs import Monthly
from caremill.sources.codebook import ALL_SITES, Codebook, add_all_sites_totals
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

# The service codes of the prenatal programmes: intake and follow-up, each in person and remote.
INTAKE_CODES = {"IngresoCPR": ("70100",), "IngresoCPR Telemedicina": ("7000075",)}
FOLLOW_UP_CODES = {"ControlCPR": ("70101",), "ControlCPR Telemedicina": ("7000076",)}
# Obstetric consultations, which also indicate that a member is pregnant.
OBSTETRICS = {"Obstetricia": ("50380", "50382", "7000077")}

PREGNANCY_TEST_NAME = "PRUEBA INMUNOLÓGICA DE EMBARAZO (HCG Cualitativa)"
POSITIVE_RESULT = "POSITIVO"
PREGNANCY_MONTHS = 9
INTAKE_WINDOW_DAYS = 84

PRENATAL_SUMMARY = Table(
    "prenatal_summary",
    "period date, site_code string, service_code string, programme string, visits bigint",
    Monthly(),
    mirrored=True,
)
PRENATAL_RATIO = Table(
    "prenatal_ratio",
    "period date, site_code string, visits bigint, intakes bigint, ratio double",
    Monthly(),
    mirrored=True,
)


def _filter_prenatal_visits(encounters: DataFrame) -> DataFrame:
    return visits.filter_by_service_codes(
        visits.filter_dated_encounters(encounters),
        INTAKE_CODES | FOLLOW_UP_CODES,
        "programme",
    )


def summarize_visits(encounters: DataFrame, codebook: Codebook) -> DataFrame:
    """Count prenatal visits per month, site and programme, with a subtotal across sites."""
    keys = ["period", "service_code", "programme"]
    site_counts = (
        _filter_prenatal_visits(encounters)
        .groupBy(*keys, "site_code")
        .agg(count("member_id").alias("visits"))
    )
    return add_all_sites_totals(codebook.at_sites(site_counts), keys)


def get_ratio_window(period: date) -> DateRange:
    """Return the ``PREGNANCY_MONTHS``-month window that ends with ``period``."""
    return DateRange.of(period).whole_months(months_before=PREGNANCY_MONTHS - 1)


def compute_visits_per_intake(
    encounters: DataFrame, codebook: Codebook, period: date
) -> DataFrame:
    """Divide all prenatal visits by intake visits over the pregnancy window. The all-sites row is a ratio of sums."""
    site_counts = (
        _filter_prenatal_visits(
            encounters.filter(get_ratio_window(period).covers("ts"))
        )
        .groupBy("site_code")
        .agg(
            count("*").alias("visits"),
            count_if(col("programme").isin(*INTAKE_CODES)).alias("intakes"),
        )
    )
    report = codebook.site_report(site_counts, []).filter(
        (col("visits") > 0) | (col("site_code") == ALL_SITES)
    )
    return report.withColumns(
        {"period": lit(period), "ratio": try_divide("visits", "intakes")}
    )


def count_first_visits_per_site(maternity_visits: DataFrame) -> DataFrame:
    """Count ``patients`` per month and site. Each member is counted once a month, at the site of their first visit."""
    member_visits = visits.filter_dated_encounters(maternity_visits).filter(
        col("member_id").isNotNull()
    )
    first_visits = first_per_key(
        member_visits, ["period", "member_id"], ["ts", "encounter_id"], ["site_code"]
    )
    return first_visits.groupBy("period", "site_code").agg(count("*").alias("patients"))


def count_maternity_patients(encounters: DataFrame, codebook: Codebook) -> DataFrame:
    """Apply :func:`count_first_visits_per_site` to prenatal and obstetric visits, per configured site and in total."""
    maternity_visits = visits.filter_by_service_codes(
        encounters, INTAKE_CODES | FOLLOW_UP_CODES | OBSTETRICS, "programme"
    )
    return add_all_sites_totals(
        codebook.at_sites(count_first_visits_per_site(maternity_visits)), ["period"]
    )


def filter_positive_tests(lab_results: DataFrame) -> DataFrame:
    """Return positive pregnancy tests with their month, to identify members who should start prenatal care."""
    non_panel_results = lab_results.filter(
        col("panel").isNull() & col("validated_at").isNotNull()
    )
    positive_tests = non_panel_results.filter(
        (col("test_name") == PREGNANCY_TEST_NAME) & (col("result") == POSITIVE_RESULT)
    )
    period = times.period_of("validated_at").alias("period")
    return positive_tests.select(
        period,
        "order_no",
        "member_id",
        "test_name",
        "result",
        "validated_at",
        "provider_name",
    )


def match_tests_to_intakes(lab_results: DataFrame, encounters: DataFrame) -> DataFrame:
    """Match each member's first positive test of a month to their next prenatal intake within ``INTAKE_WINDOW_DAYS``.

    A member with an intake up to that many days *before* the test is ``already_in_care``. Those with neither are
    ``to_call``. Distinct intake dates are collected per member, which avoids a many-to-many join of tests and visits.
    """
    positive_tests = filter_positive_tests(lab_results).filter(
        is_real_member("member_id")
    )
    first_tests = positive_tests.groupBy("period", "member_id").agg(
        to_date(F.min("validated_at")).alias("tested_on")
    )
    intakes = visits.filter_by_service_codes(encounters, INTAKE_CODES, "programme")
    intake_days = intakes.groupBy("member_id").agg(
        collect_set(to_date("ts")).alias("intake_days")
    )
    intakes_in_window = F.filter(
        "intake_days",
        lambda day: datediff(day, "tested_on").between(0, INTAKE_WINDOW_DAYS),
    )
    tests_with_intake = lookup(first_tests, intake_days, "member_id").withColumn(
        "intake_on", array_min(intakes_in_window)
    )
    has_prior_intake = exists(
        "intake_days",
        lambda day: datediff("tested_on", day).between(1, INTAKE_WINDOW_DAYS),
    )
    status_columns = {
        "days_to_intake": datediff("intake_on", "tested_on"),
        "already_in_care": or_default(has_prior_intake, False),
        "to_call": col("intake_on").isNull() & ~or_default(has_prior_intake, False),
    }
    return tests_with_intake.withColumns(status_columns).drop("intake_days")


def load_summary(
    inputs: Inputs,
    warehouse: Warehouse,
    periods: Dates = ALL_DATES,
    table: Table = PRENATAL_SUMMARY,
) -> int:
    """Append each month's prenatal visit counts to both stores."""
    runs = warehouse.due(table, periods)
    if not runs:
        return 0
    report = summarize_visits(
        inputs.encounters.filter(runs.days.covers("ts")), inputs.codebook
    )
    return warehouse.append(table, runs.take(report, "period"))


def load_ratio(
    inputs: Inputs, warehouse: Warehouse, run_date: date, table: Table = PRENATAL_RATIO
) -> int:
    """Append the reporting month's visits per intake to both stores."""
    period = reporting_period(run_date)
    runs = warehouse.due(table, period)
    if not runs:
        return 0
    report = compute_visits_per_intake(inputs.encounters, inputs.codebook, period)
    return warehouse.append(table, runs.take(report, "period"))
