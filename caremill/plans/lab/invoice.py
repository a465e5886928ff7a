"""The lab invoice fact table: billed lines with price, cost and attribution. Lookups never drop or duplicate a line."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, date_add

from caremill.dates import ALL_DATES, DateRange, Dates
from caremill.functions import numbers, times
from caremill.functions.codes import recode
from caremill.plans.finance import budget
from caremill.plans.lab import attribution, placement, pricing
from caremill.plans.workforce import providers, roles
from caremill.runs import Daily
from caremill.sources import landed, sheets
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse

log = logging.getLogger(__name__)

LAB_INVOICE = Table(
    "lab_invoice",
    """line_id bigint, period date, order_no string, authorization_no string, member_id string, sex string,
    birth_date date, age int, entered_at timestamp_ntz, test_code string, test_name string, result string,
    price bigint, cost bigint, section string, diagnosis string, diagnosis_name string, health_condition string,
    provider_id string, provider_name string, attended string, site string, enrolled_site string,
    site_population bigint, overall_population bigint, site_income bigint, overall_income bigint,
    risk_percentile double, provider_status string, provider_site string, provider_title string, tenure_flag int,
    role string, role_2 string""",
    Daily(lag=1),
    mirrored=True,
    partition_by="period",
    clustered=True,
)

SEX_LABELS = {"F": "Femenino", "M": "Masculino", "I": "Indefinido"}

# The line columns needed for the joins to large tables.
_LOOKUP_KEYS = (
    "file_date",
    "period",
    "order_no",
    "authorization_no",
    "member_id",
    "test_code",
)


def cast_line_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "entered_at": times.day_first_timestamp("entered_at"),
            "birth_date": times.day_first_date("birth_date"),
            "age": numbers.digits_within("age_text"),
            "sex": recode("sex", SEX_LABELS, keep_unknown=True),
        }
    )


def add_ordering_provider(
    lines: DataFrame, staff: DataFrame, provider_roles: DataFrame
) -> DataFrame:
    """Add the provider's status, site, title and roles, and whether they were a new hire on the line's load date."""
    # Combine staff and roles first, so that the lines are joined on provider_id only once.
    profiles = providers.build_provider_profiles(staff).join(
        provider_roles, "provider_id", "full"
    )
    columns = (
        "provider_status",
        "provider_site",
        "provider_title",
        "provider_hired_on",
        "role",
        "role_2",
    )
    enriched_lines = providers.join_provider_profile(lines, profiles, *columns).fillna(
        roles.NO_ROLE, ["role", "role_2"]
    )
    tenure = providers.tenure_months("provider_hired_on", date_add("file_date", 1))
    return enriched_lines.withColumn("tenure_flag", providers.tenure_flag(tenure)).drop(
        "provider_hired_on"
    )


def invoiced(
    lines: DataFrame,
    line_key: Sequence[str],
    inputs: Inputs,
    manual_sheets: DataFrame,
    codebook: Codebook,
    days: DateRange,
) -> DataFrame:
    """Build the invoice fact from the non-blank ``lines``, which must fall within ``days`` and be unique on ``line_key``.

    The five lookups against tables that grow with the data each need a shuffle, so they run on the key columns only.
    The full rows are shuffled once, to join the lookup results back. Roster rows and encounters are pre-filtered on
    the same members and months, so that Spark builds the Bloom filter only once.
    """
    charges = pricing.compute_allergen_charges(
        landed.filter_by_folders(manual_sheets, pricing.FOLDER)
    )
    attainment = budget.compute_attainment(
        landed.filter_by_folders(manual_sheets, budget.FOLDER), codebook
    )
    provider_roles = roles.get_current_roles(
        landed.filter_by_folders(manual_sheets, roles.FOLDER)
    )
    authorizations = inputs.authorizations.filter(
        days.whole_years().covers("printed_at")
    )
    encounters = inputs.encounters.filter(days.whole_months().covers("ts"))
    roster_periods, populations = placement.get_rosters_and_populations(
        inputs.members, codebook, days
    )

    keys = lines.withColumn("period", times.period_of("file_date")).select(
        *line_key, *_LOOKUP_KEYS, "provider_id"
    )
    billed_member_keys = placement.get_billed_member_keys(keys, roster_periods)
    enriched_keys = pricing.join_allergen_charges(keys, charges)
    enriched_keys = placement.join_member_details(
        enriched_keys,
        inputs.members,
        inputs.feed_records,
        roster_periods,
        billed_member_keys,
    )
    enriched_keys = attribution.join_order_details(
        enriched_keys, authorizations, encounters, billed_member_keys
    )
    enriched_keys = add_ordering_provider(enriched_keys, inputs.staff, provider_roles)

    facts = (
        pricing.billed_lines(lines)
        .drop("provider_id")
        .join(enriched_keys.drop(*_LOOKUP_KEYS), list(line_key))
    )
    facts = pricing.add_prices(attribution.add_order_labels(facts, codebook), codebook)
    facts = placement.add_site_metrics(facts, populations, attainment, codebook)
    return cast_line_columns(facts)


def append_invoice(
    table: Table,
    lines: DataFrame,
    line_key: Sequence[str],
    inputs: Inputs,
    warehouse: Warehouse,
    codebook: Codebook,
    days: DateRange,
) -> int:
    """Append the invoice fact for ``lines`` to ``table``, and log a warning if any line has no price."""
    parsed_sheets = sheets.read_sheets(
        landed.filter_by_folders(
            inputs.landed_files, pricing.FOLDER, budget.FOLDER, roles.FOLDER
        )
    )
    unpriced_observation = Observation()
    with warehouse.screened(table.name, parsed_sheets) as manual_sheets:
        facts = invoiced(lines, line_key, inputs, manual_sheets, codebook, days)
        rows_written = warehouse.append(
            table,
            facts.observe(unpriced_observation, count_if(col("price") == 0).alias("n")),
        )
    if rows_written and unpriced_observation.get["n"]:
        log.warning(
            "%s: %d lines have no price; their tests need a tariff",
            table.name,
            unpriced_observation.get["n"],
        )
    return rows_written


def load_lab_invoice(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Append the billing workbook for the day before each run date to both stores."""
    runs = warehouse.due(LAB_INVOICE, run_dates)
    if not runs:
        return 0
    inputs.require_columns("lab_lines")
    lines = runs.take(inputs.lab_lines, "file_date")
    return append_invoice(
        LAB_INVOICE, lines, ["line_id"], inputs, warehouse, inputs.codebook, runs.days
    )
