"""Attribute lab billing lines to an ordering provider and diagnosis, and flag whether the provider saw the patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, upper, when, year

from caremill.functions import times
from caremill.operators.joins import flag_matching, lookup, split_by_bloom_filter
from caremill.operators.picks import first_per_key, latest_first_order, nulls_last_order
from caremill.sources.codebook import CaptionLookup, Codebook

OTHER_CONDITION = "OTRAS PATOLOGIAS"

_ORDER_KEY = ["authorization_no", "member_id", "test_code", "year"]
_ORDER_ATTRIBUTES = ["diagnosis", "provider_id", "provider_name"]
_VISIT_KEY = ["period", "member_id", "provider_id"]


def get_latest_authorizations(authorizations: DataFrame) -> DataFrame:
    """Return the diagnosis and referrer of each authorized test, from its most recently printed record in each year."""
    renamed_df = authorizations.withColumnsRenamed(
        {
            "service_code": "test_code",
            "referrer_id": "provider_id",
            "referrer_name": "provider_name",
        }
    ).withColumn("year", year("printed_at"))
    return first_per_key(
        renamed_df,
        _ORDER_KEY,
        [latest_first_order("printed_at"), *nulls_last_order(*_ORDER_ATTRIBUTES)],
        _ORDER_ATTRIBUTES,
    )


def join_order_details(
    lines: DataFrame,
    authorizations: DataFrame,
    encounters: DataFrame,
    billed: DataFrame,
) -> DataFrame:
    """Apply the joins of :func:`attribute_lines` that need a shuffle. They read only a line's dates, IDs and test code.

    ``billed`` must contain at least the ``period`` and ``member_id`` of every line.
    """
    orders = get_latest_authorizations(authorizations).withColumnsRenamed(
        {name: f"authorized_{name}" for name in _ORDER_ATTRIBUTES}
    )
    joined_df = lookup(lines.withColumn("year", year("file_date")), orders, _ORDER_KEY)
    joined_df = joined_df.withColumn(
        "provider_id", coalesce("authorized_provider_id", "provider_id")
    )
    candidate_encounters, _ = split_by_bloom_filter(
        encounters.withColumn("period", times.period_of("ts")),
        billed,
        ["period", "member_id"],
    )
    return flag_matching(
        joined_df.drop("year", "authorized_provider_id"),
        candidate_encounters,
        _VISIT_KEY,
        "attended",
    )


def add_order_labels(lines: DataFrame, codebook: Codebook) -> DataFrame:
    """Add diagnosis, condition, provider and attendance labels to the output of :func:`join_order_details`."""
    with_diagnosis = lines.withColumn(
        "diagnosis", coalesce("authorized_diagnosis", "diagnosis_text")
    )
    with_labels = codebook.with_listed(
        with_diagnosis,
        "diagnosis",
        diagnosis_name=CaptionLookup("icd10"),
        health_condition=CaptionLookup("condition", OTHER_CONDITION),
    )
    return with_labels.withColumns(
        {
            "provider_name": upper(
                coalesce("authorized_provider_name", "provider_name")
            ),
            "diagnosis_name": coalesce("diagnosis_name", "diagnosis_text"),
            "attended": when(col("attended") == 1, "SI").otherwise("NO"),
        }
    )


def attribute_lines(
    lines: DataFrame,
    authorizations: DataFrame,
    encounters: DataFrame,
    codebook: Codebook,
) -> DataFrame:
    """Enrich billing lines with their diagnosis, condition, ordering provider and ``attended`` flag.

    The insurer's authorization takes precedence over values entered by the lab. A line is attended if the ordering
    provider had an encounter with the member in the same month.
    """
    return add_order_labels(
        join_order_details(lines, authorizations, encounters, billed=lines), codebook
    )
