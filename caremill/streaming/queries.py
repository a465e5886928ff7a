"""Run each streaming job over all encounters in a data directory and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse
from caremill.streaming import encounters
from caremill.streaming.runner import read_encounter_stream, run_available_now


def _start(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Warehouse, Inputs]:
    inputs = Inputs(spark, data_dir)
    return (
        read_encounter_stream(spark, inputs.path("encounters")),
        Warehouse.scratch(spark),
        inputs,
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the encounter stream, dropping services that are resent within a month."""
    stream, warehouse, _ = _start(spark, data_dir)
    run_available_now(encounters.deduplicate_services(stream, warehouse))
    return warehouse.read(encounters.FIRST_SENT_TABLE).drop("arrival_period")


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming encounter with its site, visit class, current staff and the latest populations."""
    stream, warehouse, inputs = _start(spark, data_dir)
    run_available_now(encounters.enrich(stream, warehouse, inputs))
    return warehouse.read(encounters.ENRICHED_TABLE)


def split_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route open-month encounters to the main table and all others to a side table, then return their union."""
    stream, warehouse, _ = _start(spark, data_dir)
    run_available_now(encounters.split_by_month(stream, warehouse))
    return warehouse.read(encounters.OPEN_MONTH_TABLE).unionByName(
        warehouse.read(encounters.OTHER_MONTHS_TABLE)
    )


def stream_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly visit counts per site and visit class, including arbitrarily late encounters."""
    stream, warehouse, inputs = _start(spark, data_dir)
    run_available_now(
        encounters.upsert_visit_counts(stream, warehouse, inputs.codebook)
    )
    return warehouse.read(encounters.VISIT_COUNTS_TABLE)
