"""Streaming jobs for incoming encounters.

These jobs do not use watermarks: services can arrive months late, and a watermark would silently drop them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_date, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from caremill.dates import DateRange, add_months
from caremill.functions import times
from caremill.operators import incremental
from caremill.plans.encounters import audit, visits
from caremill.plans.feeds.clinical import typed_encounters
from caremill.plans.population.denominators import site_populations, add_populations
from caremill.plans.workforce.providers import get_current_positions
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse
from caremill.streaming.id_spans import IdRangeIndex
from caremill.streaming.runner import append_batch, build_batch_writer

INGESTED_TABLE = Table(
    "stream_encounters",
    """encounter_id bigint, period date, ts timestamp_ntz, order_no string, site_code string, member_id string,
    age_years int, provider_id string, service_code string, diagnosis string, loaded_at timestamp_ntz""",
    gated=False,
    partition_by="period",
    clustered=True,
)
FIRST_SENT_TABLE = Table(
    "stream_first_sent",
    """encounter_id bigint, ts timestamp_ntz, order_no string, service_code string, member_id string, site_code string,
    loaded_at timestamp_ntz, arrival_period date""",
    partition_by="arrival_period",
)
ENRICHED_TABLE = Table(
    "stream_enriched",
    """encounter_id bigint, period date, site_name string, visit_class string, provider_site string,
    provider_title string, site_population bigint, overall_population bigint""",
    partition_by="period",
)
OPEN_MONTH_TABLE = Table(
    "stream_open_month",
    "encounter_id bigint, period date, open_period date, route string",
)
OTHER_MONTHS_TABLE = Table("stream_other_months", OPEN_MONTH_TABLE.columns)
VISIT_COUNTS_TABLE = Table(
    "stream_visit_counts",
    "period date, site_code string, visit_class string, visits bigint, last_loaded_at timestamp_ntz",
    partition_by="period",
)

DEDUP_WINDOW_MONTHS = 1
CURRENT_ROUTE = "current"


def ingest(stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load each encounter ID exactly once, despite duplicate or late delivery, and log every write in the ledger."""
    warehouse.recover(INGESTED_TABLE)
    store = warehouse.primary
    id_index = IdRangeIndex(
        store.read(INGESTED_TABLE),
        "encounter_id",
        max(store.loads(INGESTED_TABLE), default=0),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # A file and its redelivery can land in the same micro-batch.
        df = INGESTED_TABLE.declared(typed_encounters(batch_df)).dropDuplicates(
            ["encounter_id"]
        )
        if loads := id_index.loads_with(batch_df.select("encounter_id")):
            stored_df = incremental.filter_to_key_range(
                store.read_load(INGESTED_TABLE, *loads), batch_df, "encounter_id"
            )
            df = df.join(stored_df, "encounter_id", "left_anti")
        observation = Observation()
        df = df.observe(
            observation,
            F.min("encounter_id").alias("lowest_id"),
            F.max("encounter_id").alias("highest_id"),
        )
        if warehouse.append(
            INGESTED_TABLE,
            df.withColumn("run_date", current_date()),
            id_index.last_load + 1,
        ):
            id_index.add_load(**observation.get)

    return build_batch_writer(stream, warehouse, INGESTED_TABLE.name, process_batch)


def first_sent(arrivals_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Drop arrivals whose service was already accepted within the preceding month, in this batch or ``state_df``."""
    dated_df = arrivals_df.filter(col("loaded_at").isNotNull()).withColumn(
        "arrival_period", times.period_of("loaded_at")
    )
    order_by = ["loaded_at", "encounter_id"]
    return incremental.deduplicate_arrivals(
        FIRST_SENT_TABLE.declared(dated_df),
        state_df,
        visits.SERVICE_KEY,
        order_by,
        DEDUP_WINDOW_MONTHS,
    )


def read_dedup_state(warehouse: Warehouse, today: date) -> DataFrame:
    """Read the accepted services still within the deduplication window. Older partitions are pruned."""
    window = DateRange(add_months(today, -DEDUP_WINDOW_MONTHS))
    return warehouse.read(FIRST_SENT_TABLE).filter(
        window.whole_months().covers("arrival_period") & window.covers("loaded_at")
    )


def deduplicate_services(stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Drop services resent within a month of being accepted. Files must arrive in ``loaded_at`` order.

    The deduplication state is the last month of the output table, so it survives restarts and is always consistent
    with the output.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_date = batch_df.agg(to_date(F.min("loaded_at"))).first()[0]
        if min_date:
            append_batch(
                warehouse,
                FIRST_SENT_TABLE,
                first_sent(batch_df, read_dedup_state(warehouse, min_date)),
                batch_id,
            )

    return build_batch_writer(stream, warehouse, FIRST_SENT_TABLE.name, process_batch)


def build_enricher(
    inputs: Inputs, warehouse: Warehouse
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that enriches encounters with site, visit class, provider and latest roster populations.

    The roster and staff lookups are materialized once, so the returned function never rescans their sources.
    """
    members_df = inputs.members
    codebook = inputs.codebook
    latest_period = members_df.agg(F.max("period")).first()[0]
    populations_df, _ = warehouse.save(
        site_populations(members_df.filter(col("period") == latest_period), codebook)
    )
    positions_df, _ = warehouse.save(get_current_positions(inputs.staff))

    def enrich_batch(encounters_df: DataFrame) -> DataFrame:
        df = encounters_df.withColumn("roster_period", lit(latest_period).cast("date"))
        return add_populations(
            audit.enrich_encounters(df, positions_df, codebook),
            populations_df,
            "roster_period",
        )

    return enrich_batch


def enrich(stream: DataFrame, warehouse: Warehouse, inputs: Inputs) -> DataStreamWriter:
    """Append every incoming encounter, enriched with a snapshot of staff and roster data taken at stream start."""
    enrich_batch = build_enricher(inputs, warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(warehouse, ENRICHED_TABLE, enrich_batch(batch_df), batch_id)

    return build_batch_writer(stream, warehouse, ENRICHED_TABLE.name, process_batch)


def assign_routes(encounters_df: DataFrame) -> DataFrame:
    """Add a ``route`` column: current (in the month that was open on arrival), late, early or undated."""
    period = times.period_of("ts")
    open_period = visits.open_period()
    route = (
        when(period == open_period, CURRENT_ROUTE)
        .when(period < open_period, "late")
        .when(period > open_period, "early")
        .otherwise("undated")
    )
    return encounters_df.withColumns(
        {"period": period, "open_period": open_period, "route": route}
    )


def split_by_month(stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Route encounters in the open month to the main table and all others to a side table. No rows are dropped."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            warehouse,
            OPEN_MONTH_TABLE,
            batch_df.filter(col("route") == CURRENT_ROUTE),
            batch_id,
        )
        append_batch(
            warehouse,
            OTHER_MONTHS_TABLE,
            batch_df.filter(col("route") != CURRENT_ROUTE),
            batch_id,
        )

    return build_batch_writer(
        assign_routes(stream).select(*OPEN_MONTH_TABLE.schema.names),
        warehouse,
        OPEN_MONTH_TABLE.name,
        process_batch,
    )


def aggregate_visit_counts(encounters_df: DataFrame, codebook: Codebook) -> DataFrame:
    """Compute the visit count and latest arrival per month, site and class. Streaming state is one row per group."""
    classified_df = visits.add_visit_class(
        codebook.at_sites(visits.filter_dated_encounters(encounters_df)), codebook
    )
    return classified_df.groupBy("period", "site_code", "visit_class").agg(
        count("*").alias("visits"), F.max("loaded_at").alias("last_loaded_at")
    )


def upsert_visit_counts(
    stream: DataFrame, warehouse: Warehouse, codebook: Codebook
) -> DataStreamWriter:
    """Maintain the stored :func:`aggregate_visit_counts` result by upserting the groups each micro-batch changes."""

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        warehouse.upsert(
            VISIT_COUNTS_TABLE, updates_df, ["period", "site_code", "visit_class"]
        )

    return build_batch_writer(
        aggregate_visit_counts(stream, codebook),
        warehouse,
        VISIT_COUNTS_TABLE.name,
        upsert_batch,
    ).outputMode("update")
