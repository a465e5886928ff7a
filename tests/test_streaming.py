"""Tests that streaming output matches the batch result regardless of micro-batch boundaries, failures and restarts."""

from __future__ import annotations

import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from caremill import Inputs
from caremill.crosscheck import load_statement
from caremill.streaming import encounters
from caremill.streaming.id_spans import MAX_ID_RANGES, IdRangeIndex
from caremill.streaming.runner import read_encounter_stream, run_available_now
from tests.support import (
    to_multiset,
    day,
    connect_duckdb,
    make_df,
    rows_of,
    stopping,
    collect_sorted_values,
)

NUM_DELIVERIES = 4


class FakeFileSource:
    """File source that splits the test encounters by arrival order into Parquet files written on demand."""

    def __init__(self, spark, data_dir: str, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = connect_duckdb(data_dir)
        folder.mkdir()

    def deliver(self, *parts: int, written_at: int = 1_700_000_000) -> None:
        for part in parts:
            file_index = len(list(self.folder.iterdir()))
            path = self.folder / f"{file_index}.parquet"
            query = f"FROM encounters QUALIFY ntile({NUM_DELIVERIES}) OVER (ORDER BY loaded_at, encounter_id) = {part}"
            self.tables.sql(query).write_parquet(str(path))
            os.utime(path, (written_at + file_index, written_at + file_index))

    def stream(self, files_per_batch: int | None = 1):
        return read_encounter_stream(self.spark, str(self.folder), files_per_batch)

    def expected(self, name: str):
        return to_multiset(self.tables.sql(load_statement(name)).fetchall())

    def run_with_a_crash(
        self, job, target, method: str, should_fail=lambda *_: True
    ) -> None:
        self.deliver(1, 2)
        run_available_now(job(self.stream()))
        self.deliver(3, 4)
        with stopping(target, method, should_fail, raises=StreamingQueryException):
            run_available_now(job(self.stream()))
        run_available_now(job(self.stream()))


@pytest.fixture
def inbox(spark, data_dir, tmp_path) -> FakeFileSource:
    return FakeFileSource(spark, data_dir, tmp_path / "inbox")


def test_ingest_loads_each_id_exactly_once_regardless_of_file_age(inbox, warehouse):
    inbox.deliver(3, 3)
    with stopping(warehouse.ledger, "record", raises=StreamingQueryException):
        run_available_now(encounters.ingest(inbox.stream(None), warehouse))
    inbox.deliver(1, 4, 3)
    run_available_now(encounters.ingest(inbox.stream(), warehouse))
    inbox.deliver(2, written_at=1_600_000_000)
    run_available_now(encounters.ingest(inbox.stream(), warehouse))
    expected_ids = inbox.tables.sql("SELECT encounter_id FROM encounters").fetchall()
    assert rows_of(
        warehouse.read(encounters.INGESTED_TABLE), "encounter_id"
    ) == to_multiset(expected_ids)
    logged_counts = collect_sorted_values(warehouse.ledger.read(), "row_count")
    assert (len(logged_counts), sum(logged_counts)) == (
        NUM_DELIVERIES,
        len(expected_ids),
    )


def test_dedup_state_survives_restarts_and_expires(inbox, warehouse):
    inbox.run_with_a_crash(
        lambda stream: encounters.deduplicate_services(stream, warehouse),
        warehouse.primary,
        "append",
    )
    assert rows_of(
        warehouse.read(encounters.FIRST_SENT_TABLE).drop("arrival_period")
    ) == inbox.expected("stream_dedupe")
    state_timestamps = collect_sorted_values(
        encounters.read_dedup_state(warehouse, day("2024-07-05")), "loaded_at"
    )
    assert state_timestamps[0].date() == day("2024-06-05")


def test_enrichment_is_independent_of_micro_batch_boundaries(
    spark, data_dir, inbox, warehouse
):
    inputs = Inputs(spark, data_dir)
    inbox.run_with_a_crash(
        lambda stream: encounters.enrich(stream, warehouse, inputs),
        warehouse.primary,
        "append",
    )
    assert rows_of(warehouse.read(encounters.ENRICHED_TABLE)) == inbox.expected(
        "stream_enrich"
    )


def test_crash_between_table_writes_does_not_lose_or_duplicate_rows(inbox, warehouse):
    inbox.run_with_a_crash(
        lambda stream: encounters.split_by_month(stream, warehouse),
        warehouse.primary,
        "append",
        lambda table, *_: table is encounters.OTHER_MONTHS_TABLE,
    )
    open_month_df = warehouse.read(encounters.OPEN_MONTH_TABLE)
    other_months_df = warehouse.read(encounters.OTHER_MONTHS_TABLE)
    assert rows_of(open_month_df) + rows_of(other_months_df) == inbox.expected(
        "split_late_rows"
    )
    assert set(collect_sorted_values(open_month_df, "route")) == {"current"}


def test_late_rows_increment_counts_for_their_event_month(
    spark, data_dir, inbox, warehouse
):
    codebook = Inputs(spark, data_dir).codebook
    inbox.run_with_a_crash(
        lambda stream: encounters.upsert_visit_counts(stream, warehouse, codebook),
        warehouse.primary,
        "overwrite",
    )
    assert rows_of(warehouse.read(encounters.VISIT_COUNTS_TABLE)) == inbox.expected(
        "stream_visit_counts"
    )


def test_roster_and_staff_are_read_once_per_stream_start(
    spark, data_dir, inbox, warehouse
):
    inputs = Inputs(spark, data_dir)
    inbox.deliver(1, 2, 3, 4)
    enriched_df = encounters.build_enricher(inputs, warehouse)(
        spark.read.parquet(str(inbox.folder))
    )
    assert not any(
        "members" in file or "staff.parquet" in file
        for file in enriched_df.inputFiles()
    )
    writer = encounters.enrich(inbox.stream(2), warehouse, inputs)
    with mock.patch.object(inputs, "table", side_effect=AssertionError):
        run_available_now(writer)
    assert rows_of(warehouse.read(encounters.ENRICHED_TABLE)) == inbox.expected(
        "stream_enrich"
    )


def test_id_range_index_prunes_loads_that_cannot_contain_batch_ids(spark):
    existing_df = spark.range(10, 6010).selectExpr("id", "id div 10 AS load_no")
    index = IdRangeIndex(existing_df, "id", last_load=600)
    for load_no in range(601, 1200):
        index.add_load(10 * load_no, 10 * load_no + 9)
    candidate_loads = index.loads_with(
        make_df("id long", [(55,), (11_111,), (None,), (99_999,)])
    )
    assert len(index.spans) == MAX_ID_RANGES
    assert {5, 1111} <= set(candidate_loads) and len(candidate_loads) < 20
