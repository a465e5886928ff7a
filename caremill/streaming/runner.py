"""Structured Streaming helpers for file sources and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_date
from pyspark.sql.streaming import DataStreamWriter

from caremill.sources.schemas import SCHEMAS
from caremill.storage import Table, Warehouse
from caremill.storage.folders import HadoopPath


def read_encounter_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream encounters from ``path``, either a directory of Parquet files (read oldest first) or a single file."""
    # By default, Spark ignores files that are more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS["encounters"]).option(
        "maxFileAge", "36500d"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if HadoopPath(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)


def build_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a checkpointed ``foreachBatch`` writer. On restart, an interrupted batch is replayed to ``batch_fn``."""
    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root.uri}/_streams/{name}"
    ).foreachBatch(batch_fn)


def append_batch(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch idempotently, skipping it if already loaded. This stream must be the table's only writer."""
    load_no = batch_id + 1
    if not warehouse.primary.has_load(table, load_no):
        warehouse.primary.append(
            table, batch_df.withColumn("run_date", current_date()), load_no
        )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()
