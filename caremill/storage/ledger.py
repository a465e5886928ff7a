"""The load ledger: an audit log with one row for each run that added rows to a table in a store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, current_timestamp, explode, lit
from pyspark.sql.types import StructType

from caremill.dates import ALL_DATES, DateRange
from caremill.functions.times import drop_time_zone
from caremill.storage.folders import HadoopPath
from caremill.storage.table import create_empty_df

LEDGER_SCHEMA = "store string, run_date date, load_no bigint, loaded_at timestamp_ntz, row_count bigint, call string"


class LoadLedger:
    """An append-only Parquet table, partitioned by ``target``. ``loaded_at`` is the UTC time of the write.

    Each target gains one row per store and run, so the ledger's size does not depend on data volume. ``call`` is the
    optional scheduler-assigned ID of the invocation that wrote an entry.
    """

    def __init__(self, folder: HadoopPath, call: str | None = None) -> None:
        self.folder = folder
        self.call = call

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(f"target string, {LEDGER_SCHEMA}")
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, schema)
        return (
            self.folder.spark.read.schema(schema)
            .parquet(self.folder.uri)
            .select(*schema.names)
        )

    def entries(self, target: str, condition: Column | str = "true") -> list[Row]:
        """Collect the target's entries (one per run and store) that match ``condition``."""
        path = self.folder / f"target={target}"
        return (
            path.spark.read.schema(LEDGER_SCHEMA)
            .parquet(path.uri)
            .filter(condition)
            .collect()
            if path.exists()
            else []
        )

    def run_dates(
        self, target: str, store: str, within: DateRange = ALL_DATES
    ) -> set[date]:
        return {
            entry.run_date
            for entry in self.entries(
                target, within.covers("run_date") & (col("store") == store)
            )
        }

    def record(self, target: str, stores: Sequence[str], rows: DataFrame) -> None:
        """Record a completed load for each store, with counts of its stored rows. All entries go into a single file."""
        if not stores:
            return
        entries_df = (
            rows.groupBy("run_date", "load_no")
            .agg(count("*").alias("row_count"))
            .withColumns(
                {
                    "store": explode(lit(list(stores))),
                    "loaded_at": drop_time_zone(current_timestamp()),
                    "call": lit(self.call).cast("string"),
                }
            )
        )
        entries_df.coalesce(1).write.mode("append").parquet(
            f"{self.folder.uri}/target={target}"
        )
