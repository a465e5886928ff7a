"""Table definitions and the interface that table stores implement."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import DateType, LongType, StructField, StructType

from caremill.runs import Cadence, Daily
from caremill.storage.folders import HadoopPath

# Appended loads are numbered from 1. Overwritten tables store all their rows under this load number.
OVERWRITE_LOAD_NO = 0


@dataclass(frozen=True)
class Table:
    """The definition of an output table.

    In addition to the declared ``columns`` (DDL), every stored row has the lineage columns ``run_date`` and
    ``load_no``. A ``gated`` table loads at most once per ``cadence`` period (day, week or month); an ungated table
    relies on deduplication by key. A ``mirrored`` table is written to both the warehouse and the relational store.
    A ``clustered`` table is populated from a shuffle that spreads every month across all tasks, so its rows are
    rebalanced by the partition column before writing to keep the file count proportional to the data size.
    """

    name: str
    columns: str
    cadence: Cadence = Daily()
    gated: bool = True
    mirrored: bool = False
    partition_by: str | None = None
    clustered: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def stored_schema(self) -> StructType:
        lineage = [
            StructField("run_date", DateType()),
            StructField("load_no", LongType()),
        ]
        return StructType(
            [
                *self.schema,
                *(field for field in lineage if field.name not in self.schema.names),
            ]
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the stored schema. Raises ``ValueError`` if any are missing."""
        return self._exactly(rows, self.stored_schema)

    def arranged(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.partition_by) if self.clustered else rows

    def declared(self, rows: DataFrame) -> DataFrame:
        """Select only the declared columns, dropping the lineage columns that stores add."""
        return self._exactly(rows, self.schema)

    def _exactly(self, rows: DataFrame, schema: StructType) -> DataFrame:
        missing = set(schema.names) - set(rows.columns)
        if missing:
            raise ValueError(
                f"the rows for {self.name} lack the columns {', '.join(sorted(missing))}"
            )
        return rows.to(schema)


class TableStore(Protocol):
    """A storage backend for tables. Input and output DataFrames use the table's stored schema."""

    name: str

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""

    def row_count(self, table: Table) -> DataFrame:
        """Return a single-row DataFrame with the table's ``row_count``, pushing the count down to the store."""

    def has_load(self, table: Table, load_no: int) -> bool:
        """Return whether the table contains the given load."""

    def loads(self, table: Table) -> set[int]:
        """Return the load numbers of the table's appended loads."""

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load_no: int,
        source_folder: HadoopPath | None = None,
    ) -> int:
        """Atomically append one load and return its row count. Empty input creates no load.

        ``source_folder`` is a Parquet load of exactly these rows, which a store may copy to avoid re-encoding them.
        """

    def overwrite(self, table: Table, rows: DataFrame) -> int:
        """Overwrite each load's partitions in ``rows``, or the whole table if unpartitioned. Empty input is a no-op."""

    def clear(self, table: Table, load_no: int, partition: date) -> None:
        """Delete all rows from one partition of one load."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty, so that it can eliminate joins against it."""
    return spark.range(1).drop("id").limit(0).to(schema)


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on ``rows`` and return the row count, using an observation to avoid a second pass."""
    observation = Observation()
    write(rows.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]
