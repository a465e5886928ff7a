"""The warehouse: tables in two stores, synchronised through a ledger so that any interrupted job can be rerun.

Each load is atomically published to the primary store and logged, then replicated to the relational store and logged
again. :meth:`Warehouse.recover` completes any interrupted steps before the table's next run is planned. Errors always
propagate to the caller.
"""

from __future__ import annotations

import copy
import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, current_date, lit

from caremill.dates import DateRange, Dates
from caremill.functions.base import any_of
from caremill.operators.caching import cached
from caremill.operators.incremental import new_keys
from caremill.operators.stacking import union_by_name
from caremill.runs import RunSchedule
from caremill.sources import rejects
from caremill.storage.exports import ReportExport
from caremill.storage.folders import HadoopPath, get_checkpoint_folder
from caremill.storage.ledger import LoadLedger
from caremill.storage.parquet import ParquetStore, materialize
from caremill.storage.rewrites import RewriteJournal
from caremill.storage.table import OVERWRITE_LOAD_NO, TableStore, Table

log = logging.getLogger(__name__)


class Warehouse:
    """Manages all job output under a single ``root`` folder.

    ``relational`` is the secondary store, usually a :class:`~caremill.storage.jdbc.JdbcStore`. It defaults to a second
    Parquet store.
    """

    def __init__(
        self, spark: SparkSession, root: str, relational: TableStore | None = None
    ) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self.primary = ParquetStore("warehouse", self.root / "tables")
        self.relational = relational or ParquetStore(
            "relational", self.root / "relational"
        )
        self.ledger = LoadLedger(self.root / "ledger")
        self.exports = self.root / "exports"
        self.decoded = ParquetStore("decoded", self.root / "decoded")
        self._rejects = ParquetStore("rejects", self.root / "rejects")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint folder, for the lifetime of the application."""
        return cls(spark, get_checkpoint_folder(spark).session_child().uri)

    def in_call(self, invocation_id: object) -> Warehouse:
        """Return a copy of this warehouse that tags new ledger entries with the scheduler's invocation ID."""
        tagged = copy.copy(self)
        tagged.ledger = LoadLedger(self.ledger.folder, str(invocation_id))
        return tagged

    def has_rows(self, table: Table) -> bool:
        return self.primary.has_rows(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns. The result is empty if the table was never loaded."""
        return table.declared(self.primary.read(table))

    def due(self, table: Table, run_dates: Dates) -> RunSchedule:
        """Return the table's pending runs within ``run_dates``."""
        runs = RunSchedule.of(table.cadence, run_dates)
        ledger_range = DateRange(runs.run_dates.first).map(table.cadence.opens)
        runs = runs.without(self.recover(table, ledger_range if table.gated else None))
        if not runs:
            log.info("%s: skipped, the ledger already shows these runs", table.name)
        return runs

    def append(self, table: Table, rows: DataFrame, load_no: int | None = None) -> int:
        """Append ``rows``, which must include ``run_date``, as one load and return the row count.

        Empty input creates no load or ledger entry. Pass the next ``load_no``, if known, to avoid listing the table.
        """
        load_no = load_no or max(self.primary.loads(table), default=0) + 1
        written = self.primary.append(table, table.arranged(rows), load_no)
        if written:
            self._finish_load(table, load_no, self._stores(table))
        log.info("%s: appended %d rows", table.name, written)
        return written

    def replace(self, table: Table, rows: DataFrame, run_date: date) -> int:
        """Overwrite an unpartitioned table in all its stores. Empty input leaves the table and ledger unchanged.

        The write is skipped if this run or a later one has completed, so a backfill cannot overwrite newer data.
        Overwriting is idempotent, so the run is logged only after every store has been written.
        """
        if self.ledger.entries(
            table.name, col("run_date") >= table.cadence.opens(run_date)
        ):
            log.info(
                "%s: skipped, the ledger already shows this run or a later one",
                table.name,
            )
            return 0
        written = self.replace_partitions(
            table, rows.withColumn("run_date", lit(run_date))
        )
        if written:
            stored_df = self.primary.read(table)
            if table.mirrored:
                self.relational.overwrite(table, stored_df)
            self.ledger.record(
                table.name, [store.name for store in self._stores(table)], stored_df
            )
        log.info("%s: replaced with %d rows", table.name, written)
        return written

    def replace_partitions(
        self, table: Table, rows: DataFrame, owned: Collection[date] = ()
    ) -> int:
        """Overwrite the primary store's partitions that appear in ``rows``, which must include ``run_date``.

        Partitions listed in ``owned`` are cleared if ``rows`` has no data for them. No ledger entry is written.
        """
        rows = table.arranged(rows)
        observation = Observation()
        if owned:
            rows = rows.observe(
                observation,
                collect_set(col(table.partition_by).cast("string")).alias("partitions"),
            )
        written = self.primary.overwrite(
            table, rows.withColumn("load_no", lit(OVERWRITE_LOAD_NO))
        )
        for partition in owned:
            if not written or str(partition) not in observation.get["partitions"]:
                self.primary.clear(table, OVERWRITE_LOAD_NO, partition)
        return written

    def replace_period(self, table: Table, rows: DataFrame, period: date) -> int:
        """Overwrite a single period's partition with ``rows``. See :meth:`replace_partitions`."""
        period_df = rows.withColumns({"period": lit(period), "run_date": lit(period)})
        return self.replace_partitions(table, period_df, owned=[period])

    def withdraw(self, table: Table, load_no: int, partition: date) -> None:
        """Clear one partition of one load. The primary store is cleared last, so a retry still detects the work."""
        for store in reversed(self._stores(table)):
            store.clear(table, load_no, partition)

    def update(self, table: Table, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Update rows of a partitioned table in both stores and return the number of changed rows.

        ``transform`` maps stored rows to their new versions and adds a boolean ``changed`` column. It may filter out
        whole partitions, but not individual rows. Change detection reads only the columns it needs; full rows are then
        read, transformed and rewritten only for the (load, partition) pairs that contain a change.
        """
        self.recover(table)
        changed_df = transform(self.primary.read(table)).filter("changed")
        changes = (
            changed_df.groupBy(table.partition_by)
            .agg(collect_set("load_no"), F.count("*"))
            .collect()
        )
        if changes:
            partition = col(table.partition_by)
            load_no = col("load_no")
            is_affected = any_of(
                partition.eqNullSafe(value) & load_no.isin(loads)
                for value, loads, _ in changes
            )
            self._rewrites(table).run(
                transform(self.primary.read(table).filter(is_affected))
            )
        return sum(count for _, _, count in changes)

    def upsert(self, table: Table, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert or update rows of a partitioned table by ``key``."""
        self.recover(table)
        with cached(rows):
            existing_df = self.primary.read(table).join(
                rows, table.partition_by, "left_semi"
            )
            updates_df = rows.withColumns(
                {"run_date": current_date(), "load_no": lit(OVERWRITE_LOAD_NO)}
            )
            self._rewrites(table).run(
                new_keys(existing_df, rows, key).unionByName(updates_df)
            )

    def recover(
        self, table: Table, logged_within: DateRange | None = None
    ) -> set[date]:
        """Complete any ledger entries, replication and rewrites left unfinished by an interrupted job.

        Every job recovers before appending, so only the latest load can be incomplete. The only other ledger entries
        read are those with a run date in ``logged_within``. Returns the logged run dates in that range.
        """
        last_load = max(self.primary.loads(table), default=None)
        condition = (col("load_no") == last_load) | (
            logged_within.covers("run_date") if logged_within else False
        )
        entries = self.ledger.entries(table.name, condition)
        logged_stores = {entry.store for entry in entries if entry.load_no == last_load}
        if last_load and (
            pending := [
                store
                for store in self._stores(table)
                if store.name not in logged_stores
            ]
        ):
            self._finish_load(table, last_load, pending)
            entries = self.ledger.entries(table.name, condition)
        self._rewrites(table).finish_stopped()
        return {
            entry.run_date
            for entry in entries
            if logged_within and entry.run_date in logged_within
        }

    def inventory(self, tables: Sequence[Table]) -> DataFrame:
        """Return the row count and number of ledger entries for each table and store."""
        row_counts_df = union_by_name(
            store.row_count(table).select(
                lit(table.name).alias("target"), lit(store.name).alias("store"), "*"
            )
            for table in tables
            for store in self._stores(table)
        )
        ledger_counts_df = (
            self.ledger.read()
            .groupBy("target", "store")
            .agg(F.count("*").alias("ledger_rows"))
        )
        return row_counts_df.join(ledger_counts_df, ["target", "store"], "left").fillna(
            0, "ledger_rows"
        )

    def set_aside(self, job: str, parsed_df: DataFrame) -> DataFrame:
        """Quarantine and log rejected files or records not already stored, and return the valid records."""
        table = _rejects_table(job)
        new_rejects_df = new_keys(
            rejects.get_rejected_records(parsed_df),
            self._rejects.read(table),
            ["source", "position"],
        )
        load_no = max(self._rejects.loads(table), default=0) + 1
        written = self._rejects.append(
            table, new_rejects_df.withColumn("run_date", current_date()), load_no
        )
        if written:
            log.warning(
                "%s: set aside %d unreadable files or records in %s",
                job,
                written,
                self._rejects.root.uri,
            )
        return rejects.get_valid_records(parsed_df)

    @contextmanager
    def screened(self, job: str, parsed_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the result of :meth:`set_aside`, caching ``parsed_df`` for the block so it is parsed only once."""
        with cached(parsed_df):
            yield self.set_aside(job, parsed_df)

    def rejects(self, job: str) -> DataFrame:
        """Return the job's quarantined files and records."""
        table = _rejects_table(job)
        return table.declared(self._rejects.read(table))

    def export(
        self, export: ReportExport, rows: DataFrame, owned: Iterable[tuple] = ()
    ) -> int:
        return export.write(self.exports, rows, owned)

    def read_export(self, export: ReportExport) -> DataFrame:
        return export.read(self.exports)

    def save(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize an intermediate result for the lifetime of the application, truncating its lineage."""
        return materialize(rows, (self.root / "_staging").session_child())

    @contextmanager
    def staging_table(self, rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
        """Materialize ``rows`` in a temporary table that is dropped on exit. Yields the DataFrame and its row count."""
        with (self.root / "_staging").temporary_child() as folder:
            yield materialize(rows, folder)

    def _stores(self, table: Table) -> list[TableStore]:
        return [self.primary, self.relational] if table.mirrored else [self.primary]

    def _finish_load(
        self, table: Table, load_no: int, stores: Sequence[TableStore]
    ) -> None:
        """Replicate a published load to the stores missing it, then log it for each store that has it."""
        rows = self.primary.read_load(table, load_no)
        synced_stores = []
        try:
            for store in stores:
                if not store.has_load(table, load_no):
                    store.append(
                        table, rows, load_no, self.primary.load_folder(table, load_no)
                    )
                synced_stores.append(store.name)
        finally:
            self.ledger.record(table.name, synced_stores, rows)

    def _rewrites(self, table: Table) -> RewriteJournal:
        return RewriteJournal(
            table, self._stores(table), self.root / f"_rewrites/{table.name}"
        )


def _rejects_table(job: str) -> Table:
    return Table(job, rejects.REJECT_SCHEMA)
