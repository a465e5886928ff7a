"""Crash-safe overwrites of table partitions with data derived from those same partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caremill.storage.folders import HadoopPath
from caremill.storage.parquet import read_materialized, materialize
from caremill.storage.table import TableStore, Table

_READY, _APPLIED = "_ready", "_applied"


@dataclass(frozen=True)
class RewriteJournal:
    """A write-ahead journal for in-place partition rewrites.

    The table is the only source of the rewritten rows, so a failure during the overwrite would lose them permanently.
    They are therefore materialized under ``folder`` first, and an interrupted rewrite is replayed from there.
    """

    table: Table
    stores: Sequence[TableStore]
    folder: HadoopPath

    def run(self, rows: DataFrame) -> None:
        with self.folder.temporary_child(keep_on_error=True) as entry_folder:
            materialize(self.table.conform(rows), entry_folder)
            (entry_folder / _READY).create()
            self._apply(entry_folder)

    def finish_stopped(self) -> None:
        for name in self.folder.names():
            markers = (self.folder / name).names()
            if _READY in markers and _APPLIED not in markers:
                self._apply(self.folder / name)

    def _apply(self, entry_folder: HadoopPath) -> None:
        for store in self.stores:
            store.overwrite(
                self.table, read_materialized(entry_folder, self.table.stored_schema)
            )
        (entry_folder / _APPLIED).create()
