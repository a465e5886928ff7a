"""Incremental decoding for sources whose dates are embedded in JSON or a workbook, which prevents predicate pushdown.

Each raw record is decoded once into a typed table that is partitioned by month and sorted by time. A daily run then
decodes only the new records and reads its own day from that table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, col, current_date, xxhash64

from caremill.dates import DateRange
from caremill.functions import times
from caremill.operators.caching import cached
from caremill.operators.incremental import filter_to_key_range
from caremill.operators.joins import MAX_BROADCAST_ROWS
from caremill.storage import Table, Warehouse

Transform = Callable[[DataFrame], DataFrame]

_DECODED_PERIOD_COLUMN = "decoded_period"


@dataclass(frozen=True)
class Decoder:
    """Decodes raw records in two steps: ``parse`` parses them and flags rejects, then ``typed`` builds the output rows.

    ``identity`` names the ID column. A record counts as decoded once it has produced a row, even with a null timestamp.
    """

    identity: str
    parse: Transform
    typed: Transform

    def rows(
        self,
        feed_name: str,
        raw_df: DataFrame,
        warehouse: Warehouse,
        time_col: str,
        days: DateRange,
    ) -> DataFrame:
        """Decode and store the feed's new records, then return its rows for the months that overlap ``days``."""
        store = warehouse.decoded
        table = Table(
            feed_name,
            f"{self.typed(self.parse(raw_df)).schema.toDDL()}, {_DECODED_PERIOD_COLUMN} date",
            partition_by=_DECODED_PERIOD_COLUMN,
        )
        new_df = (
            self._undecoded(raw_df, store.read(table), warehouse)
            if store.has_rows(table)
            else raw_df
        )
        if not new_df.isEmpty():
            self._take_in(table, new_df, warehouse, time_col)
        return (
            store.read(table)
            .filter(days.whole_months().covers(_DECODED_PERIOD_COLUMN))
            .drop(_DECODED_PERIOD_COLUMN, "run_date", "load_no")
        )

    def _undecoded(
        self, raw_df: DataFrame, decoded_df: DataFrame, warehouse: Warehouse
    ) -> DataFrame:
        """Return the raw records that have not been decoded yet.

        IDs mostly increase, so the anti-join is skipped if a checksum shows no gaps up to the highest decoded ID.
        """
        id_col = col(self.identity)
        checksum = bit_xor(xxhash64(id_col))
        max_decoded_id, decoded_checksum = decoded_df.agg(
            F.max(id_col), checksum
        ).first()
        if (
            raw_df.filter(id_col <= max_decoded_id).agg(checksum).first()[0]
            == decoded_checksum
        ):
            return raw_df.filter(id_col > max_decoded_id)
        missing_ids = raw_df.select(id_col).join(
            decoded_df.select(id_col).distinct(), self.identity, "left_anti"
        )
        materialized_ids, id_count = warehouse.save(missing_ids)
        join_ids = (
            broadcast(materialized_ids)
            if id_count <= MAX_BROADCAST_ROWS
            else materialized_ids
        )
        return filter_to_key_range(raw_df, materialized_ids, self.identity).join(
            join_ids, self.identity, "left_semi"
        )

    def _take_in(
        self, table: Table, raw_df: DataFrame, warehouse: Warehouse, time_col: str
    ) -> None:
        with cached(self.parse(raw_df)) as parsed_df:
            warehouse.set_aside(table.name, parsed_df)
            typed_df = self.typed(parsed_df).withColumns(
                {
                    _DECODED_PERIOD_COLUMN: times.period_of(time_col),
                    "run_date": current_date(),
                }
            )
            load_no = max(warehouse.decoded.loads(table), default=0) + 1
            warehouse.decoded.append(
                table,
                typed_df.hint("rebalance", _DECODED_PERIOD_COLUMN).sortWithinPartitions(
                    _DECODED_PERIOD_COLUMN, time_col
                ),
                load_no,
            )
