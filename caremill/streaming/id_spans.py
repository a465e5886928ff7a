"""A min/max ID index over a table's loads, so that a micro-batch can skip listing the table's full history."""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

MAX_ID_RANGES = 256


class IdRange(NamedTuple):
    first_load: int
    last_load: int
    lowest_id: int
    highest_id: int


class IdRangeIndex:
    """Tracks the min and max ID per group of consecutive loads. Adjacent ranges are merged to bound the index size."""

    def __init__(self, stored: DataFrame, id_column: str, last_load: int) -> None:
        bounds = [
            agg_fn(name) for name in ("load_no", id_column) for agg_fn in (F.min, F.max)
        ]
        groups = stored.dropna(subset=id_column).groupBy(
            floor(col("load_no") / (last_load // MAX_ID_RANGES + 1))
        )
        self.spans = (
            sorted(IdRange(*row[1:]) for row in groups.agg(*bounds).collect())
            if last_load
            else []
        )
        self.last_load = last_load

    def loads_with(self, ids_df: DataFrame) -> list[int]:
        """Return the load numbers whose ID range contains any value in the single-column ``ids_df``."""
        if not self.spans:
            return []
        range_checks = (
            f"bool_or(id BETWEEN {span.lowest_id} AND {span.highest_id})"
            for span in self.spans
        )
        matches = (
            ids_df.toDF("id").selectExpr(f"array({', '.join(range_checks)})").first()[0]
        )
        return [
            load
            for span in compress(self.spans, matches)
            for load in range(span.first_load, span.last_load + 1)
        ]

    def add_load(self, lowest_id: int | None, highest_id: int | None) -> None:
        self.last_load += 1
        if lowest_id is not None:
            self.spans.append(
                IdRange(self.last_load, self.last_load, lowest_id, highest_id)
            )
        if len(self.spans) > MAX_ID_RANGES:
            idx = min(
                range(MAX_ID_RANGES),
                key=lambda i: self.spans[i + 1].last_load - self.spans[i].first_load,
            )
            first_loads, last_loads, lowest_ids, highest_ids = zip(
                *self.spans[idx : idx + 2]
            )
            self.spans[idx : idx + 2] = [
                IdRange(
                    min(first_loads), max(last_loads), min(lowest_ids), max(highest_ids)
                )
            ]
