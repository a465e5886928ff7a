"""Parse records that the small source systems export as JSON objects with string values."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from caremill.functions.base import evaluate_once
from caremill.sources import parsing, rejects

FieldParser = Callable[[Column], Column]


def as_text(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class PayloadSchema:
    """The schema of one feed: a parser for each field, and the names of the required fields."""

    feed: str
    fields: Mapping[str, FieldParser]
    required: tuple[str, ...] = ()

    def parse(self, feed_records_df: DataFrame) -> DataFrame:
        """Return ``record_id``, the typed fields and ``reject`` for every record of the feed."""
        record = parsing.parse_json_object(
            "payload", parsing.build_string_ddl(self.fields)
        )
        parsed_df = feed_records_df.filter(col("feed") == self.feed).withColumn(
            "_record", evaluate_once(record)
        )
        typed_df = parsed_df.withColumns(
            {name: parser(col("_record")[name]) for name, parser in self.fields.items()}
        )
        reason = coalesce(
            when(~parsing.is_well_formed("_record"), "not a JSON object"),
            *(
                when(col(name).isNull(), f"missing or unreadable {name}")
                for name in self.required
            ),
        )
        return typed_df.select(
            "record_id",
            *self.fields,
            rejects.reject(reason, "feed", "record_id", "payload"),
        )

    def read(self, feed_records_df: DataFrame) -> DataFrame:
        """Parse the feed and return only the valid records."""
        return rejects.get_valid_records(self.parse(feed_records_df))
