"""Helpers for flagging and separating rejected records.

Readers return valid and invalid records in one DataFrame. The ``reject`` column is null for valid rows and holds the
source and rejection reason for invalid ones, so a job can quarantine them and continue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from caremill.functions.base import ColumnOrName, as_column

REJECT_SCHEMA = "source string, position bigint, reason string, content string"

UNREADABLE_FILE = "unreadable file"


def reject(
    reason: Column,
    source: ColumnOrName,
    position: ColumnOrName | None = None,
    content: ColumnOrName | None = None,
) -> Column:
    """Build the ``reject`` struct column, which is null when ``reason`` is null."""
    details = struct(
        as_column(source).alias("source"),
        (lit(None) if position is None else as_column(position))
        .cast("bigint")
        .alias("position"),
        reason.alias("reason"),
        (lit(None) if content is None else as_column(content))
        .cast("string")
        .alias("content"),
    )
    return when(reason.isNotNull(), details).alias("reject")


def reject_file(is_unreadable: Column) -> Column:
    return reject(when(is_unreadable, UNREADABLE_FILE), "file_path")


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reject").isNull()).drop("reject")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("reject").isNotNull()).select("reject.*")
