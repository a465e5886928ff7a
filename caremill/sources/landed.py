"""Read landed files as ``(file_path, file_bytes)`` rows, filter them by path and parse path metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    lit,
    regexp_replace,
    substr,
    substring_index,
    try_validate_utf8,
)

from caremill import dates
from caremill.dates import ALL_DATES, DateRange
from caremill.functions import text, times
from caremill.functions.base import any_of
from caremill.storage.folders import HadoopPath


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all files under ``root``, with paths relative to ``root``."""
    folder = HadoopPath(spark, root)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.uri)
    )
    relative_path = substr("path", lit(len(folder.qualified_uri) + 2))
    return files_df.select(
        relative_path.alias("file_path"), col("content").alias("file_bytes")
    )


def filter_by_folders(files_df: DataFrame, *folders: str) -> DataFrame:
    return files_df.filter(
        any_of(col("file_path").startswith(f"{folder}/") for folder in folders)
    )


def filter_by_month_folders(
    files_df: DataFrame, folder: str, months: DateRange = ALL_DATES
) -> DataFrame:
    """Filter to files under ``<folder>/yyyy-MM/`` for the given months."""
    bounds = months.map(
        dates.month_start, lambda day: dates.add_months(dates.month_start(day), 1)
    )
    return _filter_by_folder_range(files_df, folder, bounds, "%Y-%m").filter(
        parse_folder_period().isNotNull()
    )


def filter_by_day_folders(
    files_df: DataFrame, folder: str, days: DateRange = ALL_DATES
) -> DataFrame:
    """Filter to files under ``<folder>/yyyy-MM-dd/`` for the given days."""
    bounds = days.map(lambda day: day, lambda day: dates.add_days(day, 1))
    return _filter_by_folder_range(files_df, folder, bounds, "%Y-%m-%d").filter(
        parse_folder_date().isNotNull()
    )


def _filter_by_folder_range(
    files_df: DataFrame, folder: str, bounds: DateRange, date_format: str
) -> DataFrame:
    # Date folders sort lexicographically, and a plain path comparison lets the scan skip other files' contents.
    files_df = filter_by_folders(files_df, folder)
    if bounds.first:
        files_df = files_df.filter(
            col("file_path") >= f"{folder}/{bounds.first:{date_format}}"
        )
    if bounds.last:
        files_df = files_df.filter(
            col("file_path") < f"{folder}/{bounds.last:{date_format}}"
        )
    return files_df


def parse_folder_period() -> Column:
    return times.iso_date(
        concat(text.split_part("file_path", "/", 2), lit(f"-{dates.PERIOD_DAY}"))
    )


def parse_folder_date() -> Column:
    return times.iso_date(text.split_part("file_path", "/", 2))


def file_stem() -> Column:
    """Return the file name without its directory or ``.json`` extension."""
    return regexp_replace(substring_index("file_path", "/", -1), r"\.json\z", "")


def decoded(encoding: str = "UTF-8", column: str = "file_bytes") -> Column:
    """Decode a binary column to a string, or null if the bytes are not valid in the encoding."""
    if encoding == "UTF-8":
        return try_validate_utf8(col(column).cast("string"))
    return decode(column, encoding)


def repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Rebalance files or file blocks across partitions by size. Unpacking costs far more per byte than the shuffle."""
    return files_df.hint("rebalance")
