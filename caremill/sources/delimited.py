"""Readers that split delimited text files into numbered lines and parse them by position or by header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    col,
    get,
    lit,
    ltrim,
    posexplode,
    regexp_replace,
    split,
    when,
)

from caremill.functions.base import all_of, evaluate_once, or_default
from caremill.operators.joins import lookup
from caremill.sources import landed, parsing, rejects


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, ignoring a single trailing line terminator."""
    return split(regexp_replace(text, r"\r?\n\z", ""), r"\r?\n")


def read_lines(
    files_df: DataFrame, encoding: str, *, header: int = 0, trailer: int = 0
) -> DataFrame:
    """Explode files into one row per ``line``, skipping header and trailer lines. ``line_no`` counts from file start.

    A file that is empty, undecodable or shorter than its header and trailer yields one row with a null line. Other
    columns of ``files_df`` are passed through. Lines are numbered by array position, so no window or per-file sort is
    needed. They are then rebalanced, because file sizes are heavily skewed and parsing costs more than the shuffle.
    """
    passthrough_cols = [name for name in files_df.columns if name != "file_bytes"]
    content = when(F.length("file_bytes") > 0, landed.decoded(encoding))
    split_df = files_df.select(
        *passthrough_cols, evaluate_once(split_lines(content)).alias("_lines")
    )
    length = array_size("_lines") - header - trailer
    body = when(length >= 0, F.slice("_lines", header + 1, length)).otherwise(
        array(lit(None).cast("string"))
    )
    lines_df = split_df.select(
        *passthrough_cols, posexplode(body).alias("_index", "line")
    )
    line_no = when(col("line").isNotNull(), col("_index").cast("bigint") + header + 1)
    return lines_df.select(*passthrough_cols, line_no.alias("line_no"), "line").hint(
        "rebalance", "file_path", "line_no"
    )


def parse_lines(
    lines_df: DataFrame,
    column_names: Sequence[str],
    separator: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Parse ``line`` into the named string columns and ``reject``. Empty fields are null and values are not trimmed.

    Quotes inside a quoted field are escaped by doubling. An empty ``quote`` disables quoting.
    """
    record = parsing.parse_csv_record(
        "line", parsing.build_string_ddl(column_names), separator, quote
    )
    well_formed = parsing.is_well_formed("_record")
    reason = when(col("line").isNull(), rejects.UNREADABLE_FILE).when(
        ~well_formed, "wrong number of fields"
    )
    return lines_df.withColumn("_record", evaluate_once(record)).select(
        *(name for name in lines_df.columns if name != "line"),
        *(f"_record.{name}" for name in column_names),
        rejects.reject(reason, "file_path", "line_no", "line"),
    )


def read_by_header(
    files_df: DataFrame,
    headers: Mapping[str, str],
    separator: str,
    required: Sequence[str],
) -> DataFrame:
    """Read UTF-8 files with a header line into one string column per entry of ``headers``, plus ``reject``.

    Empty and missing fields are null. A file missing the header of a ``required`` column is rejected as unreadable.
    """
    lines_df = read_lines(files_df.select("file_path", "file_bytes"), "UTF-8")
    header_names = parsing.split_csv_fields(
        ltrim("line", lit("\N{BYTE ORDER MARK}")), separator
    ).alias("_names")
    joined_df = lookup(
        lines_df,
        lines_df.filter(col("line_no") == 1).select("file_path", header_names),
        "file_path",
    )
    is_readable = or_default(
        all_of(array_contains("_names", headers[name]) for name in required), False
    )
    is_first = or_default("line_no", 1) == 1
    rows_df = joined_df.filter(is_readable != is_first).withColumn(
        "_fields", evaluate_once(parsing.split_csv_fields("line", separator))
    )
    indexes = {
        name: (array_position("_names", header) - 1).cast("int")
        for name, header in headers.items()
    }
    value_cols = (get("_fields", index).alias(name) for name, index in indexes.items())
    return rows_df.select(
        "file_path", "line_no", *value_cols, rejects.reject_file(~is_readable)
    )
