"""JSON readers for online spreadsheets landed as ``{"columns": [...], "rows": [[...]]}`` and for arrays of objects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    posexplode,
    struct,
    transform,
)

from caremill.functions import text
from caremill.functions.base import evaluate_once, or_default
from caremill.sources import landed, parsing, rejects

SHEET_SCHEMA = "columns array<string>, rows array<array<string>>"


def read_sheets(files_df: DataFrame) -> DataFrame:
    """Parse each file into one row of ``file_path``, ``columns``, ``rows`` and ``reject``, rejecting error payloads."""
    sheet = evaluate_once(parsing.parse_json_object(landed.decoded(), SHEET_SCHEMA))
    parsed_df = files_df.select("file_path", sheet.alias("_sheet"))
    columns = col("_sheet.columns")
    rows = col("_sheet.rows")
    is_readable = (
        parsing.is_well_formed("_sheet") & columns.isNotNull() & rows.isNotNull()
    )
    return parsed_df.select(
        "file_path", columns, rows, rejects.reject_file(~is_readable)
    )


def exclude_json_arrays(files_df: DataFrame) -> DataFrame:
    """Filter out files containing a top-level JSON array, which are listings rather than malformed sheets."""
    return files_df.filter(~or_default(landed.decoded().rlike(r"\A\s*\["), False))


def extract_rows_by_header(
    sheets_df: DataFrame, headers: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Return ``file_path``, a 1-based ``row_no`` and the cells under the given headers, regardless of column order.

    ``headers`` may be a ``{column: header}`` mapping. Missing headers and cells past the end of a row yield null.
    """
    headers = headers if isinstance(headers, Mapping) else dict(zip(headers, headers))
    indexes = array(
        *(
            (array_position("columns", header) - 1).cast("int")
            for header in headers.values()
        )
    )
    rows_df = _explode_numbered_rows(
        sheets_df.withColumn("_indexes", indexes), "_indexes"
    )
    value_cols = (
        get("_cells", col("_indexes")[i]).alias(name) for i, name in enumerate(headers)
    )
    return rows_df.select("file_path", "row_no", *value_cols)


def cells(sheets_df: DataFrame) -> DataFrame:
    """Unpivot sheets of any layout to long format: one row per sheet row and header, with a normalised column name."""
    headers = transform(
        "columns",
        lambda name: struct(name.alias("header"), text.column_name(name).alias("name")),
    )
    rows_df = _explode_numbered_rows(
        sheets_df.withColumn("_headers", headers), "_headers"
    )
    exploded_df = rows_df.select(
        "file_path",
        "row_no",
        "_cells",
        posexplode("_headers").alias("_index", "_header"),
    )
    return exploded_df.select(
        "file_path",
        "row_no",
        (col("_index") + 1).alias("column_no"),
        "_header.header",
        col("_header.name").alias("column_name"),
        get("_cells", col("_index")).alias("cell"),
    )


def _explode_numbered_rows(sheets_df: DataFrame, passthrough_col: str) -> DataFrame:
    rows_df = sheets_df.select(
        "file_path", passthrough_col, posexplode("rows").alias("_row", "_cells")
    )
    return rows_df.withColumn("row_no", col("_row").cast("bigint") + 1)


def read_listings(files_df: DataFrame) -> DataFrame:
    """Parse each file as a JSON array into one row of ``file_path``, ``items`` and ``reject``."""
    items = evaluate_once(parsing.parse_json_array(landed.decoded())).alias("items")
    return files_df.select("file_path", items).select(
        "*", rejects.reject_file(col("items").isNull())
    )


def explode_listings(listings_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return one row per listing object, with ``file_path``, a 1-based ``position`` and the named string fields."""
    items_df = listings_df.select(
        "file_path", posexplode("items").alias("_index", "_item")
    )
    parsed_df = items_df.withColumn(
        "_object",
        evaluate_once(
            parsing.parse_json_object("_item", parsing.build_string_ddl(field_names))
        ),
    )
    fields = (col("_object")[name].alias(name) for name in field_names)
    return parsed_df.filter(parsing.is_well_formed("_object")).select(
        "file_path", (col("_index") + 1).alias("position"), *fields
    )
