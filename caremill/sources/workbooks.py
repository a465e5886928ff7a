"""Read ``.xlsx`` workbooks as rows of string cells. Only stored values are read: no formulas, styles or ``.xls``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_repeat,
    coalesce,
    col,
    get,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from caremill.functions.base import evaluate_once
from caremill.operators.joins import lookup
from caremill.sources import landed, rejects, unzipping

HEADER_ROW = 1


def read_workbooks(files_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``tab``, ``tab_no``, ``row_no``, ``cells`` and ``reject`` for every non-empty row.

    ``row_no`` is the original row number, so blank rows leave gaps. ``cells`` spans column A to the row's last value,
    with null for empty cells. An unreadable workbook yields only a single rejected row.
    """
    workbooks_df = landed.repartition_by_size(
        files_df.select("file_path", "file_bytes")
    )
    rows_df = workbooks_df.mapInArrow(
        unzipping.workbook_rows, from_arrow_schema(unzipping.WORKBOOK_ROW_SCHEMA)
    )
    return rows_df.select("*", rejects.reject_file(col("row_no").isNull()))


def filter_first_tab(df: DataFrame) -> DataFrame:
    return df.where(col("tab_no") == 1)


def find_tabs_with_headers(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return ``file_path`` and ``tab_no`` of the tabs that contain all the given headers, matched exactly."""
    has_all_headers = size(array_except(lit(list(headers)), "cells")) == 0
    return df.where((col("row_no") == HEADER_ROW) & has_all_headers).select(
        "file_path", "tab_no"
    )


def select_by_position(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select ``file_path``, ``row_no`` and the cells of each data row, named by position regardless of the header."""
    value_cols = (
        get("cells", index).alias(name) for index, name in enumerate(column_names)
    )
    return df.where(col("row_no") > HEADER_ROW).select(
        "file_path", "row_no", *value_cols
    )


def select_by_header(
    df: DataFrame,
    column_names: Sequence[str],
    *,
    normalise: Callable[[Column], Column] = lambda header: header,
    missing: str | None = None,
) -> DataFrame:
    """Select ``file_path``, ``row_no`` and the cells under the named headers, regardless of each tab's column order.

    Duplicate headers resolve to the leftmost column, and unselected columns are dropped. A column absent from a tab is
    filled with ``missing``.
    """
    keys = ["file_path", "tab_no"]
    headers_df = df.where(col("row_no") == HEADER_ROW).select(
        *keys, transform("cells", normalise).alias("_names")
    )
    indexes = transform(
        lit(list(column_names)),
        lambda name: (array_position("_names", name) - 1).cast("int"),
    )
    joined_df = lookup(
        df.where(col("row_no") > HEADER_ROW),
        headers_df.select(*keys, indexes.alias("_indexes")),
        keys,
    )
    filled_indexes = coalesce("_indexes", array_repeat(lit(-1), len(column_names)))
    selected = transform(
        filled_indexes,
        lambda index: when(index >= 0, get("cells", index)).otherwise(missing),
    )
    value_cols = (col("_picked")[i].alias(name) for i, name in enumerate(column_names))
    return joined_df.withColumn("_picked", evaluate_once(selected)).select(
        "file_path", "row_no", *value_cols
    )
