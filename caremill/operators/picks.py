"""Per-key row selection: first, last, top N, or all rows before a stop condition.

DataFrames are unordered, so every selection takes explicit ordering columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by, struct

from caremill.operators.joins import Keys, to_key_list, lookup

OrderBy = str | Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Keys, order_by: OrderBy, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` from each key's first row by ``order_by``. Nulls sort first."""
    return _select_row_per_key(min_by, df, keys, order_by, columns)


def get_last_per_key(
    df: DataFrame, keys: Keys, order_by: OrderBy, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` from each key's last row by ``order_by``."""
    return _select_row_per_key(max_by, df, keys, order_by, columns)


def _select_row_per_key(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Keys,
    order_by: OrderBy,
    columns: Sequence[str],
) -> DataFrame:
    # Unlike a window, an aggregate shuffles only one row per key and task, so hot keys do not cause skew.
    grouped = df.groupBy(*to_key_list(keys))
    if isinstance(order_by, str):
        # Aggregate each column separately so Spark can prune those that are unused downstream.
        return grouped.agg(*(agg_fn(name, order_by).alias(name) for name in columns))
    return grouped.agg(
        agg_fn(struct(*columns), struct(*order_by)).alias("_row")
    ).select(*to_key_list(keys), "_row.*")


def nulls_last_order(*columns: str) -> list[Column]:
    """Build sort expressions for :func:`first_per_key` that order nulls last in each column."""
    return [
        sort_expr for name in columns for sort_expr in (col(name).isNull(), col(name))
    ]


def latest_first_order(timestamp_col: str) -> Column:
    """Build a sort expression for :func:`first_per_key` that orders timestamps descending."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - col(timestamp_col)


def get_top_n_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*to_key_list(keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def take_until(
    df: DataFrame, keys: Keys, position_col: str, stop_condition: Column
) -> DataFrame:
    """Return each key's rows before the first that matches ``stop_condition``, or all its rows if none matches."""
    stop_positions_df = (
        df.filter(stop_condition)
        .groupBy(*to_key_list(keys))
        .agg(F.min(position_col).alias("_stop"))
    )
    joined_df = lookup(df, stop_positions_df, keys)
    return joined_df.filter(
        col("_stop").isNull() | (col(position_col) < col("_stop"))
    ).drop("_stop")


def trim_rows_per_key(
    df: DataFrame, keys: Keys, position_col: str, head: int, tail: int
) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` rows per key. ``position_col`` must be 1-based and contiguous."""
    lengths_df = df.groupBy(*to_key_list(keys)).agg(
        F.max(position_col).alias("_length")
    )
    is_in_range = col(position_col).between(head + 1, col("_length") - tail)
    return lookup(df, lengths_df, keys).filter(is_in_range).drop("_length")
