"""Unions of multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_tag(
    dfs_by_source: Mapping[str, DataFrame], tag_col: str
) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a ``tag_col`` column with each row's source name."""
    return union_by_name(
        df.select(lit(source).alias(tag_col), "*")
        for source, df in dfs_by_source.items()
    )
