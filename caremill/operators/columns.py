"""Column-level operations: schema conformance and null counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import StructField, StructType, TimestampType

from caremill.functions.times import drop_time_zone


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``.

    Missing columns and values that fail to cast become null. Time-zone-aware timestamps are converted to UTC.
    """

    def get_source_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return lit(None)
        is_tz_aware = isinstance(df.schema[field.name].dataType, TimestampType)
        return drop_time_zone(field.name) if is_tz_aware else col(field.name)

    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *(
            get_source_column(field).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def count_nulls(df: DataFrame, key: str) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` per ``key`` and ``column_name`` in a single pass."""
    null_counts = (
        struct(
            lit(name).alias("column_name"),
            count_if(df[name].isNull()).alias("null_count"),
        )
        for name in df.columns
    )
    counts_df = df.groupBy(key).agg(
        count("*").alias("row_count"), array(*null_counts).alias("_columns")
    )
    return counts_df.select(key, "row_count", inline("_columns")).select(
        key, "column_name", "row_count", "null_count"
    )
