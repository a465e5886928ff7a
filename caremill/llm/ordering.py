"""Running totals over groups that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from caremill.llm.runtime import save
from caremill.operators.joins import splittable_join


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    partition_by: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of the integer ``amount`` within each ``partition_by`` group.

    Null keys form their own group. Rows are range-partitioned and materialised so that the partition boundaries stay
    fixed. Each partition is summed independently and offset by the totals of the preceding partitions, so the only
    window over a whole group has one row per partition.
    """
    partitioned = save(
        df.repartitionByRange(partition_by, *order_by).withColumns(
            {"_range": spark_partition_id(), "_amount": amount}
        )
    )
    totals = partitioned.groupBy(partition_by, "_range").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets = totals.select(
        partition_by,
        "_range",
        _sum_preceding([partition_by], ["_range"]).alias("_start"),
    )
    local_sums = partitioned.withColumn(
        output_col, _sum_preceding([partition_by, "_range"], order_by)
    )
    joined = splittable_join(
        local_sums, offsets, [partition_by, "_range"], "inner", nulls_match=True
    )
    return joined.select(
        *df.columns, (col("_start") + col(output_col)).alias(output_col)
    )


def _sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_amount").over(window), lit(0))
