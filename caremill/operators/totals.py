"""Total rows and zero-filled rows for reports. Both functions expect pre-aggregated input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    explode,
    expr,
    grouping_id,
    lit,
    when,
)


def add_total_rows(
    detail_df: DataFrame, keys: Sequence[str], labels: Mapping[str, str]
) -> DataFrame:
    """Add one total row per combination of ``keys``.

    The columns in ``labels`` are rolled up and set to their label in the total row. All other columns are summed.
    """
    measures = [name for name in detail_df.columns if name not in (*keys, *labels)]
    grouped = detail_df.groupingSets([[*keys, *labels], list(keys)], *keys, *labels)
    aggregated_df = grouped.agg(
        grouping_id().alias("_collapsed"),
        *(F.sum(name).alias(name) for name in measures),
    )
    is_total = col("_collapsed") > 0
    label_cols = (
        when(is_total, label).otherwise(col(name)).alias(name)
        for name, label in labels.items()
    )
    return aggregated_df.select(*keys, *label_cols, *measures)


def densify_with_totals(
    detail_df: DataFrame,
    keys: Sequence[str],
    column: str,
    categories: Column,
    total_label: str | None = None,
) -> DataFrame:
    """Return one row per combination of ``keys`` and element of the small array ``categories``.

    A total row is added per combination if ``total_label`` is given. The other columns of ``detail_df`` are summed.
    Missing categories are zero-filled, and rows whose ``column`` is not in ``categories`` are excluded from all sums.
    If ``keys`` is empty, the rows are produced even for an empty input.
    """
    measures = [name for name in detail_df.columns if name not in (*keys, column)]
    if not keys:
        detail_df = detail_df.unionByName(
            detail_df.sparkSession.range(1, numPartitions=1).drop("id"),
            allowMissingColumns=True,
        )
    with_categories_df = detail_df.withColumnRenamed(column, "_own").withColumn(
        "_values", categories
    )
    output_categories = (
        col("_values") if total_label is None else array_append("_values", total_label)
    )
    is_included = array_contains("_values", col("_own")) & col(column).isin(
        col("_own"), lit(total_label)
    )
    exploded_df = with_categories_df.withColumn(
        column, explode(output_categories)
    ).withColumn("_counts", is_included)
    sum_exprs = (
        expr(f"coalesce(sum(`{name}`) FILTER (WHERE _counts), 0) AS `{name}`")
        for name in measures
    )
    return exploded_df.groupBy(*keys, column).agg(*sum_exprs)
