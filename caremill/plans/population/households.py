"""Households, computed as connected components of the member-to-policy-holder graph across all rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from caremill.operators.components import CheckpointFn, connected_components
from caremill.operators.joins import lookup


def resolve_households(records: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return each member or policy holder ID with its household ID (the smallest ID in the household) and size."""
    pairs_df = records.select(
        col("member_id").alias("a"), col("policy_holder_id").alias("b")
    )
    edges_df, _ = checkpoint(pairs_df.distinct())
    nodes_df = (
        edges_df.select(explode(array("a", "b")).alias("node")).dropna().distinct()
    )
    components_df = nodes_df.join(
        connected_components(edges_df, checkpoint), "node", "left"
    )
    labeled_df, _ = checkpoint(
        components_df.select(
            col("node").alias("member_id"), coalesce("component", "node").alias("label")
        )
    )
    households_df = labeled_df.groupBy("label").agg(
        F.min("member_id").alias("household_id"), count("*").alias("household_size")
    )
    return lookup(labeled_df, households_df, "label").drop("label")
