"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each pass,
every node is relabelled with the lowest-hashing node among itself and its neighbours, and nodes with the same label
are merged. The graph shrinks by a constant factor regardless of its shape, so even a long chain needs a logarithmic
number of passes, each cheaper than the last. Neighbours are aggregated rather than collected into arrays, so
high-degree nodes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from caremill.operators.joins import lookup

# Writes a DataFrame to durable storage, then returns the reloaded DataFrame and its row count.
CheckpointFn = Callable[[DataFrame], tuple[DataFrame, int]]


def connected_components(edges_df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return ``node`` and ``component`` for each node that is connected to at least one other node.

    ``edges_df`` holds undirected edges (``a``, ``b``). Each component is identified by an arbitrary member node.
    ``checkpoint`` truncates the lineage after every step.
    """
    label_history = []
    contracted_df, edge_count = checkpoint(_simplify_edges(edges_df))
    while edge_count:
        pass_labels_df, _ = checkpoint(
            _find_min_neighbour(contracted_df, pass_no=len(label_history))
        )
        label_history.append(pass_labels_df)
        contracted_df, edge_count = checkpoint(
            _simplify_edges(
                _relabel(
                    _relabel(contracted_df, "a", pass_labels_df), "b", pass_labels_df
                )
            )
        )
    if not label_history:
        return contracted_df.toDF("node", "component")
    labels_df = label_history.pop()
    for previous_labels_df in reversed(label_history):
        labels_df = _relabel(previous_labels_df, "component", labels_df)
    return labels_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_df = edges_df.filter(col("a") != col("b"))
    return non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbour(edges_df: DataFrame, pass_no: int) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(pass_no), node_col).alias("draw"), col(node_col).alias("node")
        )

    bidirectional_df = edges_df.toDF("node", "neighbour").union(
        edges_df.select("b", "a")
    )
    # Exclude the node itself in the first pass, so all leaves of a high-degree node merge in a single step.
    candidate = (
        least(hash_sort_key("neighbour"), hash_sort_key("node"))
        if pass_no
        else hash_sort_key("neighbour")
    )
    return bidirectional_df.groupBy("node").agg(
        F.min(candidate)["node"].alias("component")
    )


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        lookup(df, lookup_df, column)
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )
