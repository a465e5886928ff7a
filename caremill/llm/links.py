"""Shared helpers for the similarity operators: tiled comparison of large groups, and component id assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from caremill.llm.runtime import save, save_measured
from caremill.operators.components import connected_components
from caremill.operators.joins import lookup


def with_component_id(df: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest id among the rows whose ``node`` is connected to this row's.

    ``edges`` has the node columns ``a`` and ``b``. Exact duplicates share a node and need no edges.
    """
    labelled = lookup(df, connected_components(edges, save_measured), "node")
    labelled = save(labelled.withColumn("component", coalesce("component", "node")))
    component_ids = labelled.groupBy("component").agg(
        F.min(id_col).alias("component_id")
    )
    return lookup(labelled, component_ids, "component").drop("component")


def assign_tile_pairs(
    member_id: Column,
    is_unresolved: Column,
    n_unresolved: Column,
    n_resolved: Column,
    tile_rows: Column,
) -> Column:
    """Return the array of tile pairs (``low``, ``high``) that a group member belongs to, each with its own ``tile``.

    Unresolved members must be compared with all others, while resolved members need not be compared with each other.
    Both are hashed into tiles of about ``tile_rows`` rows, with the unresolved tiles numbered first. A task then holds
    only two tiles, regardless of group size.
    """
    n_unresolved_tiles = ceil(n_unresolved / tile_rows)
    n_resolved_tiles = ceil(n_resolved / tile_rows)
    member_hash = xxhash64(member_id)
    tile = when(is_unresolved, pmod(member_hash, n_unresolved_tiles)).otherwise(
        n_unresolved_tiles + pmod(member_hash, n_resolved_tiles)
    )
    paired_tiles = sequence(
        lit(0),
        when(is_unresolved, n_unresolved_tiles + n_resolved_tiles).otherwise(
            n_unresolved_tiles
        )
        - 1,
    )

    def build_pair(other_tile: Column) -> Column:
        return struct(
            least(tile, other_tile).alias("low"),
            greatest(tile, other_tile).alias("high"),
            tile.alias("tile"),
        )

    return when(n_unresolved > 0, transform(paired_tiles, build_pair))
