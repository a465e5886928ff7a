"""Exact connected components and edge counts for vectors that have too many edges to materialize.

The high-degree (``crowded``) vectors of a component form its *dense cluster* (``crowd``). A vector outside the
component can have an edge to the cluster only if it lies within the threshold angle of the cluster's bounding ball. All
such vectors are compared with the cluster, tile by tile, so no edge of a high-degree vector leaves its final component.

Every member of such a component is either *settled* or *open*. Edges between settled members are known without
comparing them, while open members are compared with all members, tile by tile. The settled set is the larger of

- the *core*: members within half the threshold angle of the centroid, all adjacent by the triangle inequality; or
- the members that are not high-degree, whose neighbour lists contain all their edges.

A tight cluster of near-duplicates is almost entirely core, so counting its edges takes linear time at any size.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from caremill.llm import vector_dedup_tasks as tasks
from caremill.llm.links import assign_tile_pairs
from caremill.llm.runtime import (
    apply_arrow_udf,
    map_arrow_partitions,
    save,
    save_measured,
)
from caremill.llm.vector_dedup_tasks import NNDescentConfig
from caremill.operators.components import connected_components
from caremill.operators.joins import (
    broadcast_if_small,
    anti_join,
    lookup,
    splittable_join,
)
from caremill.operators.stacking import union_by_name


def connections(
    nodes: DataFrame, links: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) that preserve the connectivity of ``links`` and of all high-degree nodes' edges.

    ``nodes`` must have the columns ``scope``, ``embedding`` and ``crowded``.
    """
    known_edges = links.toDF("a", "b")
    if nodes.filter("crowded").isEmpty():
        return known_edges
    labelled = lookup(nodes, connected_components(known_edges, save_measured), "node")
    component = coalesce("component", "node").alias("component")
    members = save(labelled.select("scope", "node", "crowded", "embedding", component))
    clusters = members.filter("crowded").select(
        "scope", "node", "embedding", col("component").alias("crowd")
    )

    ball_tiles = _cross_join_tiles(
        save(_compute_bounding_balls(clusters)), members, "scope", config
    )
    candidates = save(
        map_arrow_partitions(
            ball_tiles, partial(tasks.within_reach, config), "crowd long, node long"
        )
    )
    edges = members.select("node", "component").toDF("a", "b")
    if candidates.isEmpty():
        return edges
    candidate_vectors = splittable_join(
        candidates, members.select("node", "embedding", "component"), "node", "inner"
    )
    tile_pairs = _cross_join_tiles(
        clusters.drop("scope"), candidate_vectors, "crowd", config
    )
    return edges.union(
        map_arrow_partitions(
            tile_pairs, partial(tasks.bridges, config), "a long, b long"
        )
    )


def count_weighted_links(
    nodes: DataFrame, links: DataFrame, components: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return the total weight of each node's neighbours, excluding the node itself, as ``linked``.

    ``nodes`` must have ``weight``, ``embedding`` and ``crowded``. ``links`` holds the materialized edges, from ``node``
    to ``other``.
    """
    weighted_edges = splittable_join(
        links, nodes.select(col("node").alias("other"), "weight"), "other", "inner"
    )
    counts = weighted_edges.select("node", "weight")
    if not nodes.filter("crowded").isEmpty():
        members = _classify_members(nodes.join(components, "node"), config)
        recount_nodes = members.filter("open OR by_core").select("node")
        known_edges = anti_join(
            anti_join(weighted_edges, recount_nodes, "node"),
            recount_nodes.toDF("other"),
            "other",
        )
        core_counts = members.filter("by_core AND NOT open").select(
            "node", col("core_weight") - col("weight")
        )
        counts = (
            known_edges.select("node", "weight")
            .union(core_counts)
            .union(_count_links_by_tile(members, config))
        )
    return counts.groupBy("node").agg(F.sum("weight").alias("linked"))


def _classify_members(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return the members of components with a dense cluster, with an ``open`` flag and total and settled counts."""
    dense_components = nodes.filter("crowded").select("component_id").distinct()
    members = splittable_join(nodes, dense_components, "component_id", "left_semi")
    unit_vector = apply_arrow_udf(
        tasks.unit_vectors, "array<double>", "embedding"
    ).alias("unit")
    members = save(
        members.select(
            "component_id", "node", "weight", "crowded", "embedding", unit_vector
        )
    )

    centroids = _compute_centroids(members.filter("crowded"), "component_id")
    half_angle_cosine = math.sqrt((1 + config.threshold) / 2) + 1e-9
    is_core = _dot_product("unit", "centre") > half_angle_cosine * sqrt(
        _dot_product("centre", "centre")
    )
    with_centroids = splittable_join(members, centroids, "component_id", "inner")
    members = save(with_centroids.withColumn("core", is_core).drop("unit", "centre"))

    is_high_degree = col("crowded")
    in_core = col("core")
    component_stats = members.groupBy("component_id").agg(
        count("*").alias("n"),
        greatest(count_if(in_core), count_if(~is_high_degree)).alias("n_settled"),
        (count_if(in_core) > count_if(~is_high_degree)).alias("by_core"),
        F.sum(when(in_core, col("weight"))).alias("core_weight"),
    )
    is_open = when(col("by_core"), ~in_core).otherwise(is_high_degree)
    return splittable_join(
        members, component_stats, "component_id", "inner"
    ).withColumn("open", is_open)


def _count_links_by_tile(members: DataFrame, config: NNDescentConfig) -> DataFrame:
    n_settled = col("n_settled")
    tile_pairs = assign_tile_pairs(
        col("node"), col("open"), col("n") - n_settled, n_settled, lit(config.tile_rows)
    )
    tiles = members.select("*", inline(tile_pairs)).groupBy(
        "component_id", "low", "high"
    )
    tiles = tiles.agg(
        collect_list(struct("tile", "node", "weight", "embedding")).alias("members")
    )
    return map_arrow_partitions(
        tiles, partial(tasks.tile_links, config), tasks.COUNTS_SCHEMA
    )


def _compute_centroids(members: DataFrame, key: str) -> DataFrame:
    """Return the unnormalized centroid for each ``key``: the sum of its members' ``unit`` vectors."""
    by_dimension = members.select(key, posexplode("unit")).groupBy(key, "pos")
    centroid = sort_array(collect_list(struct("pos", "total")))["total"].alias("centre")
    return by_dimension.agg(F.sum("col").alias("total")).groupBy(key).agg(centroid)


def _compute_bounding_balls(clusters: DataFrame) -> DataFrame:
    """Return each cluster's id (``node``), centroid (``centre``) and cosine to its farthest member (``rim``)."""
    normalized = clusters.withColumn(
        "unit", apply_arrow_udf(tasks.unit_vectors, "array<double>", "embedding")
    )
    centroids = save(_compute_centroids(normalized, "crowd"))
    by_cluster = splittable_join(normalized, centroids, "crowd", "inner").groupBy(
        "scope", "crowd"
    )
    balls = by_cluster.agg(F.min(_dot_product("unit", "centre")).alias("least")).join(
        centroids, "crowd"
    )
    min_cosine = try_divide("least", sqrt(_dot_product("centre", "centre"))).alias(
        "rim"
    )
    return balls.select("scope", col("crowd").alias("node"), "centre", min_cosine)


def _cross_join_tiles(
    left: DataFrame, right: DataFrame, key: str, config: NNDescentConfig
) -> DataFrame:
    """Hash both sides into tiles by ``node`` and return one row per ``key`` and pair of left and right tiles."""
    sides = {"ones": left, "others": right}
    combined = union_by_name(
        df.select(key, "node", struct(*df.drop(key).columns).alias(s))
        for s, df in sides.items()
    )
    tile_counts = combined.groupBy(key).agg(
        *(ceil(count(side) / config.tile_rows).alias(f"n_{side}") for side in sides)
    )
    tiled = splittable_join(
        combined,
        broadcast_if_small(tile_counts.filter("n_ones > 0 AND n_others > 0")),
        key,
        "inner",
    )
    for side in sides:
        own_tile = array(pmod(xxhash64("node"), f"n_{side}"))
        all_tiles = sequence(lit(0), col(f"n_{side}") - 1)
        tiled = tiled.withColumn(
            f"{side}_tile",
            explode(when(col(side).isNull(), all_tiles).otherwise(own_tile)),
        )
    return tiled.groupBy(key, "ones_tile", "others_tile").agg(
        *(collect_list(side).alias(side) for side in sides)
    )


def _dot_product(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda x, y: coalesce(x * y, lit(0.0)))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
