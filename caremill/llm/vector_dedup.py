"""Find near-duplicate embeddings with NN-descent (Dong, Charikar and Li, WWW 2011).

Each vector keeps a list of its nearest neighbours so far. The lists are seeded from the leaves of random-projection
orderings and refined by *local joins*, which compare a vector's neighbours with each other. A *link* is a pair whose
cosine similarity reaches the threshold; a list that contains only links doubles in capacity. After each step, recall
is estimated against brute-force link counts for a sample. Iteration continues, with additional orderings, until recall
reaches the target and few new links are being found.

A vector with more links than the largest list can hold is flagged as ``crowded``. Its links are not materialised but
are traversed and counted exactly by :mod:`caremill.llm.crowds`, so a huge cluster of near-duplicates causes neither a
pair explosion nor a skewed task.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log2,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from caremill.llm import vector_dedup_tasks as tasks
from caremill.llm.crowds import connections, count_weighted_links
from caremill.llm.links import with_component_id
from caremill.llm.ordering import with_prefix_sum
from caremill.llm.runtime import (
    apply_arrow_udf,
    map_arrow_partitions,
    save,
    save_measured,
)
from caremill.llm.vector_dedup_tasks import NNDescentConfig
from caremill.llm.vectors import sample_vectors, filter_valid_vectors
from caremill.operators.joins import anti_join, lookup, splittable_join


@dataclass(frozen=True)
class NearDuplicates:
    """``vectors`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``recall`` is the final estimate."""

    vectors: DataFrame
    recall: float
    steps: int


def near_duplicates(
    vectors: DataFrame, config: NNDescentConfig, within: str | None = None
) -> NearDuplicates:
    """Link ``vectors`` (``vec_id``, ``embedding``) that reach the similarity threshold and match on column ``within``.

    A vector that is null, zero or non-finite, or whose ``within`` is null, has no links and is kept. Rows with a null
    id are dropped. Duplicate rows count once; an id with several distinct vectors gets their maximum link count and
    minimum component id. Warns if the target recall is not reached within ``max_steps``.
    """
    scope = col(within) if within else lit(0)
    valid_df = filter_valid_vectors(
        vectors.select("vec_id", "embedding", scope.alias("scope")), "scope"
    ).filter("scope IS NOT NULL")
    nodes, id_to_node = _collapse_exact_duplicates(valid_df)
    edges, neighbour_lists, recall, steps = _run_nn_descent(nodes, config)
    if recall < config.recall:
        warnings.warn(
            f"NN-descent found only {recall:.1%} of the audited links in {steps} steps",
            stacklevel=2,
        )
    links = edges.filter(col("score") >= config.threshold).select("node", "other")
    members = save(
        with_component_id(
            id_to_node, "vec_id", connections(neighbour_lists, links, config)
        )
    )
    components = members.select("node", "component_id").distinct()
    with_counts = lookup(
        members,
        count_weighted_links(neighbour_lists, links, components, config),
        "node",
        {"linked": 0},
    )
    link_counts = with_counts.select(
        "vec_id", (col("linked") + col("weight") - 1).alias("n_links"), "component_id"
    )
    vec_id = col("vec_id").cast("long")
    grouped_by_id = link_counts.union(
        vectors.filter(vec_id.isNotNull()).select(vec_id, lit(0), lit(None))
    ).groupBy("vec_id")
    component_id = coalesce(F.min("component_id"), "vec_id").alias("component_id")
    result = grouped_by_id.agg(F.max("n_links").alias("n_links"), component_id)
    return NearDuplicates(
        result.withColumn("kept", col("vec_id") == col("component_id")), recall, steps
    )


def _collapse_exact_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one ``node`` per distinct vector and scope, with its id count as ``weight``, and an id-to-node mapping."""
    digest = unhex(sha2(to_json(struct("scope", "embedding")), 256))
    df = save(df.withColumn("digest", digest).dropDuplicates(["vec_id", "digest"]))
    representatives = df.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("weight")
    )
    representatives = save(
        representatives.withColumn("node", monotonically_increasing_id())
    )
    id_to_node = lookup(
        df.select("vec_id", "digest"), representatives, "digest"
    ).select("vec_id", "node", "weight")
    nodes = df.join(
        representatives.withColumnRenamed("first_id", "vec_id"), ["vec_id", "digest"]
    )
    return save(nodes.drop("digest")), id_to_node


def _run_nn_descent(
    nodes: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float, int]:
    """Return the final edges (``node``, ``other``, ``score``), neighbour lists, estimated recall and step count."""
    true_link_counts = _count_true_links(nodes, config)
    edges = nodes.sparkSession.createDataFrame(
        [], f"{tasks.EDGES_SCHEMA}, fresh boolean"
    ).limit(0)
    neighbour_lists = _with_neighbour_lists(nodes, edges, config)
    n_links = 0
    recall = 0.0
    for step in range(config.max_steps):
        groups = _build_neighbour_groups(edges, neighbour_lists, config, step)
        if recall < config.recall or not step:
            groups = groups.unionByName(_build_leaf_groups(nodes, config, step))
        prev_n_links = n_links
        merged = _merged(edges, _propose_edges(groups, neighbour_lists, config), config)
        edges, n_links = save_measured(
            merged, count_if(col("score") >= config.threshold)
        )
        neighbour_lists, recall = save_measured(
            _with_neighbour_lists(nodes, edges, config),
            _estimate_recall(true_link_counts),
        )
        if (
            step
            and recall >= config.recall
            and n_links - prev_n_links <= config.tolerance * n_links
        ):
            break
    return edges, neighbour_lists, recall, step + 1


def _count_true_links(nodes: DataFrame, config: NNDescentConfig) -> dict[int, int]:
    """Return the exact link count of each sampled node that has at least one link."""
    scoped = nodes.select(
        "vec_id", "node", "embedding", xxhash64("scope").alias("scope")
    )
    count_fn = partial(
        tasks.true_links, config, sample_vectors(scoped, config.audit_rows)
    )
    return dict(
        map_arrow_partitions(scoped, count_fn, tasks.COUNTS_SCHEMA)
        .groupBy("node")
        .agg(F.sum("linked"))
        .collect()
    )


def _estimate_recall(true_link_counts: dict[int, int]) -> Column:
    """Return the mean recall over sampled nodes, excluding crowded ones, whose links are later counted exactly."""
    nodes, counts = (
        lit(list(values)).cast("array<long>")
        for values in (true_link_counts, true_link_counts.values())
    )
    node_recall = col("n_links") / map_from_arrays(nodes, counts)[col("node")]
    is_evaluated = col("node").isin(list(true_link_counts)) & ~col("crowded")
    return coalesce(avg(when(is_evaluated, node_recall)), lit(1.0))


def _build_leaf_groups(
    nodes: DataFrame, config: NNDescentConfig, step: int
) -> DataFrame:
    """Sort nodes by their random-hyperplane hash codes and group consecutive nodes for local joins."""
    codes = apply_arrow_udf(
        partial(tasks.hyperplane_codes, config, step), "array<long>", "embedding"
    )
    hashed = nodes.select(
        "node", "vec_id", "scope", posexplode(codes).alias("tree", "code")
    )
    hashed = hashed.select(
        "node", "vec_id", "code", struct("tree", "scope").alias("ordering")
    )
    ranked = with_prefix_sum(hashed, "position", lit(1), "ordering", ["code", "vec_id"])
    leaf = floor(col("position") / config.leaf_rows).alias("meeting")
    return ranked.select("ordering", leaf, "node", lit(True).alias("fresh"))


def _build_neighbour_groups(
    edges: DataFrame, neighbour_lists: DataFrame, config: NNDescentConfig, step: int
) -> DataFrame:
    """Group each node's neighbours with a sample of its reverse neighbours. Hubs are resampled at every step."""
    sample_rank = row_number().over(
        Window.partitionBy("other").orderBy(desc("fresh"), xxhash64(lit(step), "node"))
    )
    reverse_edges = (
        edges.withColumn("turn", sample_rank)
        .filter(col("turn") <= config.neighbours)
        .select("other", "node", "fresh")
    )
    members = edges.select(
        col("node").alias("meeting"), col("other").alias("node"), "fresh"
    ).union(reverse_edges)
    crowded = neighbour_lists.filter("crowded").select(col("node").alias("meeting"))
    return anti_join(members, crowded, "meeting").withColumn("ordering", lit(None))


def _propose_edges(
    groups: DataFrame, neighbour_lists: DataFrame, config: NNDescentConfig
) -> DataFrame:
    member_cols = ["node", "embedding", "known", "floor", "crowded"]
    members = splittable_join(
        groups, neighbour_lists.select(*member_cols), "node", "inner"
    ).groupBy("ordering", "meeting")
    member_lists = members.agg(
        collect_list(struct(*member_cols, "fresh")).alias("members")
    ).select("members")
    return map_arrow_partitions(
        member_lists, partial(tasks.proposals, config), tasks.EDGES_SCHEMA
    )


def _merged(
    edges: DataFrame, candidates: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Merge in candidate edges and keep each node's top k, doubling k until it exceeds the node's link count."""
    all_edges = edges.withColumn("fresh", lit(False)).unionByName(
        candidates.withColumn("fresh", lit(True))
    )
    deduplicated = all_edges.groupBy("node", "other").agg(
        F.max("score").alias("score"), F.min("fresh").alias("fresh")
    )
    node_window = Window.partitionBy("node")
    rank = row_number().over(node_window.orderBy(desc("score"), "other"))
    within_capacity = rank <= _neighbour_list_capacity(
        count_if(col("score") >= config.threshold).over(node_window), config
    )
    return deduplicated.withColumn("fits", within_capacity).filter("fits").drop("fits")


def _neighbour_list_capacity(n_links: Column, config: NNDescentConfig) -> Column:
    doublings = ceil(log2((n_links + 0.5) / config.neighbours))
    return config.neighbours * F.pow(2, greatest(doublings, lit(0)))


def _with_neighbour_lists(
    nodes: DataFrame, edges: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Add each node's neighbours (``known``), the score a new one must exceed (``floor``) and the ``crowded`` flag."""
    n_links = count_if(col("score") >= config.threshold)
    states = edges.groupBy("node").agg(
        n_links.alias("n_links"),
        collect_list("other").alias("known"),
        when(
            count("*") >= _neighbour_list_capacity(n_links, config), F.min("score")
        ).alias("floor"),
        (
            (n_links >= config.max_neighbours)
            | (F.max("score") == tasks.CROWDED_SENTINEL)
        ).alias("crowded"),
    )
    defaults = {"n_links": 0, "floor": -2.0, "crowded": False}
    return (
        nodes.select("node", "scope", "weight", "embedding")
        .join(states, "node", "left")
        .fillna(defaults)
    )
