"""Approximate cosine nearest neighbour search on shifted Hilbert curves (Liao, Lopez and Leutenegger, ICDE 2001).

Every vector gets a key on each of several curves. Spark range-partitions the keys, which splits each curve into
*blocks* of consecutive vectors. A query is scored exactly against the blocks within a ``radius`` of its own key on each
curve, and the top hits from these windows are merged. Blocks store the original vectors, because quantized codes are
too coarse to distinguish near-duplicates. The required window size depends on the data, so it is tuned: the true
neighbours of a sample of queries are found by brute force and looked up on the curves.

Rows without an id, and vectors that are null, zero or not finite, are ignored. A query never matches its own id, and a
duplicate id is returned once, with its best score. Equal keys are spread over blocks by id, so duplicate vectors do not
cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from caremill.llm import curve_tasks as tasks
from caremill.llm.hilbert import HilbertCurves
from caremill.llm.ordering import with_prefix_sum
from caremill.llm.runtime import (
    apply_arrow_udf,
    map_arrow_partitions,
    save,
    save_measured,
)
from caremill.llm.vectors import sample_vectors, to_unit_vectors, filter_valid_vectors
from caremill.operators.joins import broadcast_if_small, lookup
from caremill.operators.stacking import union_by_name

# A block probed by more queries than this is salted: it is replicated once per batch (``pack``) of queries.
_QUERIES_PER_PACK = 512

_BLOCK_KEY = ["curve", "block"]


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` (``query_id``, ``rank``, ``vec_id``, ``score``) and the ``recall`` on the audit sample."""

    neighbours: DataFrame
    radius: int
    recall: float


@dataclass(frozen=True)
class CurveIndex:
    """A Hilbert curve index. ``places`` holds the ``key`` and ``block`` of each vector on each ``curve``."""

    curves: HilbertCurves
    vectors: DataFrame
    places: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        curves: int = 16,
        axes: int = 12,
        block_rows: int = 256,
        sample_rows: int = 4096,
        seed: int = 0,
    ) -> CurveIndex:
        """Index all ``vectors`` (``vec_id``, ``embedding``), fitting the curves to a sample of ``sample_rows`` rows."""
        vectors, width = save_measured(
            filter_valid_vectors(vectors), F.max(size("embedding"))
        )
        fitted = HilbertCurves.fit(
            to_unit_vectors(sample_vectors(vectors, sample_rows)["embedding"], width),
            curves,
            axes,
            seed,
        )
        ordered = with_prefix_sum(
            _compute_curve_keys(vectors, fitted),
            "position",
            lit(1),
            "curve",
            ["key", "vec_id"],
        )
        block = floor(col("position") / block_rows).alias("block")
        is_block_start = (col("position") % block_rows == 0).alias("opens_block")
        return cls(
            fitted,
            vectors,
            save(ordered.select("vec_id", "curve", "key", block, is_block_start)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.95,
        min_recall: float = 0.9,
        audit_queries: int = 256,
    ) -> SearchResult:
        """Find each query's ``k`` nearest neighbours, tuning the radius to reach ``recall`` on ``audit_queries`` rows.

        Recall is then measured on up to as many held-out queries, or on the tuning queries if there are no others.
        While it is below ``min_recall``, the radius doubles, if necessary until the windows cover every block and the
        search is exact.
        """
        queries = save(filter_valid_vectors(queries))
        sample = sample_vectors(queries, 2 * audit_queries)
        ground_truth = save(self.brute_force(sample, k))
        is_tuning_query = col("query_id").isin(
            sample["vec_id"][:audit_queries].to_pylist()
        )
        home_blocks = self._homes(queries)
        radius = self._radius_for(
            ground_truth.filter(is_tuning_query), home_blocks, recall
        )
        audit_truth = (
            ground_truth.filter(~is_tuning_query)
            if sample.num_rows > audit_queries
            else ground_truth
        )
        n_expected = audit_truth.count()
        while True:
            neighbours = save(self._within(queries, home_blocks, radius, k))
            n_hits = neighbours.join(
                broadcast(audit_truth), ["query_id", "vec_id"], "left_semi"
            ).count()
            if (
                n_hits >= min_recall * n_expected
                or self.places.filter(col("block") > radius).isEmpty()
            ):
                return SearchResult(
                    neighbours, radius, n_hits / n_expected if n_expected else 1.0
                )
            radius *= 2

    def search_within(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours within a fixed ``radius`` of its home block."""
        return self._within(
            filter_valid_vectors(queries),
            self._homes(filter_valid_vectors(queries)),
            radius,
            k,
        )

    def brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact neighbours of a small set of queries with one full scan of the vectors."""
        unit_vectors = to_unit_vectors(queries["embedding"], len(self.curves.centre))
        scan = partial(tasks.scan_all, queries["vec_id"].to_numpy(), unit_vectors, k)
        return _rank_top_k(
            map_arrow_partitions(self.vectors, scan, tasks.HITS_SCHEMA), k
        )

    def _homes(self, queries: DataFrame) -> DataFrame:
        """Return the ``home`` block for each query and curve: the first block that may contain the query's key."""
        boundaries = self.places.filter("opens_block").select(
            "curve", "key", lit(1).alias("fence")
        )
        all_keys = (
            _compute_curve_keys(queries, self.curves)
            .withColumn("fence", lit(0))
            .unionByName(boundaries, allowMissingColumns=True)
        )
        boundary_counts = with_prefix_sum(
            all_keys, "passed", col("fence"), "curve", ["key", "fence", "vec_id"]
        )
        home_block = greatest(col("passed") - 1, lit(0)).alias("home")
        return save(
            boundary_counts.filter("fence = 0").select(
                col("vec_id").alias("query_id"), "curve", home_block
            )
        )

    def _radius_for(
        self, ground_truth: DataFrame, home_blocks: DataFrame, recall: float
    ) -> int:
        true_pairs = home_blocks.join(
            broadcast(ground_truth.select("query_id", "vec_id")), "query_id"
        )
        by_pair = self.places.join(broadcast(true_pairs), ["vec_id", "curve"]).groupBy(
            "query_id", "vec_id"
        )
        min_distance = F.min(F.abs(col("block") - col("home"))).alias("gap")
        required_radii = sorted(row.gap for row in by_pair.agg(min_distance).collect())
        return max([1, *required_radii[: math.ceil(recall * len(required_radii))]])

    def _within(
        self, queries: DataFrame, home_blocks: DataFrame, radius: int, k: int
    ) -> DataFrame:
        scan = partial(tasks.scan_blocks, len(self.curves.centre), k)
        return _rank_top_k(
            map_arrow_partitions(
                self._meetings(queries, home_blocks, radius), scan, tasks.HITS_SCHEMA
            ),
            k,
        )

    def _meetings(
        self, queries: DataFrame, home_blocks: DataFrame, radius: int
    ) -> DataFrame:
        """Cogroup queries and indexed vectors in a single shuffle, returning one row per block and query batch."""
        probed_block = explode(
            sequence(greatest(col("home") - radius, lit(0)), col("home") + radius)
        )
        probe_counts = (
            home_blocks.groupBy("curve", "home")
            .count()
            .withColumn("block", probed_block)
            .groupBy(*_BLOCK_KEY)
        )
        hot_blocks = probe_counts.agg(
            ceil(F.sum("count") / _QUERIES_PER_PACK).alias("packs")
        ).filter("packs > 1")
        hot_blocks = broadcast_if_small(hot_blocks)
        probes = _with_embeddings(
            home_blocks.withColumnRenamed("query_id", "vec_id"),
            queries,
            "curve",
            "home",
        )
        probes = lookup(
            probes.withColumn("block", probed_block),
            hot_blocks,
            _BLOCK_KEY,
            {"packs": 1},
        )
        indexed = lookup(
            _with_embeddings(self.places, self.vectors, *_BLOCK_KEY),
            hot_blocks,
            _BLOCK_KEY,
            {"packs": 1},
        )
        record = struct("vec_id", "embedding")
        all_salts = explode(sequence(lit(0), col("packs") - 1))
        probes = probes.select(
            *_BLOCK_KEY,
            pmod(xxhash64("vec_id"), "packs").alias("pack"),
            record.alias("query"),
        )
        combined = union_by_name(
            [
                probes,
                indexed.select(
                    *_BLOCK_KEY, all_salts.alias("pack"), record.alias("vector")
                ),
            ]
        )
        agg_exprs = collect_list("query").alias("queries"), collect_list(
            "vector"
        ).alias("vectors")
        return (
            combined.groupBy(*_BLOCK_KEY, "pack")
            .agg(*agg_exprs)
            .filter("size(queries) > 0 AND size(vectors) > 0")
        )


def _with_embeddings(
    positions: DataFrame, vectors: DataFrame, *columns: str
) -> DataFrame:
    """Add embeddings to ``positions``, grouping by id first so each vector is joined once instead of once per curve."""
    grouped = positions.groupBy("vec_id").agg(
        collect_set(struct(*columns)).alias("places")
    )
    return grouped.join(vectors, "vec_id").select(
        "vec_id", "embedding", inline("places")
    )


def _compute_curve_keys(vectors: DataFrame, curves: HilbertCurves) -> DataFrame:
    keys = apply_arrow_udf(partial(tasks.keys, curves), "array<long>", "embedding")
    return vectors.select("vec_id", posexplode(keys).alias("curve", "key"))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
