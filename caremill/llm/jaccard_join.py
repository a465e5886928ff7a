"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using parity sketches.

Matching documents differ in at most ``slack`` shingles, and therefore in at most ``slack`` segments of their sketches.

1. Count segments across the corpus. A document with more than ``slack`` unique segments cannot match any other and is
   flagged ``alone``. This prunes most of a corpus with a single count, without shuffling any text.
2. Deduplicate the remaining documents by shingle set, so that identical sets share one *node*.
3. Group nodes by their ``slack + 1`` rarest segments (prefix filtering). Matching nodes share at least one of them.
4. Filter the pairs in each group by the Hamming bound, then verify only the surviving nodes on their shingles.

No step samples or caps its input, so no match is missed. The only approximation is that shingles are 64-bit hashes.

Null and blank texts have no shingles and match nothing. Rows with a null id are not compared. Rows that share an id
produce one result; if their texts differ, it has the largest of their sizes and the smallest of their component ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from caremill.llm import jaccard_tasks as tasks
from caremill.llm.id_filter import with_ids, without_ids
from caremill.llm.links import assign_tile_pairs, with_component_id
from caremill.llm.parity_sketch import Sketcher
from caremill.llm.runtime import (
    map_arrow_groups,
    map_arrow_partitions,
    save,
    save_measured,
)
from caremill.operators.joins import anti_join, lookup, splittable_join

# Approximate limits on the documents and shingles per tile. A task compares two tiles at a time.
TILE_ROWS = 2048
TILE_SHINGLES = 1_000_000

# Bytes of input text per bucket when counting segments. A task holds one bucket in memory at a time.
BUCKET_TEXT_BYTES = 8 << 20

_GROUP_KEY = ["band", "leader"]
_TILE_PAIR_KEY = [*_GROUP_KEY, "low", "high"]


@dataclass(frozen=True)
class JaccardJoin:
    """Candidate groups of a corpus, used to compute its connected components or all of its matching pairs."""

    sketcher: Sketcher
    tile_rows: int
    screened: DataFrame
    sets: DataFrame
    copies: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_rows: int = TILE_ROWS,
    ) -> JaccardJoin:
        """Self-join ``docs`` (``doc_id``, ``text``) on shingles of ``width`` words. Thresholds below 0.7 are slow."""
        sketcher = Sketcher.for_threshold(threshold)
        texts = docs.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"), "text"
        )
        shared_segments, unique_counts = _count_segments(texts, sketcher, width)
        screened, n_candidates = save_measured(
            _screen_documents(texts, unique_counts, sketcher), count_if(~col("alone"))
        )
        candidates = with_ids(texts, screened.filter(~col("alone")), n_candidates)
        sets = map_arrow_partitions(
            candidates, partial(tasks.sets, sketcher, width), tasks.SHINGLE_SETS_SCHEMA
        )
        sets = save(sets.withColumn("node", monotonically_increasing_id()))
        min_ids = F.min("node").alias("node"), F.min("doc_id").alias("representative")
        nodes = sets.groupBy("digest").agg(*min_ids)
        copies = lookup(sets.select("doc_id", "size", "digest"), nodes, "digest").drop(
            "digest"
        )
        members = save(
            _build_group_members(
                sets.join(nodes.select("node"), "node", "left_semi"),
                shared_segments,
                sketcher,
            )
        )
        return cls(sketcher, tile_rows, screened, sets, copies, members)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) for each document.

        Each node is first compared with the nearby group centre that has the highest support, which resolves a
        cluster of near-duplicates in linear time. Pairs already connected by that pass are skipped.
        """
        centre_edges = save(self._links_to_centres())
        labelled = lookup(
            self.members,
            centre_edges.select(col("a").alias("node"), col("b").alias("label")),
            "node",
        )
        other_edges = self._verified(
            labelled.withColumn("label", coalesce("label", "node")), spanning_only=True
        )
        clustered = with_component_id(
            self.copies,
            "doc_id",
            centre_edges.unionByName(other_edges.select("a", "b")),
        )
        clustered = clustered.groupBy("doc_id").agg(
            F.max("size").alias("n_shingles"), F.min("component_id").alias("found")
        )
        all_docs = clustered.union(
            self.screened.filter("alone").select("doc_id", "size", lit(None))
        )
        return all_docs.select(
            "doc_id", "n_shingles", coalesce("found", "doc_id").alias("component_id")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: representatives ``doc_a`` < ``doc_b``, and ``similarity``."""
        edges = self._verified(
            self.members.withColumn("label", col("node")), spanning_only=False
        ).distinct()
        node_to_doc = self.copies.select("node", "representative").distinct()
        doc_pairs = lookup(
            lookup(edges, node_to_doc.toDF("a", "one"), "a"),
            node_to_doc.toDF("b", "other"),
            "b",
        )
        ordered_ids = least("one", "other").alias("doc_a"), greatest(
            "one", "other"
        ).alias("doc_b")
        return doc_pairs.select(*ordered_ids, "similarity")

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the smallest id with the same non-empty shingle set."""
        candidates = self.copies.groupBy("doc_id").agg(
            F.min("representative").alias("found")
        )
        all_docs = candidates.union(
            self.screened.filter("alone").select("doc_id", lit(None))
        )
        return all_docs.select(
            "doc_id", coalesce("found", "doc_id").alias("representative")
        )

    def _links_to_centres(self) -> DataFrame:
        centres = self.members.groupBy(*_GROUP_KEY).agg(
            F.max(struct("support", "node", "size", "bits")).alias("centre")
        )
        bit_diffs = zip_with(
            "bits", "centre.bits", lambda left, right: bit_count(left.bitwiseXOR(right))
        )
        hamming = aggregate(bit_diffs, lit(0).cast("long"), lambda acc, x: acc + x)
        candidates = lookup(self.members, centres, _GROUP_KEY).filter(
            col("node") != col("centre.node")
        )
        candidates = candidates.filter(
            self.sketcher.allows(hamming, col("size") + col("centre.size"))
        )
        best_centre = F.max(struct("centre.support", "centre.node"))["node"]
        pairs = candidates.groupBy(col("node").alias("a")).agg(best_centre.alias("b"))
        shingles = self.sets.select("node", "shingles")
        joined = splittable_join(
            pairs.join(shingles.toDF("a", "one"), "a"),
            shingles.toDF("b", "other"),
            "b",
            "inner",
        )
        total_size = size("one").cast("long") + size("other")
        difference = total_size - 2 * size(array_intersect("one", "other"))
        return joined.filter(self.sketcher.allows(difference, total_size)).select(
            "a", "b"
        )

    def _verified(self, members: DataFrame, *, spanning_only: bool) -> DataFrame:
        """Return verified edges between group members with different labels.

        Shingles are joined in only for members that pass the Hamming bound.
        """
        label_counts = members.groupBy(*_GROUP_KEY, "label").count()
        core = F.max(struct("count", "label")).alias("core")
        groups = label_counts.groupBy(*_GROUP_KEY).agg(F.sum("count").alias("n"), core)
        n_core = col("core.count")
        is_unresolved = col("label") != col("core.label")
        multi_label = splittable_join(
            members, groups.filter(col("n") > n_core), _GROUP_KEY, "inner"
        )
        tile_pairs = assign_tile_pairs(
            col("node"),
            is_unresolved,
            col("n") - n_core,
            n_core,
            self._tile_rows(col("band")),
        )
        tiles = _collect_tile_members(
            multi_label.select("*", inline(tile_pairs)), "size", "bits"
        )
        candidates = map_arrow_partitions(
            tiles, partial(tasks.suspects, self.sketcher), tasks.CANDIDATES_SCHEMA
        )
        tiles = _collect_tile_members(
            splittable_join(
                candidates, self.sets.select("node", "shingles"), "node", "inner"
            ),
            "shingles",
        )
        return map_arrow_partitions(
            tiles,
            partial(tasks.links, self.sketcher, spanning_only),
            tasks.LINKS_SCHEMA,
        )

    def _tile_rows(self, band: Column) -> Column:
        rows_by_band = [
            max(1, min(self.tile_rows, TILE_SHINGLES // end))
            for end in self.sketcher.band_starts[1:]
        ]
        return lit(rows_by_band)[band]


def deduplicate_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove near-duplicates, keeping one row for the smallest id of each component. Rows with a null id are kept."""
    join = JaccardJoin.of(docs, width, threshold)
    dropped_ids, n_dropped = save_measured(
        join.components().filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = without_ids(docs, dropped_ids, n_dropped)
    repeated_ids = join.screened.filter("n_rows > 1").select("doc_id")
    if not repeated_ids.isEmpty():
        one_per_id = splittable_join(
            deduplicated, repeated_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        deduplicated = anti_join(deduplicated, repeated_ids, "doc_id").unionByName(
            one_per_id
        )
    return deduplicated


def _count_segments(
    texts: DataFrame, sketcher: Sketcher, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shared segments and the unique segment counts.

    The first DataFrame has each shared ``signature`` with its row count ``n`` and smallest ``doc_id``. The second has
    the number ``n`` of unique segments per id and band.

    There is about one segment for every two words, and most occur once, so they are shuffled in arrays, not as rows.
    """
    n_buckets = (
        1
        + (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // BUCKET_TEXT_BYTES
    )
    segments = map_arrow_partitions(
        texts,
        partial(tasks.segments, sketcher, width, n_buckets),
        tasks.SEGMENTS_SCHEMA,
    )
    segment_counts = save(
        map_arrow_groups(segments, "bucket", tasks.tally, tasks.SEGMENT_COUNTS_SCHEMA)
    )
    unique_counts = segment_counts.filter(col("signature").isNull()).groupBy(
        "doc_id", "band"
    )
    unique_counts = unique_counts.agg(
        F.max("size").alias("size"), F.sum("n").alias("n")
    )
    return segment_counts.filter(col("signature").isNotNull()), unique_counts


def _screen_documents(
    texts: DataFrame, unique_counts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return ``n_rows`` per id, and flag ids with too many unique segments in every band to match as ``alone``."""
    pruned_bands = unique_counts.filter(
        col("n") > sketcher.slack(col("size"), col("band"))
    )
    combined = pruned_bands.select("doc_id", "size").unionByName(
        texts.select("doc_id"), allowMissingColumns=True
    )
    n_rows = count_if(col("size").isNull()).alias("n_rows")
    doc_stats = combined.groupBy("doc_id").agg(
        n_rows, count("size").alias("n_closed"), F.max("size").alias("size")
    )
    is_singleton = (col("n_rows") == 1) & col("n_closed").eqNullSafe(
        sketcher.band_count(col("size"))
    )
    return doc_stats.select("doc_id", "size", "n_rows", is_singleton.alias("alone"))


def _build_group_members(
    nodes: DataFrame, shared_segments: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return one row per node and group, with its folded sketch and ``support`` (mean log frequency of its segments).

    Groups are keyed by the smallest id that contains the segment, so the many segments shared by one cluster of
    near-duplicates produce only a few groups.
    """
    sketches = nodes.select("node", "size", inline("sketches"))
    leaders = shared_segments.select("signature", "n", col("doc_id").alias("leader"))
    segments = sketches.select("node", "band", explode("signatures").alias("signature"))
    # Neither side is an aggregate, so a plain join can also split a skewed segment, and it sorts on one numeric key.
    leader_counts = (
        segments.join(leaders, "signature")
        .groupBy("node", "band", "n", "leader")
        .count()
    )
    runs = sort_array(collect_list(struct("n", "leader", "count")))
    rarest_first = flatten(
        transform(
            runs, lambda run: array_repeat(run["leader"], run["count"].cast("int"))
        )
    )
    log_frequency_sum = F.sum(log("n") * col("count")).alias("sharing")
    ranked = leader_counts.groupBy("node", "band").agg(
        rarest_first.alias("leaders"), log_frequency_sum
    )
    n_unique = col("n_segments") - size("leaders")
    slack = sketcher.slack(col("size"), col("band"))
    prefix = F.slice("leaders", 1, greatest(slack + 1 - n_unique, lit(0)).cast("int"))
    sketch_info = sketches.select(
        "node", "band", "size", "bits", size("signatures").alias("n_segments")
    )
    support = (col("sharing") / col("n_segments")).alias("support")
    leader = explode(array_distinct(prefix)).alias("leader")
    return ranked.join(sketch_info, ["node", "band"]).select(
        "node", "band", "size", "bits", support, leader
    )


def _collect_tile_members(members: DataFrame, *extra_cols: str) -> DataFrame:
    member = struct("tile", "node", "label", *extra_cols)
    return members.groupBy(*_TILE_PAIR_KEY).agg(collect_list(member).alias("members"))
