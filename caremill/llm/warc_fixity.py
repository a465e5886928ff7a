"""Audit the fixity of replicated web archives using Merkle trees.

Each leaf hashes, in order, the records that start in one offset range, and each internal node hashes its children.
Because nodes cover fixed ranges, local corruption leaves the rest of the tree unchanged. Replicas are compared at
their roots, and only mismatched branches are traversed down to the records. Inserted or deleted bytes shift all later
records; shifted records are matched by digest so that they can be distinguished from the corruption itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    dense_rank,
    desc,
    floor,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from caremill.llm.runtime import save, save_measured
from caremill.operators.joins import lookup

# Maximum number of mismatched nodes to broadcast when joining to the level below. Larger sets use a shuffle join.
MAX_BROADCAST_NODES = 100_000

# Maximum number of corrupted archives to push down as a filter, which lets scans skip other archives' nodes and records.
MAX_NAMED_ARCHIVES = 1000


@dataclass(frozen=True)
class MerkleTrees:
    """One tree per replica and archive. ``levels`` run from leaves to roots, with ``index`` and ``digest``."""

    records: DataFrame
    levels: Sequence[DataFrame]
    range_bytes: int
    fanout: int

    @classmethod
    def build(
        cls, records: DataFrame, range_bytes: int = 32 << 10, fanout: int = 16
    ) -> MerkleTrees:
        """Build from :func:`caremill.llm.warc.hash_records` output or a saved manifest of it. Duplicates count once."""
        records, max_offset = save_measured(records, F.max("offset"))
        levels = [save(_build_parent_level(records, "offset", range_bytes, level=0))]
        while range_bytes * fanout ** (len(levels) - 1) <= (max_offset or 0):
            levels.append(
                save(_build_parent_level(levels[-1], "index", fanout, len(levels)))
            )
        return cls(records, levels, range_bytes, fanout)

    def roots(self) -> DataFrame:
        return self.levels[-1].select(
            "replica", "archive", _to_hex(col("digest")).alias("root")
        )

    def audit(self, replicas: Sequence[str]) -> DataFrame:
        """Return one row per record and replica that differs from the majority. Ties go to the first replica listed.

        ``finding`` is ``altered``, ``missing``, ``unexpected`` or ``moved``. A moved record is intact but located at
        ``found_offset`` instead of ``offset``. ``repair_from`` names a replica with the correct version. Byte-identical
        records within an archive cannot be distinguished and are matched by offset only.
        """
        scan_filter = col("replica").isin(*replicas)
        *lower_levels, roots = self.levels
        mismatched = _differing(roots.filter(scan_filter), replicas)
        corrupted_archives = [
            root.archive for root in mismatched.take(MAX_NAMED_ARCHIVES + 1)
        ]
        if len(corrupted_archives) <= MAX_NAMED_ARCHIVES:
            scan_filter &= col("archive").isin(corrupted_archives)
        for level in reversed(lower_levels if corrupted_archives else []):
            mismatched = _differing(
                _filter_by_parents(
                    level.filter(scan_filter), "index", self.fanout, mismatched
                ),
                replicas,
            )
        candidates = save(
            _filter_by_parents(
                self.records.filter(scan_filter), "offset", self.range_bytes, mismatched
            )
        )
        return _find_discrepancies(_align_records(candidates, replicas), replicas)


def _build_parent_level(
    children: DataFrame, position_col: str, span: int, level: int
) -> DataFrame:
    """Hash children into parent nodes, including positions and level so moved or regrouped content hashes differently."""
    sorted_children = sort_array(collect_set(struct(position_col, "digest")))
    entries = transform(
        sorted_children,
        lambda child: concat_ws(":", child[position_col], _to_hex(child["digest"])),
    )
    digest = unhex(sha2(concat_ws(" ", lit(level), entries), 256))
    groups = children.groupBy(
        "replica", "archive", floor(col(position_col) / span).alias("parent")
    )
    return (
        groups.agg(digest.alias("digest"))
        .withColumnRenamed("parent", "index")
        .sortWithinPartitions("archive")
    )


def _differing(nodes: DataFrame, replicas: Sequence[str]) -> DataFrame:
    digests = nodes.groupBy("archive", "index").agg(
        collect_list("digest").alias("digests")
    )
    all_match = (size("digests") == len(replicas)) & (
        size(array_distinct("digests")) == 1
    )
    mismatched, count = save_measured(
        digests.filter(~all_match).select("archive", col("index").alias("parent"))
    )
    return broadcast(mismatched) if count <= MAX_BROADCAST_NODES else mismatched


def _filter_by_parents(
    children: DataFrame, position_col: str, span: int, parents: DataFrame
) -> DataFrame:
    with_parent = children.withColumn("parent", floor(col(position_col) / span))
    return with_parent.join(parents, ["archive", "parent"], "left_semi")


def _align_records(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Add ``place``, the most common offset of a record among the replicas that contain it.

    An inserted record has the same ``place`` as the record it displaced. ``turn`` ranks such collisions, starting with
    the record found in the most replicas.
    """
    offset = col("offset")
    first_offsets = col("firsts")
    offsets_by_digest = records.groupBy("archive", "digest").agg(
        array_compact(_aggregate_per_replica(F.min, offset, replicas)).alias("firsts"),
        array_compact(_aggregate_per_replica(F.max, offset, replicas)).alias("lasts"),
    )
    consensus_cols = first_offsets[_mode_index(first_offsets)].alias("place"), size(
        first_offsets
    ).alias("holders")
    aligned = lookup(
        records,
        offsets_by_digest.filter("firsts = lasts").select(
            "archive", "digest", *consensus_cols
        ),
        ["archive", "digest"],
    )
    collision_window = Window.partitionBy("archive", "place", "replica").orderBy(
        desc("holders"), "digest"
    )
    return aligned.withColumn("place", coalesce("place", offset)).withColumn(
        "turn", dense_rank().over(collision_window)
    )


def _find_discrepancies(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare each replica's version of an aligned record with the majority. Absence counts as a version and can win."""
    replica_names = lit(list(replicas))
    versions = col("versions")
    offsets = col("offsets")
    expected_offset = col("place")
    found = col("found")
    expected = col("expected")
    replica_index = col("holder")
    pivoted = records.groupBy("archive", "place", "turn").agg(
        _aggregate_per_replica(
            F.max, struct("digest", "length", "record_id", "uri"), replicas
        ).alias("versions"),
        _aggregate_per_replica(F.max, col("offset"), replicas).alias("offsets"),
    )

    def check_integrity(version: Column, offset: Column) -> Column:
        return struct(
            version.eqNullSafe(expected).alias("intact"),
            (coalesce(offset, expected_offset) == expected_offset).alias("put"),
        )

    integrity = zip_with(versions, offsets, check_integrity)
    repair_index = array_position(integrity, array_max(integrity)) - 1
    with_expected = pivoted.withColumn(
        "expected", versions[_mode_index(versions)]
    ).withColumn("repair_from", replica_names[repair_index])
    per_replica = with_expected.select(
        "*", posexplode(versions).alias("holder", "found")
    )
    finding = (
        when(found.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .when(found == expected, "moved")
    )
    return per_replica.filter(
        ~found.eqNullSafe(expected) | (offsets[replica_index] != expected_offset)
    ).select(
        "archive",
        replica_names[replica_index].alias("replica"),
        expected_offset.alias("offset"),
        *(
            coalesce(expected[name], found[name]).alias(name)
            for name in ("length", "record_id", "uri")
        ),
        finding.otherwise("altered").alias("finding"),
        _to_hex(expected["digest"]).alias("expected_sha256"),
        _to_hex(found["digest"]).alias("found_sha256"),
        "repair_from",
        offsets[replica_index].alias("found_offset"),
    )


def _aggregate_per_replica(
    aggregate: Callable[[Column], Column], value: Column, replicas: Sequence[str]
) -> Column:
    return array(*(aggregate(when(col("replica") == name, value)) for name in replicas))


def _mode_index(values: Column) -> Column:
    """Return the index of the most frequent value, taking the first on ties. Null counts as a value."""
    counts = transform(
        values,
        lambda value: size(F.filter(values, lambda other: other.eqNullSafe(value))),
    )
    return array_position(counts, array_max(counts)) - 1


def _to_hex(digest: Column) -> Column:
    return lower(F.hex(digest))
