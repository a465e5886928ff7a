"""Executor-side steps of :mod:`caremill.llm.jaccard_join`. Each function is preceded by its output schema."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from caremill.llm.arrays import (
    iter_lists,
    field,
    lengths_to_offsets,
    to_numpy_arrays,
    to_list_array,
    pack_binary,
    unnest,
    unpack_binary,
)
from caremill.llm.parity_sketch import Sketcher, hash_to_slot
from caremill.llm.shingles import shingle_sets

Batches = Iterator[pa.RecordBatch]

# Maximum number of 64-bit words compared at once.
_WORDS_PER_BATCH = 1 << 20

_PACKED_DTYPES = {
    "signature": "<i8",
    "n": "<i4",
    "doc_id": "<i8",
    "band": "i1",
    "size": "<i4",
    "claimed": "<i4",
}
SEGMENTS_SCHEMA = "bucket int, " + ", ".join(
    f"{name} binary" for name in _PACKED_DTYPES
)


def segments(
    sketcher: Sketcher, width: int, n_buckets: int, batches: Batches
) -> Batches:
    """Yield each batch's distinct segments with their count and smallest id, packed into one row per signature range.

    Segments that occur once in the batch are provisionally counted as unique to their sketch. One of them stores that
    count in ``claimed`` and the set size in ``size``; both are 0 for all other segments.
    """
    for batch in batches:
        signatures, sketch_info = [], []
        for doc_id, shingles in zip(
            batch["doc_id"].to_pylist(), shingle_sets(batch["text"], width)
        ):
            for band in sketcher.bands(len(shingles)):
                signatures.append(sketcher.signatures(shingles, band))
                sketch_info.append((doc_id, len(shingles), band))
        if sketch_info:
            yield _pack_buckets(signatures, np.array(sketch_info), n_buckets)


def _pack_buckets(
    signatures: list[np.ndarray], sketch_info: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    doc_ids, sizes, bands = sketch_info.T
    distinct, order, starts = _group_by_value(np.concatenate(signatures))
    sketch_idx = np.repeat(
        np.arange(len(sketch_info)), [len(sketch) for sketch in signatures]
    )[order]
    counts = np.diff(starts, append=len(order))
    first_sketch = sketch_idx[starts]
    unique_idx = np.flatnonzero(counts == 1)
    summary_idx = np.full(len(sketch_info), -1)
    summary_idx[first_sketch[unique_idx]] = unique_idx
    has_summary = summary_idx[first_sketch] == np.arange(len(distinct))
    columns = {
        "signature": distinct.view(np.int64),
        "n": counts,
        "doc_id": np.minimum.reduceat(doc_ids[sketch_idx], starts),
        "band": bands[first_sketch],
        "size": sizes[first_sketch] * has_summary,
        "claimed": np.bincount(first_sketch[unique_idx], minlength=len(sketch_info))[
            first_sketch
        ]
        * has_summary,
    }
    buckets, lengths = np.unique(hash_to_slot(distinct, n_buckets), return_counts=True)
    offsets = lengths_to_offsets(lengths)
    packed = {
        name: pack_binary(columns[name].astype(dtype, copy=False), offsets)
        for name, dtype in _PACKED_DTYPES.items()
    }
    return pa.record_batch({"bucket": buckets.astype(np.int32)} | packed)


SEGMENT_COUNTS_SCHEMA = "signature long, doc_id long, band int, size long, n long"


def tally(bucket: pa.Table) -> pa.Table:
    """Return a bucket's shared segments, plus null-signature rows with deltas to each sketch's unique segment count.

    Deltas are emitted only for provisional counts and for segments that turn out to be shared, so a fully unique
    sketch costs one row no matter how many buckets its segments are spread over.
    """
    is_relevant = _is_repeated(
        unpack_binary(bucket["signature"], _PACKED_DTYPES["signature"])
    )
    is_relevant |= unpack_binary(bucket["n"], _PACKED_DTYPES["n"]) > 1
    is_relevant |= unpack_binary(bucket["claimed"], _PACKED_DTYPES["claimed"]) > 0
    columns = {
        name: unpack_binary(bucket[name], dtype)[is_relevant]
        for name, dtype in _PACKED_DTYPES.items()
    }
    distinct, order, starts = _group_by_value(columns["signature"])
    totals = np.add.reduceat(columns["n"][order], starts, dtype=np.int64)
    is_shared = totals > 1
    deltas = columns["claimed"].astype(np.int64)
    shared_idx = order[np.repeat(is_shared, np.diff(starts, append=len(order)))]
    deltas[shared_idx] -= columns["n"][shared_idx] == 1
    delta_idx = np.flatnonzero(deltas)
    output_idx = np.concatenate([order[starts[is_shared]], delta_idx])
    min_doc_ids = np.minimum.reduceat(columns["doc_id"][order], starts)[is_shared]
    return pa.table(
        {
            "signature": pa.concat_arrays(
                [pa.array(distinct[is_shared]), pa.nulls(len(delta_idx), pa.int64())]
            ),
            "doc_id": np.concatenate([min_doc_ids, columns["doc_id"][delta_idx]]),
            "band": columns["band"][output_idx].astype(np.int32),
            "size": columns["size"][output_idx].astype(np.int64),
            "n": np.concatenate([totals[is_shared], deltas[delta_idx]]),
        }
    )


def _is_repeated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_duplicate = np.zeros(len(values), bool)
    sorted_values = values[order]
    ties = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


def _group_by_value(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values, the indices that sort ``values``, and each group's start offset in sorted order."""
    order = np.argsort(values)
    sorted_values = values[order]
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], sorted_values[1:] != sorted_values[:-1]])
    )
    return sorted_values[starts], order, starts


SHINGLE_SETS_SCHEMA = (
    "doc_id long, size long, digest binary, shingles array<long>,"
    " sketches array<struct<band: int, signatures: array<long>, bits: array<long>>>"
)
_SKETCH_TYPE = pa.struct(
    {
        "band": pa.int32(),
        "signatures": pa.list_(pa.int64()),
        "bits": pa.list_(pa.int64()),
    }
)


def sets(sketcher: Sketcher, width: int, batches: Batches) -> Batches:
    """Yield each document's shingle set and sketches.

    An empty set uses the document id as its digest, so that empty documents are not treated as duplicates.
    """

    def build_sketch(shingles: np.ndarray, band: int) -> tuple:
        return (
            band,
            sketcher.signatures(shingles, band).view(np.int64),
            sketcher.bits(shingles, band).view(np.int64),
        )

    for batch in batches:
        doc_shingles = shingle_sets(batch["text"], width)
        doc_ids = batch["doc_id"].to_pylist()
        digests = [
            xxh3_128_digest(hashes) if len(hashes) else b"%d" % doc_id
            for doc_id, hashes in zip(doc_ids, doc_shingles)
        ]
        sketches = [
            [build_sketch(hashes, band) for band in sketcher.bands(len(hashes))]
            for hashes in doc_shingles
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pa.array(map(len, doc_shingles), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "shingles": to_list_array(doc_shingles, np.int64),
                "sketches": pa.array(sketches, pa.list_(_SKETCH_TYPE)),
            }
        )


CANDIDATES_SCHEMA = (
    "band int, leader long, low long, high long, tile long, node long, label long"
)


def suspects(sketcher: Sketcher, batches: Batches) -> Batches:
    """Yield the members of each tile pair that are within the Hamming bound of a member with a different label."""
    for batch in batches:
        members, offsets = unnest(batch["members"])
        is_candidate = np.zeros(len(members), bool)
        tiles, labels, sizes = (
            field(members, name) for name in ("tile", "label", "size")
        )
        bits = to_numpy_arrays(members.field("bits"))
        same_tile_mask = batch["low"].to_numpy() == batch["high"].to_numpy()
        for start, end, same_tile in zip(offsets, offsets[1:], same_tile_mask):
            span = slice(start, end)
            sketches = np.stack(bits[span]).view(np.uint64)
            for left_idx, right_idx in _find_candidate_pairs(
                sketcher, sketches, sizes[span], labels[span], tiles[span], same_tile
            ):
                is_candidate[start + left_idx] = is_candidate[start + right_idx] = True
        keys = batch.drop_columns("members").take(
            np.repeat(np.arange(len(batch)), np.diff(offsets))[is_candidate]
        )
        candidates = {
            name: members.field(name).filter(is_candidate)
            for name in ("tile", "node", "label")
        }
        yield pa.record_batch(dict(zip(keys.column_names, keys.columns)) | candidates)


LINKS_SCHEMA = "a long, b long, similarity double"


def links(sketcher: Sketcher, spanning_only: bool, batches: Batches) -> Batches:
    """Yield the verified edges of each tile pair. With ``spanning_only``, skip nodes that are already connected."""
    for batch in batches:
        same_tile_mask = batch["low"].to_numpy() == batch["high"].to_numpy()
        for band, same_tile, members in zip(
            batch["band"].to_pylist(), same_tile_mask, iter_lists(batch["members"])
        ):
            if edges := list(
                _verify_pairs(sketcher, band, same_tile, members, spanning_only)
            ):
                yield pa.record_batch(
                    [list(column) for column in zip(*edges)], ["a", "b", "similarity"]
                )


def _verify_pairs(
    sketcher: Sketcher,
    band: int,
    same_tile: bool,
    members: pa.StructArray,
    spanning_only: bool,
) -> Iterator[tuple[int, int, float]]:
    nodes = members.field("node").to_pylist()
    labels = field(members, "label").copy()
    shingles = [
        hashes.view(np.uint64) for hashes in to_numpy_arrays(members.field("shingles"))
    ]
    sizes = np.array([len(hashes) for hashes in shingles])
    sketches = np.stack([sketcher.bits(hashes, band) for hashes in shingles])
    for left_idx, right_idx in _find_candidate_pairs(
        sketcher, sketches, sizes, labels, field(members, "tile"), same_tile
    ):
        for i, j in zip(left_idx.tolist(), right_idx.tolist()):
            if labels[i] == labels[j]:
                continue
            total_size = int(sizes[i] + sizes[j])
            n_common = len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
            if sketcher.allows(total_size - 2 * n_common, total_size):
                yield min(nodes[i], nodes[j]), max(nodes[i], nodes[j]), n_common / (
                    total_size - n_common
                )
                if spanning_only:
                    labels[labels == labels[i]] = labels[j]


def _find_candidate_pairs(
    sketcher: Sketcher,
    sketches: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    tiles: np.ndarray,
    same_tile: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of the pairs with different labels that pass the Hamming bound, within one tile or across two."""
    left = np.flatnonzero(tiles == tiles[0])
    right = left if same_tile else np.flatnonzero(tiles != tiles[0])
    chunk_size = max(1, _WORDS_PER_BATCH // sketches.size)
    for start in range(0, len(left), chunk_size):
        rows = left[start : start + chunk_size, None]
        columns = right[start:] if same_tile else right
        hamming = np.bitwise_count(sketches[rows] ^ sketches[columns]).sum(
            axis=2, dtype=np.int64
        )
        is_candidate = sketcher.allows(hamming, sizes[rows] + sizes[columns]) & (
            labels[rows] != labels[columns]
        )
        row_idx, col_idx = np.nonzero(
            is_candidate & (rows < columns) if same_tile else is_candidate
        )
        yield rows[row_idx, 0], columns[col_idx]
