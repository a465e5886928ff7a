"""Filter documents by a list of ids while shuffling as little document text as possible.

A short list is broadcast. For a long list, only a size-bounded Bloom filter is broadcast, and just the documents that
pass it are shuffle-joined to the list. The result is exact either way: an undersized filter only lets more false
positives into the shuffle. Null ids never match, and duplicate rows are preserved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from caremill.functions.base import all_of
from caremill.llm.runtime import save
from caremill.operators.joins import flag_matching

MAX_BROADCAST_IDS = 1_000_000

# Up to this size, the Bloom filter uses one byte per id, which gives a false positive rate of about 3%.
MAX_FILTER_BYTES = 64 << 20

# The size of Spark's bitmaps, and the number of bits each id sets in its bitmap.
_BITMAP_BYTES = 4096
_BITS_PER_ID = 3


def with_ids(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, which has ``n_ids`` rows."""
    if n_ids <= MAX_BROADCAST_IDS:
        return _broadcast_join_ids(docs, ids, "left_semi")
    return (
        _lookup_candidates(mark_bloom_candidates(docs, ids, n_ids), ids)
        .filter("listed = 1")
        .select("row.*")
    )


def without_ids(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Return the rows of ``docs`` that :func:`with_ids` excludes."""
    if n_ids <= MAX_BROADCAST_IDS:
        return _broadcast_join_ids(docs, ids, "left_anti")
    flagged_docs = mark_bloom_candidates(docs, ids, n_ids)
    false_positives = _lookup_candidates(flagged_docs, ids).filter("listed = 0")
    return (
        flagged_docs.filter("NOT suspect")
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def mark_bloom_candidates(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Return each document as ``doc_id`` and ``row``, with a ``suspect`` flag for Bloom filter matches.

    There are no false negatives: every document whose id is in ``ids`` is flagged.
    """
    doc_id = col("doc_id").cast("long")
    n_bitmaps = math.ceil(min(n_ids + 1, MAX_FILTER_BYTES) / _BITMAP_BYTES)
    bitmap_index = pmod(xxhash64(doc_id), lit(n_bitmaps)).alias("slot")
    bits = [
        pmod(xxhash64(doc_id, lit(seed)), lit(8 * _BITMAP_BYTES))
        for seed in range(_BITS_PER_ID)
    ]
    id_bits = ids.select(bitmap_index, explode(array(*bits)).alias("bit"))
    bitmaps = save(
        id_bits.groupBy("slot").agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    with_bitmaps = docs.select("doc_id", struct("*").alias("row"), bitmap_index).join(
        broadcast(bitmaps), "slot", "left"
    )
    is_candidate = (
        doc_id.isNotNull()
        & col("bitmap").isNotNull()
        & all_of(_is_bit_set(col("bitmap"), bit) for bit in bits)
    )
    return with_bitmaps.select("doc_id", "row", is_candidate.alias("suspect"))


def _broadcast_join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    broadcast_ids = broadcast(ids.select("doc_id")).alias("listed")
    return docs.alias("docs").join(
        broadcast_ids, col("docs.doc_id") == col("listed.doc_id"), how
    )


def _lookup_candidates(flagged_docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Flag the Bloom filter candidates that are in ``ids``.

    Uses an outer join because Spark would push a semi-join or anti-join down below the Bloom filter.
    """
    return flag_matching(flagged_docs.filter("suspect"), ids, "doc_id", "listed")


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = conv(
        F.hex(substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return getbit(byte, (bit % 8).cast("int")) == 1
