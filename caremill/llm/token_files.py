"""Parquet storage for a tokenised corpus, laid out for predicate pushdown and column pruning.

``tokens/`` has one file per *shard* (a range of document ids), with ``doc_id``, ``shard``, ``offset`` (the document's
token offset within its shard), ``n_tokens`` and the list ``ids``. Rows are sorted by ``doc_id``, so row group statistics
and page indexes prune a lookup by id or position to a few pages. ``shards/`` has each shard's offset in the global token
stream. It is written last, so a folder without it is incomplete.

Null text is treated as empty and encodes to just ``end_id``. Null document ids sort first. Rows are not deduplicated.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct
from tokenizers import Tokenizer

from caremill.llm.arrays import to_numpy_arrays, unnest
from caremill.llm.chunks import ChunkCache
from caremill.llm.runtime import apply_arrow_udf, map_arrow_partitions
from caremill.llm.worker_memory import kept_while_used
from caremill.operators.joins import broadcast_if_small

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, start long, n_tokens long, n_docs long, first_doc_id long, last_doc_id long"

MAX_BROADCAST_SHARDS = 2_000_000

# Word-by-word encoding is allowed only if it gives the same token ids for this text as whole-text encoding.
_PROBE_TEXT = "It's 12 o'clock, (said) McCoy:\n\n  of the naïve-Café  New York... x=y_1 <b>and</b> Ελλάς\tend. "


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet writer settings. Dictionary encoding bit-packs ids by vocabulary size; delta needs no dictionary."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # With version 2 pages, every integer column that has no dictionary is delta-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large, so check the page size more often than the default of every 100 rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 32,
        }


@dataclass(frozen=True)
class TokenFiles:
    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        *,
        layout: ParquetLayout = ParquetLayout(),
        shards: int | None = None,
        by_word: bool = False,
    ) -> TokenFiles:
        """Encode ``docs`` (``doc_id``, ``text``) with the ``tokenizers`` library into the new folder ``path``.

        If ``shards`` is omitted, Spark chooses the shard count. ``by_word`` caches token ids per word, which is several
        times faster, and correct for tokenizers that split letters from punctuation and whitespace before merging.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        probe = pa.array([_PROBE_TEXT])
        if by_word and new_encoder(tokenizer_json, True)(probe) != new_encoder(
            tokenizer_json, False
        )(probe):
            raise ValueError(f"{tokenizer_path} cannot be applied word by word")
        texts = docs.select(col("doc_id").cast("long"), "text")
        partitioned = (
            texts.repartitionByRange(shards, "doc_id")
            if shards
            else texts.repartitionByRange("doc_id")
        )
        encode = partial(_encode_shard, tokenizer_json, by_word, end_id)
        tokens = map_arrow_partitions(
            partitioned.sortWithinPartitions("doc_id", "text"), encode, _TOKENS_SCHEMA
        )
        tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
        files = cls(docs.sparkSession, path)
        _build_shard_table(files._tokens()).write.parquet(f"{path}/shards")
        return files

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def read(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``. Supports filter pushdown."""
        return _with_global_offsets(self._tokens(), self.shards())

    def read_span(self, start: int, end: int) -> DataFrame:
        """Read the token range ``[start, end)``. Rows are as in :meth:`read`, but trimmed to that range."""
        row_end = col("start") + col("n_tokens")
        overlapping_shards = self.shards().filter(
            (col("start") < end) & (row_end > start)
        )
        first_shard, last_shard = overlapping_shards.agg(
            *(agg_fn(struct("shard", "start")) for agg_fn in (F.min, F.max))
        ).first()
        if first_shard is None or end <= start:
            return self.read().limit(0)
        shard, offset = col("shard"), col("offset")
        leading_docs = self._tokens().filter(
            (shard == first_shard.shard) & (offset <= start - first_shard.start)
        )
        start_filter = (shard > first_shard.shard) | (
            offset >= leading_docs.agg(F.max(offset)).first()[0]
        )
        end_filter = (shard < last_shard.shard) | (offset < end - last_shard.start)
        overlapping_docs = self._tokens().filter(
            shard.between(first_shard.shard, last_shard.shard)
            & start_filter
            & end_filter
        )
        slice_start = greatest("start", lit(start))
        slice_length = least(row_end, lit(end)) - slice_start
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        return _with_global_offsets(overlapping_docs, overlapping_shards).withColumns(
            {"start": slice_start, "n_tokens": slice_length, "ids": ids}
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")


def crc32_of_ids(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of token ids, serialised as little-endian 32-bit integers."""
    return apply_arrow_udf(_compute_checksums, "long", ids)


def _compute_checksums(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids.astype("<u4")) for ids in to_numpy_arrays(id_lists)], pa.int64()
    )


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = tokens.join(
        broadcast_if_small(shards.select("shard", "start"), MAX_BROADCAST_SHARDS),
        "shard",
    )
    return joined.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _build_shard_table(tokens: DataFrame) -> DataFrame:
    """Compute shard totals and offsets without reading token ids. The unpartitioned window has one row per file."""
    totals = tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"),
        count("*").alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    return totals.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )


def new_encoder(tokenizer_json: str, by_word: bool) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as lists of token ids, given a tokenizer's JSON definition."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if by_word:
        return ChunkCache(
            encode,
            [token.content for token in tokenizer.get_added_tokens_decoder().values()],
        ).encode
    return lambda texts: pa.array(
        [encode([text or ""])[0] for text in texts.to_pylist()], pa.list_(pa.int32())
    )


_get_cached_encoder = partial(kept_while_used, new_encoder)


def _encode_shard(
    tokenizer_json: str, by_word: bool, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        values, offsets = unnest(
            _get_cached_encoder(tokenizer_json, by_word)(batch["text"])
        )
        ids = np.insert(values.to_numpy(), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard, np.int32),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            }
        )
        tokens_written += len(ids)
