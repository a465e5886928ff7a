"""Parse WARC files (ISO 28500), plain or gzipped per record, into record offsets and SHA-256 digests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring

from caremill.llm.runtime import map_arrow_partitions
from caremill.llm.stored_bytes import BlockCachedReader, opened
from caremill.storage.folders import HadoopPath

Content = memoryview | BlockCachedReader

# A record with a longer header is treated as an unparseable byte range: it is hashed in full but has no record id.
MAX_HEADER_BYTES = 1 << 20

_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d+\r\n")
_HEADER_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n(?:[^\r\n]+\r\n){1,1000}+\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_RECORD_ID_PATTERN = re.compile(rb"\nWARC-Record-ID:[ \t]*([^\r]*)", re.IGNORECASE)
_TARGET_URI_PATTERN = re.compile(rb"\nWARC-Target-URI:[ \t]*([^\r]*)", re.IGNORECASE)
_RECORD_END = b"\r\n\r\n"

# Chunk size for searching, decompressing and hashing. Bounds memory use regardless of record size.
_READ_CHUNK_BYTES = 16 << 10
_OVERLAP_BYTES = 32
_RECORDS_PER_BATCH = 4096

_RECORDS_SCHEMA = "replica string, archive string, offset long, length long, digest binary, record_id string, uri string"
_RECORD_ARROW_TYPE = pa.struct(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "uri": pa.string(),
    }
)


def hash_replicas(
    spark: SparkSession, folders: Mapping[str, str], block_bytes: int = 8 << 20
) -> DataFrame:
    """Hash the WARC files, of any size, under each replica's folder. The output matches :func:`hash_records`.

    Spark lists the files and distributes them across tasks, which stream them in blocks of ``block_bytes``. Tasks open
    the files through Arrow; for a file system that only Spark can access, use :func:`read_replicas`.
    """
    files = _list_replica_files(spark, folders).select("replica", "archive", "path")
    return map_arrow_partitions(
        files, partial(_hash_files, block_bytes), _RECORDS_SCHEMA
    )


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the WARC files, up to 2 GB each, under each replica's folder as input for :func:`hash_records`."""
    return _list_replica_files(spark, folders).select(
        "replica", "archive", lit(0).alias("offset"), "content"
    )


def hash_records(splits: DataFrame) -> DataFrame:
    """Return one row per WARC record in ``splits`` (``replica``, ``archive``, ``offset``, ``content``).

    A split is a whole file, or a byte range starting at ``offset`` with the same boundaries in all replicas. Digests
    are computed over the stored bytes. Unparseable bytes up to the next record also get a row, with a null
    ``record_id``, so every byte is covered. Null content is treated as empty and a null offset as 0. Splits with a
    null ``replica`` or ``archive`` are dropped.
    """
    valid_df = splits.filter(col("replica").isNotNull() & col("archive").isNotNull())
    offset = coalesce(col("offset").cast("long"), lit(0))
    return map_arrow_partitions(
        valid_df.select("replica", "archive", offset, "content"),
        _hash_pieces,
        _RECORDS_SCHEMA,
    )


def split_records(content: Content) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's start, end and header. The header is empty for an unparseable range or an empty file."""
    last_end = search_from = 0
    while (start := _find_next_record_start(content, search_from)) is not None:
        search_from = start + 1
        if record := (
            _parse_plain_record
            if content[start : start + 4] == b"WARC"
            else _parse_gzipped_record
        )(content, start):
            if last_end < start:
                yield last_end, start, b""
            yield start, *record
            last_end = search_from = record[0]
    if last_end < len(content) or not last_end:
        yield last_end, len(content), b""


def _list_replica_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    def load_files(replica: str, folder: str) -> DataFrame:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
        )
        archive = substring(
            "path", len(HadoopPath(spark, folder).qualified_uri) + 2, 1 << 20
        )
        return reader.load(folder).withColumns(
            {"replica": lit(replica), "archive": archive}
        )

    return reduce(
        DataFrame.union,
        (load_files(replica, folder) for replica, folder in folders.items()),
    )


def _find_next_record_start(content: Content, search_from: int) -> int | None:
    """Return the offset of the next record marker. Chunks overlap so a marker spanning a boundary is not missed."""
    for pos in range(search_from, len(content), _READ_CHUNK_BYTES):
        if match := _RECORD_START_PATTERN.search(
            content[pos : pos + _READ_CHUNK_BYTES + _OVERLAP_BYTES]
        ):
            return pos + match.start()
    return None


def _parse_header(prefix: bytes | memoryview) -> tuple[int, bytes] | None:
    """Parse a record's leading bytes and return its declared total length and its header, or None if invalid."""
    if (header := _HEADER_PATTERN.match(prefix)) and (
        length := _CONTENT_LENGTH_PATTERN.search(header[0])
    ):
        return header.end() + int(length[1]) + len(_RECORD_END), header[0]
    return None


def _parse_plain_record(content: Content, at: int) -> tuple[int, bytes] | None:
    record = _parse_header(content[at : at + _READ_CHUNK_BYTES]) or _parse_header(
        content[at : at + MAX_HEADER_BYTES]
    )
    if not record:
        return None
    end = at + record[0]
    return (
        (end, record[1])
        if content[end - len(_RECORD_END) : end] == _RECORD_END
        else None
    )


def _parse_gzipped_record(content: Content, at: int) -> tuple[int, bytes] | None:
    decompressor = zlib.decompressobj(wbits=31)
    record = None
    size = 0
    while not decompressor.eof and at < len(content):
        chunk = content[at : at + _READ_CHUNK_BYTES]
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not (record := record or _parse_header(decompressed)):
            return None
        at = at + len(chunk)
        size = size + len(decompressed)
    return (
        (at - len(decompressor.unused_data), record[1])
        if decompressor.eof and size >= record[0]
        else None
    )


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_columns = (column.to_pylist() for column in batch.columns[:3])
        contents = (
            memoryview(value.as_buffer() if value.is_valid else b"").cast("B")
            for value in batch["content"]
        )
        yield from _to_record_batches(
            row for split in zip(*key_columns, contents) for row in _hash_piece(*split)
        )


def _hash_files(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            with opened(file["path"], block_bytes) as content:
                yield from _to_record_batches(
                    _hash_piece(file["replica"], file["archive"], 0, content)
                )


def _hash_piece(
    replica: str, archive: str, offset: int, content: Content
) -> Iterator[tuple]:
    for start, end, header in split_records(content):
        digest = hashlib.sha256()
        for pos in range(start, end, _READ_CHUNK_BYTES):
            digest.update(content[pos : min(pos + _READ_CHUNK_BYTES, end)])
        header_values = (
            match and match[1].decode(errors="replace")
            for match in (
                _RECORD_ID_PATTERN.search(header),
                _TARGET_URI_PATTERN.search(header),
            )
        )
        yield replica, archive, offset + start, end - start, digest.digest(), *header_values


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _RECORD_ARROW_TYPE))
