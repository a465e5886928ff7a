"""Test WARC fixity checks using synthetic archives with injected corruption."""

from __future__ import annotations

import gzip
import hashlib
import random
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caremill.llm import warc_fixity
from caremill.llm.stored_bytes import BlockCachedReader
from caremill.llm.warc import hash_records, hash_replicas, read_replicas, split_records
from caremill.llm.warc_fixity import MerkleTrees
from tests.llm.support import get_executed_plan
from tests.support import to_multiset, make_df, rows_of

CHUNK_SCHEMA = "replica string, archive string, offset long, content binary"


def record(number: int, body: bytes | None = None) -> bytes:
    body = random.Random(number).randbytes(40 + number % 90) if body is None else body
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:test:{number}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def flipped(content: bytes, *offsets: int) -> bytes:
    corrupted = bytearray(content)
    for offset in offsets:
        corrupted[offset] ^= 1
    return bytes(corrupted)


PLAIN_RECORDS = [record(0, record(99)), record(1, b""), *map(record, range(2, 300))]
GZIPPED_RECORDS = [
    gzip.compress(record_bytes, mtime=0)
    for record_bytes in [
        *PLAIN_RECORDS,
        record(300, random.Random(0).randbytes(100_000)),
    ]
]


def starts(records: list[bytes]) -> list[int]:
    return [0, *accumulate(map(len, records))]


@pytest.mark.parametrize(
    "records", [PLAIN_RECORDS, GZIPPED_RECORDS], ids=["plain", "zipped"]
)
def test_split_records_returns_record_offsets(records):
    spans = [
        (start, end) for start, end, _ in split_records(memoryview(b"".join(records)))
    ]
    assert spans == list(zip(starts(records), starts(records)[1:]))


@given(
    st.sampled_from([PLAIN_RECORDS[:6], GZIPPED_RECORDS[:6]]),
    st.integers(0, 600),
    st.integers(0, 200),
    st.binary(max_size=9),
)
def test_split_records_covers_each_byte_of_corrupt_file_once(
    records, offset, n_deleted, inserted
):
    original = b"".join(records)
    content = original[:offset] + inserted + original[offset + n_deleted :]
    assert (
        b"".join(
            content[start:end] for start, end, _ in split_records(memoryview(content))
        )
        == content
    )


def test_audit_locates_corruption_by_traversing_only_mismatched_subtrees(
    spark, tmp_path, monkeypatch
):
    plain = b"".join(PLAIN_RECORDS)
    gzipped = b"".join(GZIPPED_RECORDS)
    plain_offsets = starts(PLAIN_RECORDS)
    gzipped_offsets = starts(GZIPPED_RECORDS)
    intact_files = {
        "a.warc": plain,
        "sub/b.warc.gz": gzipped,
        "sound.warc": plain,
        "lost.warc": PLAIN_RECORDS[5],
    }
    replicas = {
        "first": intact_files
        | {"a.warc": flipped(plain, plain_offsets[17] + 80, plain_offsets[200] + 1)},
        "second": intact_files
        | {
            "sub/b.warc.gz": flipped(gzipped, gzipped_offsets[40] + 30),
            "a.warc": plain + PLAIN_RECORDS[3],
        },
        "third": intact_files
        | {"sub/b.warc.gz": gzipped[: gzipped_offsets[300]], "lost.warc": None},
    }
    for name, files in replicas.items():
        (tmp_path / name / "sub").mkdir(parents=True)
        for path, content in files.items():
            if content:
                (tmp_path / name / path).write_bytes(content)
    records_df = hash_records(
        read_replicas(spark, {name: str(tmp_path / name) for name in replicas})
    )
    trees = MerkleTrees.build(records_df, range_bytes=512, fanout=4)

    compared_dfs = []
    original_differing = warc_fixity._differing
    monkeypatch.setattr(
        warc_fixity,
        "_differing",
        lambda nodes, names: compared_dfs.append(nodes)
        or original_differing(nodes, names),
    )
    findings_df = trees.audit(list(replicas))
    assert rows_of(
        findings_df,
        "archive",
        "replica",
        "offset",
        "record_id",
        "finding",
        "repair_from",
    ) == to_multiset(
        [
            (
                "a.warc",
                "first",
                plain_offsets[17],
                "<urn:test:17>",
                "altered",
                "second",
            ),
            (
                "a.warc",
                "first",
                plain_offsets[200],
                "<urn:test:200>",
                "altered",
                "second",
            ),
            ("a.warc", "second", len(plain), "<urn:test:3>", "unexpected", "first"),
            (
                "sub/b.warc.gz",
                "second",
                gzipped_offsets[40],
                "<urn:test:40>",
                "altered",
                "first",
            ),
            (
                "sub/b.warc.gz",
                "third",
                gzipped_offsets[300],
                "<urn:test:300>",
                "missing",
                "first",
            ),
            ("lost.warc", "third", 0, "<urn:test:5>", "missing", "first"),
        ]
    )
    assert (
        findings_df.filter(col("offset") == plain_offsets[17]).first().expected_sha256
        == hashlib.sha256(PLAIN_RECORDS[17]).hexdigest()
    )
    assert (
        trees.roots().filter("archive = 'sound.warc'").select("root").distinct().count()
        == 1
    )
    assert compared_dfs[-1].count() < trees.levels[0].count() / 10


def audit_replicas(**replicas: list[bytes]):
    chunks_df = make_df(
        CHUNK_SCHEMA,
        [(name, "a", 0, b"".join(records)) for name, records in replicas.items()],
    )
    return MerkleTrees.build(hash_records(chunks_df), range_bytes=1024).audit(
        list(replicas)
    )


def test_records_after_inserted_or_deleted_bytes_are_reported_as_moved(spark):
    """Two replicas are shifted by different amounts, so no majority agrees on any later offset."""
    intact = GZIPPED_RECORDS[:40]
    offsets = starts(GZIPPED_RECORDS)
    longer = [*intact[:5], GZIPPED_RECORDS[77], *intact[5:]]
    shorter = [
        *intact[:9],
        intact[9][:30] + intact[9][31:],
        *intact[10:20],
        *intact[21:],
    ]
    findings_df = audit_replicas(sound=intact, longer=longer, shorter=shorter)
    columns = "replica", "finding", "offset", "found_offset", "repair_from"
    expected_moved = [
        (name, "moved", offsets[intact.index(record_bytes)], found_offset, "sound")
        for name, records, first_moved in [
            ("longer", longer, 6),
            ("shorter", shorter, 10),
        ]
        for record_bytes, found_offset in zip(
            records[first_moved:], starts(records)[first_moved:]
        )
    ]
    expected_corrupt = [
        ("longer", "unexpected", offsets[5], offsets[5], "sound"),
        ("shorter", "altered", offsets[9], offsets[9], "sound"),
        ("shorter", "missing", offsets[20], None, "sound"),
    ]
    assert rows_of(findings_df, *columns) == to_multiset(
        expected_moved + expected_corrupt
    )


def test_repair_source_has_record_at_expected_offset(spark):
    intact = PLAIN_RECORDS[2:6]
    findings_df = audit_replicas(
        shifted=[b"?", *intact], broken=intact[:3], one=intact, other=intact
    )
    assert rows_of(
        findings_df.filter("replica = 'broken'"), "offset", "repair_from"
    ) == to_multiset([(starts(intact)[3], "one")])


@pytest.mark.parametrize("most_named", [0, 1])
def test_archive_filter_is_pushed_down_when_few_archives_are_corrupt(
    spark, monkeypatch, most_named
):
    content = b"".join(PLAIN_RECORDS[:30])
    rows = [
        ("x", "sound", 0, content),
        ("y", "sound", 0, content),
        ("x", "bad", 0, content),
    ]
    trees = MerkleTrees.build(
        hash_records(
            make_df(CHUNK_SCHEMA, [*rows, ("y", "bad", 0, flipped(content, 2000))])
        ),
        1024,
    )
    compared_dfs = []
    original_differing = warc_fixity._differing
    monkeypatch.setattr(warc_fixity, "MAX_NAMED_ARCHIVES", most_named)
    monkeypatch.setattr(
        warc_fixity,
        "_differing",
        lambda *args: compared_dfs.append(args[0]) or original_differing(*args),
    )
    assert rows_of(
        trees.audit(["x", "y"]), "archive", "replica", "finding"
    ) == to_multiset([("bad", "y", "altered")])
    assert ("EqualTo(archive,bad)" in get_executed_plan(compared_dfs[-1])) == bool(
        most_named
    )


@given(
    st.binary(max_size=40), st.integers(1, 9), st.integers(0, 50), st.integers(0, 50)
)
def test_block_cached_reader_matches_bytes_slicing(content, block_bytes, start, count):
    assert (
        BlockCachedReader(pa.BufferReader(content), block_bytes)[start : start + count]
        == content[start : start + count]
    )


@pytest.mark.parametrize(
    "sound", [PLAIN_RECORDS[2], GZIPPED_RECORDS[2]], ids=["plain", "zipped"]
)
def test_split_records_resyncs_after_corruption_of_any_length(sound):
    for corrupt_length in [*range((16 << 10) - 12, (16 << 10) + 40), 100_000]:
        spans = [
            (start, end)
            for start, end, _ in split_records(
                memoryview(bytes(corrupt_length) + sound)
            )
        ]
        assert spans == [
            (0, corrupt_length),
            (corrupt_length, corrupt_length + len(sound)),
        ]


def test_streaming_matches_whole_file_read_for_files_over_max_length(spark, tmp_path):
    long_header_record = PLAIN_RECORDS[2].replace(
        b"Content-", b"WARC-Target-URI: " + b"u" * 100_000 + b"\r\nContent-"
    )
    (tmp_path / "a b%20#.warc").write_bytes(
        flipped(b"".join(PLAIN_RECORDS * 15), 5_000) + long_header_record
    )
    (tmp_path / "b.warc.gz").write_bytes(flipped(b"".join(GZIPPED_RECORDS), 5_000)[:-9])
    replica_dirs = {"only": str(tmp_path)}
    expected = rows_of(hash_records(read_replicas(spark, replica_dirs)))
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    try:
        streamed_df = hash_replicas(spark, replica_dirs, block_bytes=7_001)
        assert rows_of(streamed_df) == expected
        assert streamed_df.agg(F.sum("length")).first()[0] == sum(
            file.stat().st_size for file in tmp_path.iterdir()
        )
        assert streamed_df.filter("length(uri) = 100000").count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_merkle_roots_handle_chunked_duplicate_and_null_rows(spark):
    head = b"".join(PLAIN_RECORDS[:4])
    tail = b"".join(PLAIN_RECORDS[4:9])
    rows = [
        ("x", "a", None, head + tail),
        ("y", "a", 0, head),
        *[("y", "a", len(head), tail)] * 2,
    ]
    rows += [
        ("x", "empty", 0, None),
        ("y", "empty", 0, b""),
        (None, "a", 0, head),
        ("x", None, 0, head),
    ]
    rows += [
        ("x", "swapped", 0, PLAIN_RECORDS[10] + PLAIN_RECORDS[11]),
        ("y", "swapped", 0, PLAIN_RECORDS[11] + PLAIN_RECORDS[10]),
    ]
    trees = MerkleTrees.build(
        hash_records(make_df(CHUNK_SCHEMA, rows).withColumn("digest", lit("mine")))
    )
    assert set(rows_of(trees.audit(["x", "y"]), "archive", "replica")) == {
        ("swapped", "y")
    }


def test_empty_input_returns_no_findings(spark):
    assert (
        MerkleTrees.build(hash_records(make_df(CHUNK_SCHEMA, [])))
        .audit(["x", "y"])
        .count()
        == 0
    )
