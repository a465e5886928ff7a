"""Readers for ZIP containers, which Spark cannot open natively. The only Python the care jobs run on executors.

Both readers take Arrow batches of ``(file_path, file_bytes)`` and return raw text or bytes; casting, column naming and
filtering are left to Spark. An unreadable file yields a single row in which everything but the path is null. The module
is pickled by value for the executors, so it imports nothing else from this package.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKBOOK_ROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "tab": pa.string(),
        "tab_no": pa.int32(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
    }
)
ARCHIVE_BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "entry": pa.string(),
        "first_line_no": pa.int64(),
        "block": pa.binary(),
    }
)

ROWS_PER_BATCH = 10_000
MAX_ROWS_HELD = 100_000
BLOCK_BYTES = 1 << 18
BLOCKS_PER_BATCH = 128

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,
    OSError,
)
_SPREADSHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATIONSHIP_ID_ATTR = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)
_ESCAPED_CHAR_PATTERN = re.compile("_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def workbook_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-empty rows of every tab of every workbook, in batches with ``WORKBOOK_ROW_SCHEMA``."""

    def iter_rows() -> Iterator[tuple]:
        for path, content in _iter_files(batches):
            try:
                parsed_rows = _read_validated_rows(zipfile.ZipFile(content))
            except _CORRUPT_FILE_ERRORS:
                parsed_rows = [(None, None, None, None)]
            yield from ((path, *row) for row in parsed_rows)

    return _to_record_batches(iter_rows(), WORKBOOK_ROW_SCHEMA, ROWS_PER_BATCH)


def archive_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream the entries of every valid archive as line-aligned blocks, in batches with ``ARCHIVE_BLOCK_SCHEMA``.

    Entries are read incrementally rather than loaded into memory in full.
    """

    def iter_rows() -> Iterator[tuple]:
        for path, content in _iter_files(batches):
            if _is_valid_zip(content):
                yield from (
                    (path, *block) for block in _read_archive(zipfile.ZipFile(content))
                )
            else:
                yield path, None, None, None

    return _to_record_batches(iter_rows(), ARCHIVE_BLOCK_SCHEMA, BLOCKS_PER_BATCH)


def _iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, io.BytesIO]]:
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["file_bytes"]):
            yield path.as_py(), io.BytesIO(content.as_py() or b"")


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _is_valid_zip(content: io.BytesIO) -> bool:
    try:
        return zipfile.ZipFile(content).testzip() is None
    except _CORRUPT_FILE_ERRORS:
        return False


def _read_archive(archive: zipfile.ZipFile) -> Iterator[tuple[str, int, bytes]]:
    last_entry_by_name = {
        entry.filename: entry for entry in archive.infolist() if not entry.is_dir()
    }
    for name, entry in last_entry_by_name.items():
        line_no = 1
        with archive.open(entry) as stream:
            while block := stream.read(BLOCK_BYTES) + stream.readline():
                yield name, line_no, block
                line_no += block.count(b"\n")


def _read_validated_rows(workbook: zipfile.ZipFile) -> Iterable[tuple]:
    """Parse the whole workbook before returning any rows. A workbook too large to buffer is therefore read twice."""
    rows = _read_workbook(workbook)
    buffered_rows = list(islice(rows, MAX_ROWS_HELD))
    remaining_count = sum(1 for _ in rows)
    return _read_workbook(workbook) if remaining_count else buffered_rows


def _read_workbook(
    workbook: zipfile.ZipFile,
) -> Iterator[tuple[str, int, int, list[str | None]]]:
    parts_by_id, shared_strings = {}, []
    for rel in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels")):
        part = parts_by_id[rel.attrib["Id"]] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(workbook, part, "si")
            ]
    tabs = ElementTree.fromstring(workbook.read("xl/workbook.xml")).iter(
        f"{_SPREADSHEET_NS}sheet"
    )
    for tab_no, tab in enumerate(tabs, 1):
        row_no = 0
        for row in _iter_elements(
            workbook, parts_by_id[tab.attrib[_RELATIONSHIP_ID_ATTR]], "row"
        ):
            row_no = int(row.get("r", row_no + 1))
            if cells := _cells(row, shared_strings):
                yield tab.attrib["name"], tab_no, row_no, cells


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    tag = _SPREADSHEET_NS + tag
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _cells(row: ElementTree.Element, shared_strings: list[str]) -> list[str | None]:
    values, column = {}, 0
    for cell in row:
        column = (
            _parse_column_number(cell.attrib["r"]) if "r" in cell.attrib else column + 1
        )
        if value := _parse_cell_value(cell, shared_strings):
            values[column] = value
    return [values.get(column) for column in range(1, max(values, default=0) + 1)]


def _parse_column_number(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not 1 <= len(letters) <= 3:
        raise ValueError(f"no cell address: {address}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell)
    value = cell.findtext(f"{_SPREADSHEET_NS}v")
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "n" and not value.isdigit() and float(value).is_integer():
        return str(int(Decimal(value)))
    return value


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a string item, whether plain or in rich text runs. Phonetic runs are excluded."""
    text = "".join(
        node.findtext(f"{_SPREADSHEET_NS}t") or ""
        for node in (item, *item.findall(f"{_SPREADSHEET_NS}r"))
    )
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
