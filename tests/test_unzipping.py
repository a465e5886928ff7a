"""Tests for workbook extraction. All workbooks here, including the corrupt ones, are synthetic."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from caremill.sources import unzipping
from tests.support import make_workbook


def make_file_batches(**contents: bytes) -> list[pa.RecordBatch]:
    return [
        pa.record_batch(
            {"file_path": list(contents), "file_bytes": list(contents.values())}
        )
    ]


def truncate_tabs(content: bytes) -> bytes:
    source_zip = zipfile.ZipFile(io.BytesIO(content))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as output_zip:
        for name in source_zip.namelist():
            entry_bytes = source_zip.read(name)
            output_zip.writestr(
                name, entry_bytes[:-5] if b"<sheetData" in entry_bytes else entry_bytes
            )
    return buffer.getvalue()


@pytest.mark.parametrize("rows_held", [3, 10, 11])
def test_workbook_read_is_all_or_nothing_regardless_of_buffer_size(
    monkeypatch, rows_held
):
    monkeypatch.setattr(unzipping, "MAX_ROWS_HELD", rows_held)
    cells = [[f"cell {n}"] for n in range(10)]
    file_batches = make_file_batches(
        damaged=truncate_tabs(make_workbook(tab=cells)), sound=make_workbook(tab=cells)
    )
    actual = [
        (row["file_path"], row["cells"])
        for batch in unzipping.workbook_rows(file_batches)
        for row in batch.to_pylist()
    ]
    assert actual == [("damaged", None), *(("sound", row) for row in cells)]


def test_large_workbook_is_not_fully_buffered_in_memory(monkeypatch):
    file_batches = make_file_batches(
        long=make_workbook(tab=[list(range(n, n + 12)) for n in range(1000, 4000)])
    )
    monkeypatch.setattr(unzipping, "ROWS_PER_BATCH", 50)

    def measure_peak_bytes(max_buffered_rows: int) -> int:
        monkeypatch.setattr(unzipping, "MAX_ROWS_HELD", max_buffered_rows)
        tracemalloc.start()
        try:
            assert sum(map(len, unzipping.workbook_rows(file_batches))) == 3000
            return tracemalloc.get_traced_memory()[1] - file_batches[0].nbytes
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(50) < measure_peak_bytes(5000) / 2
