"""Generate a deliberately corrupted copy of the test tables to catch queries that assume clean data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caremill.sources.schemas import SCHEMAS

NON_NULL_COLUMNS = {
    "encounter_id",
    "row_id",
    "period",
    "staff_id",
    "code",
    "list_name",
    "file_date",
    "line_id",
    "kind",
    "feed",
    "record_id",
    "file_path",
}
UNIQUE_ID_COLUMNS = {"encounter_id", "row_id", "staff_id", "line_id", "record_id"}
EDGE_CASE_STRINGS = ("", " ", "0", "ALL", 'a;"b"', "two\r\nlines\n", "\\", "#")


def write_corrupted_copy(data_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Copy the tables with null, swapped and malformed values, duplicate rows under new ids, and random row order."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        records = table.to_pylist()
        if name != "sites":
            duplicates = rng.sample(records, len(records) // 6)
            records += [_with_new_id(record) for record in duplicates]
            records = [
                _corrupt_record(record, rng.choice(records), rng) for record in records
            ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _with_new_id(record: dict) -> dict:
    if "file_path" in record:
        return {**record, "file_path": record["file_path"].replace("/b", "/c", 1)}
    return {
        column: -value if column in UNIQUE_ID_COLUMNS else value
        for column, value in record.items()
    }


def _corrupt_record(record: dict, other_record: dict, rng: random.Random) -> dict:
    corrupted = dict(record)
    for column in (column for column in record if column not in NON_NULL_COLUMNS):
        draw = rng.random()
        if draw < 0.03:
            corrupted[column] = None
        elif draw < 0.07 and column not in ("file_bytes", "payload"):
            corrupted[column] = other_record[column]
        elif draw < 0.09 and isinstance(record[column], str):
            corrupted[column] = rng.choice(EDGE_CASE_STRINGS)
    return corrupted
