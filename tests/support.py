"""Helpers for building small test inputs and comparing results. All people, IDs and files are synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremill import Inputs
from caremill.sources.schemas import SCHEMAS

day = date.fromisoformat
at = datetime.fromisoformat

SITES = [
    {
        "site_code": "1",
        "site_name": "NORTH",
        "roster_name": "NET NORTH",
        "is_main": True,
    },
    {
        "site_code": "2",
        "site_name": "SOUTH",
        "roster_name": "NET SOUTH, B",
        "is_main": True,
    },
    {
        "site_code": "9",
        "site_name": "ANNEX",
        "roster_name": "NET ANNEX",
        "is_main": False,
        "population_history": [{"period": day("2023-01-15"), "headcount": 2001}],
    },
]


def make_df(columns: str, records: list) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(columns)
    record_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    table = pa.Table.from_pylist(record_dicts, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(table, schema).coalesce(2)


def source(name: str, records: list[dict]) -> DataFrame:
    """Create a source table. Its ID column, if any, auto-increments from 1 unless set in the records."""
    id_column, id_type = SCHEMAS[name].replace(",", " ").split()[:2]
    if id_type == "bigint":
        records = [
            {id_column: row_id, **record} for row_id, record in enumerate(records, 1)
        ]
    return make_df(SCHEMAS[name], records)


def make_inputs(**tables: list[dict]) -> Inputs:
    """Build ``Inputs`` from the given records. ``sites`` defaults to ``SITES`` and all other tables default to empty."""
    records_by_table = {"sites": SITES, **tables}
    return Inputs(
        SparkSession.active(),
        **{name: source(name, records_by_table.get(name, [])) for name in SCHEMAS},
    )


def landed(files: dict[str, bytes | None]) -> list[dict]:
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]


def make_payloads(feed: str, *payloads: dict | str | None) -> list[dict]:
    return [
        {
            "feed": feed,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for payload in payloads
    ]


def roster(roster_name: str, *member_ids: str) -> bytes:
    lines = [
        f'{member_id},Ana,Paz,F,1/1/1990,"{roster_name}",' for member_id in member_ids
    ]
    return "\n".join(["header", *lines, "TOTAL", "END"]).encode("latin-1")


def sheet(columns: list[str], *rows: list) -> bytes:
    return json.dumps({"columns": columns, "rows": rows}, ensure_ascii=False).encode()


def archive(*entries: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, data in entries:
            zip_file.writestr(name, data)
    return buffer.getvalue()


def make_workbook(**sheets: list[list]) -> bytes:
    """Build an ``.xlsx`` file from worksheets of text and numeric cells. ``None`` omits a cell."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = "".join(
            render_cell(f"{chr(ord('A') + column_index)}{row_number}", value)
            for column_index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return make_raw_workbook(
        {
            name: "".join(render_row(*item) for item in enumerate(rows, 1))
            for name, rows in sheets.items()
        }
    )


def make_raw_workbook(sheets: dict[str, str], shared_strings_xml: str = "") -> bytes:
    """Build an ``.xlsx`` file from the raw XML of each worksheet's rows and of the shared strings."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="t{index}"/>' for index, name in enumerate(sheets)
    )
    relationships_xml = "".join(
        f'<Relationship Id="t{n}" Type="{relationships_ns}/worksheet" Target="/xl/t{n}.xml"/>'
        for n in range(len(sheets))
    )
    relationships_xml += f'<Relationship Id="s" Type="{relationships_ns}/sharedStrings" Target="strings.xml"/>'
    return archive(
        (
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        ),
        (
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        ),
        ("xl/strings.xml", f"<sst {main_xmlns}>{shared_strings_xml}</sst>"),
        *(
            (
                f"xl/t{index}.xml",
                f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>",
            )
            for index, rows in enumerate(sheets.values())
        ),
    )


def to_multiset(records) -> Counter:
    """Convert records to a multiset of tuples, rounding floats to nine decimal places."""

    def normalize(value: object) -> object:
        return (
            round(value, 9)
            if isinstance(value, float)
            else tuple(value) if isinstance(value, list) else value
        )

    return Counter(tuple(map(normalize, record)) for record in records)


def rows_of(rows: DataFrame, *columns: str) -> Counter:
    table = (rows.select(*columns) if columns else rows).toArrow()
    return to_multiset(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_values(rows: DataFrame, column: str) -> list:
    return sorted(
        rows.select(column).toArrow()[0].to_pylist(),
        key=lambda value: (value is None, value),
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def track_rows_read(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows Spark has read from it."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def stopping(
    target: object,
    method: str,
    predicate=lambda *args: True,
    raises: type[Exception] = SimulatedCrash,
):
    """Inject a crash at the first ``target.method`` call matching ``predicate``, and assert that the block raises."""
    original = getattr(target, method)

    def crash_or_call(*args):
        if predicate(*args):
            raise SimulatedCrash
        return original(*args)

    with mock.patch.object(target, method, crash_or_call), pytest.raises(raises):
        yield
