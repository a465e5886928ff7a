"""Compare the workbook, archive and mark file jobs with pure-Python references, since SQL cannot read these files."""

from __future__ import annotations

import csv
import html
import io
import re
import zipfile
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from caremill import DateRange, Inputs
from caremill.crosscheck import load_statement
from caremill.plans.feeds import files
from caremill.plans.feeds import queries as feeds
from caremill.plans.intake import queries as intake
from caremill.plans.lab import queries as lab
from caremill.plans.population import queries as population
from tests.damage import write_corrupted_copy
from tests.support import to_multiset, day, connect_duckdb, rows_of


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the test data with some files missing and others duplicated."""
    return write_corrupted_copy(data_dir, tmp_path_factory.mktemp("damaged"))


def load_files(folder: str, prefix: str) -> list[tuple[str, bytes]]:
    rows = pq.read_table(f"{folder}/landed_files.parquet").to_pylist()
    return sorted(
        (row["file_path"], row["file_bytes"] or b"")
        for row in rows
        if row["file_path"].startswith(prefix)
    )


def load_zip_files(folder: str, prefix: str) -> list[tuple[str, zipfile.ZipFile]]:
    buffers = (
        (path, io.BytesIO(content)) for path, content in load_files(folder, prefix)
    )
    return [
        (path, zipfile.ZipFile(buffer))
        for path, buffer in buffers
        if zipfile.is_zipfile(buffer)
    ]


def load_workbook_tabs(folder: str, prefix: str):
    """Yield ``(path, tab, {row number: {column index: text}})``, parsed with regexes instead of the library's reader."""

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    for path, workbook in load_zip_files(folder, prefix):
        if not path.endswith(".xlsx"):
            continue
        shared_strings = [
            extract_text(item)
            for item in re.findall(
                "(?s)<si>(.*?)</si>", workbook.read("xl/sharedStrings.xml").decode()
            )
        ]
        for tab_no, tab in enumerate(
            re.findall(
                '<sheet name="(.*?)"', workbook.read("xl/workbook.xml").decode()
            ),
            1,
        ):
            rows, xml = {}, workbook.read(f"xl/worksheets/sheet{tab_no}.xml").decode()
            for column_letters, row_no, attrs, body in re.findall(
                r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', xml
            ):
                value = (
                    shared_strings[int(extract_text(body))]
                    if attrs == ' t="s"'
                    else extract_text(body)
                )
                column_index = (
                    sum(
                        26**power * (ord(letter) - 64)
                        for power, letter in enumerate(column_letters[::-1])
                    )
                    - 1
                )
                if value:
                    rows.setdefault(int(row_no), {})[column_index] = value
            yield path, tab, rows


def get_data_rows(rows: dict, num_columns: int) -> list[tuple[int, list]]:
    return [
        (row_no, [cells.get(index) for index in range(num_columns)])
        for row_no, cells in rows.items()
        if row_no > 1
    ]


def split_numbered_lines(text: str) -> list[tuple[int, str]]:
    return (
        list(enumerate(text.replace("\r\n", "\n").removesuffix("\n").split("\n"), 1))
        if text
        else []
    )


def parse_path_period(path: str) -> date:
    return day(f"{path.split('/')[1]}-15")


def try_parse_date(text: str | None, date_format: str = "%Y-%m-%d") -> date | None:
    try:
        return datetime.strptime(text or "", date_format).date()
    except ValueError:
        return None


def parse_cell_date(cell: str | None) -> date | None:
    return (
        date(1899, 12, 30) + timedelta(int(cell))
        if integer(cell)
        else try_parse_date(cell)
    )


def integer(text: str | None) -> int | None:
    return int(text) if re.fullmatch("-?[0-9]+", text or "") else None


def assert_rows(actual_df, expected: list):
    assert expected
    assert rows_of(actual_df) == to_multiset(expected)


def test_workbook_scan(spark, folder):
    expected = [
        (path, tab, row_no, [cells.get(index) for index in range(max(cells) + 1)])
        for path, tab, rows in load_workbook_tabs(folder, "")
        for row_no, cells in rows.items()
    ]
    assert_rows(intake.workbook_scan(spark, folder), expected)


def test_roster_archive_unpack(spark, folder):
    expected = [
        (path, entry, line_no, parse_path_period(path), line)
        for path, archive in load_zip_files(folder, "archive/")
        for entry in set(archive.namelist())
        for line_no, line in split_numbered_lines(archive.read(entry).decode("latin-1"))
    ]
    assert_rows(population.roster_archive_unpack(spark, folder), expected)


def test_archived_population_bands(spark, folder):
    site_codes = dict(
        connect_duckdb(folder)
        .sql("SELECT roster_name, site_code FROM sites WHERE is_main")
        .fetchall()
    )
    total_counts = Counter()
    women_60_plus_counts = Counter()
    for _, archive in load_zip_files(folder, "archive/2024-07/"):
        for entry in set(archive.namelist()):
            for fields in csv.reader(
                line
                for _, line in split_numbered_lines(
                    archive.read(entry).decode("latin-1")
                )[1:-2]
            ):
                if len(fields) == 7 and fields[5] in site_codes:
                    total_counts.update([site_codes[fields[5]], "ALL"])
                    if fields[3] == "F" and (
                        try_parse_date(fields[4], "%d/%m/%Y") or date.max
                    ) <= day("1964-07-15"):
                        women_60_plus_counts.update([site_codes[fields[5]], "ALL"])
    report_df = population.archived_population_bands(spark, folder).select(
        "site_code", "all_any", "f_60_up"
    )
    assert_rows(
        report_df,
        [
            (site, count, women_60_plus_counts[site])
            for site, count in total_counts.items()
        ],
    )


def test_member_marks(spark, folder):
    insulin_keys = {
        (parse_path_period(path), cells[0])
        for path, _, rows in load_workbook_tabs(folder, "insulin/")
        for _, cells in get_data_rows(rows, 1)
    }
    expected = []
    for path, content in load_files(folder, "marks/"):
        for line_no, line in split_numbered_lines(content.decode()):
            f = [None, *(field or None for field in line.split(";"))]
            if len(f) == 46:
                member_fields = [
                    f[1],
                    f[2],
                    f[3],
                    f[5],
                    f[7],
                    f[8],
                    integer(f[9]),
                    f[11],
                    f[15],
                    f[40],
                    f[42],
                ]
                marks = [*map(integer, f[16:20] + f[21:39]), integer(f[39]) or 0]
                uses_insulin = int(
                    f[2] is not None and (parse_path_period(path), f[2]) in insulin_keys
                )
                dates = try_parse_date(f[43]), try_parse_date(f[20])
                expected.append(
                    (
                        path,
                        line_no,
                        parse_path_period(path),
                        *member_fields,
                        *dates,
                        *marks,
                        uses_insulin,
                    )
                )
    assert any(row[-1] for row in expected)
    assert_rows(feeds.feed_member_marks(spark, folder), expected)


def test_member_history(spark, folder):
    result_df = feeds.feed_member_history(spark, folder)
    expected = []
    for path, tab, rows in load_workbook_tabs(folder, "history/"):
        column_indexes = {
            header.lower().replace(" ", "_"): index
            for index, header in reversed(rows[1].items())
        }
        for row_no, cells in (
            get_data_rows(rows, 99) if tab == "POBLACION_DETALLADA" else []
        ):
            record = {
                name: cells[column_indexes[name]] if name in column_indexes else "0"
                for name in result_df.columns[3:]
            }
            record |= {
                "birth_date": parse_cell_date(record["birth_date"]),
                "age": integer(record["age"]),
            }
            expected.append((path, row_no, parse_path_period(path), *record.values()))
    assert len(result_df.columns) == 33
    assert_rows(result_df, expected)


def test_appointments_full_and_incremental_loads(spark, folder, warehouse):
    expected, seen_keys = [], set()
    for path, _, rows in load_workbook_tabs(folder, "appointments/"):
        prior_keys = set(seen_keys)
        for row_no, (raw_date, time, site, provider, raw_id, *rest) in get_data_rows(
            rows, 8
        ):
            id_type, member_id, *_ = [
                *(raw_id.split(" ") if raw_id else []),
                None,
                None,
            ]
            key = member_id, parse_cell_date(raw_date), time
            if parse_cell_date(raw_date) and key not in prior_keys:
                seen_keys.add(key)
                expected.append(
                    (
                        path,
                        row_no,
                        parse_cell_date(raw_date),
                        time,
                        site,
                        provider,
                        id_type,
                        member_id,
                        *rest,
                    )
                )
    assert_rows(feeds.feed_appointments(spark, folder), expected)
    for dates in (DateRange(last=day("2023-12-31")), DateRange()):
        files.APPOINTMENTS.load(Inputs(spark, folder), warehouse, dates)
    assert_rows(warehouse.read(files.APPOINTMENTS.table), expected)


def test_program_visits(spark, folder):
    def normalize_code(cell: str | None) -> str:
        return (
            str(int(Decimal(cell)))
            if re.fullmatch(r"-?[0-9]+(\.[0-9]*)?", cell or "")
            else "0"
        )

    expected = [
        (
            path,
            row_no,
            parse_path_period(path),
            parse_cell_date(cells[0]),
            *cells[1:10],
            normalize_code(cells[11]),
            cells[12],
            normalize_code(cells[13]),
        )
        for path, _, rows in load_workbook_tabs(folder, "program/")
        for row_no, cells in get_data_rows(rows, 14)
    ]
    assert_rows(feeds.feed_program_visits(spark, folder), expected)


def test_price_corrections_apply_to_price_list_and_invoice(spark, folder):
    corrections = {}
    for _, _, rows in load_workbook_tabs(folder, "corrections/"):
        tab_corrections = [
            (tuple(cells[:3]), integer(cells[3]))
            for _, cells in get_data_rows(rows, 4)
            if all(cells[:3])
        ]
        if len(dict(tab_corrections)) == len(tab_corrections):
            corrections.update(tab_corrections)

    def apply_corrections(query_name: str, price_col: str) -> list:
        rows = (
            connect_duckdb(folder)
            .sql(load_statement(query_name))
            .select(f"line_id, order_no, authorization_no, test_code, {price_col}")
        )
        return [
            (*row[:4], corrections.get(row[1:4], row[4]), row[1:4] in corrections)
            for row in rows.fetchall()
        ]

    expected_prices = apply_corrections("billed_lines", "tariff")
    assert any(row[-1] for row in expected_prices)
    assert_rows(lab.lab_price_correction(spark, folder), expected_prices)
    invoice_df = lab.lab_invoice_corrected(spark, folder).select("line_id", "price")
    assert_rows(
        invoice_df,
        [(row[0], row[4]) for row in apply_corrections("lab_invoice", "price")],
    )
