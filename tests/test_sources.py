"""Tests for the source readers on small files. The corrupt files and payloads below are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from caremill import DateRange, Inputs
from caremill.functions import text
from caremill.functions.times import iso_date
from caremill.plans.population import roster_files
from caremill.sources import archives, delimited, landed, sheets, unzipping, workbooks
from caremill.sources.payloads import PayloadSchema, as_text
from caremill.sources.rejects import get_valid_records, get_rejected_records
from tests import support
from tests.support import (
    archive,
    to_multiset,
    day,
    make_payloads,
    make_raw_workbook,
    rows_of,
    sheet,
    source,
    collect_sorted_values,
    make_workbook,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_files_df(files: dict):
    return source("landed_files", support.landed(files))


def test_rejects_payloads_that_are_not_json_objects_or_lack_required_fields():
    malformed = [
        None,
        "",
        '{"on": "2024-01-0',
        '[{"on": "2024-01-02"}]',
        "{'on': '2024-01-02'}",
        '{"on": "2024-01-02"} x',
    ]
    records = make_payloads(
        "f", {"on": "2024-01-02", "note": ""}, {"on": "0000-00-00"}, *malformed
    ) + make_payloads("other", "x")
    parsed_df = PayloadSchema("f", {"on": iso_date, "note": as_text}, ("on",)).parse(
        source("feed_records", records)
    )
    assert rows_of(get_valid_records(parsed_df)) == to_multiset(
        [(1, day("2024-01-02"), "")]
    )
    assert rows_of(get_rejected_records(parsed_df), "reason") == {
        ("missing or unreadable on",): 1,
        ("not a JSON object",): len(malformed),
    }


def test_roster_reader_drops_header_and_trailers_and_rejects_malformed_lines():
    lines = [
        "header",
        '007,"PEÑA ""LA"" X", B ,F,1/2/2000,"NET SOUTH, B",',
        "too,short",
        "",
        "8,a,b,M,31/02/2000,NET NORTH,007,extra",
        '9,,"",M,31/02/2000,NET NORTH,007',
        "TOTAL,5,,,,NET NORTH,",
        "END",
    ]
    files = {
        "roster/2024-06/a.txt": "\r\n".join(lines).encode("latin-1"),
        "roster/2024-06/bare.txt": b"header\nTOTAL\nEND\n",
        "roster/2024-06/empty.txt": b"",
        "roster/2024-06/null.txt": None,
        "roster/2024-06/error.txt": b'{"error": "quota"}',
        "roster/2024-07/later.txt": None,
    }
    parsed_df = roster_files.read_rosters(
        make_files_df(files), DateRange.of(day("2024-06-15"))
    )
    assert rows_of(
        get_valid_records(parsed_df), "line_no", *roster_files.ROSTER_FIELDS
    ) == to_multiset(
        [
            (
                2,
                "007",
                'PEÑA "LA" X',
                " B ",
                "F",
                day("2000-02-01"),
                "NET SOUTH, B",
                None,
            ),
            (6, "9", None, None, "M", None, "NET NORTH", "007"),
        ]
    )
    assert collect_sorted_values(get_rejected_records(parsed_df), "position") == [
        3,
        4,
        5,
        None,
        None,
        None,
    ]


def test_unquoted_lines_require_exact_field_count_and_valid_encoding():
    files_df = make_files_df(
        {
            "a": 'x\\;"ñ;z\n;;\nx;y\n'.encode(),
            "b": b"x;y;\xc3",
            "c": b";" * 30_000 + b"\n \n",
        }
    )
    parsed_df = delimited.parse_lines(
        delimited.read_lines(files_df, "UTF-8"),
        ["p", "q", "r"],
        separator=";",
        quote="",
    )
    assert rows_of(get_valid_records(parsed_df), "line_no", "p", "q") == to_multiset(
        [(1, "x\\", '"ñ'), (2, None, None)]
    )
    assert rows_of(
        get_rejected_records(parsed_df), "source", "position"
    ) == to_multiset([("a", 3), ("b", None), ("c", 1), ("c", 2)])


def test_large_file_is_split_across_partitions():
    line_numbers = range(1, 500_000)
    lines_df = delimited.read_lines(
        make_files_df({"big": "".join(f"{n}\n" for n in line_numbers).encode()}),
        "UTF-8",
        trailer=1,
    )
    correct_line_count = count_if(col("line_no") == col("line")).alias("in_place")
    partition_counts = collect_sorted_values(
        lines_df.groupBy(spark_partition_id()).agg(correct_line_count), "in_place"
    )
    assert sum(partition_counts) == len(line_numbers) - 1 and len(partition_counts) > 1


def test_sheet_columns_are_resolved_by_header_name():
    valid_sheet = sheet(["B", "A - Año"], ["b1", "a1", "beyond"], ["b2"], [])
    files = {
        "good": valid_sheet,
        "error": b'{"error": "quota"}',
        "cut": valid_sheet[:-9],
        "null": None,
        "latin": b'{"\xf1": 1}',
    }
    parsed_df = sheets.read_sheets(make_files_df(files))
    assert collect_sorted_values(get_rejected_records(parsed_df), "source") == [
        "cut",
        "error",
        "latin",
        "null",
    ]
    extracted_df = sheets.extract_rows_by_header(
        get_valid_records(parsed_df), {"a": "A - Año", "b": "B", "c": "absent"}
    )
    assert rows_of(extracted_df.drop("file_path")) == to_multiset(
        [(1, "a1", "b1", None), (2, None, "b2", None), (3, None, None, None)]
    )
    first_row_df = sheets.cells(get_valid_records(parsed_df)).filter("row_no = 1")
    assert rows_of(first_row_df, "column_no", "column_name", "cell") == to_multiset(
        [(1, "b", "b1"), (2, "a_ano", "a1")]
    )


def test_listings_must_be_arrays_and_skip_non_object_items():
    parsed_df = sheets.read_listings(
        make_files_df(
            {"good": b'[{"id": "a"}, 5, null, {"id": "b"}]', "error": b'{"id": "x"}'}
        )
    )
    assert rows_of(
        sheets.explode_listings(get_valid_records(parsed_df), ["id"]), "position", "id"
    ) == to_multiset([(1, "a"), (4, "b")])
    assert collect_sorted_values(get_rejected_records(parsed_df), "source") == ["error"]


def test_workbook_cells_are_read_as_exact_strings():
    shared_strings_xml = (
        "<si><t> a &amp; b </t></si>"
        "<si><r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t/></si>"
    )
    rows_xml = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"/></row>'
        '<row r="5"><c r="A5"><v>1.0E3</v></c><c><v>2.5</v></c><c r="AA5" t="inlineStr"><is><t>007</t></is></c></row>'
        "<row><c><v>-4</v></c></row>"
    )
    parsed_df = workbooks.read_workbooks(
        make_files_df(
            {
                "w": make_raw_workbook(
                    {"Empty": "", "Data": rows_xml}, shared_strings_xml
                )
            }
        )
    )
    assert rows_of(parsed_df, "tab", "tab_no", "row_no", "cells") == to_multiset(
        [
            ("Data", 2, 1, [None, " a & b ", "rich\r"]),
            ("Data", 2, 5, ["1000", "2.5", *[None] * 24, "007"]),
            ("Data", 2, 6, ["-4"]),
        ]
    )


def test_corrupt_workbook_is_rejected_without_partial_rows():
    corrupt_second_tab = make_raw_workbook(
        {"A": "<row><c><v>1</v></c></row>", "B": "<row>"}
    )
    files = {
        "cut": make_workbook(A=[["x"]])[:60],
        "half": corrupt_second_tab,
        "null": None,
        "zip": archive(("a", "b")),
    }
    parsed_df = workbooks.read_workbooks(make_files_df(files))
    assert rows_of(parsed_df, "file_path", "reject.reason") == to_multiset(
        (name, "unreadable file") for name in files
    )


def test_workbook_columns_are_selected_by_header():
    files = {
        "a": make_workbook(
            T=[["Other", "Member Id", "member id"], ["x", "007", "second"], ["y"]]
        ),
        "headless": make_workbook(T=[[], ["z"]]),
    }
    valid_df = get_valid_records(workbooks.read_workbooks(make_files_df(files)))
    selected_df = workbooks.select_by_header(
        valid_df, ["member_id", "age"], normalise=text.snake_case, missing="0"
    )
    assert rows_of(selected_df) == to_multiset(
        [("a", 2, "007", "0"), ("a", 3, None, "0"), ("headless", 2, "0", "0")]
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_reads_archive_lines_and_rejects_corrupt_archives():
    valid_zip = archive(
        ("a", "old"),
        ("dir/", ""),
        ("empty", ""),
        ("a", "ñ\r\n\nx\ry\n".encode("latin-1")),
        ("b", "end"),
    )
    corrupt_zip = bytearray(archive(("fine", "1"), ("a", bytes(range(256)))))
    corrupt_zip[150] ^= 1
    parsed_df = archives.read_archives(
        make_files_df(
            {
                "good": valid_zip,
                "flipped": bytes(corrupt_zip),
                "empty": b"",
                "null": None,
            }
        )
    )
    lines_df = archives.explode_entry_lines(get_valid_records(parsed_df), "ISO-8859-1")
    assert rows_of(lines_df, "entry", "line_no", "line") == to_multiset(
        [("a", 1, "ñ"), ("a", 2, ""), ("a", 3, "x\ry"), ("b", 1, "end")]
    )
    assert collect_sorted_values(get_rejected_records(parsed_df), "source") == [
        "empty",
        "flipped",
        "null",
    ]


def test_line_numbers_are_contiguous_across_blocks_of_large_entry():
    line_numbers = range(1, unzipping.BLOCK_BYTES // 3)
    parsed_df = archives.read_archives(
        make_files_df(
            {"big": archive(("a", "".join(f"{n}\r\n" for n in line_numbers)))}
        )
    )
    lines_df = archives.explode_entry_lines(get_valid_records(parsed_df), "UTF-8")
    assert rows_of(lines_df, "line_no", "line") == to_multiset(
        (n, str(n)) for n in line_numbers
    )


def test_reads_directory_tree_as_landed_files(spark, tmp_path):
    (tmp_path / "audits" / "b 1").mkdir(parents=True)
    (tmp_path / "audits" / "b 1" / "Ana Ruiz.json").write_bytes(b"{}")
    files_df = landed.read_folder(spark, str(tmp_path)).withColumn(
        "stem", landed.file_stem()
    )
    assert rows_of(files_df) == to_multiset(
        [("audits/b 1/Ana Ruiz.json", b"{}", "Ana Ruiz")]
    )


def test_inputs_raise_on_unknown_table_missing_folder_or_missing_column(spark):
    with pytest.raises(ValueError, match="unknown source tables: visits"):
        Inputs(spark, visits=spark.range(1))
    with pytest.raises(ValueError, match="no folder"):
        Inputs(spark).table("staff")
    with pytest.raises(ValueError, match="lacks the required columns test_code"):
        Inputs(
            spark, lab_lines=source("lab_lines", []).drop("test_code")
        ).require_columns("lab_lines")
