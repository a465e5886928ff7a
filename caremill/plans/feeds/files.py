"""File-based feeds: the insurer's monthly member lists, and manually maintained workbooks and sheets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caremill.dates import ALL_DATES, Dates
from caremill.functions import numbers, text, times
from caremill.functions.base import or_default
from caremill.operators.joins import flag_matching
from caremill.operators.picks import take_until
from caremill.plans.feeds.decoding import Decoder
from caremill.plans.feeds.feed import Feed
from caremill.runs import Monthly, Weekly
from caremill.sources import delimited, landed, rejects, sheets, workbooks
from caremill.sources.inputs import Inputs
from caremill.sources.parsing import build_string_ddl
from caremill.sources.schemas import CONDITION_FLAGS
from caremill.storage import Table, Warehouse

# The 45 fields of a risk-mark record, in file order.
MARK_FILE_FIELDS = (
    "id_type",
    "member_id",
    "last_name",
    "second_last_name",
    "first_name",
    "second_name",
    "sex",
    "phone",
    "age",
    "age_unit",
    "site_code",
    "site_name",
    "scheme",
    "pay_band",
    "provider_id",
    *CONDITION_FLAGS[:4],
    "diabetes_since",
    *CONDITION_FLAGS[4:],
    "mobile",
    "address",
    "email",
    "birth_date",
    "unused_1",
    "unused_2",
)

MEMBER_MARKS = Table(
    "feed_member_marks",
    f"""file_path string, line_no bigint, period date, id_type string, member_id string, last_name string,
    first_name string, sex string, phone string, age int, site_code string, provider_id string, mobile string,
    email string, birth_date date, diabetes_since date, {", ".join(f"{mark} int" for mark in CONDITION_FLAGS)}, insulin int""",
    Monthly(),
    mirrored=True,
    partition_by="period",
    clustered=True,
)


def parse_member_marks(records: DataFrame, insulin_rows: DataFrame) -> DataFrame:
    """Cast the risk-mark fields to their types and flag members on the same month's insulin list."""
    typed_df = records.withColumns(
        {
            "period": landed.parse_folder_period(),
            **{
                name: numbers.digits(name, max_length=9)
                for name in ("age", *CONDITION_FLAGS)
            },
            **{name: times.iso_date(name) for name in ("birth_date", "diabetes_since")},
        }
    )
    insulin_ids = workbooks.select_by_header(insulin_rows, ["ID"])
    insulin_users = insulin_ids.select(
        landed.parse_folder_period().alias("period"), col("ID").alias("member_id")
    )
    return flag_matching(
        typed_df.fillna(0, "transferred"),
        insulin_users,
        ["period", "member_id"],
        "insulin",
    )


def load_member_marks(
    inputs: Inputs, warehouse: Warehouse, periods: Dates = ALL_DATES
) -> int:
    """Append the insurer's monthly risk-mark files, with the insulin flag, to the primary and mirror stores."""
    runs = warehouse.due(MEMBER_MARKS, periods)
    if not runs:
        return 0
    lines = delimited.read_lines(
        landed.filter_by_month_folders(inputs.landed_files, "marks", runs.days), "UTF-8"
    )
    parsed_marks = delimited.parse_lines(
        lines, MARK_FILE_FIELDS, separator=";", quote=""
    )
    insulin_workbooks = workbooks.read_workbooks(
        landed.filter_by_month_folders(inputs.landed_files, "insulin", runs.days)
    )
    with (
        warehouse.screened(MEMBER_MARKS.name, parsed_marks) as records,
        warehouse.screened(MEMBER_MARKS.name, insulin_workbooks) as insulin_rows,
    ):
        return warehouse.append(
            MEMBER_MARKS, runs.take(parse_member_marks(records, insulin_rows), "period")
        )


HISTORY_TAB = "POBLACION_DETALLADA"
_HISTORY_IDENTITY_COLUMNS = (
    "id_type",
    "member_id",
    "last_name",
    "second_last_name",
    "first_name",
    "site_code",
    "site_name",
)
_HISTORY_MARK_COLUMNS = CONDITION_FLAGS[: CONDITION_FLAGS.index("tb") + 1]


def member_history(workbook_rows: DataFrame) -> DataFrame:
    """Conform member workbooks to a fixed schema despite monthly schema drift. Missing columns default to ``'0'``."""
    column_names = (
        *_HISTORY_IDENTITY_COLUMNS,
        "sex",
        "birth_date",
        "age",
        *_HISTORY_MARK_COLUMNS,
        "scheme",
    )
    history_rows = workbook_rows.filter(col("tab") == HISTORY_TAB)
    return workbooks.select_by_header(
        history_rows, column_names, normalise=text.snake_case, missing="0"
    ).withColumns(
        {
            "period": landed.parse_folder_period(),
            "birth_date": times.workbook_date("birth_date"),
            "age": numbers.signed_integer("age", "int"),
        }
    )


# Monthly snapshots of all members and their risk marks, retained to track the population over the years.
MEMBER_HISTORY = Feed(
    Table(
        "feed_member_history",
        f"""file_path string, row_no bigint, period date, {build_string_ddl(_HISTORY_IDENTITY_COLUMNS)}, sex string,
        birth_date date, age int, {build_string_ddl(_HISTORY_MARK_COLUMNS)}, scheme string""",
        Monthly(),
        partition_by="period",
        clustered=True,
    ),
    source=lambda inputs, days: workbooks.read_workbooks(
        landed.filter_by_month_folders(inputs.landed_files, "history", days)
    ),
    shape=member_history,
    time="period",
)

APPOINTMENT_COLUMNS = (
    "visit_date",
    "visit_time",
    "site",
    "provider_name",
    "typed_id",
    "member_name",
    "attended",
    "seen",
)


def appointments(workbook_rows: DataFrame) -> DataFrame:
    """Map appointment workbook cells to columns, and split IDs like ``'CC 123'`` into document type and number."""
    return workbooks.select_by_position(
        workbooks.filter_first_tab(workbook_rows), APPOINTMENT_COLUMNS
    ).withColumns(
        {
            "visit_date": times.workbook_date("visit_date"),
            "id_type": text.split_part("typed_id", " ", 1),
            "member_id": text.split_part("typed_id", " ", 2),
        }
    )


def _decode_appointments(parsed_df: DataFrame) -> DataFrame:
    """Return appointments plus a marker row per readable workbook. Failed downloads get none, so a retry is ingested."""
    valid_df = rejects.get_valid_records(parsed_df)
    return appointments(valid_df).unionByName(
        valid_df.select("file_path").distinct(), allowMissingColumns=True
    )


# Booked appointments. Workbooks are resent with new rows, so deduplication keeps the first workbook's record.
APPOINTMENTS = Feed(
    Table(
        "feed_appointments",
        """file_path string, row_no bigint, visit_date date, visit_time string, site string, provider_name string,
        id_type string, member_id string, member_name string, attended string, seen string""",
    ),
    source=lambda inputs, _: landed.filter_by_folders(
        inputs.landed_files, "appointments"
    ),
    decoding=Decoder("file_path", workbooks.read_workbooks, _decode_appointments),
    time="visit_date",
    key=("visit_date", "member_id", "visit_time"),
    turn="file_path",
)

PROGRAM_VISIT_COLUMNS = (
    "visit_date",
    "visit_time",
    "site",
    "provider_name",
    "id_type",
    "member_id",
    "member_name",
    "attended",
    "attended_first",
    "authorization_no",
    "remark",
    "sequence_no",
    "service_name",
    "procedure_code",
)


def program_visits(workbook_rows: DataFrame) -> DataFrame:
    """Map the care programme's workbook cells to columns, and normalise codes that were entered as numbers."""
    return workbooks.select_by_position(
        workbooks.filter_first_tab(workbook_rows), PROGRAM_VISIT_COLUMNS
    ).withColumns(
        {
            "period": landed.parse_folder_period(),
            "visit_date": times.workbook_date("visit_date"),
            **{
                name: numbers.truncated_or_zero(name).cast("string")
                for name in ("sequence_no", "procedure_code")
            },
        }
    )


# Visits from a care programme that maintains its own monthly workbooks.
PROGRAM_VISITS = Feed(
    Table(
        "feed_program_visits",
        """file_path string, row_no bigint, period date, visit_date date, visit_time string, site string,
        provider_name string, id_type string, member_id string, member_name string, attended string,
        attended_first string, authorization_no string, sequence_no string, service_name string,
        procedure_code string""",
        Monthly(),
    ),
    source=lambda inputs, days: workbooks.read_workbooks(
        landed.filter_by_month_folders(inputs.landed_files, "program", days)
    ),
    shape=program_visits,
    time="period",
)

CHART_AUDITS = Table(
    "feed_chart_audits",
    """file_path string, row_no bigint, auditor string, visit_date date, audited_on date, year int, exam string,
    provider_id string, chart_no string, score double, remarks string""",
    Weekly(),
)
AUDIT_HEADERS = (
    "date",
    "audited_on",
    "year",
    "exam",
    "provider_id",
    "chart_no",
    "score",
    "remarks",
)


def parse_chart_audits(audit_sheets: DataFrame) -> DataFrame:
    """Parse the completed audits on each auditor's sheet. Rows below the first blank row are drafts and are excluded."""
    is_blank = (or_default("date", "") == "") & (or_default("exam", "") == "")
    return take_until(
        sheets.extract_rows_by_header(audit_sheets, AUDIT_HEADERS),
        "file_path",
        "row_no",
        is_blank,
    ).withColumns(
        {
            "auditor": landed.file_stem(),
            "visit_date": times.iso_date("date"),
            "audited_on": times.iso_date("audited_on"),
            "year": or_default(numbers.signed_integer("year", "int"), 0),
            "score": numbers.percent_or_zero("score"),
        }
    )


def refresh_chart_audits(inputs: Inputs, warehouse: Warehouse, run_date: date) -> int:
    """Rebuild the chart-audit table from all auditors' sheets, once a week."""
    if not warehouse.due(CHART_AUDITS, run_date):
        return 0
    with warehouse.screened(
        CHART_AUDITS.name,
        sheets.read_sheets(landed.filter_by_folders(inputs.landed_files, "audits")),
    ) as audit_sheets:
        return warehouse.replace(
            CHART_AUDITS, parse_chart_audits(audit_sheets), run_date
        )
