"""Read the spreadsheets in which each site records its providers' primary and secondary roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains

from caremill.operators.picks import get_last_per_key
from caremill.sources import landed, sheets

FOLDER = "roles"
NO_ROLE = "Otro"

_HEADERS = {
    "provider_id": "provider_id",
    "full_name": "Full Name",
    "title": "title",
    "role": "role",
    "role_2": "role_2",
}


def read_role_sheets(files: DataFrame) -> DataFrame:
    return sheets.read_sheets(landed.filter_by_folders(files, FOLDER))


def holders(role_sheets: DataFrame, role: str) -> DataFrame:
    """Return the rows where either role column equals ``role``, with the site code taken from the file name."""
    matched_df = sheets.extract_rows_by_header(role_sheets, _HEADERS).filter(
        array_contains(array("role", "role_2"), role)
    )
    return matched_df.select(
        "file_path", "row_no", landed.file_stem().alias("site_code"), *_HEADERS
    )


def get_current_roles(role_sheets: DataFrame) -> DataFrame:
    """Return both roles from each provider's last row, ordered by file path and row number."""
    roles_df = sheets.extract_rows_by_header(
        role_sheets, ["provider_id", "role", "role_2"]
    )
    return get_last_per_key(
        roles_df, "provider_id", ["file_path", "row_no"], ["role", "role_2"]
    )
