"""Build the lab invoice fact table directly from the lab's daily billing workbooks and cost list."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from caremill.dates import ALL_DATES, Dates
from caremill.functions import numbers
from caremill.operators.joins import (
    MAX_BROADCAST_ROWS,
    anti_join,
    flag_matching,
    splittable_join,
)
from caremill.plans.lab import invoice, pricing
from caremill.sources import delimited, landed, rejects, workbooks
from caremill.sources.codebook import Codebook
from caremill.sources.inputs import Inputs
from caremill.storage import Warehouse

BILLING_TAB = "Hoja"

# Column name to workbook header. Case-sensitive: "Orden" is the lab's order, "ORDEN" the insurer's authorization.
BILLING_HEADERS = {
    "order_no": "Orden",
    "authorization_no": "ORDEN",
    "member_id": "Historia",
    "sex": "Sexo",
    "birth_date": "Fecha Nacimiento",
    "age_text": "Edad",
    "entered_at": "Fecha Ingreso",
    "site": "SEDE",
    "diagnosis_text": "IMPRESION DIAGNOSTICA",
    "provider_id": "C. MEDICO",
    "provider_name": "MEDICO",
    "test_code": "Codigo",
    "test_name": "Prueba",
    "result": "Resultado",
}
# Code list column name to cost list header.
COST_HEADERS = {"code": "CODIGO", "caption": "SECCION", "amount": "TARIFA COSTO"}

LAB_BILLING = replace(
    invoice.LAB_INVOICE,
    name="lab_billing",
    columns=invoice.LAB_INVOICE.columns.replace(
        "line_id bigint", "file_path string, row_no bigint, file_date date"
    ),
)

_TAB_KEY = ["file_path", "tab_no"]
_LINE_KEY = ["file_path", "row_no"]


def find_billing_tabs(workbook_rows: DataFrame) -> DataFrame:
    return workbooks.find_tabs_with_headers(
        workbook_rows.filter(col("tab") == BILLING_TAB), list(BILLING_HEADERS.values())
    )


def find_invalid_workbooks(files: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Return reject records for files that lack a billing tab with all required headers. These are skipped entirely."""
    invalid_files = anti_join(
        files.select("file_path"), find_billing_tabs(workbook_rows), "file_path"
    )
    flagged_files = flag_matching(
        invalid_files,
        workbook_rows.filter(col("tab") == BILLING_TAB),
        "file_path",
        "has_tab",
    )
    reason = when(col("has_tab") == 1, "missing billing header").otherwise(
        f"tab {BILLING_TAB} missing or empty"
    )
    return flagged_files.select(rejects.reject(reason, "file_path"))


def extract_billing_lines(workbook_rows: DataFrame) -> DataFrame:
    """Return ``file_path``, ``row_no``, ``file_date`` and the billing columns for each row of the valid billing tabs."""
    billing_rows = splittable_join(
        workbook_rows, find_billing_tabs(workbook_rows), _TAB_KEY, "left_semi"
    )
    lines = workbooks.select_by_header(
        billing_rows, list(BILLING_HEADERS.values())
    ).toDF(*_LINE_KEY, *BILLING_HEADERS)
    return lines.withColumn("file_date", landed.parse_folder_date())


def read_cost_lists(lab_files: DataFrame) -> DataFrame:
    """Read the cost lists as code list entries. Files without a code column are rejected as unreadable."""
    costs = delimited.read_by_header(
        landed.filter_by_folders(lab_files, "costs"),
        COST_HEADERS,
        ";",
        required=["code"],
    )
    return costs.withColumns(
        {
            "list_name": lit(pricing.COST.list_name),
            "amount": numbers.signed_integer("amount"),
        }
    )


def load_billing(
    inputs: Inputs, warehouse: Warehouse, run_dates: Dates = ALL_DATES
) -> int:
    """Append the workbooks from the day before each run date to both stores. Other days' workbooks are not opened.

    Matching cells to their headers requires a shuffle, and the invoice reads its lines more than once. The lines are
    therefore staged, which also allows the cached workbooks to be unpersisted before the invoice joins start.
    """
    runs = warehouse.due(LAB_BILLING, run_dates)
    if not runs:
        return 0
    files = landed.filter_by_day_folders(
        inputs.lab_files, "billing", runs.days
    ).withColumn("file_date", landed.parse_folder_date())
    files = runs.take(files, "file_date")
    with ExitStack() as stack:
        with warehouse.screened(
            LAB_BILLING.name, read_cost_lists(inputs.lab_files)
        ) as costs:
            staged_costs = stack.enter_context(
                warehouse.staging_table(costs.dropna(subset="code"))
            )
        with warehouse.screened(
            LAB_BILLING.name, workbooks.read_workbooks(files)
        ) as workbook_rows:
            warehouse.set_aside(
                LAB_BILLING.name, find_invalid_workbooks(files, workbook_rows)
            )
            batch_lines = runs.take(extract_billing_lines(workbook_rows), "file_date")
            lines, _ = stack.enter_context(warehouse.staging_table(batch_lines))
        codebook = _replace_codebook_costs(inputs.codebook, *staged_costs)
        return invoice.append_invoice(
            LAB_BILLING, lines, _LINE_KEY, inputs, warehouse, codebook, runs.days
        )


def _replace_codebook_costs(
    codebook: Codebook, costs: DataFrame, row_count: int
) -> Codebook:
    other_lists = codebook.code_lists.filter(col("list_name") != pricing.COST.list_name)
    can_broadcast = codebook.small and row_count <= MAX_BROADCAST_ROWS
    return Codebook(
        codebook.sites,
        other_lists.union(costs.select(*other_lists.columns)),
        can_broadcast,
    )
