"""Monthly chronic-care job: writes seven tables to both stores and exports the cohort snapshot and outreach lists.

Registries hold the current month and are overwritten. Totals and utilization are time series, appended by period.
Utilization also includes the month in progress, and the next run replaces those provisional rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from caremill.concurrency import map_concurrently
from caremill.dates import reporting_period
from caremill.operators.caching import cached
from caremill.operators.joins import anti_join
from caremill.plans.chronic import diabetes, hypertension, screening, utilization
from caremill.plans.chronic.cohort_files import DIABETIC_COHORT
from caremill.plans.chronic.programme import ReportingWindows
from caremill.runs import Monthly
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse
from caremill.storage.exports import ReportExport


def _define_monthly_table(
    name: str, columns_ddl: str, count_columns: str = ""
) -> Table:
    return Table(
        name,
        ", ".join(
            [columns_ddl, *(f"{column} bigint" for column in count_columns.split())]
        ),
        Monthly(),
        mirrored=True,
    )


_PATIENT_DDL = """member_id string, period date, first_name string, last_name string, sex string, age int,
    site_code string, phone string, mobile string"""
_SITE_DDL = "period date, site_code string"
_COVERAGE_COUNT_COLUMNS = (
    "admitted_covered emergency_covered admitted_uncovered emergency_uncovered"
)

SCREENING = _define_monthly_table(
    "chronic_screening",
    f"{_PATIENT_DDL}, diabetes int, hypertension int, creatinine int, urinalysis int, microalbumin int, all_tests int",
)
DIABETES_REGISTRY = _define_monthly_table(
    "diabetes_registry",
    """member_id string, period date, site_code string, mobile string, is_new int, tested int, covered int,
    controlled int, month_nurse bigint, month_doctor bigint, year_nurse bigint, year_doctor bigint,
    year_visits bigint, admitted int, emergency int""",
)
HYPERTENSION_REGISTRY = _define_monthly_table(
    "hypertension_registry", f"{_PATIENT_DDL}, covered int, admitted int, emergency int"
)
SCREENING_TOTALS = _define_monthly_table(
    "chronic_screening_totals",
    _SITE_DDL,
    "patients diabetes hypertension creatinine urinalysis microalbumin all_tests adults",
)
DIABETES_TOTALS = _define_monthly_table(
    "diabetes_totals",
    _SITE_DDL,
    f"""patients tested covered controlled month_nurse month_doctor year_nurse year_doctor year_visits admitted
    emergency month_nurse_controlled month_doctor_controlled {_COVERAGE_COUNT_COLUMNS} adults""",
)
HYPERTENSION_TOTALS = _define_monthly_table(
    "hypertension_totals",
    _SITE_DDL,
    f"patients covered admitted emergency {_COVERAGE_COUNT_COLUMNS}",
)
UTILIZATION = replace(
    _define_monthly_table(
        "chronic_utilization",
        f"{_SITE_DDL}, provider_name string",
        "nurse_visits doctor_visits all_visits",
    ),
    partition_by="period",
)

REGISTRY_TABLES = (SCREENING, DIABETES_REGISTRY, HYPERTENSION_REGISTRY)
TIME_SERIES_TABLES = (
    SCREENING_TOTALS,
    DIABETES_TOTALS,
    HYPERTENSION_TOTALS,
    UTILIZATION,
)
TABLES = REGISTRY_TABLES + TIME_SERIES_TABLES

OUTREACH_LISTS = ReportExport(
    "outreach_lists",
    "period date, outreach string, member_id string, age int, last_value decimal(9,2), last_at timestamp_ntz",
    folders=("period", "outreach"),
)


class MonthlyResults:
    """Chronic-care DataFrames for a run date's reporting period, each built lazily on first access."""

    def __init__(self, inputs: Inputs, run_date: date) -> None:
        self.inputs = inputs
        self.codebook = inputs.codebook
        self.period = reporting_period(run_date)

    @cached_property
    def screened(self) -> DataFrame:
        return screening.build_screening_checklist(
            self.inputs.members, self.inputs.lab_results, self.codebook, self.period
        )

    @cached_property
    def diabetics(self) -> DataFrame:
        return diabetes.assess_diabetic_members(
            self.inputs.members, self.inputs.lab_results, self.period
        )

    @cached_property
    def diabetes_registry(self) -> DataFrame:
        return diabetes.build_registry(
            self.diabetics, *self._events(), self.codebook, self.period
        )

    @cached_property
    def hypertension_registry(self) -> DataFrame:
        return hypertension.registry(*self._events(), self.codebook, self.period)

    def rows(self, table: Table) -> DataFrame:
        """Return the rows to write to ``table`` for this reporting period."""
        inputs = self.inputs
        common_args = (self.codebook, self.period)
        builders: dict[Table, Callable[[], DataFrame]] = {
            SCREENING: lambda: self.screened,
            DIABETES_REGISTRY: lambda: self.diabetes_registry,
            HYPERTENSION_REGISTRY: lambda: self.hypertension_registry,
            SCREENING_TOTALS: lambda: screening.aggregate_screening(
                self.screened, inputs.members, *common_args
            ),
            DIABETES_TOTALS: lambda: diabetes.aggregate_registry(
                self.diabetes_registry, inputs.members, *common_args
            ),
            HYPERTENSION_TOTALS: lambda: hypertension.totals(
                self.hypertension_registry, *common_args
            ),
            UTILIZATION: lambda: utilization.count_visits_by_provider(
                inputs.encounters, *common_args
            ),
        }
        return builders[table]()

    def publish(self, table: Table, warehouse: Warehouse) -> int:
        """Write one of the seven tables, unless it is done. The diabetes registry also saves its cohort as files."""
        if not warehouse.due(table, self.period):
            return 0
        if table is DIABETES_REGISTRY:
            warehouse.export(DIABETIC_COHORT, self.diabetics, owned=[(self.period,)])
        if table in REGISTRY_TABLES:
            return warehouse.replace(table, self.rows(table), self.period)
        if table is UTILIZATION:
            self._withdraw_provisional(table, warehouse)
        new_rows = anti_join(self.rows(table), warehouse.read(table), "period")
        return warehouse.append(
            table, new_rows.withColumn("run_date", lit(self.period))
        )

    def export_outreach(self, warehouse: Warehouse) -> int:
        """Export the month's outreach lists of diabetic members to call, one folder per list."""
        outreach_lists = diabetes.outreach(
            self.diabetics, self.inputs.encounters, self.codebook, self.period
        )
        return warehouse.export(
            OUTREACH_LISTS,
            outreach_lists,
            owned=[(self.period, name) for name in diabetes.OUTREACH_LISTS],
        )

    def _withdraw_provisional(self, table: Table, warehouse: Warehouse) -> None:
        """Remove provisional rows that an earlier run wrote for months that were still in progress."""
        is_provisional = (col("period") > col("run_date")) & (
            col("run_date") < self.period
        )
        in_reporting_window = ReportingWindows(self.period).visits.covers("period")
        provisional_rows = warehouse.primary.read(table).filter(
            is_provisional & in_reporting_window
        )
        for load_no, period in (
            provisional_rows.select("load_no", "period").distinct().collect()
        ):
            warehouse.withdraw(table, load_no, period)

    def _events(self) -> Sequence[DataFrame]:
        return self.inputs.members, self.inputs.encounters, self.inputs.hospital_events


def publish_chronic_care(inputs: Inputs, warehouse: Warehouse, run_date: date) -> int:
    """Run the monthly job and return the number of rows written to warehouse tables.

    File exports are idempotent, so they run first; the job is then complete once all of its tables are loaded.
    """
    results = MonthlyResults(inputs, run_date)
    pending_runs = map_concurrently(
        inputs.spark, lambda table: warehouse.due(table, results.period), TABLES
    )
    if not any(pending_runs):
        return 0
    with ExitStack() as stack:
        for shared_df in (
            results.diabetics,
            results.screened,
            results.diabetes_registry,
            results.hypertension_registry,
        ):
            stack.enter_context(cached(shared_df))
        results.export_outreach(warehouse)
        return sum(
            map_concurrently(
                inputs.spark, lambda table: results.publish(table, warehouse), TABLES
            )
        )
