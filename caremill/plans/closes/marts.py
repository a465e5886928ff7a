"""Diagnosis, prenatal and chronic-care data marts built from the stored encounter audit table.

They reuse the logic of the jobs with the same names, but the audit excludes late-arriving and resubmitted services.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from caremill.dates import DateRange, add_days, is_in_dates, period_of, reporting_period
from caremill.operators.stacking import union_with_source_tag
from caremill.plans.chronic import publish, utilization
from caremill.plans.chronic.programme import ReportingWindows
from caremill.plans.encounters import audit, facts
from caremill.plans.maternal import prenatal
from caremill.runs import RunSchedule
from caremill.sources.inputs import Inputs
from caremill.storage import Table, Warehouse
from caremill.storage.table import TableStore

_PREFIX = "mart_"


def _define_mart_table(table: Table, **overrides: object) -> Table:
    return replace(table, name=_PREFIX + table.name, **overrides)


# The audit table is already partitioned by month, so its rows do not need repartitioning.
DIAGNOSES = _define_mart_table(facts.DIAGNOSIS_FACTS, clustered=False)
PRENATAL_SUMMARY = _define_mart_table(prenatal.PRENATAL_SUMMARY)
PRENATAL_RATIO = _define_mart_table(prenatal.PRENATAL_RATIO)
UTILIZATION = _define_mart_table(publish.UTILIZATION, partition_by=None)


def build_marts(inputs: Inputs, warehouse: Warehouse, run_date: date) -> int:
    """Load the audit table through ``run_date``, then build the four marts from it, stopping at the first failure.

    Utilization covers a rolling year and is overwritten, so a month first stored with partial data is later completed.
    Each job's input is pruned to the partitions it needs, because Spark cannot skip files on a ``timestamp_ntz`` filter.
    """
    period = reporting_period(run_date)
    through_run_date = DateRange(last=run_date)
    rows_written = audit.load_encounter_audit(inputs, warehouse, through_run_date)
    audit_df = warehouse.read(audit.ENCOUNTER_AUDIT)

    diagnosis_input = _read_months_with_new_rows(
        audit_df, warehouse, warehouse.due(DIAGNOSES, through_run_date)
    )
    rows_written += facts.load_diagnosis_facts(
        inputs.with_tables(encounters=diagnosis_input),
        warehouse,
        through_run_date,
        DIAGNOSES,
    )

    periods = DateRange(last=period)
    summary_input = warehouse.due(PRENATAL_SUMMARY, periods).take(audit_df, "period")
    rows_written += prenatal.load_summary(
        inputs.with_tables(encounters=summary_input),
        warehouse,
        periods,
        PRENATAL_SUMMARY,
    )

    ratio_input = audit_df.filter(prenatal.get_ratio_window(period).covers("period"))
    rows_written += prenatal.load_ratio(
        inputs.with_tables(encounters=ratio_input), warehouse, run_date, PRENATAL_RATIO
    )

    utilization_input = audit_df.filter(
        ReportingWindows(period).visits.covers("period")
    )
    visit_counts = utilization.count_visits_by_provider(
        utilization_input, inputs.codebook, period
    )
    return rows_written + warehouse.replace(UTILIZATION, visit_counts, period)


def _read_months_with_new_rows(
    audit_df: DataFrame, warehouse: Warehouse, runs: RunSchedule
) -> DataFrame:
    """Filter the audit table to the monthly partitions that contain rows for the pending runs.

    The ledger records every run date on which the audit loaded rows, and those rows belong to the previous day's month.
    """
    if not runs.left_out:
        return audit_df
    loaded_dates = warehouse.ledger.run_dates(
        audit.ENCOUNTER_AUDIT.name, warehouse.primary.name, runs.days
    )
    return audit_df.filter(
        is_in_dates(
            "period",
            {period_of(add_days(day, -1)) for day in loaded_dates - runs.left_out},
        )
    )


def compute_control_totals(store: TableStore) -> DataFrame:
    """Return a store's row count, visit count and prenatal ratio per ``target``, period and site."""
    measures_by_table = {
        DIAGNOSES: [count_distinct("encounter_id").alias("visits")],
        PRENATAL_SUMMARY: [F.sum("visits").alias("visits")],
        PRENATAL_RATIO: [
            F.sum("visits").alias("visits"),
            F.max("ratio").alias("ratio"),
        ],
        UTILIZATION: [F.sum("all_visits").alias("visits")],
    }
    row_count = count("*").alias("row_count")
    totals = {
        table.name.removeprefix(_PREFIX): store.read(table)
        .groupBy("period", "site_code")
        .agg(row_count, *measures)
        for table, measures in measures_by_table.items()
    }
    return union_with_source_tag(totals, "target")
