"""Annual kidney screening: the three tests that every diabetic or hypertensive member should have."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from caremill.functions.base import flag
from caremill.operators.joins import splittable_join
from caremill.plans.chronic import programme
from caremill.sources.codebook import Codebook

# Each value also names the code list that holds the lab's names for that test. Only urinalysis is a panel.
KIDNEY_TESTS = ("creatinine", "urinalysis", "microalbumin")
PANEL_TESTS = ("urinalysis",)
CONDITIONS = ("diabetes", "hypertension")


def build_screening_checklist(
    members: DataFrame, lab_results: DataFrame, codebook: Codebook, period: date
) -> DataFrame:
    """Return per-patient 0/1 flags for each test done within the year, regardless of result, and for all three."""
    exam_lookup = codebook.entries(*KIDNEY_TESTS).select(
        col("code").alias("exam"),
        col("list_name").isin(*PANEL_TESTS).alias("is_panel"),
        "list_name",
    )
    recent_results = lab_results.filter(
        programme.ReportingWindows(period).labs.covers("validated_at")
    ).select(
        "member_id",
        coalesce("panel", "test_name").alias("exam"),
        col("panel").isNotNull().alias("is_panel"),
    )
    kidney_results = splittable_join(
        recent_results, codebook.side(exam_lookup), ["exam", "is_panel"], "inner"
    )
    test_flags = (
        F.max(flag(col("list_name") == test)).alias(test) for test in KIDNEY_TESTS
    )
    patients = programme.select_cohort(
        members, period, CONDITIONS, programme.CONTACT_COLUMNS
    )
    checklist = patients.join(
        kidney_results.groupBy("member_id").agg(*test_flags), "member_id", "left"
    ).fillna(0, KIDNEY_TESTS)
    return checklist.withColumn("all_tests", least(*KIDNEY_TESTS))


def aggregate_screening(
    checklist: DataFrame, members: DataFrame, codebook: Codebook, period: date
) -> DataFrame:
    """Sum the checklist flags per site and overall, and add the adult population."""
    test_measures = {name: col(name) for name in (*KIDNEY_TESTS, "all_tests")}
    condition_measures = {name: flag(col(name) == 1) for name in CONDITIONS}
    return programme.aggregate_by_site(
        checklist, condition_measures | test_measures, codebook, period, members
    )
