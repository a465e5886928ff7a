"""Glycemic control: classify each diabetic member's HbA1c as on target, improving, uncontrolled or untested.

Readings use exact decimals because, with floats, a drop from 8.2 to 7.2 would evaluate to less than 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from caremill.functions import numbers, times
from caremill.functions.base import flag, or_default
from caremill.plans.chronic import programme
from caremill.plans.population.snapshots import current_listings

HBA1C_TEST_NAME = "HEMOGLOBINA GLICOSILADA"
ON_TARGET, IMPROVING, UNCONTROLLED, UNTESTED = OUTCOMES = (
    "on_target",
    "improving",
    "uncontrolled",
    "untested",
)


@dataclass(frozen=True)
class Hba1cThresholds:
    """The programme's clinical thresholds, in percent HbA1c."""

    target: Decimal = Decimal("7.0")
    elderly_target: Decimal = Decimal("8.0")
    elderly_from_age: int = 65
    improvement_days: int = 335

    def outcome(self) -> Column:
        """Classify a member by ``age`` and the ``first`` and ``last`` readings (structs of ``at`` and ``value``)."""
        age = col("age")
        first_value = col("first.value")
        last_value = col("last.value")
        target = when(age < self.elderly_from_age, self.target).when(
            age.isNotNull(), self.elderly_target
        )
        # A higher baseline requires a larger drop to count as improving.
        required_drop = (
            when(first_value > 10, Decimal("2"))
            .when(first_value >= 8, Decimal("1"))
            .otherwise(Decimal("0.5"))
        )
        meets_min_interval = (
            times.elapsed_days("first.at", "last.at") >= self.improvement_days
        )
        return (
            when(last_value.isNull(), UNTESTED)
            .when(last_value <= target, ON_TARGET)
            .when(
                meets_min_interval & (first_value - last_value >= required_drop),
                IMPROVING,
            )
            .otherwise(UNCONTROLLED)
        )


HBA1C_THRESHOLDS = Hba1cThresholds()


def _get_hba1c_results(lab_results_df: DataFrame) -> DataFrame:
    """Return HbA1c results. ``reading`` is null for non-numeric results, such as those sent as an attachment."""
    hba1c_df = lab_results_df.filter(
        col("panel").isNull() & (col("test_name") == HBA1C_TEST_NAME)
    )
    value = numbers.lab_reading("result")
    reading = when(
        value.isNotNull(), struct(col("validated_at").alias("at"), value.alias("value"))
    )
    return hba1c_df.select("member_id", "validated_at", reading.alias("reading"))


def _first_last_reading_aggs() -> list[Column]:
    return [F.min("reading").alias("first"), F.max("reading").alias("last")]


def add_glycemic_control(
    diabetics_df: DataFrame,
    lab_results_df: DataFrame,
    period: date,
    thresholds: Hba1cThresholds = HBA1C_THRESHOLDS,
) -> DataFrame:
    """Add each member's first and last readings in the lookback year, ``outcome``, ``controlled`` and ``tested``."""
    windows = programme.ReportingWindows(period)
    tested_flag = F.max(flag(windows.recent_tests.covers("validated_at"))).alias(
        "tested"
    )
    readings_df = (
        _get_hba1c_results(lab_results_df)
        .filter(windows.labs.covers("validated_at"))
        .groupBy("member_id")
        .agg(*_first_last_reading_aggs(), tested_flag)
    )
    outcomes_df = diabetics_df.join(readings_df, "member_id", "left").withColumn(
        "outcome", thresholds.outcome()
    )
    return outcomes_df.withColumns(
        {
            "first_value": col("first.value"),
            "last_value": col("last.value"),
            "last_at": col("last.at"),
            "controlled": flag(col("outcome").isin(ON_TARGET, IMPROVING)),
            "tested": or_default("tested", 0),
        }
    ).drop("first", "last")


def compute_control_trend(
    members_df: DataFrame,
    lab_results_df: DataFrame,
    thresholds: Hba1cThresholds = HBA1C_THRESHOLDS,
) -> DataFrame:
    """Compute outcome counts and the control rate for each roster month, using only data available at month end.

    Each reading is exploded into every period whose lookback year contains it, so one equi-join covers all months.
    """
    reading_date = to_date("validated_at")
    month_offsets = sequence(
        lit(0),
        times.calendar_months(
            reading_date, date_add(reading_date, programme.LAB_LOOKBACK_DAYS)
        ),
    )
    exploded_df = _get_hba1c_results(lab_results_df).withColumn(
        "ahead", explode(month_offsets)
    )
    readings_df = exploded_df.groupBy(
        add_months(times.period_of(reading_date), "ahead").alias("period"), "member_id"
    ).agg(*_first_last_reading_aggs())
    diabetics_df = current_listings(members_df, ["age", "diabetes"]).filter(
        col("diabetes") == 1
    )
    outcomes_df = diabetics_df.join(
        readings_df, ["period", "member_id"], "left"
    ).withColumn("outcome", thresholds.outcome())
    counts_df = outcomes_df.groupBy("period").agg(
        count("*").alias("patients"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
    )
    return counts_df.withColumn(
        "control_rate", (col(ON_TARGET) + col(IMPROVING)) / col("patients")
    )
