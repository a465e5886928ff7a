"""Lab result reports: latest values per member, and turnaround times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, percentile_approx

from caremill.functions import numbers, times
from caremill.functions.base import evaluate_once
from caremill.functions.codes import is_real_member
from caremill.operators.picks import get_last_per_key

TURNAROUND_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def get_latest_readings(lab_results: DataFrame) -> DataFrame:
    """Return each member's latest numeric result for each non-panel test, breaking ties by the highest value."""
    non_panel_results = lab_results.filter(
        col("panel").isNull() & is_real_member("member_id")
    )
    reading = evaluate_once(numbers.lab_reading("result")).alias("reading")
    readings = non_panel_results.select(
        "member_id", "test_name", "validated_at", reading
    )
    order_columns = ["validated_at", "reading"]
    return get_last_per_key(
        readings.dropna(), ["member_id", "test_name"], order_columns, order_columns
    )


def estimate_turnaround_quantiles(lab_results: DataFrame) -> DataFrame:
    """Estimate median and tail turnaround in seconds from order to validated result, per month and panel or test.

    Merging quantile sketches avoids sorting the durations, so high-volume tests do not cause skew.
    """
    turnaround_times = lab_results.filter(
        col("validated_at") >= col("entered_at")
    ).select(
        times.period_of("validated_at").alias("period"),
        coalesce("panel", "test_name").alias("exam"),
        times.elapsed_seconds("entered_at", "validated_at").alias("wait"),
    )
    turnaround_stats = (
        turnaround_times.dropna(subset="exam")
        .groupBy("period", "exam")
        .agg(
            count("*").alias("result_count"),
            percentile_approx(
                "wait", list(TURNAROUND_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_columns = (
        col("quantiles")[index].alias(name)
        for index, name in enumerate(TURNAROUND_QUANTILES)
    )
    return turnaround_stats.select("period", "exam", "result_count", *quantile_columns)
