"""Check approximate aggregates against exact results, and evaluate models on held-out months."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pandas as pd
import pytest

from caremill import Inputs
from caremill.crosscheck import load_statement
from caremill.plans.encounters.queries import approx_members_served
from caremill.plans.forecasts import demand, hospital_risk, queries
from caremill.plans.lab.queries import approx_lab_turnaround
from tests.support import (
    at,
    to_multiset,
    day,
    connect_duckdb,
    make_inputs,
    rows_of,
    collect_sorted_values,
)

MARCH, JUNE = day("2024-03-15"), day("2024-06-15")


@pytest.fixture
def large_data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def test_members_served_is_within_five_percent(spark, large_data_dir):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(large_data_dir)
        .sql(load_statement("exact_members_served"))
        .fetchall()
    }
    estimates = approx_members_served(spark, large_data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for span, site, service_count, member_count in estimates:
        assert service_count == exact[span, site][0]
        assert member_count == pytest.approx(exact[span, site][1], rel=0.05, abs=2)


def test_turnaround_quantiles_are_within_one_percent_rank_error(spark, large_data_dir):
    exact = {
        row[:2]: row[2]
        for row in connect_duckdb(large_data_dir)
        .sql(load_statement("sorted_lab_waits"))
        .fetchall()
    }
    estimates = approx_lab_turnaround(spark, large_data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for period, exam, count, *quantiles in estimates:
        waits, rank_tolerance = exact[period, exam], 0.01 * count + 1
        assert count == len(waits) and quantiles == sorted(quantiles)
        for probability, wait in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(bisect_left(waits, wait) + 1, bisect_right(waits, wait) + 1)
            assert any(
                abs(rank - probability * count) <= rank_tolerance for rank in ranks
            )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_beats_age_baseline_and_is_calibrated(spark, data_root, scale):
    roster_pdf = (
        connect_duckdb(str(data_root / scale))
        .sql(load_statement("current_listings"))
        .filter(f"period = '{MARCH}'")
        .df()
    )
    scored_pdf = queries.hospital_risk_model(spark, str(data_root / scale)).toPandas()
    merged_pdf = scored_pdf.merge(roster_pdf, on="member_id", validate="1:1")
    assert len(merged_pdf) == len(scored_pdf) == len(roster_pdf)
    assert area_under_roc(merged_pdf.risk, merged_pdf.had_event) > area_under_roc(
        merged_pdf.age.fillna(0), merged_pdf.had_event
    )
    assert merged_pdf.risk.mean() == pytest.approx(
        merged_pdf.had_event.mean(), abs=0.05
    )


def test_risk_model_has_no_leakage_from_scored_quarter_and_reports_auc(
    spark, data_dir, warehouse
):
    full_inputs = Inputs(spark, data_dir)
    truncated_inputs = Inputs(
        spark,
        members=full_inputs.members.where("period < '2024-04-01'"),
        encounters=full_inputs.encounters.where("ts < '2024-04-01'"),
        hospital_events=full_inputs.hospital_events.where(
            "coalesce(admitted_at, authorized_at) < '2024-04-01'"
        ),
    )
    risks = []
    for inputs in (truncated_inputs, full_inputs):
        hospital_risk.rank_members(inputs, warehouse, MARCH)
        risks.append(
            dict(
                warehouse.read(hospital_risk.HOSPITAL_RISK)
                .select("member_id", "risk")
                .collect()
            )
        )
    assert risks[0] == pytest.approx(risks[1])

    scored_pdf = warehouse.read(hospital_risk.HOSPITAL_RISK).toPandas()
    reported_auc = collect_sorted_values(
        warehouse.read(hospital_risk.RISK_QUALITY), "area_under_roc"
    )
    assert reported_auc == [
        pytest.approx(area_under_roc(scored_pdf.risk, scored_pdf.had_event))
    ]


def test_member_is_scored_without_training_data(warehouse):
    inputs = make_inputs(
        members=[{"period": MARCH, "member_id": "m"}, {"period": MARCH}]
    )
    hospital_risk.rank_members(inputs, warehouse, MARCH)
    (risk,) = collect_sorted_values(warehouse.read(hospital_risk.HOSPITAL_RISK), "risk")
    assert 0 <= risk <= 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_flat_baseline(spark, data_root, scale):
    daily_counts = connect_duckdb(str(data_root / scale)).sql(
        "SELECT site_code, ts::DATE, count(*) FROM encounters GROUP BY ALL"
    )
    actuals = {row[:2]: row[2] for row in daily_counts.fetchall()}
    forecasts = queries.visit_demand_forecast(spark, str(data_root / scale)).collect()
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 5 * 30
    assert all(
        row.actual == actuals.get(row[:2], 0) and row.forecast >= 0 for row in forecasts
    )

    def compute_baseline(site: str) -> float:
        return (
            sum(
                actuals.get((site, day(f"2024-05-{day_of_month:02}")), 0)
                for day_of_month in range(4, 32)
            )
            / 28
        )

    forecast_error = sum(abs(row.forecast - row.actual) for row in forecasts)
    assert forecast_error < sum(
        abs(compute_baseline(row.site_code) - row.actual) for row in forecasts
    )


def test_demand_forecast_has_no_leakage_from_target_month_and_reports_error(
    spark, small_data_dir, warehouse
):
    full_inputs = Inputs(spark, small_data_dir)
    forecasts = []
    for inputs in (
        Inputs(
            spark,
            small_data_dir,
            encounters=full_inputs.encounters.where("ts < '2024-06-01'"),
        ),
        full_inputs,
    ):
        demand.forecast_month(inputs, warehouse, JUNE)
        forecasts.append(rows_of(warehouse.read(demand.VISIT_FORECAST).drop("actual")))
    assert forecasts[0] == forecasts[1]

    forecast_pdf = warehouse.read(demand.VISIT_FORECAST).toPandas()
    errors = [
        float((forecast_pdf[column] - forecast_pdf.actual).abs().sum())
        for column in ("forecast", "baseline")
    ]
    assert rows_of(warehouse.read(demand.FORECAST_QUALITY)) == to_multiset(
        [(JUNE, *errors)]
    )


def test_single_day_outlier_does_not_inflate_forecast(warehouse):
    daily_visits = [
        {"site_code": "1", "ts": at("2024-05-31 10:00") - timedelta(days=days_ago)}
        for days_ago in range(182)
    ]
    bulk_entries = [{"site_code": "1", "ts": at("2024-04-20")}] * 1_000
    demand.forecast_month(
        make_inputs(encounters=daily_visits + bulk_entries), warehouse, JUNE
    )
    forecast_df = warehouse.read(demand.VISIT_FORECAST)
    assert collect_sorted_values(
        forecast_df.where("site_code = '1'"), "forecast"
    ) == pytest.approx([1] * 30, abs=0.1)
    assert (
        collect_sorted_values(forecast_df.where("site_code = '2'"), "forecast")
        == [0] * 30
    )


def test_forecast_learns_weekly_seasonality_from_full_history(spark):
    """The history is two years of Monday services, followed by six months with services on just one Friday."""
    monday_visits = [
        {"site_code": "1", "ts": at("2023-11-06") - timedelta(weeks=weeks_ago)}
        for weeks_ago in range(104)
    ]
    inputs = make_inputs(
        encounters=[*monday_visits, {"site_code": "1", "ts": at("2024-05-31")}]
    )
    daily_counts_df = demand.count_daily_services(
        inputs.encounters, inputs.codebook, JUNE
    )
    nonzero_forecast_df = demand.forecast(
        daily_counts_df, inputs.codebook, JUNE, level_half_life=500
    ).where("forecast > 0")
    assert rows_of(nonzero_forecast_df, "visit_date", "forecast") == to_multiset(
        (day(f"2024-06-{n:02}"), 1.0) for n in (3, 10, 17, 24)
    )
