"""Tests for reports on small synthetic inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import (
    at,
    failure,
    raw_failures,
    raw_readings,
    reading,
    register,
    collect_sorted_tuples,
    write_archive,
)
from vanewatch.queries import profiles, reports

# Last hour of the training set and first hour of the test set.
LAST_TRAINED, FIRST_TESTED = 240, 264
POWER_COLUMN = "power_kw_avg_mean_6h"
NORMAL_OPERATION_FLAGS = {"curtailment_flag": 0, "shutdown_flag": 0}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, readings, failures=(), turbines=()):
        tables = {
            "scada_readings": raw_readings(spark, readings),
            "failure_logs": raw_failures(spark, failures),
            "turbine_metadata": register(spark, turbines),
        }
        return job(spark, write_archive(tmp_path, **tables))

    return run_job


def test_label_coverage_unions_spans_of_records_for_same_failure(run):
    failures = [
        failure(2, 10, 11),
        failure(5, 10, 12),
        failure(0, 1, 2, "silent"),
        failure(0, 1, 2, None),
    ]
    coverage_df = run(reports.failure_label_coverage, map(reading, range(20)), failures)
    count_columns = (
        "record_count",
        "matched_hours",
        "positive_hours_6h",
        "positive_hours_12h",
        "down_hours",
    )
    assert collect_sorted_tuples(coverage_df, "turbine_id", *count_columns) == [
        ("A", 2, 11, 6, 8, 3),
        ("silent", 1, 0, 0, 0, 0),
    ]


def test_features_before_failure_are_latest_as_of_each_lead_time(run):
    readings = [
        reading(hour, power_kw=power)
        for hour, power in ((70, 2.0), (88, 4.0), (94.5, 60.0))
    ]
    features_df = run(
        reports.features_before_failure, readings, [failure(99, 100, 101)] * 2
    )
    assert collect_sorted_tuples(
        features_df, "lead_hours", "hour_start", POWER_COLUMN
    ) == [(6, at(88), 3), (12, at(88), 3), (24, at(70), 2)]


def test_correlations_use_training_rows_with_non_null_feature(run):
    powers = (
        (LAST_TRAINED - 20, 0.0),
        (LAST_TRAINED - 10, 0.0),
        (LAST_TRAINED, 9.0),
        (LAST_TRAINED + 1, -99.0),
    )
    failures = [failure(0, LAST_TRAINED + 2, LAST_TRAINED + 3)]
    actual = run(
        reports.feature_label_correlation,
        [reading(hour, power_kw=value) for hour, value in powers],
        failures,
    )
    actual = collect_sorted_tuples(
        actual.filter(f"feature_name = '{POWER_COLUMN}'"),
        "horizon_hours",
        "pair_count",
        "correlation",
    )
    assert actual == [
        (6, 3, pytest.approx(1)),
        (12, 3, pytest.approx(0.5)),
        (24, 3, None),
        (72, 3, None),
    ]


def test_drift_is_scaled_by_training_stddev_and_excludes_split_gap(run):
    powers = (
        (0, 1.0),
        (1, 3.0),
        (LAST_TRAINED, 5.0),
        (LAST_TRAINED + 1, 7.0),
        (FIRST_TESTED, 14.0),
    )
    drift_df = run(
        reports.feature_drift, [reading(hour, power_kw=value) for hour, value in powers]
    )
    actual = collect_sorted_tuples(
        drift_df.filter(f"feature_name = '{POWER_COLUMN}'"),
        "train_count",
        "test_count",
        "test_mean",
        "shift",
    )
    assert actual == [(3, 1, 6, 4)]


def test_power_curve_counts_finite_normal_operation_hours_once_per_model(run):
    hours = [(5.0, 10.0, {}), (5.49, 20.0, {}), (5.5, 40.0, {}), (5.0, math.nan, {})]
    hours += [(5.0, 0.0, {"curtailment_flag": 1}), (5.0, 0.0, {"shutdown_flag": None})]
    readings = [
        reading(
            hour, wind_speed_m_s=wind, power_kw=power, **NORMAL_OPERATION_FLAGS | flags
        )
        for hour, (wind, power, flags) in enumerate(hours)
    ]
    curve_df = run(
        reports.power_curve_by_model,
        readings,
        turbines=[{"turbine_id": "A", "model": "M"}] * 2,
    )
    assert collect_sorted_tuples(
        curve_df, "model", "wind_from", "hour_count", "power_kw_mean"
    ) == [("M", 5, 2, 15), ("M", 5.5, 1, 40)]


def test_production_is_counted_once_under_latest_turbine_location(run):
    locations = (("old", at(0)), ("new", at(1)), ("newer", at(1)), ("undated", None))
    turbines = [
        {"turbine_id": "A", "country": country, "created_at": created_at}
        for country, created_at in locations
    ]
    readings = [
        reading(0, curtailment_flag=1),
        reading(23.99),
        reading(24),
        reading(1, None),
        reading(1, "B"),
    ]
    production_df = run(reports.daily_fleet_production, readings, turbines=turbines)
    assert collect_sorted_tuples(
        production_df,
        "country",
        "production_date",
        "turbine_count",
        "energy_kwh",
        "curtailed_hours",
    ) == [
        (None, date(2023, 6, 20), 1, 2, 0),
        ("new", date(2023, 6, 20), 1, 2, 1),
        ("new", date(2023, 6, 21), 1, 1, 0),
    ]


def test_reading_at_watermark_is_dropped_unless_duplicate_arrived_on_time(run):
    late_readings = [reading(hour, arrived_at=at(11)) for hour in (0, 6, 8.5)]
    tradeoff_df = run(
        reports.lateness_tradeoff, [reading(0), reading(10), *late_readings]
    ).filter("allowed_hours <= 6")
    assert collect_sorted_tuples(
        tradeoff_df, "allowed_hours", "reading_count", "lost_count"
    ) == [(1, 4, 2), (2, 4, 1), (4, 4, 1), (6, 4, 0)]


def test_grid_cells_include_lower_bounds(run):
    points = [(0.5, 100.0), (0.99, 199.0), (0.0, -1.0), (math.inf, 1.0), (1.0, None)]
    readings = [
        reading(hour, wind_speed_m_s=wind, power_kw=power)
        for hour, (wind, power) in enumerate(points)
    ]
    assert collect_sorted_tuples(run(profiles.power_wind_grid, readings)) == [
        (0, -100, 1),
        (0.5, 100, 2),
    ]


def test_value_counts_include_null_and_break_ties_by_value(run):
    readings = [
        reading(0, "b"),
        reading(1, "b"),
        reading(0, "a"),
        reading(0, "B"),
        reading(0, None),
    ]
    counts_df = run(profiles.profile_value_counts, readings).filter(
        "column_name = 'turbine_id'"
    )
    actual = collect_sorted_tuples(counts_df, "value_rank", "column_value", "row_count")
    assert actual == [(1, "b", 2), (2, None, 1), (3, "B", 1), (4, "a", 1)]


def test_outages_merge_adjacent_failures_and_estimate_loss_from_wind_speed(run):
    normal_readings = [
        reading(hour, wind_speed_m_s=5.2, energy_kwh=kwh, **NORMAL_OPERATION_FLAGS)
        for hour, kwh in ((0, 8.0), (1, 12.0))
    ]
    outage_values = [
        (10, 5.0, 0.0),
        (11, 5.4, 13.0),
        (12, 5.5, 0.0),
        (13, math.nan, 0.0),
        (16, 5.0, 0.0),
    ]
    outage_readings = [
        reading(hour, wind_speed_m_s=wind, energy_kwh=kwh, shutdown_flag=1)
        for hour, wind, kwh in outage_values
    ]
    failures = [
        failure(0, *span)
        for span in ((10, 14), (10, 14), (11, 12), (14, 16), (18.5, 19), (30, 30))
    ]
    assert collect_sorted_tuples(
        run(
            reports.outage_energy_loss,
            normal_readings + outage_readings,
            [*failures, failure(0, 1, 2, None)],
        )
    ) == [
        ("A", at(10), at(16), 3, 6, None, 2, 10 - 3),
        ("A", at(18.5), at(19), 1, 0.5, 2.5, 0, None),
    ]
