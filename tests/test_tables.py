"""Tests for cleaning, hourly aggregation, joins and labels using handwritten test data."""

from __future__ import annotations

import math

import pytest

from tests.support import (
    at,
    failure,
    raw_failures,
    raw_readings,
    reading,
    records,
    register,
    collect_sorted_tuples,
)
from vanewatch.plans import features, names, reports, tables
from vanewatch.schemas import FEATURES, TARGETS


def hours(spark, *hour_offsets, turbine="A"):
    return tables.build_hourly_table(
        tables.clean_readings(
            raw_readings(spark, [reading(offset, turbine) for offset in hour_offsets])
        )
    )


def targets_by_hour(spark, hour_offsets, failures):
    features_df = features.build_feature_table(
        hours(spark, *hour_offsets),
        tables.clean_failures(raw_failures(spark, failures)),
    )
    return {
        (row[0] - at(0)).total_seconds() / 3600: row[1:]
        for row in collect_sorted_tuples(features_df, "hour_start", *TARGETS)
    }


@pytest.fixture
def resent(spark):
    rows = [
        reading(1, energy_kwh=None, arrived_at=at(0)),
        reading(1, energy_kwh=5.0),
        reading(
            1, energy_kwh=2.0, event_ts="2023-06-20T03:00:00+02:00", arrived_at=at(90)
        ),
        reading(2, power_kw=math.nan),
        reading(2, power_kw=7.0),
        reading(3, power_kw=7.0),
        reading(3, power_kw=None),
        *[reading(3, None)] * 30,
        reading(3, "a"),
        reading(4, event_ts="N/A"),
    ]
    return raw_readings(spark, rows).repartition(5)


def test_deduplication_keeps_earliest_arrival_and_breaks_ties_by_smallest_values(
    resent,
):
    assert collect_sorted_tuples(
        tables.clean_readings(resent),
        "turbine_id",
        "event_ts",
        "energy_kwh",
        "power_kw",
    ) == [
        (None, at(3), 1.0, None),
        ("A", at(1), 5.0, None),
        ("A", at(2), 1.0, 7.0),
        ("A", at(3), 1.0, None),
        ("a", at(3), 1.0, None),
    ]


@pytest.mark.usefixtures("as_at_scale")
def test_every_row_is_either_kept_or_rejected(resent):
    rejected_df = tables.get_rejected_readings(resent)
    assert collect_sorted_tuples(rejected_df.groupBy("reason").count()) == [
        ("bad_time", 1),
        ("duplicate", 32),
        ("no_energy", 1),
    ]
    assert collect_sorted_tuples(rejected_df.filter("energy_kwh = 2"), "event_ts") == [
        ("2023-06-20T03:00:00+02:00",)
    ]


def test_hourly_aggregation_uses_event_time_bounds_and_arithmetic_mean_for_angles(
    spark,
):
    rows = [
        reading(0.25, power_kw=10.0, yaw_deg=350.0, shutdown_flag=1),
        reading(0.75, power_kw=20.0, yaw_deg=10.0),
        reading(1.0, power_kw=30.0),
    ]
    first, second = records(
        tables.build_hourly_table(tables.clean_readings(raw_readings(spark, rows))),
        "hour_start",
    )
    assert (first["hour_start"], first["hour_end"], first["record_count"]) == (
        at(0.25),
        at(0.75),
        2,
    )
    assert (
        first["yaw_deg_avg"],
        first["shutdown_flag_sum"],
        first["curtailment_flag_sum"],
    ) == (180, 1, None)
    assert (first["power_kw_stddev"], second["power_kw_stddev"]) == (
        pytest.approx(math.sqrt(50)),
        None,
    )


def test_overlapping_failures_and_duplicate_metadata_cause_join_fan_out(spark):
    overlapping = [
        failure(0, 5, 9),
        failure(1, 6, 9),
        failure(0, 5, 9, failure_timestamp_end="ongoing"),
    ]
    failures_df = tables.clean_failures(raw_failures(spark, overlapping))
    metadata_df = tables.clean_metadata(
        register(spark, [{"turbine_id": "A"}] * 3 + [{"turbine_id": None}])
    )
    hourly_df = hours(spark, 0, 1, 10).union(hours(spark, 1, turbine=None))
    expected = [(None, at(1), 1), ("A", at(0), 3), ("A", at(1), 6), ("A", at(10), 3)]
    assert (
        collect_sorted_tuples(
            tables.build_base_table(hourly_df, failures_df, metadata_df)
            .groupBy("turbine_id", "hour_start")
            .count()
        )
        == expected
    )
    violations_df = reports.feature_key_violations(hourly_df, failures_df, metadata_df)
    assert (
        collect_sorted_tuples(violations_df, "turbine_id", "hour_start", "row_count")
        == expected
    )


def test_targets_at_failure_boundaries(spark):
    expected = {
        -97: (0, 0, 0, 0, 0, 0),
        -96: (0, 0, 0, 0, 2, 1),
        -72: (0, 0, 0, 1, 2, 1),
        -25: (0, 0, 0, 1, 2, 1),
        -24: (0, 0, 1, 1, 1, 1),
        -12: (0, 1, 1, 1, 1, 1),
        -6: (1, 1, 1, 1, 1, 1),
        0: (0, 0, 0, 0, 2, 1),
        10: (0, 0, 0, 0, 2, 1),
        11: (0, 0, 0, 0, 0, 0),
    }
    assert targets_by_hour(spark, expected, [failure(-96, 0, 10)]) == expected


def test_labels_use_next_failure_and_fall_back_to_latest(spark):
    overlapping = [
        failure(-10, 0, 30),
        failure(-6, 20, 30, failure_id="F3", failure_type="rotor"),
        failure(-6, 20, 30, failure_id="F3", failure_type="bearing"),
        failure(-6, 20, 30, failure_id=None, failure_type="generator"),
    ]
    assert targets_by_hour(spark, [-12, -6, 0, 25], overlapping) == {
        -12: (0, 0, 0, 0, 0, 0),
        -6: (1, 1, 1, 1, 1, 1),
        0: (0, 0, 1, 1, 1, 3),
        25: (0, 0, 0, 0, 2, 3),
    }


def test_each_training_table_has_only_its_own_target(spark, lake):
    features_df = features.build_feature_table(
        hours(spark, 0, 1), tables.clean_failures(raw_failures(spark, []))
    )
    features.write_feature_table(lake, features_df)
    features.publish_training_tables(lake)
    for name, target in features.TRAINING_TARGETS.items():
        assert lake.read(name).columns == [
            "turbine_id",
            "hour_start",
            *FEATURES,
            target,
        ]
    assert spark.sql(f"SELECT * FROM {names.CAUSE_TRAINING}").count() == 2


def test_reading_is_counted_once_per_failure_type_and_phase(spark):
    readings_df = tables.clean_readings(
        raw_readings(spark, [reading(hour) for hour in (-50, -30, -24, -1, 0, 5)])
    )
    failures_df = tables.clean_failures(
        raw_failures(
            spark, [failure(-40, 0, 5), failure(-40, 0, 5), failure(-30, 2, 3)]
        )
    )
    assert collect_sorted_tuples(
        reports.failure_sensor_signature(readings_df, failures_df),
        "failure_type",
        "phase",
        "reading_count",
    ) == [
        (None, "normal", 1),
        ("gearbox", "down", 2),
        ("gearbox", "early", 2),
        ("gearbox", "last_24h", 3),
    ]
