"""Tests for physical plan properties that determine whether jobs scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_same_table, at, raw_failures, raw_readings, reading
from vanewatch.plans.features import build_label_spans, with_primary_failure
from vanewatch.plans.names import horizon_training
from vanewatch.plans.tables import clean_readings, build_hourly_table
from vanewatch.queries import landing, profiles, reports
from vanewatch.queries.history import HistoricalDataset

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_partially_deduplicates_before_shuffle_and_parses_timestamps_once(
    spark, data_dir, plan_of
):
    plan = plan_of(HistoricalDataset(spark, data_dir).readings)
    assert "row_number(), 1, Partial" in plan
    assert "PushedFilters: [IsNotNull(energy_kwh)]" in plan
    assert plan.count("try_cast(CASE") == 1


def test_hourly_gaps_prunes_scan_to_three_columns(spark, data_dir, plan_of):
    schemas = set(
        re.findall(r"ReadSchema: (.*)", plan_of(reports.hourly_gaps(spark, data_dir)))
    )
    assert schemas == {"struct<turbine_id:string,event_ts:string,energy_kwh:double>"}


def test_feature_columns_are_never_shuffled(spark, data_dir, plan_of):
    plan = plan_of(HistoricalDataset(spark, data_dir).features)
    assert "Exchange" not in plan[: plan.index("MapInArrow")]


def test_primary_failure_selection_adds_no_shuffle(spark, data_dir, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    history = HistoricalDataset(spark, data_dir)
    plan = plan_of(
        with_primary_failure(history.hourly, build_label_spans(history.failures))
    )
    # Deduplication and hourly aggregation share a single exchange.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_hourly_table_shuffles_readings_once(spark, tmp_path, plan_of):
    rows = [
        reading(hour, turbine, power_kw=hour)
        for turbine in ("A", "B", None)
        for hour in (0.0, 0.5, 0.5, 1.0)
    ]
    raw_df = raw_readings(
        spark, [*rows, reading(0.5, "A", power_kw=-9.0, arrived_at=at(99))]
    )
    raw_df.write.parquet(str(tmp_path / "scada_readings.parquet"))
    hourly_df = HistoricalDataset(spark, str(tmp_path)).hourly
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(hourly_df), re.MULTILINE)) == 1
    assert_same_table(
        hourly_df.toArrow(), build_hourly_table(clean_readings(raw_df)).toArrow()
    )


def test_json_lines_are_parsed_once_with_fallback_on_failure(spark, data_dir, plan_of):
    plan = plan_of(landing.rescued_values(spark, data_dir))
    # The fallback string parses are the second coalesce argument, so they only run if the first is null.
    steps = re.findall(
        r"coalesce(?=\(if )|(?<=from_json\(ArrayType\(MapType\(StringType,)\w+", plan
    )
    assert steps == ["coalesce", "VariantType", "StringType", "StringType"] * len(
        landing.JSON_SOURCES
    )


def test_features_prune_unused_sensor_columns(spark, tmp_path, plan_of):
    values = [(2.0, 1.0), (1.0, 9.0), (1.0, 7.0)]
    duplicates = [
        reading(0, rotor_speed_rpm=speed, power_kw=power, yaw_deg=-power)
        for speed, power in values
    ]
    raw_readings(spark, duplicates).write.parquet(
        str(tmp_path / "scada_readings.parquet")
    )
    raw_failures(spark, []).write.parquet(str(tmp_path / "failure_logs.parquet"))
    features_df = HistoricalDataset(spark, str(tmp_path)).features
    assert "yaw_deg" not in plan_of(features_df)
    assert [row.power_kw_avg_mean_6h for row in features_df.collect()] == [7.0]
