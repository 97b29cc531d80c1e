"""Tests comparing block-wise time series operators with native window functions and Python loops."""

from __future__ import annotations

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_table, at, records, table, collect_sorted_tuples
from vanewatch.operators.series import (
    compute_rolling_stats,
    with_previous_time,
    with_time_as_of,
)

SCHEMA = "k string, t timestamp, x double"
WINDOW_SIZES = (1, 2, 7, 24)
BLOCK_DURATIONS = [timedelta(hours=3), timedelta(days=2), timedelta(days=3650)]

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def rows():
    """Time series rows with skewed keys, long gaps, nulls and a few non-finite values."""
    rng, data = random.Random(3), []
    for key, length in (("hot", 300), ("short", 3), ("single", 1), (None, 30)):
        hour = -40
        for index in range(length):
            hour += rng.choice([1, 1, 1, 1, 2, 90])
            value = {100: math.nan, 200: math.inf}.get(index, rng.gauss(1500, 40))
            data.append(
                (
                    key,
                    at(hour),
                    None if rng.random() < 0.2 or 140 < index < 170 else value,
                )
            )
    rng.shuffle(data)
    return data


def window_by_key():
    return Window.partitionBy("k").orderBy("t")


def compute_with_native_windows(series):
    stat_columns = [
        aggregate("x")
        .over(window_by_key().rowsBetween(1 - window_size, 0))
        .alias(f"x_{name}_{window_size}")
        for name, aggregate in (("mean", F.avg), ("stddev", F.stddev_samp))
        for window_size in WINDOW_SIZES
    ]
    return series.select("k", "t", *stat_columns)


@pytest.mark.parametrize("block", BLOCK_DURATIONS, ids=str)
def test_rolling_stats_match_native_windows(spark, rows, block):
    df = table(spark, SCHEMA, rows)
    actual_df = compute_rolling_stats(df, "k", "t", ["x"], WINDOW_SIZES, block=block)
    assert_same_table(actual_df.toArrow(), compute_with_native_windows(df).toArrow())


def test_history_rows_are_included_in_windows_but_not_in_output(spark, rows):
    df = table(spark, SCHEMA, rows)
    is_recent = F.col("t") >= at(700)
    actual_df = compute_rolling_stats(
        df.filter(is_recent),
        "k",
        "t",
        ["x"],
        WINDOW_SIZES,
        history=df.filter(~is_recent),
    )
    assert_same_table(
        actual_df.toArrow(), compute_with_native_windows(df).filter(is_recent).toArrow()
    )


def test_windows_are_row_based_not_time_based(spark):
    values = {0: 10.0, 1: 20.0, 2: 30.0, 3: None, 4: 50.0, 5: 60.0, 20: 70.0}
    df = table(
        spark, SCHEMA, [("a", at(hour), value) for hour, value in values.items()]
    )
    actual = records(compute_rolling_stats(df, "k", "t", ["x"], [6]), "t")
    assert [row["x_mean_6"] for row in actual] == [10, 15, 20, 20, 27.5, 34, 46]
    assert actual[0]["x_stddev_6"] is None
    assert actual[-1]["x_stddev_6"] == pytest.approx(
        statistics.stdev([20, 30, 50, 60, 70])
    )


def test_outlier_does_not_affect_stats_after_leaving_window(spark):
    df = table(
        spark,
        SCHEMA,
        [("a", at(hour), 1e15 if hour == 0 else 1500.1) for hour in range(12)],
    )
    last_row = records(compute_rolling_stats(df, "k", "t", ["x"], [6]), "t")[-1]
    assert (last_row["x_mean_6"], last_row["x_stddev_6"]) == pytest.approx(
        (1500.1, 0), abs=1e-11
    )


@pytest.mark.parametrize("block", BLOCK_DURATIONS[:2], ids=str)
def test_previous_time_equals_lag(spark, rows, block):
    df = table(spark, SCHEMA, rows).drop("x")
    expected_df = df.withColumn("before", F.lag("t").over(window_by_key()))
    assert collect_sorted_tuples(
        with_previous_time(df, "k", "t", "before", block)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("block", BLOCK_DURATIONS[:2], ids=str)
def test_as_of_join_finds_latest_row_with_unbounded_lookback(spark, rows, block):
    lookups = [
        (key, at(hour))
        for key in ("hot", "short", "unknown", None)
        for hour in range(-50, 9000, 37)
    ]
    lookups += [(key, time) for key, time, _ in rows[:20]]
    expected = []
    for key, as_of_time in lookups:
        candidate_times = [
            time
            for row_key, time, _ in rows
            if key is not None and row_key == key and time <= as_of_time
        ]
        expected += [(key, as_of_time, max(candidate_times))] if candidate_times else []
    lookups_df = table(spark, "k string, moment timestamp", lookups)
    assert collect_sorted_tuples(
        with_time_as_of(
            lookups_df, table(spark, SCHEMA, rows), "k", "moment", "t", block
        )
    ) == sorted(expected)
