"""Tests for the cleaning, hourly and feature streams across restarts."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from tests.support import (
    at,
    raw_readings,
    reading,
    collect_sorted_tuples,
    write_random_parquet,
)
from vanewatch.plans import features, names, tables
from vanewatch.plans.refresh import (
    read_hourly,
    start_cleaning,
    start_hourly_aggregation,
)
from vanewatch.session import tuned
from vanewatch.streaming.control import await_all_termination, start_foreach_batch


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that appends readings to the source and runs the cleaning stream once."""

    def run(*readings):
        df = raw_readings(spark, readings)
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "inbox"))
        await_all_termination(
            start_cleaning(lake, tables.filter_valid_readings(stream_df))
        )

    return run


def test_hourly_window_is_emitted_once_when_watermark_reaches_window_end(lake, deliver):
    deliver(reading(0.25), reading(0.5), reading(1.5), reading(3, "B"))
    await_all_termination(start_hourly_aggregation(lake, run_no=1))
    deliver(reading(0.75), reading(1.25), reading(5.99, "B"))
    await_all_termination(start_hourly_aggregation(lake, run_no=2))
    emitted = collect_sorted_tuples(
        read_hourly(lake), "hour_start", "record_count", "emitted_in_run"
    )
    assert emitted == [(at(0.25), 2, 1), (at(1.25), 2, 2)]


def test_backlog_keeps_readings_at_or_before_unix_epoch(lake, deliver):
    timestamps = [datetime(1969, 12, 31, hour, tzinfo=UTC) for hour in (21, 22)] + [
        datetime(1970, 1, 1, tzinfo=UTC)
    ]
    deliver(*[reading(0, event_ts=ts.isoformat()) for ts in timestamps], reading(0))
    await_all_termination(start_hourly_aggregation(lake))
    assert collect_sorted_tuples(read_hourly(lake), "hour_start") == [
        (ts,) for ts in timestamps
    ]


def test_backlog_uses_small_input_splits_at_low_parallelism(spark, tmp_path):
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    write_random_parquet(session, str(tmp_path / "inbox"))
    backlog_df = session.readStream.schema("x bigint").parquet(str(tmp_path / "inbox"))
    with tuned(session):
        await_all_termination(
            start_foreach_batch(
                backlog_df,
                str(tmp_path / "out"),
                lambda batch_df, _: partition_counts.append(
                    batch_df.rdd.getNumPartitions()
                ),
            )
        )
    assert partition_counts == [2]
