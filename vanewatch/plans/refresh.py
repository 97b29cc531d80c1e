"""Scheduled and continuous refresh pipeline, from landing files to the feature and training tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vanewatch.functions.sql import to_ddl
from vanewatch.functions.times import HOUR, add_hours, clock_hour
from vanewatch.plans import features, names, tables
from vanewatch.plans.feeds import FAILURES_FEED, FEEDS, METADATA_FEED, SCADA_FEED
from vanewatch.schemas import READING_FIELDS, TURBINE_ID_COL
from vanewatch.session import run_concurrently, tuned
from vanewatch.sources.batch_table import BATCH_NO
from vanewatch.sources.lake import Lake
from vanewatch.sources.storage import create_local_dataframe
from vanewatch.streaming.control import await_all_termination, start_append_stream
from vanewatch.streaming.dedup import start_dedup
from vanewatch.streaming.ingest import Feed, RawTable
from vanewatch.streaming.windows import tumbling_rollup

# Watermark delay. The watermark is global: it trails the latest event time across all turbines.
ALLOWED_LATENESS = timedelta(hours=2)

CLEAN_FIELDS = {**READING_FIELDS, "event_ts": "timestamp"}


def start_ingest(
    lake: Lake, landing_dir: str, every: str | None = None, archive: str | None = None
) -> list[StreamingQuery]:
    """Start ingesting new files from the ``scada``, ``failures`` and ``metadata`` directories under ``landing_dir``."""
    return [
        RawTable(lake, feed).start(f"{landing_dir}/{subdir}", every, archive)
        for subdir, feed in FEEDS.items()
    ]


def start_cleaning(
    lake: Lake, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start deduplicating a stream of typed readings by turbine and event time, appending to the clean table."""
    clean_table = lake.batch_table(names.CLEAN_READINGS)
    return start_dedup(
        readings,
        clean_table,
        TURBINE_ID_COL,
        "event_ts",
        tables.copy_preference,
        ALLOWED_LATENESS,
        every,
    )


def start_cleaning_raw(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Start cleaning new deliveries from the raw table, including sensor columns added by schema evolution.

    A one-off run processes all pending deliveries together. A continuous stream processes them one at a time,
    so that which readings count as late does not depend on processing speed.
    """
    raw_table = RawTable(lake, SCADA_FEED)
    clean_table = lake.batch_table(names.CLEAN_READINGS)

    def load_readings(deliveries: DataFrame) -> DataFrame:
        return raw_table.delivered(deliveries).drop("rescued", "file_name", BATCH_NO)

    def get_dedup_order(readings: DataFrame) -> list[str | Column]:
        added_fields = readings.drop(*CLEAN_FIELDS, "ingest_ts", "valid_schema").dtypes
        # Variant arrays and objects are not orderable, so sort by their JSON strings.
        tiebreakers = [
            F.to_json(name) if "variant" in data_type else F.col(name)
            for name, data_type in added_fields
        ]
        return [*tables.copy_preference(readings), *tiebreakers]

    deliveries = raw_table.deliveries(one_by_one=every is not None)
    return start_dedup(
        deliveries,
        clean_table,
        TURBINE_ID_COL,
        "event_ts",
        get_dedup_order,
        ALLOWED_LATENESS,
        every,
        load_readings,
    )


def start_hourly_aggregation(
    lake: Lake, every: str | None = None, run_no: int | None = None
) -> StreamingQuery:
    """Start appending hourly aggregates of the clean table as windows close, tagged with the scheduler's ``run_no``."""
    readings = lake.batch_table(names.CLEAN_READINGS).read_stream(
        StructType.fromDDL(to_ddl(CLEAN_FIELDS))
    )
    hourly = tumbling_rollup(
        readings,
        TURBINE_ID_COL,
        "event_ts",
        tables.hourly_aggregates(),
        HOUR,
        ALLOWED_LATENESS,
    )
    return start_append_stream(
        hourly.withColumn("emitted_in_run", F.lit(run_no).cast("int")),
        lake.path(names.HOURLY),
        every,
    )


def read_hourly(lake: Lake) -> DataFrame:
    """Read the hourly rows that :func:`start_hourly_aggregation` has emitted so far."""
    return lake.spark.read.schema(
        f"{to_ddl(tables.HOURLY_FIELDS)}, emitted_in_run int"
    ).parquet(lake.path(names.HOURLY))


def filter_closed_hours(hourly: DataFrame) -> DataFrame:
    """Keep the backfilled hourly rows that a stream would have emitted as of the latest reading."""
    max_event_ts = hourly.agg(F.max("hour_end")).scalar()
    closes_at = add_hours("_clock_hour", 1 + ALLOWED_LATENESS // HOUR)
    return (
        hourly.withColumn("_clock_hour", clock_hour("hour_start"))
        .filter(closes_at <= max_event_ts)
        .drop("_clock_hour")
    )


def rebuild_tables(lake: Lake) -> DataFrame:
    """Rebuild every table downstream of the streaming tables, and return the feature table."""
    hourly = read_hourly(lake).drop("emitted_in_run")
    failures = lake.replace(
        names.CLEAN_FAILURES,
        tables.clean_failures(RawTable(lake, FAILURES_FEED).read()),
    )

    def rebuild_joined_tables() -> DataFrame:
        metadata = lake.replace(
            names.CLEAN_METADATA,
            tables.clean_metadata(RawTable(lake, METADATA_FEED).read()),
        )
        base = lake.replace(
            names.FAILURE_BASE, tables.build_base_table(hourly, failures, metadata)
        )
        return lake.replace(names.LABELED, tables.build_labeled_table(base))

    def rebuild_feature_table() -> DataFrame:
        return features.write_feature_table(
            lake, features.build_feature_table(hourly, failures)
        )

    # Features do not depend on turbine metadata, so they can be built concurrently with the joined tables.
    return run_concurrently(lake.spark, [rebuild_feature_table, rebuild_joined_tables])[
        0
    ]


def publish_tables(lake: Lake) -> None:
    """Register all ``names.PUBLISHED_TABLES`` of a refreshed lake so they can be queried by name in SQL.

    The four schema-evolving tables are session-scoped temp views over the batches stored at the time of the call.
    """

    def publish_raw(feed: Feed) -> None:
        RawTable(lake, feed).read().createOrReplaceTempView(feed.table)

    def publish_clean() -> None:
        clean_table = lake.batch_table(names.CLEAN_READINGS)
        readings = (
            clean_table.read()
            if clean_table.has(0)
            else create_local_dataframe(lake.spark, [], to_ddl(CLEAN_FIELDS))
        )
        readings.createOrReplaceTempView(names.CLEAN_READINGS)

    rebuilt_tables = (
        names.CLEAN_FAILURES,
        names.CLEAN_METADATA,
        names.FAILURE_BASE,
        names.LABELED,
    )
    steps = [
        *[partial(publish_raw, feed) for feed in FEEDS.values()],
        publish_clean,
        partial(lake.publish_table, names.HOURLY, tables.HOURLY_FIELDS),
        *[partial(lake.publish_table, name) for name in rebuilt_tables],
        partial(features.publish_training_tables, lake),
    ]
    run_concurrently(lake.spark, steps)


def refresh(
    lake: Lake, landing_dir: str, run_no: int | None = None, archive: str | None = None
) -> DataFrame:
    """Update all tables from the files under ``landing_dir``, publish them, and return the feature table.

    Every stage resumes from its checkpoint, so an interrupted refresh is safe to rerun.
    Cleaning starts after ingestion completes, so readings in the same refresh never cause each other to count as late.
    """
    with tuned(lake.spark):
        await_all_termination(*start_ingest(lake, landing_dir, archive=archive))
        await_all_termination(start_cleaning_raw(lake))
        await_all_termination(start_hourly_aggregation(lake, run_no=run_no))
    feature_table = rebuild_tables(lake)
    publish_tables(lake)
    return feature_table


def start_continuous_refresh(
    lake: Lake, landing_dir: str, every: str = "1 minute", archive: str | None = None
) -> list[StreamingQuery]:
    """Start ingestion, cleaning and hourly aggregation concurrently, and return the queries in that order.

    They share checkpoints with :func:`refresh`, so a lake can switch between scheduled and continuous mode.
    Files discovered together are cleaned together, regardless of how many batches it takes to ingest them.
    """
    return [
        *start_ingest(lake, landing_dir, every, archive),
        start_cleaning_raw(lake, every),
        start_hourly_aggregation(lake, every),
    ]
