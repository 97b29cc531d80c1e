"""Transform raw inputs into the clean, hourly, joined and labeled tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.labels import encode, starts_within
from vanewatch.functions.sql import with_columns_once
from vanewatch.functions.times import clock_hour, parse_timestamp
from vanewatch.operators.dedup import deduplicate, get_duplicate_rows
from vanewatch.operators.joins import interval_join
from vanewatch.schemas import (
    ATTRIBUTE_FIELDS,
    CAUSE_LABEL,
    CAUSE_CODES,
    FAILURE_FIELDS,
    FLAGS,
    HORIZON_HOURS,
    MEASURES,
    READING_FIELDS,
    SENSORS,
    TURBINE_ID_COL,
    get_label_name,
)

# The timestamp comes first to speed up sorting: it resolves comparisons sooner than IDs that share a prefix.
READING_KEY = ("event_ts", TURBINE_ID_COL)

# Hourly aggregate functions per sensor. Angles use an arithmetic mean, not a circular one.
_HOURLY_STATISTICS = {
    **dict.fromkeys(MEASURES, ("avg",)),
    "energy_kwh": ("sum",),
    "power_kw": ("avg", "stddev"),
    **dict.fromkeys(FLAGS, ("sum",)),
}
_SENSOR_STATISTIC_PAIRS = [
    (sensor, statistic)
    for sensor, statistics in _HOURLY_STATISTICS.items()
    for statistic in statistics
]

HOURLY_FIELDS = {
    TURBINE_ID_COL: "string",
    "hour_start": "timestamp",
    "hour_end": "timestamp",
    **{
        f"{sensor}_{statistic}": READING_FIELDS[sensor]
        for sensor, statistic in _SENSOR_STATISTIC_PAIRS
    },
    "record_count": "bigint",
}


def filter_valid_readings(raw: DataFrame) -> DataFrame:
    """Parse ``event_ts`` and keep the readings with non-null energy and a valid timestamp.

    Supports streaming DataFrames and the raw table written by a refresh, where ``event_ts`` is already parsed.
    """
    if dict(raw.dtypes)["event_ts"] == "string":
        raw = with_columns_once(raw, {"event_ts": parse_timestamp("event_ts")})
    return raw.filter("energy_kwh IS NOT NULL AND event_ts IS NOT NULL")


def copy_preference(readings: DataFrame) -> list[str]:
    """Return the sort columns for deduplication: earliest arrival, if available, then smallest sensor values."""
    return [name for name in ("arrived_at", *SENSORS) if name in readings.columns]


def clean_readings(
    raw: DataFrame, partition_exprs: Sequence[str | Column] = ()
) -> DataFrame:
    """Deduplicate valid readings by turbine and event time, regardless of lateness.

    ``partition_exprs`` are expressions over turbine and event time used to range-partition the result, which can
    avoid a downstream shuffle. The trade-off is that all duplicates are shuffled, with no map-side deduplication.
    """
    valid_readings = filter_valid_readings(raw)
    partitioned = (
        valid_readings.repartitionByRange(*partition_exprs)
        if partition_exprs
        else valid_readings
    )
    return deduplicate(
        partitioned, [*READING_KEY, *partition_exprs], copy_preference(raw)
    )


def get_rejected_readings(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`clean_readings` drops, unchanged, with the first ``reason`` that applies."""
    is_energy_null = F.col("energy_kwh").isNull()
    reason = (
        F.when(is_energy_null, "no_energy")
        .when(F.col("_instant").isNull(), "bad_time")
        .otherwise("duplicate")
    )
    parsed = with_columns_once(raw, {"_instant": parse_timestamp("event_ts")})
    is_invalid = is_energy_null | F.col("_instant").isNull()
    duplicates = get_duplicate_rows(
        parsed.filter(~is_invalid),
        ["_instant", TURBINE_ID_COL],
        [*copy_preference(raw), "event_ts"],
    )
    return (
        parsed.filter(is_invalid)
        .unionByName(duplicates)
        .withColumn("reason", reason)
        .drop("_instant")
    )


def hourly_aggregates(sensors: Sequence[str] = SENSORS) -> list[Column]:
    """Return the hourly aggregate expressions. ``hour_start`` and ``hour_end`` are the first and last reading times."""
    sensor_aggregates = [
        f"{statistic}({name}) AS {name}_{statistic}"
        for name, statistic in _SENSOR_STATISTIC_PAIRS
        if name in sensors
    ]
    bounds = ["min(event_ts) AS hour_start", "max(event_ts) AS hour_end"]
    return [
        F.expr(aggregate)
        for aggregate in (*bounds, *sensor_aggregates, "count(*) AS record_count")
    ]


def aggregate_by_clock_hour(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Aggregate clean readings by turbine and ``clock_hour``, a key that stays stable when late readings arrive."""
    return readings.groupBy(
        TURBINE_ID_COL, clock_hour("event_ts").alias("clock_hour")
    ).agg(*hourly_aggregates(sensors))


def build_hourly_table(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Aggregate clean readings into one row per turbine and UTC hour that has data."""
    return aggregate_by_clock_hour(readings, sensors).drop("clock_hour")


def backfill_hourly(raw: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Build the hourly table from raw readings, using one shuffle for both deduplication and aggregation.

    Only ``sensors`` are aggregated. Columns after the last of them in ``SENSORS`` are pruned, since they would only
    break ties between duplicates that produce identical output.
    """
    pruned = raw.drop(*SENSORS[max(map(SENSORS.index, sensors)) + 1 :])
    return build_hourly_table(
        clean_readings(pruned, [TURBINE_ID_COL, clock_hour("event_ts")]), sensors
    )


def get_hourly_keys(raw: DataFrame) -> DataFrame:
    """Return only the turbine ID, ``clock_hour`` and ``hour_start`` columns of the hourly table.

    Duplicates do not affect these, so this needs just three input columns and no deduplication.
    """
    hourly_groups = filter_valid_readings(raw).groupBy(
        TURBINE_ID_COL, clock_hour("event_ts").alias("clock_hour")
    )
    return hourly_groups.agg(F.min("event_ts").alias("hour_start"))


def with_failure_time(records: DataFrame) -> DataFrame:
    """Add ``failure_ts``, the time the turbine failed, or null if it cannot be parsed."""
    return with_columns_once(
        records, {"failure_ts": parse_timestamp("failure_timestamp_start")}
    )


def clean_failures(raw: DataFrame) -> DataFrame:
    """Return the failure records with a valid start timestamp. Duplicates are kept."""
    return with_failure_time(raw.select(*FAILURE_FIELDS)).filter(
        "failure_ts IS NOT NULL"
    )


def clean_metadata(raw: DataFrame) -> DataFrame:
    """Select the attribute columns of the turbine metadata. Duplicates are kept."""
    return raw.select(*ATTRIBUTE_FIELDS)


def with_failure_spans(failures: DataFrame) -> DataFrame:
    """Add ``span_start`` (start of degradation) and ``span_end`` (repair time) to clean failures."""
    bounds = {
        "span_start": parse_timestamp("degradation_start_ts"),
        "span_end": parse_timestamp("failure_timestamp_end"),
    }
    return with_columns_once(failures, bounds)


def build_base_table(
    hourly: DataFrame, failures: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Left join hourly rows to failure spans and metadata, giving one row per hour, active failure and metadata record."""
    hourly_with_failures = interval_join(
        hourly,
        with_failure_spans(failures).drop("failure_ts"),
        TURBINE_ID_COL,
        "hour_start",
        "left",
    )
    return hourly_with_failures.join(metadata, TURBINE_ID_COL, "left")


def horizon_label_columns() -> dict[str, Column]:
    """Return one label expression per horizon: whether ``failure_ts`` is within that many hours after ``hour_start``."""
    return {
        get_label_name(hours): starts_within("hour_start", "failure_ts", hours)
        for hours in HORIZON_HOURS
    }


def build_labeled_table(base: DataFrame) -> DataFrame:
    """Add the horizon labels and cause label to each base table row, based on the failure joined to that row."""
    return with_failure_time(base).withColumns(
        {**horizon_label_columns(), CAUSE_LABEL: encode("failure_type", CAUSE_CODES)}
    )
