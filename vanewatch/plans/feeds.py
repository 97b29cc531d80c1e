"""Feed definitions and data quality rules for the three types of landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vanewatch.functions.times import parse_timestamp
from vanewatch.operators.quality import DROP, WARN, QualityRule
from vanewatch.plans import names
from vanewatch.plans.tables import with_failure_time
from vanewatch.schemas import (
    FAILURE_FIELDS,
    METADATA_FIELDS,
    READING_FIELDS,
    TURBINE_ID_COL,
)
from vanewatch.sources.formats import CSV_LINES, JSON_LINES
from vanewatch.streaming.ingest import Feed

VALID_SCHEMA = QualityRule("valid_schema", "valid_schema", WARN)
VALID_ENERGY = QualityRule("valid_energy", "energy_kwh IS NOT NULL", DROP)

# All-digit IDs would otherwise be inferred as numbers and lose their leading zeros.
KEY_SCHEMA_HINT = {TURBINE_ID_COL: "string"}


def _with_event_time(records: DataFrame) -> DataFrame:
    return records.withColumn("event_ts", parse_timestamp("event_ts"))


def _rename_created_at(records: DataFrame) -> DataFrame:
    return records.withColumnRenamed("created_at", "turbine_createdat")


SCADA_FEED = Feed(
    names.RAW_READINGS,
    JSON_LINES,
    READING_FIELDS,
    rules=[VALID_SCHEMA, VALID_ENERGY],
    derive=_with_event_time,
    partition_key=TURBINE_ID_COL,
)
FAILURES_FEED = Feed(
    names.RAW_FAILURES,
    JSON_LINES,
    FAILURE_FIELDS,
    rules=[VALID_SCHEMA],
    derive=with_failure_time,
)
METADATA_FEED = Feed(
    names.RAW_METADATA,
    CSV_LINES,
    METADATA_FIELDS,
    rules=[VALID_SCHEMA],
    derive=_rename_created_at,
)

# Feeds keyed by their directory name in the landing zone.
FEEDS = {"scada": SCADA_FEED, "failures": FAILURES_FEED, "metadata": METADATA_FEED}
