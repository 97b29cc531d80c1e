"""Build the feature table and publish the training tables derived from it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions.labels import encode
from vanewatch.functions.sql import array_of
from vanewatch.functions.times import previous_instant
from vanewatch.operators.dedup import deduplicate
from vanewatch.operators.joins import interval_join
from vanewatch.operators.quality import validate_schema, check_key
from vanewatch.operators.series import compute_rolling_stats
from vanewatch.plans import names
from vanewatch.plans.tables import with_failure_spans, horizon_label_columns
from vanewatch.schemas import (
    CAUSE_LABEL,
    CAUSE_CODES,
    FEATURE_NAME_TEMPLATE,
    FEATURE_TABLE_FIELDS,
    FEATURES,
    WINDOW_HOURS,
    HORIZON_HOURS,
    HOUR_KEY,
    TRACKED_COLUMNS,
    TURBINE_ID_COL,
    get_label_name,
)
from vanewatch.sources.lake import Lake
from vanewatch.sources.storage import materialize

# Values of health_state. They are not ordered by severity: a failure transitions through 0, 2, 1, 2, 0.
HEALTHY = 0
FAILS_WITHIN_A_DAY = 1
WORN_OR_DOWN = 2

# Number of preceding hourly rows a feature row depends on.
FEATURE_LOOKBACK_ROWS = max(WINDOW_HOURS) - 1

# Feature values have high cardinality, so dictionary encoding triples the write time and saves no space.
# Unlike Snappy, Zstandard applies entropy coding, so it also compresses frequent bytes outside repeated sequences.
FEATURE_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    f"parquet.enable.dictionary#{TURBINE_ID_COL}": "true",
}

LABEL_SPAN_FIELDS = {
    TURBINE_ID_COL: "string",
    "span_start": "timestamp",
    "span_end": "timestamp",
    "failure_ts": "timestamp",
    "failure_id": "string",
    CAUSE_LABEL: "int",
}

TRAINING_TARGETS = {
    **{names.horizon_training(hours): get_label_name(hours) for hours in HORIZON_HOURS},
    names.CAUSE_TRAINING: CAUSE_LABEL,
}


def build_label_spans(failures: DataFrame) -> DataFrame:
    """Build the deduplicated failure spans used for labeling from the clean failures."""
    spans = with_failure_spans(failures).withColumn(
        CAUSE_LABEL, encode("failure_type", CAUSE_CODES)
    )
    return spans.select(*LABEL_SPAN_FIELDS).distinct()


def with_primary_failure(hourly: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the ``failure_ts`` and cause of each hour's primary failure, dropping rows with a null turbine ID.

    When spans overlap, the primary failure is the next one to start, or else the latest. Ties are broken by
    lowest failure ID, then lowest cause code.
    """
    # Materialize so the planner knows the size of the periods and can broadcast them instead of shuffling hourly rows.
    periods = materialize(build_primary_failure_periods(spans))
    return interval_join(
        hourly.filter(F.col(TURBINE_ID_COL).isNotNull()),
        periods,
        TURBINE_ID_COL,
        "hour_start",
        "left",
    )


def build_primary_failure_periods(spans: DataFrame) -> DataFrame:
    """Split each turbine's failure spans into disjoint periods, so that an hour matches at most one.

    The primary failure can change only at a span boundary or a failure start, so overlaps are resolved once per
    boundary rather than for every hourly row.
    """
    after_repair = F.timestamp_micros(F.unix_micros("span_end") + 1)
    boundaries = spans.select(
        TURBINE_ID_COL,
        F.explode(F.array("span_start", "failure_ts", after_repair)).alias("edge"),
    ).dropna()
    next_boundary = F.lead("edge").over(
        Window.partitionBy(TURBINE_ID_COL).orderBy("edge")
    )
    periods = boundaries.withColumn("next_edge", next_boundary).filter(
        "edge < next_edge"
    )
    upcoming_failure_ts = F.when(
        F.col("failure_ts") > F.col("edge"), F.col("failure_ts")
    )
    order_by = [
        upcoming_failure_ts.asc_nulls_last(),
        F.desc("failure_ts"),
        F.asc_nulls_last("failure_id"),
        CAUSE_LABEL,
    ]
    primary_periods = deduplicate(
        interval_join(periods, spans, TURBINE_ID_COL, "edge"),
        ["edge", TURBINE_ID_COL],
        order_by,
    )
    bounds = F.col("edge").alias("span_start"), previous_instant("next_edge").alias(
        "span_end"
    )
    return primary_periods.select(TURBINE_ID_COL, *bounds, "failure_ts", CAUSE_LABEL)


def with_targets(hourly_with_failure: DataFrame) -> DataFrame:
    """Derive the six target columns from each hour's primary failure."""
    health_state = (
        F.when(F.col(get_label_name(24)) == 1, FAILS_WITHIN_A_DAY)
        .when(F.col("failure_ts").isNull(), HEALTHY)
        .otherwise(WORN_OR_DOWN)
    )
    labeled = hourly_with_failure.withColumns(horizon_label_columns())
    return labeled.withColumns(
        {"health_state": health_state, CAUSE_LABEL: F.coalesce(CAUSE_LABEL, F.lit(0))}
    ).drop("failure_ts")


def compute_rolling_features(
    hourly: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Replace the tracked hourly means with their rolling features; ``history`` supplies the lookback rows."""
    return compute_rolling_stats(
        hourly,
        TURBINE_ID_COL,
        "hour_start",
        TRACKED_COLUMNS,
        WINDOW_HOURS,
        name=FEATURE_NAME_TEMPLATE,
        history=history,
    )


def select_feature_inputs(hourly: DataFrame) -> DataFrame:
    """Select the key and tracked columns of rows with a non-null turbine ID. Supports streaming DataFrames."""
    return hourly.filter(F.col(TURBINE_ID_COL).isNotNull()).select(
        *HOUR_KEY, *TRACKED_COLUMNS
    )


def build_feature_rows(
    hourly: DataFrame, spans: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute features and targets for the hourly rows, using ``spans`` from :func:`build_label_spans`."""
    # Failures are joined while the rows are narrow, so the 56 features are never shuffled.
    hourly_with_failure = with_primary_failure(select_feature_inputs(hourly), spans)
    return with_targets(
        compute_rolling_features(hourly_with_failure, history)
    ).selectExpr(*FEATURE_TABLE_FIELDS)


def build_feature_table(hourly: DataFrame, failures: DataFrame) -> DataFrame:
    """Build one row of rolling features and targets per turbine and hour, excluding null turbine IDs."""
    return build_feature_rows(hourly, build_label_spans(failures))


def write_feature_table(lake: Lake, features: DataFrame) -> DataFrame:
    """Overwrite the feature table. If schema or key validation fails, the existing table is left unchanged."""
    validate_schema(features, FEATURE_TABLE_FIELDS)
    return lake.replace(
        names.FEATURE_TABLE,
        features,
        partial(check_key, keys=HOUR_KEY),
        **FEATURE_FILE_OPTIONS,
    )


def publish_training_tables(lake: Lake) -> None:
    """Publish one table per target with only the keys, features and that target, to prevent target leakage.

    The tables differ in one column out of 59, so they are views over the stored feature table.
    """
    lake.publish_table(names.FEATURE_TABLE, FEATURE_TABLE_FIELDS)
    for name, target in TRAINING_TARGETS.items():
        lake.publish_view(name, names.FEATURE_TABLE, [*HOUR_KEY, *FEATURES, target])


def read_all_horizon_tables(lake: Lake) -> DataFrame:
    """Return the rows of all horizon training tables, with ``horizon_hours`` and each table's target as ``label``.

    The underlying feature table is scanned once. Rows for the same hour are adjacent, so their shared features
    compress to roughly one copy in a file or shuffle.
    """
    labels = array_of(
        f"struct({hours} AS horizon_hours, {get_label_name(hours)} AS label)"
        for hours in HORIZON_HOURS
    )
    stacked = lake.read(names.FEATURE_TABLE).selectExpr(
        *HOUR_KEY, *FEATURES, f"inline({labels})"
    )
    return stacked.selectExpr("horizon_hours", *HOUR_KEY, *FEATURES, "label")


def open_table(lake: Lake, name: str) -> DataFrame:
    """Read a table with ``Lake.read``, first republishing it if it is a training table missing from the catalog."""
    if name in TRAINING_TARGETS and not lake.is_published(name):
        publish_training_tables(lake)
    return lake.read(name)
