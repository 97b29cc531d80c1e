"""DuckDB reference queries for the feature table and training data."""

from __future__ import annotations

from vanewatch.queries.tables_sql import (
    CAUSE_LABEL,
    CLEAN_FAILURES_SQL,
    PARSED_FAILURES_SQL,
    PRE_RESTART_HOURLY_SQL,
    HORIZON_LABELS,
    HOURLY_ROLLUP_SQL,
    RESTART_TIMESTAMP,
    failure_spans_sql,
)
from vanewatch.schemas import (
    FEATURES,
    WINDOW_HOURS,
    HORIZON_HOURS,
    TARGETS,
    TRACKED_COLUMNS,
)

IS_TRAIN = "hour_start <= TIMESTAMP '2023-06-30'"
IS_TEST = "hour_start >= TIMESTAMP '2023-07-01'"
FEATURE_LIST = ", ".join(FEATURES)


def rolling_features_sql(hourly_query: str) -> str:
    """Return SQL that computes rolling-window features over an hourly table."""
    feature_exprs = ", ".join(
        f"{agg_func}({column}) OVER (series ROWS {window_size - 1} PRECEDING) AS {column}_{statistic}_{window_size}h"
        for statistic, agg_func in (("mean", "avg"), ("stddev", "stddev_samp"))
        for column in TRACKED_COLUMNS
        for window_size in WINDOW_HOURS
    )
    return f"""SELECT turbine_id, hour_start, {feature_exprs} FROM ({hourly_query}) WHERE turbine_id IS NOT NULL
    WINDOW series AS (PARTITION BY turbine_id ORDER BY hour_start)"""


def targets_sql(hourly_query: str, failures_query: str) -> str:
    """Return SQL that computes the six targets for each hourly row with a non-null turbine ID."""
    return f"""SELECT h.turbine_id, hour_start, {HORIZON_LABELS},
        CASE WHEN label_fail_24h = 1 THEN 1 WHEN failure_ts IS NOT NULL THEN 2 ELSE 0 END AS health_state, {CAUSE_LABEL}
    FROM ({hourly_query}) h
    LEFT JOIN ({failure_spans_sql(failures_query)}) f ON h.turbine_id = f.turbine_id AND hour_start BETWEEN span_start AND span_end
    WHERE h.turbine_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY h.turbine_id, hour_start ORDER BY failure_ts <= hour_start,
        abs(epoch_us(failure_ts) - epoch_us(hour_start)), failure_id NULLS LAST, failure_cause_label) = 1"""


def feature_table_sql(hourly_query: str, failures_query: str) -> str:
    """Return SQL that joins features and targets into the feature table's stored schema."""
    return f"""WITH hours AS MATERIALIZED ({hourly_query})
    SELECT * FROM ({rolling_features_sql("FROM hours")})
    JOIN ({targets_sql("FROM hours", failures_query)}) USING (turbine_id, hour_start)"""


def with_target_array_sql(features_query: str) -> str:
    """Return SQL that replaces the target columns with a single ``targets`` array."""
    return f"SELECT * EXCLUDE ({', '.join(TARGETS)}), [{', '.join(TARGETS)}] AS targets FROM ({features_query})"


STORED_FEATURES_SQL = feature_table_sql(HOURLY_ROLLUP_SQL, CLEAN_FAILURES_SQL)

FEATURE_TABLE_SQL = with_target_array_sql(STORED_FEATURES_SQL)

_PRE_RESTART_TARGETS = targets_sql(
    PRE_RESTART_HOURLY_SQL,
    f"FROM ({PARSED_FAILURES_SQL}) WHERE arrived_at < {RESTART_TIMESTAMP}",
)

FEATURE_TABLE_UPSERT_SQL = f"""SELECT f.*, CASE WHEN e.targets IS NULL THEN 'new'
    WHEN e.targets != f.targets THEN 'relabeled' ELSE 'same_labels' END AS change_kind
FROM ({FEATURE_TABLE_SQL}) f LEFT JOIN ({with_target_array_sql(_PRE_RESTART_TARGETS)}) e USING (turbine_id, hour_start)"""

LABEL_BY_HORIZON_EXPR = f"CASE horizon_hours {' '.join(f'WHEN {hours} THEN label_fail_{hours}h' for hours in HORIZON_HOURS)} END"

HORIZON_TRAINING_TABLES_SQL = f"""
SELECT horizon_hours, turbine_id, hour_start, {FEATURE_LIST}, {LABEL_BY_HORIZON_EXPR} AS label
FROM (SELECT *, unnest({list(HORIZON_HOURS)}) AS horizon_hours FROM ({STORED_FEATURES_SQL}))"""

CAUSE_TRAINING_TABLE_SQL = f"""SELECT turbine_id, hour_start, {FEATURE_LIST}, failure_cause_label
FROM ({STORED_FEATURES_SQL})"""

TIME_SPLIT_SQL = f"""SELECT turbine_id, hour_start, if({IS_TRAIN}, 'train', 'test') AS split_name,
    {FEATURE_LIST}, label_fail_24h
FROM ({STORED_FEATURES_SQL}) WHERE {IS_TRAIN} OR {IS_TEST}"""

_CLASS_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT {hours} AS horizon_hours, count(*) FILTER (label_fail_{hours}h = 0) AS negative_count,
    count(*) FILTER (label_fail_{hours}h = 1) AS positive_count FROM training"""
    for hours in HORIZON_HOURS
)

CLASS_WEIGHTS_SQL = f"""
WITH training AS MATERIALIZED (FROM ({targets_sql(HOURLY_ROLLUP_SQL, CLEAN_FAILURES_SQL)}) WHERE {IS_TRAIN})
SELECT *, negative_count / greatest(positive_count, 1) AS scale_pos_weight FROM ({_CLASS_COUNTS})"""

_IMPUTED_FEATURES = ", ".join(
    f"""if(NOT isnan({name}), {name}, coalesce(avg({name}) FILTER ({IS_TRAIN} AND NOT isnan({name})) OVER (), 0))
    AS {name}"""
    for name in FEATURES
)

FEATURE_MATRIX_SQL = f"""SELECT turbine_id, hour_start, {_IMPUTED_FEATURES}, label_fail_24h,
    if({IS_TRAIN} AND label_fail_24h = 1, count(*) FILTER ({IS_TRAIN} AND label_fail_24h = 0) OVER ()
        / count(*) FILTER ({IS_TRAIN} AND label_fail_24h = 1) OVER (), 1) AS row_weight
FROM ({TIME_SPLIT_SQL})"""
