"""DuckDB SQL equivalents of the final output of the cleaning, hourly and feature streams."""

from __future__ import annotations

from vanewatch.queries.features_sql import rolling_features_sql
from vanewatch.queries.tables_sql import (
    CLEAN_READINGS_SQL,
    HOURLY_ROLLUP_SQL,
    RESTART_TIMESTAMP,
    VALID_READINGS_SQL,
    deduplicate_readings_sql,
    hourly_table_sql,
)

_WINDOW_END = "date_trunc('hour', hour_start) + INTERVAL 1 HOUR"


def closed_hours_sql(hourly_sql: str) -> str:
    """Build a query for the hourly windows that end at or before the final watermark."""
    return f"SELECT * FROM ({hourly_sql}) QUALIFY {_WINDOW_END} <= max(hour_end) OVER () - INTERVAL 2 HOUR"


DEDUPLICATED_READINGS_SQL = f"SELECT * EXCLUDE (arrived_at) FROM ({CLEAN_READINGS_SQL})"

CLOSED_HOURS_SQL = closed_hours_sql(HOURLY_ROLLUP_SQL)

CLOSED_HOUR_FEATURES_SQL = rolling_features_sql(CLOSED_HOURS_SQL)

HOURS_AFTER_RESTART_SQL = f"""WITH usable AS MATERIALIZED ({VALID_READINGS_SQL}),
first_watermark AS (SELECT max(event_ts) - INTERVAL 2 HOUR FROM usable WHERE arrived_at < {RESTART_TIMESTAMP}),
in_time AS (FROM usable WHERE arrived_at < {RESTART_TIMESTAMP} OR coalesce(event_ts > (FROM first_watermark), true))
SELECT *, if({_WINDOW_END} <= (FROM first_watermark), 1, 2) AS emitted_in_run
FROM ({closed_hours_sql(hourly_table_sql(deduplicate_readings_sql("FROM in_time")))})"""

LATE_READINGS_SQL = f"""WITH usable AS MATERIALIZED (
    SELECT turbine_id, event_ts, arrived_at::DATE AS delivery_date FROM ({VALID_READINGS_SQL})),
watermarks AS (
    SELECT delivery_date, max(max(event_ts)) OVER (
        ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark_ts
    FROM usable GROUP BY delivery_date),
marked AS (
    SELECT *, coalesce(event_ts <= watermark_ts, false) AS is_late,
        row_number() OVER (PARTITION BY turbine_id, event_ts ORDER BY delivery_date) = 1 AS is_first
    FROM usable JOIN watermarks USING (delivery_date))
SELECT delivery_date, watermark_ts, count(*) AS received_count, count(*) FILTER (is_late) AS late_count,
    count(*) FILTER (NOT is_late AND NOT is_first) AS duplicate_count,
    count(*) FILTER (NOT is_late AND is_first) AS kept_count
FROM marked GROUP BY ALL"""
