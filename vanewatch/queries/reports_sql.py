"""DuckDB SQL equivalents of the fleet and failure reports."""

from __future__ import annotations

from vanewatch.queries.features_sql import (
    HORIZON_TRAINING_TABLES_SQL,
    IS_TEST,
    IS_TRAIN,
    rolling_features_sql,
)
from vanewatch.queries.profiles_sql import unpivot_sql, pearson_sql
from vanewatch.queries.tables_sql import (
    CLEAN_FAILURES_SQL,
    CLEAN_READINGS_SQL,
    FAILURE_BASE_TABLE_SQL,
    FAILURE_SPANS_SQL,
    HOURLY_ROLLUP_SQL,
    VALID_READINGS_SQL,
)
from vanewatch.schemas import FEATURES, HORIZON_HOURS, TRACKED_SENSORS

HOURLY_GAPS_SQL = f"""SELECT turbine_id,
    lag(gap_end) OVER (PARTITION BY turbine_id ORDER BY gap_end) + INTERVAL 1 HOUR AS gap_start, gap_end,
    date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (SELECT DISTINCT turbine_id, date_trunc('hour', event_ts) AS gap_end FROM ({VALID_READINGS_SQL}))
WHERE turbine_id IS NOT NULL QUALIFY missing_hours > 0"""

LATENESS_TRADEOFF_SQL = f"""WITH arrivals AS (
    SELECT turbine_id, event_ts, date_trunc('hour', arrived_at) AS batch,
        max(event_ts) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS newest
    FROM ({VALID_READINGS_SQL})),
readings AS (
    SELECT allowed_hours, bool_and(coalesce(event_ts <= newest - to_hours(allowed_hours), false)) AS is_lost
    FROM (SELECT *, unnest([1, 2, 4, 6, 12, 24, 48, 72]) AS allowed_hours FROM arrivals)
    GROUP BY allowed_hours, turbine_id, event_ts)
SELECT allowed_hours, count(*) AS reading_count, count(*) FILTER (is_lost) AS lost_count,
    lost_count / reading_count AS lost_share
FROM readings GROUP BY allowed_hours"""

FEATURE_KEY_VIOLATIONS_SQL = f"""WITH spans AS MATERIALIZED ({FAILURE_SPANS_SQL})
SELECT turbine_id, hour_start, if(turbine_id IS NULL, 'null_key', 'repeated_key') AS violation, row_count,
    (SELECT count(*) FROM spans f
        WHERE f.turbine_id = k.turbine_id AND hour_start BETWEEN span_start AND span_end) AS failure_matches,
    (SELECT count(*) FROM turbine_metadata m WHERE m.turbine_id = k.turbine_id) AS metadata_matches
FROM (SELECT turbine_id, hour_start, count(*) AS row_count FROM ({FAILURE_BASE_TABLE_SQL}) GROUP BY ALL) k
WHERE turbine_id IS NULL OR row_count > 1"""

_POSITIVE_HOURS = ", ".join(
    f"""count(hour_start) FILTER (hour_start >= failure_ts - INTERVAL {hours} HOUR AND hour_start < failure_ts)
    AS positive_hours_{hours}h"""
    for hours in HORIZON_HOURS
)

FAILURE_LABEL_COVERAGE_SQL = f"""WITH spans AS MATERIALIZED ({FAILURE_SPANS_SQL}),
failures AS (SELECT turbine_id, failure_ts, count(*) AS record_count FROM spans WHERE turbine_id NOTNULL GROUP BY ALL),
matches AS (
    SELECT DISTINCT turbine_id, failure_ts, hour_start FROM ({HOURLY_ROLLUP_SQL}) JOIN spans USING (turbine_id)
    WHERE hour_start BETWEEN span_start AND span_end)
SELECT turbine_id, failure_ts, record_count, count(hour_start) AS matched_hours, {_POSITIVE_HOURS},
    count(hour_start) FILTER (hour_start >= failure_ts) AS down_hours
FROM failures LEFT JOIN matches USING (turbine_id, failure_ts) GROUP BY turbine_id, failure_ts, record_count"""

FAILURE_SENSOR_SIGNATURE_SQL = f"""SELECT failure_type, phase, count(*) AS reading_count,
    {", ".join(f"avg({sensor}) AS {sensor}_mean" for sensor in TRACKED_SENSORS)}
FROM (SELECT DISTINCT r.*, failure_type,
        CASE WHEN failure_ts IS NULL THEN 'normal' WHEN event_ts >= failure_ts THEN 'down'
        WHEN event_ts >= failure_ts - INTERVAL 24 HOUR THEN 'last_24h' ELSE 'early' END AS phase
    FROM ({CLEAN_READINGS_SQL}) r
    LEFT JOIN ({FAILURE_SPANS_SQL}) f ON r.turbine_id = f.turbine_id AND event_ts BETWEEN span_start AND span_end)
GROUP BY ALL"""

FEATURES_BEFORE_FAILURE_SQL = f"""WITH probes AS (
    SELECT *, unnest({list(HORIZON_HOURS)}) AS lead_hours
    FROM (SELECT DISTINCT turbine_id, failure_ts FROM ({CLEAN_FAILURES_SQL})))
SELECT p.*, f.* EXCLUDE (turbine_id) FROM probes p ASOF JOIN ({rolling_features_sql(HOURLY_ROLLUP_SQL)}) f
    ON p.turbine_id = f.turbine_id AND p.failure_ts - to_hours(p.lead_hours) >= f.hour_start"""

# Pad with null-valued rows so every feature/horizon pair appears even if the training set is empty.
FEATURE_LABEL_CORRELATION_SQL = f"""WITH training AS (
    FROM ({HORIZON_TRAINING_TABLES_SQL}) WHERE {IS_TRAIN}
    UNION ALL BY NAME SELECT unnest({list(HORIZON_HOURS)}) AS horizon_hours)
SELECT feature_name, horizon_hours, count(x) AS pair_count, {pearson_sql("x", "label")} AS correlation
FROM ({unpivot_sql("training", list(FEATURES), "DOUBLE", "feature_name")}) GROUP BY ALL"""

_PERIOD_STATISTICS = ", ".join(
    f"{aggregate}(x) FILTER ({condition}) AS {period}_{name}"
    for period, condition in (("train", IS_TRAIN), ("test", IS_TEST))
    for name, aggregate in (
        ("count", "count"),
        ("mean", "avg"),
        ("stddev", "stddev_samp"),
    )
)

FEATURE_DRIFT_SQL = f"""
SELECT feature_name, {_PERIOD_STATISTICS}, (test_mean - train_mean) / nullif(train_stddev, 0) AS shift
FROM ({unpivot_sql(f"({rolling_features_sql(HOURLY_ROLLUP_SQL)})", list(FEATURES), "DOUBLE", "feature_name")})
GROUP BY feature_name"""

POWER_CURVE_BY_MODEL_SQL = f"""SELECT manufacturer, model, 0.5 * floor(wind_speed_m_s_avg / 0.5) AS wind_from,
    count(*) AS hour_count, count(DISTINCT turbine_id) AS turbine_count, avg(power_kw_avg) AS power_kw_mean,
    stddev_samp(power_kw_avg) AS power_kw_stddev
FROM ({HOURLY_ROLLUP_SQL})
JOIN (SELECT DISTINCT turbine_id, manufacturer, model FROM turbine_metadata) USING (turbine_id)
WHERE isfinite(wind_speed_m_s_avg) AND isfinite(power_kw_avg) AND curtailment_flag_sum = 0 AND shutdown_flag_sum = 0
GROUP BY ALL"""

DAILY_FLEET_PRODUCTION_SQL = f"""WITH places AS (
    FROM turbine_metadata QUALIFY row_number() OVER (
        PARTITION BY turbine_id ORDER BY created_at DESC NULLS LAST, country NULLS LAST, state NULLS LAST) = 1)
SELECT country, state, hour_start::DATE AS production_date, count(DISTINCT turbine_id) AS turbine_count,
    count(*) AS hour_count, sum(energy_kwh_sum) AS energy_kwh,
    count(*) FILTER (curtailment_flag_sum > 0) AS curtailed_hours,
    count(*) FILTER (shutdown_flag_sum > 0) AS shutdown_hours
FROM ({HOURLY_ROLLUP_SQL}) LEFT JOIN places USING (turbine_id) GROUP BY ALL"""

OUTAGE_ENERGY_LOSS_SQL = f"""
WITH spans AS MATERIALIZED (FROM ({FAILURE_SPANS_SQL}) WHERE turbine_id IS NOT NULL AND failure_ts < span_end),
openings AS (
    SELECT DISTINCT turbine_id, failure_ts AS outage_start FROM spans s WHERE NOT EXISTS (
        FROM spans o WHERE o.turbine_id = s.turbine_id AND o.failure_ts < s.failure_ts AND o.span_end >= s.failure_ts)),
outages AS (
    SELECT s.turbine_id, outage_start, max(span_end) AS outage_end, count(DISTINCT failure_ts) AS failure_count,
        epoch(outage_end - outage_start) / 3600 AS down_hours,
        epoch(outage_start - lag(outage_end) OVER (PARTITION BY s.turbine_id ORDER BY outage_start)) / 3600 AS up_hours
    FROM spans s ASOF JOIN openings o ON s.turbine_id = o.turbine_id AND failure_ts >= outage_start GROUP BY 1, 2),
hours AS (
    SELECT turbine_id, hour_start,
        avg(energy_kwh_sum) FILTER (curtailment_flag_sum = 0 AND shutdown_flag_sum = 0)
            OVER (PARTITION BY turbine_id, floor(wind_speed_m_s_avg / 0.5)) - energy_kwh_sum AS lost
    FROM ({HOURLY_ROLLUP_SQL}) WHERE isfinite(wind_speed_m_s_avg) AND isfinite(energy_kwh_sum))
SELECT o.*, count(lost) AS estimated_hours, sum(lost) AS lost_kwh
FROM outages o LEFT JOIN hours h
    ON h.turbine_id = o.turbine_id AND hour_start >= outage_start AND hour_start < outage_end
GROUP BY ALL"""
