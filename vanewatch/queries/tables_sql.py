"""The clean, hourly, joined and labeled tables in DuckDB SQL."""

from __future__ import annotations

from vanewatch.plans.tables import HOURLY_FIELDS
from vanewatch.schemas import ATTRIBUTE_FIELDS, FAILURE_FIELDS, HORIZON_HOURS, SENSORS

RESTART_TIMESTAMP = "TIMESTAMP '2023-07-01'"
SENSOR_ORDER = ", ".join(f"{sensor} NULLS FIRST" for sensor in SENSORS)

_TIMESTAMP_PATTERN = (
    r"^\s*(\d{4})(?:-(\d\d)(?:-(\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?"
    r"(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?)?)?)?\s*$"
)


def instant(column: str) -> str:
    """Return SQL that parses an ISO 8601 string into a UTC timestamp, or null if it is invalid."""
    group_names = (
        "['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_mi']"
    )
    return f"""list_transform([regexp_extract({column}, '{_TIMESTAMP_PATTERN}', {group_names})], lambda p:
        try_cast(p.y || '-' || coalesce(nullif(p.mo, ''), '01') || '-' || coalesce(nullif(p.d, ''), '01') AS TIMESTAMP)
        + to_hours(('0' || p.h)::INT) + to_minutes(('0' || p.mi)::INT) + to_seconds(('0' || p.s)::INT)
        + to_microseconds(rpad(p.fraction, 6, '0')::INT)
        - to_minutes(if(p.sign = '-', -1, 1) * (60 * ('0' || p.zone_h)::INT + ('0' || p.zone_mi)::INT)))[1]"""


def to_utc_sql(column: str) -> str:
    """Return SQL that converts a stored timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def deduplicate_readings_sql(
    readings_sql: str, order_by: str = f"arrived_at, {SENSOR_ORDER}"
) -> str:
    """Return SQL that deduplicates readings by turbine and event time, keeping the first by ``order_by``."""
    return f"""SELECT * FROM ({readings_sql})
    QUALIFY row_number() OVER (PARTITION BY turbine_id, event_ts ORDER BY {order_by}) = 1"""


def hourly_aggregation_sql(readings_sql: str) -> str:
    """Return SQL that aggregates clean readings by turbine and hour."""
    return f"""SELECT turbine_id, min(event_ts) AS hour_start, max(event_ts) AS hour_end,
        sum(energy_kwh) AS energy_kwh_sum,
        avg(COLUMNS('^(.*_temp_c|.*_rpm|power_kw|vibration_mm_s|wind_speed_m_s|.*_deg)$')) AS '\\1_avg',
        stddev_samp(power_kw) AS power_kw_stddev,
        sum(curtailment_flag)::BIGINT AS curtailment_flag_sum, sum(shutdown_flag)::BIGINT AS shutdown_flag_sum,
        count(*) AS record_count
    FROM ({readings_sql}) GROUP BY turbine_id, date_trunc('hour', event_ts)"""


def hourly_table_sql(readings_sql: str) -> str:
    """Return :func:`hourly_aggregation_sql` with the columns in table schema order."""
    return f"SELECT {', '.join(HOURLY_FIELDS)} FROM ({hourly_aggregation_sql(readings_sql)})"


def failure_spans_sql(failures_sql: str) -> str:
    """Return SQL that adds each clean failure's time span, from degradation start to failure end."""
    return f"""SELECT *, {instant("degradation_start_ts")} AS span_start, {instant("failure_timestamp_end")} AS span_end
    FROM ({failures_sql})"""


PARSED_READINGS_SQL = f"""SELECT * REPLACE ({to_utc_sql("arrived_at")} AS arrived_at), {instant("event_ts")} AS instant
FROM scada_readings"""

VALID_READINGS_SQL = f"""SELECT * EXCLUDE (instant) REPLACE (instant AS event_ts) FROM ({PARSED_READINGS_SQL})
WHERE energy_kwh IS NOT NULL AND instant IS NOT NULL"""

CLEAN_READINGS_SQL = deduplicate_readings_sql(VALID_READINGS_SQL)

REJECTED_READINGS_SQL = f"""SELECT * EXCLUDE (instant), CASE
    WHEN energy_kwh IS NULL THEN 'no_energy'
    WHEN instant IS NULL THEN 'bad_time'
    WHEN row_number() OVER (
        PARTITION BY turbine_id, instant, energy_kwh IS NULL ORDER BY arrived_at, {SENSOR_ORDER}, event_ts) > 1
    THEN 'duplicate' END AS reason
FROM ({PARSED_READINGS_SQL}) QUALIFY reason IS NOT NULL"""

HOURLY_ROLLUP_SQL = hourly_table_sql(CLEAN_READINGS_SQL)

PRE_RESTART_HOURLY_SQL = hourly_table_sql(
    deduplicate_readings_sql(
        f"SELECT * FROM ({VALID_READINGS_SQL}) WHERE arrived_at < {RESTART_TIMESTAMP}"
    )
)

HOURLY_UPSERT_SQL = f"""SELECT h.turbine_id, date_trunc('hour', h.hour_start) AS clock_hour, h.* EXCLUDE (turbine_id),
    CASE WHEN e.record_count IS NULL THEN 'inserted' WHEN h.record_count > e.record_count THEN 'updated'
    ELSE 'unchanged' END AS change_kind
FROM ({HOURLY_ROLLUP_SQL}) h LEFT JOIN ({PRE_RESTART_HOURLY_SQL}) e ON h.turbine_id IS NOT DISTINCT FROM e.turbine_id
    AND date_trunc('hour', h.hour_start) = date_trunc('hour', e.hour_start)"""

PARSED_FAILURES_SQL = f"""SELECT * REPLACE ({to_utc_sql("arrived_at")} AS arrived_at),
    {instant("failure_timestamp_start")} AS failure_ts
FROM failure_logs WHERE failure_ts IS NOT NULL"""

CLEAN_FAILURES_SQL = (
    f"SELECT {', '.join(FAILURE_FIELDS)}, failure_ts FROM ({PARSED_FAILURES_SQL})"
)

FAILURE_SPANS_SQL = failure_spans_sql(CLEAN_FAILURES_SQL)

CLEAN_METADATA_SQL = "SELECT * EXCLUDE (created_at) FROM turbine_metadata"

_BASE_JOIN = f"""
SELECT h.*, f.* EXCLUDE (turbine_id, failure_ts, span_start, span_end), m.* EXCLUDE (turbine_id), failure_ts
FROM ({HOURLY_ROLLUP_SQL}) h
LEFT JOIN ({FAILURE_SPANS_SQL}) f ON h.turbine_id = f.turbine_id AND hour_start BETWEEN span_start AND span_end
LEFT JOIN ({CLEAN_METADATA_SQL}) m ON h.turbine_id = m.turbine_id"""

FAILURE_BASE_TABLE_SQL = f"SELECT * EXCLUDE (failure_ts) FROM ({_BASE_JOIN})"

HORIZON_LABELS = ", ".join(
    f"if(hour_start >= failure_ts - INTERVAL {hours} HOUR AND hour_start < failure_ts, 1, 0) AS label_fail_{hours}h"
    for hours in HORIZON_HOURS
)
CAUSE_LABEL = """CASE failure_type WHEN 'gearbox' THEN 1 WHEN 'generator' THEN 2 WHEN 'rotor' THEN 3
    WHEN 'bearing' THEN 4 ELSE 0 END AS failure_cause_label"""

LABELED_TABLE_SQL = f"SELECT *, {HORIZON_LABELS}, {CAUSE_LABEL} FROM ({_BASE_JOIN})"

SNAPSHOT_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{dataset}' AS dataset, turbine_id, count(*) AS row_count,
        {" + ".join(f"count({column})" for column in columns)} AS filled_values,
        min({timestamp_expr}) AS first_ts, max({timestamp_expr}) AS last_ts, sum({measure_col}) AS total
    FROM ({table_sql}) GROUP BY turbine_id"""
    for dataset, table_sql, columns, timestamp_expr, measure_col in (
        (
            "metadata",
            CLEAN_METADATA_SQL,
            ATTRIBUTE_FIELDS,
            "NULL::TIMESTAMP",
            "rated_power_kw",
        ),
        ("hourly", HOURLY_ROLLUP_SQL, HOURLY_FIELDS, "hour_start", "energy_kwh_sum"),
        (
            "failures",
            CLEAN_FAILURES_SQL,
            [*FAILURE_FIELDS, "failure_ts"],
            "failure_ts",
            "downtime_hours",
        ),
    )
)
