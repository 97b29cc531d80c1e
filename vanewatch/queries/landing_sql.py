"""DuckDB SQL equivalents of the jobs that process landing files."""

from __future__ import annotations

from collections.abc import Mapping

from vanewatch.queries.features_sql import feature_table_sql, with_target_array_sql
from vanewatch.queries.streams_sql import closed_hours_sql
from vanewatch.queries.tables_sql import (
    RESTART_TIMESTAMP,
    SENSOR_ORDER,
    deduplicate_readings_sql,
    hourly_table_sql,
    instant,
    to_utc_sql,
)
from vanewatch.schemas import (
    ATTRIBUTE_FIELDS,
    FAILURE_FIELDS,
    METADATA_FIELDS,
    READING_FIELDS,
)

_NOT_BLANK = r"regexp_matches(line_text, '\S')"
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_JSON_FEEDS = {
    "scada": ("scada_json_lines", READING_FIELDS),
    "failures": ("failure_json_lines", FAILURE_FIELDS),
}


def _json_lines(table: str) -> str:
    """Build a query that parses non-blank JSON lines; ``doc`` is null unless the line is a valid JSON object."""
    return f"""SELECT *, if(json_type(try_cast(line_text AS JSON)) = 'OBJECT', try_cast(line_text AS JSON), NULL) AS doc
    FROM {table} WHERE {_NOT_BLANK}"""


def _try_cast_json(value: str, data_type: str) -> str:
    """Build an expression that casts a JSON value to ``data_type``, or yields null on a type mismatch."""
    json_type = f"json_type({value})"
    text = f"json_extract_string({value}, '$')"
    if data_type == "array<string>":
        all_strings = f"list_has_all(['VARCHAR', 'NULL'], json_type({value}, '$[*]'))"
        return f"if({json_type} = 'ARRAY' AND {all_strings}, json_extract_string({value}, '$[*]'), NULL)"
    accepted_types = {
        "string": "'VARCHAR', 'BIGINT', 'UBIGINT'",
        "double": "'DOUBLE', 'BIGINT', 'UBIGINT'",
        "bigint": "'BIGINT', 'UBIGINT'",
        "boolean": "'BOOLEAN'",
    }
    return f"if({json_type} IN ({accepted_types[data_type]}), try_cast({text} AS {data_type}), NULL)"


def _json_records(table: str, fields: Mapping[str, str]) -> str:
    casts = ", ".join(
        f"""{_try_cast_json(f"(doc -> '{name}')", dtype)} AS {name}"""
        for name, dtype in fields.items()
    )
    mismatches = ", ".join(
        f"if({name} IS NULL AND json_type(doc, '{name}') != 'NULL', '{name}', NULL)"
        for name in fields
    )
    return f"""SELECT *, if(doc IS NULL, ['*'], list_filter([{mismatches}], lambda name: name IS NOT NULL)) AS misfits,
        len(misfits) = 0 AS valid_schema
    FROM (SELECT *, {casts} FROM ({_json_lines(table)}))"""


def _json_fields(records_sql: str) -> str:
    """Build a query that explodes each record into one row per top-level key, with its JSON type."""
    return f"""SELECT *, json_type(doc, '/' || replace(replace(column_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS column_name FROM ({records_sql}))"""


def _try_cast_csv(text: str, data_type: str) -> str:
    """Build an expression that casts a CSV field to ``data_type``, or yields null if it cannot be parsed."""
    if data_type == "timestamp":
        return instant(text)
    patterns = {
        "bigint": r"[+-]?\d+",
        "double": _DECIMAL,
        "boolean": "(?i)true|false",
        "date": r"\d{4}-\d\d-\d\d",
    }
    return f"if(regexp_full_match({text}, '{patterns.get(data_type, '(?s).+')}'), try_cast({text} AS {data_type}), NULL)"


_SCADA_RECORDS = _json_records(*_JSON_FEEDS["scada"])
_FAILURE_RECORDS = _json_records(*_JSON_FEEDS["failures"])

_CSV_LINES = f"""SELECT *, first_value(cells) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM (SELECT *, list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda cell: if(regexp_full_match(cell, '"(?:[^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM metadata_csv_lines)
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY is_header OR {_NOT_BLANK}"""

_CELLS = {name: f"cells[list_position(header, '{name}')]" for name in METADATA_FIELDS}
_METADATA_RECORDS = f"""SELECT
    {", ".join(f"{_try_cast_csv(_CELLS[name], dtype)} AS {name}" for name, dtype in METADATA_FIELDS.items())},
    len(cells) = len(header)
    AND {" AND ".join(f"({name} IS NOT NULL OR coalesce({cell}, '') = '')" for name, cell in _CELLS.items())}
    AS valid_schema
FROM ({_CSV_LINES}) WHERE NOT is_header"""

_STORED_READINGS = f"""SELECT * REPLACE ({instant("event_ts")} AS event_ts) FROM ({_SCADA_RECORDS})
WHERE energy_kwh IS NOT NULL"""

RAW_READINGS_SQL = (
    f"SELECT {', '.join(READING_FIELDS)}, valid_schema FROM ({_STORED_READINGS})"
)

RAW_FAILURES_SQL = f"""
SELECT {", ".join(FAILURE_FIELDS)}, {instant("failure_timestamp_start")} AS failure_ts, valid_schema
FROM ({_FAILURE_RECORDS})"""

RAW_METADATA_SQL = f"""SELECT {", ".join(ATTRIBUTE_FIELDS)}, created_at AS turbine_createdat, valid_schema
FROM ({_METADATA_RECORDS})"""

_SCADA_FILES = f"""SELECT file_name, if(min({to_utc_sql("arrived_at")}) < {RESTART_TIMESTAMP}, 1, 2) AS run_no,
    min({to_utc_sql("arrived_at")}) < {RESTART_TIMESTAMP} + INTERVAL 7 DAY AS before_compaction,
    row_number() OVER (ORDER BY min(arrived_at), file_name) - 1 AS place,
    2 * (place // 350) + (place % 350 >= 100)::INT AS delivery
FROM scada_json_lines GROUP BY file_name"""

# Per-file ingestion log. Excludes batch_no, which depends on file discovery order.
FILE_COUNTS_SQL = f"""SELECT file_name, run_no, count(*) AS record_count, count(energy_kwh) AS stored_count,
    count(*) - count(energy_kwh) AS dropped_count, count(energy_kwh) FILTER (NOT valid_schema) AS rescued_count
FROM ({_SCADA_RECORDS}) JOIN ({_SCADA_FILES}) USING (file_name) GROUP BY file_name, run_no"""

ADDED_COLUMNS_SQL = f"""
WITH kept AS MATERIALIZED (SELECT doc, run_no FROM ({_STORED_READINGS}) JOIN ({_SCADA_FILES}) USING (file_name))
SELECT column_name, min(run_no) AS added_in_run, count(*) FILTER (kind != 'NULL') AS filled_count,
    (SELECT count(*) FROM kept) - filled_count AS null_count
FROM ({_json_fields("FROM kept")}) WHERE column_name NOT IN {tuple(READING_FIELDS)} GROUP BY column_name"""

JSON_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, column_name, CASE
        WHEN '{source}' = 'scada' AND column_name = 'turbine_id' THEN 'string'
        WHEN bool_and(kind = 'NULL') THEN 'string'
        WHEN bool_and(kind = 'NULL' OR {_try_cast_json("(doc -> column_name)", "bigint")} IS NOT NULL) THEN 'bigint'
        WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
        WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
        WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'struct' ELSE 'string' END AS data_type,
        '{source}' = 'scada' AND column_name = 'turbine_id' AS hinted,
        count(*) AS present_count, count(*) FILTER (kind != 'NULL') AS filled_count
    FROM ({_json_fields(_json_lines(table))}) GROUP BY column_name"""
    for source, (table, _) in _JSON_FEEDS.items()
)

_CSV_TYPE_CASES = " ".join(
    f"WHEN count(cell) > 0 AND count({_try_cast_csv('cell', dtype)}) = count(cell) THEN '{dtype}'"
    for dtype in ("bigint", "double", "boolean", "date", "timestamp")
)

CSV_SCHEMA_SQL = f"""SELECT column_name, CASE {_CSV_TYPE_CASES} ELSE 'string' END AS inferred_type,
    if(column_name = 'turbine_id', 'string', inferred_type) AS data_type,
    count(DISTINCT file_name) AS file_count, count(cell) AS filled_count
FROM (SELECT file_name, column_name, if(is_header, NULL, nullif(written, '')) AS cell
    FROM (SELECT *, unnest(header) AS column_name, unnest(cells) AS written FROM ({_CSV_LINES})))
WHERE column_name IS NOT NULL GROUP BY column_name"""

RESCUED_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, file_name, line_no, column_name,
        CASE coalesce(json_type(doc, column_name), 'BROKEN') WHEN 'BROKEN' THEN 'broken' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS found_type, line_text
    FROM (SELECT *, unnest(misfits) AS column_name FROM ({records_sql}))"""
    for source, records_sql in (
        ("scada", _SCADA_RECORDS),
        ("failures", _FAILURE_RECORDS),
    )
)

QUALITY_RULE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, '{rule}' AS rule_name, '{action}' AS on_failure, count(*) AS checked_count,
        count(*) FILTER ({condition}) AS passed_count, checked_count - passed_count AS failed_count FROM ({records_sql})"""
    for source, records_sql, rule, condition, action in (
        ("scada", _SCADA_RECORDS, "valid_schema", "valid_schema", "warn"),
        ("scada", _SCADA_RECORDS, "valid_energy", "energy_kwh IS NOT NULL", "drop"),
        ("failures", _FAILURE_RECORDS, "valid_schema", "valid_schema", "warn"),
        ("metadata", _METADATA_RECORDS, "valid_schema", "valid_schema", "warn"),
    )
)

_READINGS_WITH_EVENT_TIME = f"FROM ({_STORED_READINGS}) WHERE event_ts IS NOT NULL"

FEATURES_FROM_FILES_SQL = with_target_array_sql(
    feature_table_sql(
        closed_hours_sql(
            hourly_table_sql(
                deduplicate_readings_sql(_READINGS_WITH_EVENT_TIME, SENSOR_ORDER)
            )
        ),
        f"FROM ({RAW_FAILURES_SQL}) WHERE failure_ts IS NOT NULL",
    )
)

HOURS_FROM_DELIVERIES_SQL = f"""
WITH delivered AS MATERIALIZED (FROM ({_READINGS_WITH_EVENT_TIME}) JOIN ({_SCADA_FILES}) USING (file_name)),
watermarks AS (
    SELECT delivery, max(max(event_ts)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark_ts
    FROM delivered GROUP BY delivery),
in_time AS (FROM delivered JOIN watermarks USING (delivery) WHERE coalesce(event_ts > watermark_ts, true))
{closed_hours_sql(hourly_table_sql(deduplicate_readings_sql("FROM in_time", f"delivery, {SENSOR_ORDER}")))}"""

_EXTRAS_NULLS_FIRST = """list_transform(extras, lambda e:
    (e.number_value IS NOT NULL OR e.text_value IS NOT NULL OR e.boolean_value IS NOT NULL, e))"""

ADDED_SENSOR_VALUES_SQL = f"""
WITH stored AS MATERIALIZED (FROM ({_STORED_READINGS}) JOIN ({_SCADA_FILES}) USING (file_name)),
added AS (
    SELECT list(DISTINCT column_name ORDER BY column_name) AS names
    FROM ({_json_fields("SELECT doc FROM stored")}) WHERE column_name NOT IN {tuple(READING_FIELDS)}),
in_time AS (
    SELECT *, list_transform(names, lambda name: struct_pack(
        column_name := name, number_value := {_try_cast_json("(doc -> name)", "double")},
        text_value := if(json_type(doc -> name) = 'VARCHAR', doc ->> name, NULL),
        boolean_value := {_try_cast_json("(doc -> name)", "boolean")})) AS extras
    FROM stored, added WHERE event_ts IS NOT NULL AND (run_no = 1
        OR coalesce(event_ts > (SELECT max(event_ts) FROM stored WHERE run_no = 1) - INTERVAL 2 HOUR, true)))
SELECT turbine_id, event_ts, column_name, stored_in_run, energy_kwh, number_value, text_value, boolean_value FROM (
    SELECT turbine_id, event_ts, run_no AS stored_in_run, energy_kwh, unnest(extras, recursive := true)
    FROM ({deduplicate_readings_sql("FROM in_time", f"run_no, {SENSOR_ORDER}, {_EXTRAS_NULLS_FIRST}")}))"""

# Compaction report. Excludes the file counts, which depend on how files are batched.
COMPACTED_ROW_COUNTS_SQL = f"""SELECT turbine_id, count(*) FILTER (before_compaction) AS compacted_rows,
    count(*) AS row_count, count(*) AS streamed_rows, sum(energy_kwh) AS energy_kwh_sum
FROM ({_STORED_READINGS}) JOIN ({_SCADA_FILES}) USING (file_name) GROUP BY turbine_id"""
