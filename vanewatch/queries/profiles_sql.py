"""DuckDB SQL equivalents of the exact (non-approximate) profiling jobs."""

from __future__ import annotations

from vanewatch.plans.tables import HOURLY_FIELDS
from vanewatch.queries.tables_sql import FAILURE_BASE_TABLE_SQL
from vanewatch.schemas import ATTRIBUTE_FIELDS, FAILURE_FIELDS, SENSORS

_FIELDS = {**HOURLY_FIELDS, **FAILURE_FIELDS, **ATTRIBUTE_FIELDS}
_TYPE_CATEGORIES = {"double": "numeric", "bigint": "numeric", "string": "categorical"}
_NUMERIC_COLUMNS = sorted(
    name
    for name, data_type in _FIELDS.items()
    if _TYPE_CATEGORIES.get(data_type) == "numeric"
)
_STRING_COLUMNS = [name for name, data_type in _FIELDS.items() if data_type == "string"]
_BASE_CTE = f"WITH base AS MATERIALIZED ({FAILURE_BASE_TABLE_SQL})"


def pearson_sql(a: str, b: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; it is null if either input is constant over them."""
    has_variance = " AND ".join(
        f"min({x}) FILTER ({y} NOTNULL) < max({x}) FILTER ({y} NOTNULL)"
        for x, y in ((a, b), (b, a))
    )
    return f"if({has_variance}, corr({a}, {b}), NULL)"


def unpivot_sql(
    table: str,
    columns: list[str],
    data_type: str,
    name_col: str = "column_name",
    value_col: str = "x",
) -> str:
    """Build a query that unpivots ``columns`` into name/value rows, retaining the original columns."""
    values = ", ".join(f"{column}::{data_type}" for column in columns)
    return f"SELECT *, unnest({columns}) AS {name_col}, unnest([{values}]) AS {value_col} FROM {table}"


def _column_profile_sql(name: str, data_type: str) -> str:
    category = _TYPE_CATEGORIES.get(data_type, "other")
    numeric_expr = f"{name}::DOUBLE" if category == "numeric" else "NULL::DOUBLE"
    string_expr = name if category == "categorical" else "NULL::VARCHAR"
    return f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, '{category}' AS kind,
        count({name}) AS filled_count, count(*) - count({name}) AS null_count, avg({numeric_expr}) AS mean,
        stddev_samp({numeric_expr}) AS stddev, min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number,
        min({string_expr}) AS min_text, max({string_expr}) AS max_text FROM base"""


BASE_PROFILE_SQL = f"{_BASE_CTE} {' UNION ALL '.join(_column_profile_sql(*field) for field in _FIELDS.items())}"

VALUE_COUNTS_SQL = f"""{_BASE_CTE}
SELECT column_name, x AS column_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x NULLS FIRST) AS value_rank
FROM ({unpivot_sql("base", _STRING_COLUMNS, "VARCHAR")}) GROUP BY column_name, x"""

HISTOGRAMS_SQL = f"""{_BASE_CTE},
bounded AS (
    SELECT column_name, x, min(x) OVER (PARTITION BY column_name) AS lo, max(x) OVER (PARTITION BY column_name) AS hi
    FROM ({unpivot_sql("base", _NUMERIC_COLUMNS, "DOUBLE")}) WHERE isfinite(x)),
binned AS (SELECT *, if(lo = hi, 1, least(floor(20 * (x - lo) / (hi - lo) + 1e-9) + 1, 20))::INT AS bin_no FROM bounded)
SELECT column_name, bin_no, lo + (bin_no - 1) * (hi - lo) / 20 AS bin_low, lo + bin_no * (hi - lo) / 20 AS bin_high,
    count(*) AS row_count
FROM binned GROUP BY ALL"""

# Pad with an all-null row (including the zero column) so every column pair appears even if the table is empty.
_PADDED_BASE = "(SELECT *, 0 AS zero FROM base UNION ALL BY NAME SELECT NULL AS zero)"
_UNPIVOTED_BASE = (
    f"({unpivot_sql(_PADDED_BASE, _NUMERIC_COLUMNS, 'DOUBLE', 'column_a', 'a')})"
)
_COLUMN_PAIRS = unpivot_sql(
    _UNPIVOTED_BASE, _NUMERIC_COLUMNS, "DOUBLE", "column_b", "b"
)

PAIRWISE_CORRELATION_SQL = f"""{_BASE_CTE}
SELECT column_a, column_b, {pearson_sql("coalesce(a, zero)", "coalesce(b, zero)")} AS correlation
FROM ({_COLUMN_PAIRS}) WHERE column_a < column_b GROUP BY ALL"""

CORRELATION_MATRIX_SQL = f"""{_BASE_CTE}
SELECT column_a, column_b, count(a + b) AS pair_count, {pearson_sql("a", "b")} AS correlation
FROM ({_COLUMN_PAIRS}) WHERE column_a > column_b GROUP BY ALL"""

POWER_WIND_GRID_SQL = f"""SELECT 0.5 * floor(wind_speed_m_s_avg / 0.5) AS wind_from,
    100 * floor(power_kw_avg / 100) AS power_from, count(*) AS row_count
FROM ({FAILURE_BASE_TABLE_SQL}) WHERE isfinite(wind_speed_m_s_avg) AND isfinite(power_kw_avg) GROUP BY ALL"""

SENSOR_PROFILE_SQL = f"""SELECT turbine_id, sensor, count(x) AS filled_count, count(*) - count(x) AS null_count,
    avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM ({unpivot_sql("scada_readings", list(SENSORS), "DOUBLE", "sensor")}) GROUP BY ALL"""
