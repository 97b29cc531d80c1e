"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vanewatch.functions.sql import to_ddl
from vanewatch.schemas import FAILURE_FIELDS, METADATA_FIELDS, READING_FIELDS
from vanewatch.sources.formats import LINE_SCHEMA
from vanewatch.sources.storage import create_local_dataframe

TOLERANCE = 1e-9
BASE_TIME = datetime(2023, 6, 20, tzinfo=UTC)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(hours=hours)


def timestamp_string_at(hours: float) -> str:
    """Format ``at(hours)`` as a timestamp string without a UTC offset."""
    return at(hours).replace(tzinfo=None).isoformat(" ")


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def reading(hours: float, turbine: str | None = "A", **values) -> dict:
    """Build a raw reading with 1 kWh of energy and no arrival delay, unless overridden by ``values``."""
    return {
        "turbine_id": turbine,
        "event_ts": timestamp_string_at(hours),
        "energy_kwh": 1.0,
        "arrived_at": at(hours),
        **values,
    }


def failure(
    degradation_hour: float,
    start_hour: float,
    end_hour: float,
    turbine: str | None = "A",
    **values,
) -> dict:
    """Build a raw gearbox failure record, with timestamps given as hours after ``BASE_TIME``."""
    timestamps = {
        "degradation_start_ts": timestamp_string_at(degradation_hour),
        "failure_timestamp_start": timestamp_string_at(start_hour),
        "failure_timestamp_end": timestamp_string_at(end_hour),
    }
    return {
        "turbine_id": turbine,
        "failure_id": "F1",
        "failure_type": "gearbox",
        **timestamps,
        **values,
    }


def raw_readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw readings. Missing fields are null."""
    return create_local_dataframe(
        spark, list(rows), f"{to_ddl(READING_FIELDS)}, arrived_at timestamp"
    )


def raw_failures(
    spark: SparkSession, rows: Iterable[dict], include_arrival: bool = False
) -> DataFrame:
    """Create a DataFrame of raw failure records, with an ``arrived_at`` column if ``include_arrival`` is set."""
    return create_local_dataframe(
        spark,
        list(rows),
        to_ddl(FAILURE_FIELDS) + ", arrived_at timestamp" * include_arrival,
    )


def register(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of turbine metadata."""
    return create_local_dataframe(spark, list(rows), to_ddl(METADATA_FIELDS))


def create_lines_df(spark: SparkSession, **files: list[str]) -> DataFrame:
    """Create a DataFrame with one row per line of each file, numbered from 1."""
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, LINE_SCHEMA, rows)


def write_archive(output_dir: Path, **tables: DataFrame) -> str:
    """Write each table to ``output_dir`` as Parquet and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def write_landing_file(path: Path, lines: Iterable[str | dict]) -> None:
    """Atomically write a landing file, serialising dictionaries as JSON without ``arrived_at``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialised_lines = [
        (
            line
            if isinstance(line, str)
            else json.dumps({key: line[key] for key in line if key != "arrived_at"})
        )
        for line in lines
    ]
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text(
        "".join(f"{text}\n" for text in serialised_lines), encoding="utf-8"
    )
    temp_path.rename(path)


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, optionally ordered by ``sort_columns``."""
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    columns = columns or tuple(df.columns)
    return [tuple(record.values()) for record in records(df.select(*columns), *columns)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within tolerance."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-12,
                atol=TOLERANCE,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, first {mismatches[:3]}"


def _normalise_table(arrow_table: pa.Table) -> pa.Table:
    """Convert timestamps to naive UTC and lists to strings, then sort by all columns, floating-point ones last."""
    columns = {}
    for name, column in zip(arrow_table.schema.names, arrow_table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_list(column.type):
            column = pa.array(
                [repr(items) for items in column.to_pylist()], pa.string()
            )
        columns[name] = column
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])


def get_compression_codecs(df: DataFrame) -> set[str]:
    """Infer compression codecs from the names of the DataFrame's Parquet input files."""
    return {path.split(".")[-2] for path in df.inputFiles()}


def write_random_parquet(spark: SparkSession, path: str) -> None:
    """Write about 48 MB of pseudorandom integers in column ``x`` across eight Parquet files."""
    spark.range(6_000_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS x"
    ).write.parquet(path)
