"""Parse landing files into typed records, rescue mismatched values, and infer column types."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.sql import array_of, literal, quoted
from vanewatch.sources.formats import CSV_LINES, LineFormat

WHOLE_LINE_KEY = "*"


@dataclass(frozen=True)
class FieldColumn:
    """Mapping from the source field ``key`` to the typed output column ``name``."""

    name: str
    key: str
    data_type: str


def parse_typed_records(
    lines_df: DataFrame, line_format: LineFormat, fields: Mapping[str, str]
) -> DataFrame:
    """Parse ``lines_df`` into records with a typed column for each of the declared ``fields``.

    A value with a mismatched type becomes null and is recorded in ``rescued`` with its ``column_name``,
    ``found_type`` and ``text``; a malformed line is rescued in full. ``valid_schema`` is true when
    ``rescued`` is empty. Undeclared keys do not affect it.
    """
    malformed_entry = _rescue_entry_sql(
        literal(WHOLE_LINE_KEY), "'broken'", "line_text"
    )
    records_df = line_format.records(lines_df).selectExpr(
        "*", f"if(intact, array(), array({malformed_entry})) AS rescued"
    )
    columns = [FieldColumn(name, name, data_type) for name, data_type in fields.items()]
    return with_field_columns(records_df, line_format, columns).selectExpr(
        "*", "size(rescued) = 0 AS valid_schema"
    )


def select_plain_records(lines_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select the :func:`parse_typed_records` columns for lines already parsed by ``LineFormat.with_plain_values``."""
    field_refs = {
        name: f"plain.{quoted(name)}"
        for name in lines_df.schema["plain"].dataType.names
    }
    # Adding zero normalizes -0.0 to 0.0, matching parse_typed_records.
    columns = [
        f"cast({field_refs.get(name, 'NULL')} AS {data_type}){' + 0D' if data_type == 'double' else ''} AS {quoted(name)}"
        for name, data_type in fields.items()
    ]
    plain_df = lines_df.filter("plain IS NOT NULL")
    return plain_df.selectExpr(
        "* EXCEPT (plain)", "array() AS rescued", *columns, "true AS valid_schema"
    )


def with_field_columns(
    records_df: DataFrame, line_format: LineFormat, columns: Sequence[FieldColumn]
) -> DataFrame:
    """Add the typed ``columns`` and append values with mismatched types to ``rescued``."""
    if not columns:
        return records_df
    raw_exprs = []
    typed_exprs = []
    mismatch_conditions = []
    rescued_keys = []
    for index, column in enumerate(columns):
        value = f"_found_{index}"
        key = literal(column.key)
        matches_type = line_format.fits(value, column.data_type)
        converted = line_format.convert(value, column.data_type)
        is_mismatch = f"(_typed_{index} IS NULL AND {line_format.is_filled(value)})"
        raw_exprs.append(
            f"get(field_values, int(array_position(field_names, {key})) - 1) AS {value}"
        )
        typed_exprs.append(f"if({matches_type}, {converted}, NULL) AS _typed_{index}")
        mismatch_conditions.append(is_mismatch)
        rescued_keys.append(f"if({is_mismatch}, {key}, NULL)")
    rescued_sql = _append_rescued_sql(
        line_format, f"array_compact({array_of(rescued_keys)})"
    )
    return (
        records_df.selectExpr("*", *raw_exprs)
        .selectExpr("*", *typed_exprs)
        .withColumn(
            "rescued",
            F.expr(f"if({' OR '.join(mismatch_conditions)}, {rescued_sql}, rescued)"),
        )
        .drop(*[f"_found_{index}" for index in range(len(columns))])
        .withColumnsRenamed(
            {f"_typed_{index}": column.name for index, column in enumerate(columns)}
        )
    )


def drop_fields(records_df: DataFrame, keys: Collection[str]) -> DataFrame:
    """Remove the entries for ``keys`` from ``field_names`` and ``field_values``."""
    predicate = f"(item, place) -> NOT {_is_in_sql('get(field_names, place)', keys)}"
    return records_df.withColumns(
        {
            name: F.expr(f"filter({name}, {predicate})")
            for name in ("field_names", "field_values")
        }
    )


def infer_types(
    records_df: DataFrame, line_format: LineFormat, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each key's ``inferred_type`` and its present and populated record counts, grouped by ``group_cols``.

    Uses the narrowest type compatible with all values. Keys with mixed types or no values fall back to string.
    """
    fields_df = (
        records_df.selectExpr(
            *group_cols,
            "field_names",
            "field_values",
            "posexplode(field_names) AS (place, column_name)",
        )
        .filter("array_position(field_names, column_name) = place + 1")
        .selectExpr(*group_cols, "column_name", "get(field_values, place) AS value")
    )
    is_filled = line_format.is_filled("value")
    type_cases = " ".join(
        f"WHEN bool_and({line_format.fits('value', storage_type)}) FILTER (WHERE {is_filled}) THEN '{name}'"
        for name, storage_type in line_format.inferable.items()
    )
    return fields_df.groupBy(*group_cols, "column_name").agg(
        F.expr(f"CASE {type_cases} ELSE 'string' END AS inferred_type"),
        F.expr("count(*) AS present_count"),
        F.expr(f"count_if({is_filled}) AS filled_count"),
    )


def infer_csv_types(lines_df: DataFrame) -> DataFrame:
    """Run :func:`infer_types` for all CSV header columns, adding ``file_count``, the number of headers with each."""
    header_columns_df = CSV_LINES.headers(lines_df).selectExpr(
        "explode(array_distinct(field_names)) AS column_name"
    )
    file_counts_df = header_columns_df.groupBy("column_name").agg(
        F.count("*").alias("file_count")
    )
    types_df = infer_types(CSV_LINES.records(lines_df), CSV_LINES)
    header_only_defaults = {
        "inferred_type": "string",
        "present_count": 0,
        "filled_count": 0,
    }
    return file_counts_df.join(types_df, "column_name", "left").fillna(
        header_only_defaults
    )


def apply_hints(inferred_df: DataFrame, hints: Mapping[str, str]) -> DataFrame:
    """Add ``data_type``, using the schema hint if there is one and the inferred type otherwise."""
    hint_exprs = [
        f"if(column_name = {literal(name)}, {literal(data_type)}, NULL)"
        for name, data_type in hints.items()
    ]
    data_type = f"coalesce({', '.join([*hint_exprs, 'inferred_type'])})"
    return inferred_df.selectExpr(
        "*",
        f"{data_type} AS data_type",
        f"{_is_in_sql('column_name', hints)} AS hinted",
    )


def _append_rescued_sql(line_format: LineFormat, keys: str) -> str:
    """Build SQL that appends an entry to ``rescued`` for each of ``keys``, using the first value of a duplicate key."""
    value = "get(field_values, int(array_position(field_names, name)) - 1)"
    entry = _rescue_entry_sql("name", line_format.kind(value), line_format.text(value))
    return f"concat(rescued, transform({keys}, name -> {entry}))"


def _rescue_entry_sql(name: str, found_type: str, text: str) -> str:
    return f"named_struct('column_name', {name}, 'found_type', {found_type}, 'text', {text})"


def _is_in_sql(expr: str, keys: Collection[str]) -> str:
    return f"({expr} IN ({', '.join(map(literal, keys))}))" if keys else "false"
