"""Line formats of landing files: parsing lines into named fields and validating their types.

Spark's JSON and CSV readers coerce values leniently, drop unknown keys and map CSV fields by position.
These formats preserve every raw value, so that typing is strict and no data is lost.

Input DataFrames have the columns ``file_name``, ``line_no`` and ``line_text``. Methods with a ``value``
parameter accept and return SQL expressions.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.sql import to_ddl, literal, with_columns_once
from vanewatch.functions.times import parse_timestamp_sql
from vanewatch.operators.dedup import deduplicate

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

_NOT_BLANK = r"line_text RLIKE r'\S'"


class LineFormat(ABC):
    """A text format with one record per line."""

    # Candidate types for schema inference, narrowest first, mapped to their Spark storage types.
    inferable: dict[str, str]

    @abstractmethod
    def records(self, lines_df: DataFrame) -> DataFrame:
        """Parse record lines into ``field_names`` and ``field_values``, flagging well-formed ones as ``intact``."""

    @abstractmethod
    def is_filled(self, value: str) -> str:
        """Check that the value is present and is not the format's null value."""

    @abstractmethod
    def fits(self, value: str, data_type: str) -> str:
        """Check that a non-null value is compatible with the given Spark type."""

    @abstractmethod
    def kind(self, value: str) -> str:
        """Return the value's type name in the source format."""

    @abstractmethod
    def text(self, value: str) -> str:
        """Return the value as a string."""

    def convert(self, value: str, data_type: str) -> str:
        """Cast a compatible value to the given Spark type."""
        return f"try_cast({value} AS {data_type})"

    def with_plain_values(
        self, lines_df: DataFrame, fields: Mapping[str, str]
    ) -> DataFrame | None:
        """Apply fast-path parsing to lines whose syntax shows that they are well-formed and conform to ``fields``.

        Adds their typed values as the struct ``plain``, which is null for all other lines, and their undeclared
        keys as ``field_names`` and ``field_values``. Returns ``None`` if no fast path is available.
        """
        return None


class JsonLines(LineFormat):
    """One JSON object per line. Keys are matched exactly, and quoted numbers are treated as strings.

    The parser's only limit is a nesting depth of 1,000; a deeper line is treated as malformed and rescued in full.
    """

    inferable = {
        "bigint": "bigint",
        "double": "double",
        "boolean": "boolean",
        "array": "array<variant>",
        "struct": "map<string,variant>",
    }

    # Predicates on a value's variant type. String columns also accept integers, stored as their digits.
    # An integer that overflows bigint is held as digits in a binary value, a type that JSON never produces.
    _TYPE_TESTS = {
        "bigint": "{} = 'BIGINT'",
        "double": "left({}, 6) IN ('BIGINT', 'BINARY', 'DECIMA', 'DOUBLE')",
        "boolean": "{} = 'BOOLEAN'",
        "string": "{} IN ('STRING', 'BIGINT', 'BINARY')",
        "array<string>": "{} IN ('ARRAY<STRING>', 'ARRAY<VOID>')",
        "array<variant>": "startswith({}, 'ARRAY')",
        "map<string,variant>": "startswith({}, 'OBJECT')",
    }
    _STRICT = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxNumLen', '{0}',"
        " 'maxNestingDepth', '{0}')"
    )
    _STRING = r'"(?:[^"\\]++|\\.)*+"'
    _LONG_INTEGER_PART = r"[0-9](?<![0-9.].)[0-9]{18}"

    # Patterns for literals that are always valid for a type, and that Spark's typed reader casts as ``convert`` does.
    _PLAIN_INTEGER = r"0|-?[1-9][0-9]{0,17}+"
    _PLAIN = {
        "double": r"-?(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]{1,20}+)?+",
        "bigint": _PLAIN_INTEGER,
        "string": rf'"[^"\\\x00-\x1f]{{0,10000}}+"|{_PLAIN_INTEGER}',
        "boolean": "true|false",
    }

    def records(self, lines_df: DataFrame) -> DataFrame:
        # Most lines are parsed in a single pass. A variant cannot hold every JSON value, such as an object with
        # duplicate keys or a 40-digit integer, so the few remaining lines fall back to per-value parsing.
        variant_entries = self._entries("line_text", "variant", 200)
        single_pass_entries = (
            f"if(line_text RLIKE r'{self._LONG_INTEGER_PART}', NULL, {variant_entries})"
        )
        entries = F.expr(f"coalesce({single_pass_entries}, {self._entries_by_value()})")
        return with_columns_once(
            lines_df.filter(_NOT_BLANK), {"_entries": entries}
        ).selectExpr(
            "* EXCEPT (_entries)",
            # Reverse the entries so that the last value of a duplicate key takes precedence.
            "reverse(_entries.key) AS field_names",
            "reverse(_entries.value) AS field_values",
            "_entries IS NOT NULL AS intact",
        )

    def with_plain_values(
        self, lines_df: DataFrame, fields: Mapping[str, str]
    ) -> DataFrame | None:
        # One regex match and one typed parse are much faster than building a variant for each value.
        supported_fields = {
            name: data_type
            for name, data_type in fields.items()
            if data_type in self._PLAIN and re.fullmatch(r"\w+", name)
        }
        if not supported_fields:
            return None
        key_patterns = {
            data_type: "|".join(
                name for name in supported_fields if supported_fields[name] == data_type
            )
            for data_type in self._PLAIN
        }
        declared_pattern = "|".join(
            f'"(?:{names})": *+(?:{self._PLAIN[data_type]}|null)'
            for data_type, names in key_patterns.items()
            if names
        )
        known_keys_pattern = "|".join(map(re.escape, fields))
        value_pattern = "|".join(self._PLAIN.values())
        undeclared_pattern = rf'"(?!(?:{known_keys_pattern})")(\w{{1,200}}+)": *+({value_pattern}|null)(?=[,}}])'
        delimiter_pattern = r'(?:, *+(?=")|(?=\}))'
        # The capture group starts at the first undeclared key. On a match, it contains at least the closing brace.
        line_pattern = rf"^\{{(?:(?:{declared_pattern}){delimiter_pattern})*+((?:(?:{declared_pattern}|{undeclared_pattern}){delimiter_pattern})*+\}})[ \r]*+\z"
        names, values = (
            f"reverse(regexp_extract_all(_tail, {literal(undeclared_pattern)}, {group}))"
            for group in (1, 2)
        )
        matched_df = with_columns_once(
            lines_df, {"_tail": F.regexp_extract("line_text", line_pattern, 1)}
        )
        parsed = F.when(
            F.col("_tail") != "", F.from_json("line_text", to_ddl(supported_fields))
        )
        return with_columns_once(matched_df, {"plain": parsed}).selectExpr(
            "* EXCEPT (_tail)",
            f"{names} AS field_names",
            f"transform({values}, x -> parse_json(x)) AS field_values",
        )

    def _entries(self, line: str, value_type: str, limit: int) -> str:
        """Return SQL that parses a line into ordered key-value entries.

        The result is null unless the line is a single object with nesting depth and number lengths within ``limit``.
        """
        # The parser ignores trailing content, so append a sentinel that it only reaches if there is none.
        # The sentinel is the line's own hash, so the line cannot spoof it.
        sentinel = "string(xxhash64(line_text))"
        wrapped_line = f"""concat('[', {line}, ',{{"', {sentinel}, '":0}}]')"""
        parsed = f"from_json({wrapped_line}, 'array<map<string,{value_type}>>', {self._STRICT.format(limit)})"
        is_well_formed = (
            f"size(parsed) = 2 AND map_contains_key(get(parsed, 1), {sentinel})"
        )
        return f"transform(array({parsed}), parsed -> if({is_well_formed}, map_entries(get(parsed, 0)), NULL))[0]"

    def _entries_by_value(self) -> str:
        """Return SQL for variant entries like ``_entries``, converting each value separately from its text."""
        string_entries = self._entries("line_text", "string", 2**31 - 1)
        # Parsed as strings, "1" and 1 are identical. After masking string contents, only strings are empty.
        masked_entries = self._entries(
            f"""regexp_replace(line_text, r'{self._STRING}', '""')""",
            "string",
            2**31 - 1,
        )
        text_struct = "named_struct('text', entry.value)"
        value = f"""CASE
            WHEN shape.value = '' THEN cast(entry.value AS variant)
            WHEN entry.value RLIKE '^-?[0-9]+$' AND try_cast(entry.value AS bigint) IS NULL
                THEN cast(binary(entry.value) AS variant)
            WHEN try_parse_json(entry.value) IS NOT NULL THEN try_parse_json(entry.value)
            WHEN startswith(entry.value, '{{') THEN to_variant_object({text_struct})
            WHEN startswith(entry.value, '[') THEN to_variant_object(array({text_struct}))
            ELSE cast(try_cast(entry.value AS double) AS variant)
        END"""
        return f"zip_with({string_entries}, {masked_entries}, (entry, shape) -> named_struct('key', entry.key, 'value', {value}))"

    def convert(self, value: str, data_type: str) -> str:
        converted = super().convert(value, data_type)
        return (
            f"coalesce({converted}, try_cast({self.text(value)} AS double))"
            if data_type == "double"
            else converted
        )

    def is_filled(self, value: str) -> str:
        return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"

    def fits(self, value: str, data_type: str) -> str:
        return self._TYPE_TESTS[data_type].format(f"schema_of_variant({value})")

    def kind(self, value: str) -> str:
        return (
            f"decode(left(schema_of_variant({value}), 5),"
            " 'STRIN', 'string', 'BOOLE', 'boolean', 'ARRAY', 'array', 'OBJEC', 'object', 'number')"
        )

    def text(self, value: str) -> str:
        return f"cast({value} AS string)"


class CsvLines(LineFormat):
    """Comma-separated, optionally quoted fields, with names taken from each file's header."""

    inferable = {
        name: name for name in ("bigint", "double", "boolean", "date", "timestamp")
    }

    # Spark's casts also accept padding and words such as 'NaN' or 'yes', so validate against a pattern first.
    _LAYOUTS = {
        "bigint": r"[+-]?\d+",
        "double": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
        "boolean": r"(?i:true|false)",
        "date": r"\d{4}-\d\d-\d\d",
    }
    _FIELD = r'(?:"((?:[^"]++|"")*+)"|([^,]*+)),'

    def headers(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per file with its header line number (``header_no``) and ``field_names``."""
        headers_df = deduplicate(lines_df, ["file_name"], ["line_no"])
        return headers_df.select(
            "file_name",
            F.col("line_no").alias("header_no"),
            self._fields().alias("field_names"),
        )

    def records(self, lines_df: DataFrame) -> DataFrame:
        data_lines_df = (
            lines_df.filter(_NOT_BLANK)
            .join(self.headers(lines_df), "file_name")
            .filter("line_no > header_no")
        )
        parsed_df = with_columns_once(
            data_lines_df.drop("header_no"), {"field_values": self._fields()}
        )
        return parsed_df.selectExpr(
            "*", "size(field_values) = size(field_names) AS intact"
        )

    def is_filled(self, value: str) -> str:
        return f"coalesce({value} != '', false)"

    def fits(self, value: str, data_type: str) -> str:
        is_castable = f"{self.convert(value, data_type)} IS NOT NULL"
        pattern = self._LAYOUTS.get(data_type)
        return (
            rf"({value} RLIKE r'^{pattern}\z' AND {is_castable})"
            if pattern
            else is_castable
        )

    def kind(self, value: str) -> str:
        return "'string'"

    def text(self, value: str) -> str:
        return value

    def convert(self, value: str, data_type: str) -> str:
        if data_type == "string":
            return f"nullif({value}, '')"
        return (
            parse_timestamp_sql(value)
            if data_type == "timestamp"
            else super().convert(value, data_type)
        )

    def _fields(self) -> Column:
        """Split ``line_text`` into fields. Each matches the quoted or unquoted capture group; the other is empty."""
        line = r"concat(regexp_replace(line_text, r'\r\z', ''), ',')"
        quoted_values, unquoted_values = (
            f"regexp_extract_all({line}, r'{self._FIELD}', {group})" for group in (1, 2)
        )
        return F.expr(
            f"""zip_with({quoted_values}, {unquoted_values}, (q, b) -> concat(replace(q, '""', '"'), b))"""
        )


JSON_LINES = JsonLines()
CSV_LINES = CsvLines()
