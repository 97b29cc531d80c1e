"""Tests for parsing, rescued data and type inference on landing files. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.support import create_lines_df, records, collect_sorted_tuples
from vanewatch.sources.formats import CSV_LINES, JSON_LINES
from vanewatch.sources.records import (
    apply_hints,
    infer_csv_types,
    infer_types,
    parse_typed_records,
)

JSON_FIELDS = {
    "id": "string",
    "x": "double",
    "n": "bigint",
    "ok": "boolean",
    "tags": "array<string>",
}
CSV_FIELDS = {"id": "string", "x": "double", "built": "date", "seen": "timestamp"}


def filled_values(lines_df, line_format, fields):
    """Parse the lines and return each record's non-null values and `valid_schema` flag."""
    rows = records(
        parse_typed_records(lines_df, line_format, fields).drop("field_values"),
        "file_name",
        "line_no",
    )
    return [
        (
            {name: row[name] for name in fields if row[name] is not None},
            row["valid_schema"],
        )
        for row in rows
    ]


def test_parses_json_values_matching_schema(spark):
    expected = {
        '{"id":"007","x":1,"n":-2}': {"id": "007", "x": 1, "n": -2},
        '{"ok":true,"tags":["a",null]}': {"ok": True, "tags": ["a", None]},
        ' {"id":70000016,"x":1e3,"tags":[]}\r': {
            "id": "70000016",
            "x": 1000,
            "tags": [],
        },
        '{"id":12345678901234567890123,"x":0.30000000000000004}': {
            "id": "12345678901234567890123",
            "x": 0.1 + 0.2,
        },
        '{"id":"","x":null,"X":"other case","new":{"a":1}}': {"id": ""},
        '{"id":" \\u00e9\\n"}': {"id": " é\n"},
        '{"x":1,"x":2}': {"x": 2},
        '{"x":"first","x":2}': {"x": 2},
        "{}": {},
    }
    actual = filled_values(
        create_lines_df(spark, f=[*expected, "", " \t"]), JSON_LINES, JSON_FIELDS
    )
    assert actual == [(values, True) for values in expected.values()]


def test_unknown_field_values_do_not_invalidate_record(spark):
    edge_cases = {
        "struct": '{"a":1,"a":2}',
        "double": "7" * 1200,
        "array": "[" * 990 + "]" * 990,
        "string": r'"12345678901234567890 \\\"q\\"',
    }
    known_fields = '"id":"1","x":1.5,"n":2,"ok":true,"tags":["a"],"nothing":null'
    lines_df = create_lines_df(
        spark,
        f=[
            f'{{"{type_name}":{value},{known_fields}}}'
            for type_name, value in edge_cases.items()
        ],
    )
    values = {"id": "1", "x": 1.5, "n": 2, "ok": True, "tags": ["a"]}
    assert filled_values(lines_df, JSON_LINES, JSON_FIELDS) == [(values, True)] * len(
        edge_cases
    )
    inferred_types = dict(
        collect_sorted_tuples(
            infer_types(JSON_LINES.records(lines_df), JSON_LINES),
            "column_name",
            "inferred_type",
        )
    )
    assert all(inferred_types[type_name] == type_name for type_name in edge_cases)


def test_large_numbers_are_valid_ids_only_as_integer_literals(spark):
    digits = "1234567890" * 4
    expected = {
        f'{{"id":{digits},"x":{digits}}}': ({"id": digits, "x": float(digits)}, True),
        '{"id":-9223372036854775808,"n":9223372036854775807}': (
            {"id": str(-(2**63)), "n": 2**63 - 1},
            True,
        ),
        '{"id":10000000000000000000.0,"x":10000000000000000000.0}': (
            {"x": 1e19},
            False,
        ),
        f'{{"id":"","x":"1","n":{digits}}}': ({"id": ""}, False),
    }
    assert filled_values(
        create_lines_df(spark, f=list(expected)), JSON_LINES, JSON_FIELDS
    ) == list(expected.values())


def test_rescues_only_last_value_of_duplicate_key(spark):
    parsed_df = parse_typed_records(
        create_lines_df(spark, f=['{"x":5,"x":"bad"}', '{"x":"a","x":"b"}']),
        JSON_LINES,
        JSON_FIELDS,
    )
    assert collect_sorted_tuples(parsed_df.select("line_no", F.inline("rescued"))) == [
        (1, "x", "string", "bad"),
        (2, "x", "string", "b"),
    ]


def test_rescues_json_values_with_type_mismatch(spark):
    lines = [
        '{"id":1.5,"x":"812.5","n":1.0}',
        '{"id":true,"x":[1],"ok":0}',
        '{"n":{"a":1},"tags":["a",1],"x":2}',
    ]
    parsed_df = parse_typed_records(
        create_lines_df(spark, f=lines), JSON_LINES, JSON_FIELDS
    )
    assert collect_sorted_tuples(
        parsed_df, "line_no", "id", "x", "n", "valid_schema"
    ) == [
        (1, None, None, None, False),
        (2, None, None, None, False),
        (3, None, 2.0, None, False),
    ]
    assert collect_sorted_tuples(parsed_df.select("line_no", F.inline("rescued"))) == [
        (1, "id", "number", "1.5"),
        (1, "n", "number", "1"),
        (1, "x", "string", "812.5"),
        (2, "id", "boolean", "true"),
        (2, "ok", "number", "0"),
        (2, "x", "array", "[1]"),
        (3, "n", "object", '{"a":1}'),
        (3, "tags", "array", '["a",1]'),
    ]


def test_single_type_mismatch_invalidates_record_and_preserves_other_fields(spark):
    invalid_values = {
        "x": ['"NaN"', '"Infinity"', '""', '"1"', "true", "[]", "{}"],
        "n": ['"1"', '""', "1.0", "1e2", "9223372036854775808"],
        "ok": ['"true"', '""', "1"],
        "tags": ['"a"', '""', "[1]", '[["a"]]', "{}"],
    }
    lines = [
        f'{{"{name}":{value},"id":"kept"}}'
        for name, values in invalid_values.items()
        for value in values
    ]
    assert filled_values(create_lines_df(spark, f=lines), JSON_LINES, JSON_FIELDS) == [
        ({"id": "kept"}, False)
    ] * len(lines)


def test_rescues_entire_line_if_not_a_single_json_object(spark):
    malformed_lines = [
        '{"x":1,"id":"cut',
        '{"x":1} and more',
        '{"x":1}{"x":2}',
        '{"x":1},{"x":2}]',
        '{"id":"2","x":1},{"end of line":0}] junk',
        '{"too_deep":' + "[" * 1500 + "]" * 1500 + "}",
        '[{"x":1}]',
        "{'x':1}",
        '{"x":NaN}',
        '{"x":1,}',
        "404",
        "null",
        "-- link reset --",
    ]
    parsed_df = parse_typed_records(
        create_lines_df(spark, f=malformed_lines), JSON_LINES, JSON_FIELDS
    )
    rescued = collect_sorted_tuples(
        parsed_df.select("line_no", "x", "valid_schema", F.inline("rescued"))
    )
    assert rescued == [
        (line_no, None, False, "*", "broken", text)
        for line_no, text in enumerate(malformed_lines, start=1)
    ]


def test_infers_narrowest_common_json_type(spark):
    lines = [
        '{"id":7,"whole":1,"mixed":1,"huge":1,"flag":true,"list":[],"nested":{},"text":1,"never":null}',
        '{"id":8,"whole":null,"mixed":2.0,"huge":9223372036854775808,"list":[1],"text":"1","Flag":0}',
        '{"ignored":1',
    ]
    inferred_df = infer_types(
        JSON_LINES.records(create_lines_df(spark, f=lines)), JSON_LINES
    )
    actual = collect_sorted_tuples(
        apply_hints(inferred_df, {"id": "string"}),
        "column_name",
        "data_type",
        "present_count",
        "filled_count",
    )
    assert actual == [
        ("Flag", "bigint", 1, 1),
        ("flag", "boolean", 1, 1),
        ("huge", "double", 2, 2),
        ("id", "string", 2, 2),
        ("list", "array", 2, 2),
        ("mixed", "double", 2, 2),
        ("nested", "struct", 1, 1),
        ("never", "string", 1, 0),
        ("text", "string", 2, 2),
        ("whole", "bigint", 2, 1),
    ]


def test_parses_csv_fields_using_per_file_header(spark):
    long_name = 'x"' * 20_000
    first_file = [
        "id,x,built,seen",
        '007,"-1.5",2020-02-29,2023-06-13T02:00:00+02:00\r',
        '"a, ""b""",,"",',
        "",
        '"' + long_name.replace('"', '""') + '",,,',
        "short,1",
        "long,1,,,surplus",
        'comma,"1,5",2021-02-29,yesterday',
        " padded , 1,,",
    ]
    second_file = ["new,x,id", "anything,NaN,z", ",.5,"]
    assert filled_values(
        create_lines_df(spark, a=first_file, b=second_file), CSV_LINES, CSV_FIELDS
    ) == [
        (
            {
                "id": "007",
                "x": -1.5,
                "built": date(2020, 2, 29),
                "seen": datetime(2023, 6, 13, tzinfo=UTC),
            },
            True,
        ),
        ({"id": 'a, "b"'}, True),
        ({"id": long_name}, True),
        ({"id": "short", "x": 1}, False),
        ({"id": "long", "x": 1}, False),
        ({"id": "comma"}, False),
        ({"id": " padded "}, False),
        ({"id": "z"}, False),
        ({"x": 0.5}, True),
    ]


def test_infers_csv_types_for_columns_in_all_headers(spark):
    files = {
        "a": [
            "n,x,flag,day,time,text",
            "+1,1,TRUE,2020-01-01,2020-01-01,1",
            "007,1.5,false,,2020-01-01 10:00, 2",
        ],
        "b": ["unused,n"],
    }
    inferred_df = infer_csv_types(create_lines_df(spark, **files))
    assert collect_sorted_tuples(
        inferred_df, "column_name", "inferred_type", "file_count", "filled_count"
    ) == [
        ("day", "date", 1, 1),
        ("flag", "boolean", 1, 2),
        ("n", "bigint", 2, 2),
        ("text", "string", 1, 2),
        ("time", "timestamp", 1, 2),
        ("unused", "string", 1, 0),
        ("x", "double", 1, 2),
    ]
