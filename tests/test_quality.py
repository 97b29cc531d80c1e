"""Tests for data quality rules and table validation."""

from __future__ import annotations

import pytest

from tests.support import table, collect_sorted_tuples
from vanewatch.operators import quality
from vanewatch.operators.quality import DROP, QualityRule, TableValidationError

RULES = [QualityRule("small", "x < 10"), QualityRule("positive", "x > 0", DROP)]


def test_null_condition_fails_and_only_drop_rules_filter_rows(spark):
    df = table(spark, "x int", [(1,), (50,), (-1,), (-2,), (None,)])
    assert collect_sorted_tuples(quality.build_quality_report(df, RULES)) == [
        ("positive", "drop", 5, 2, 3),
        ("small", "warn", 5, 3, 2),
    ]
    assert collect_sorted_tuples(df.filter(quality.passes_drop_rules(RULES))) == [
        (1,),
        (50,),
    ]


def test_reports_all_rules_for_empty_input(spark):
    assert collect_sorted_tuples(
        quality.build_quality_report(table(spark, "x int", []), RULES), "checked_count"
    ) == [(0,), (0,)]


def test_rejects_unknown_on_failure_action():
    with pytest.raises(ValueError, match="on_failure"):
        QualityRule("small", "x < 10", "ignore")


def test_detects_null_and_duplicate_keys(spark):
    df = table(
        spark, "k string, n int", [("a", 1), ("a", 1), ("a", 2), (None, 1), ("A", 1)]
    )
    assert collect_sorted_tuples(quality.find_key_violations(df, ["k", "n"])) == [
        (None, 1, 1, "null_key"),
        ("a", 1, 2, "repeated_key"),
    ]
    with pytest.raises(TableValidationError, match="repeated_key"):
        quality.check_key(df, ["k", "n"])
    quality.check_key(df.dropna().distinct(), ["k", "n"])


@pytest.mark.parametrize(
    "schema",
    ["k string", "k string, n bigint", "n int, k string", "k string, n int, more int"],
)
def test_rejects_schema_mismatch(spark, schema):
    with pytest.raises(TableValidationError):
        quality.validate_schema(table(spark, schema, []), {"k": "string", "n": "int"})
