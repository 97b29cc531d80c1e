"""Data quality rules, schema validation and key constraint checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.sql import aggregate_rows, literal, quoted

WARN = "warn"
DROP = "drop"


class TableValidationError(ValueError):
    """Raised when a table violates its declared schema or key constraint."""


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate that rows should satisfy. Failing rows are counted, then kept or dropped per ``on_failure``."""

    name: str
    condition: str
    on_failure: str = WARN

    def __post_init__(self) -> None:
        if self.on_failure not in (WARN, DROP):
            raise ValueError(
                f"on_failure of rule {self.name!r} must be {WARN!r} or {DROP!r}"
            )

    @property
    def passed(self) -> str:
        """A SQL expression that is true when the condition holds, and false when it is false or null."""
        return f"(({self.condition}) IS TRUE)"


def passes_drop_rules(rules: Sequence[QualityRule]) -> Column:
    """Return a predicate that is true for rows passing every ``DROP`` rule."""
    conditions = [rule.passed for rule in rules if rule.on_failure == DROP]
    return F.expr(" AND ".join(conditions) or "true")


def build_quality_report(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return checked, passed and failed row counts per rule, evaluating all rules on all rows in one scan."""
    rule_exprs = [
        f"""struct({literal(rule.name)} AS rule_name, '{rule.on_failure}' AS on_failure, count(*) AS checked_count,
        count_if({rule.passed}) AS passed_count, count_if(NOT {rule.passed}) AS failed_count)"""
        for rule in rules
    ]
    return aggregate_rows(rows, rule_exprs)


def classify_key_violation(keys: Sequence[str], count_col: str) -> Column:
    """Classify a key as ``'null_key'``, ``'repeated_key'`` or null (valid), given its row count in ``count_col``."""
    has_null_key = F.expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys))
    return F.when(has_null_key, "null_key").when(F.col(count_col) > 1, "repeated_key")


def find_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain nulls or are duplicated, with their ``row_count`` and ``violation``."""
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts_df.withColumn(
        "violation", classify_key_violation(keys, "row_count")
    ).filter("violation IS NOT NULL")


def check_key(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`TableValidationError` unless ``keys`` form a unique, non-null key."""
    examples = find_key_violations(rows, keys).select(F.to_json(F.struct("*"))).take(3)
    if examples:
        raise TableValidationError(
            f"key {tuple(keys)} is broken, for example by {[row[0] for row in examples]}"
        )


def validate_schema(rows: DataFrame, expected_schema: Mapping[str, str]) -> None:
    """Raise :class:`TableValidationError` unless column names, types and order exactly match ``expected_schema``."""
    for actual, expected in zip_longest(rows.dtypes, expected_schema.items()):
        if actual != expected:
            raise TableValidationError(f"expected column {expected}, found {actual}")
