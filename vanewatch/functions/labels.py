"""Expressions for targets and predictions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vanewatch.functions.numbers import is_number
from vanewatch.functions.sql import literal, quoted
from vanewatch.functions.times import HOUR, to_micros


def starts_within(time_col: str, event_col: str, hours: int | str) -> Column:
    """Return 1 if ``event_col`` is after ``time_col`` by at most ``hours``, otherwise 0 (never null).

    ``hours`` can be a number or a column name.
    """
    micros_to_event = (
        f"unix_micros({quoted(event_col)}) - unix_micros({quoted(time_col)})"
    )
    horizon_micros = (
        f"{quoted(hours) if isinstance(hours, str) else hours} * {to_micros(HOUR)}L"
    )
    return F.expr(
        f"if({micros_to_event} > 0 AND {micros_to_event} <= {horizon_micros}, 1, 0)"
    )


def encode(column: str, codes: Mapping[str, int]) -> Column:
    """Label-encode a string column by exact match. Nulls and unknown categories map to 0."""
    entries = ", ".join(
        f"{literal(category)}, {code}" for category, code in codes.items()
    )
    return F.expr(f"coalesce(try_element_at(map({entries}), {quoted(column)}), 0)")


def predict_label(score_col: str) -> Column:
    """Return 1 if the score is above 0.5, otherwise 0. Null and NaN scores return null."""
    return F.when(is_number(score_col), (F.col(score_col) > 0.5).cast("int"))


def predict_label_at_threshold(score_col: str, threshold: float | Column) -> Column:
    """Return 1 if the score is at least ``threshold``, otherwise 0. Null inputs and NaN scores return null."""
    return F.when(is_number(score_col), (F.col(score_col) >= threshold).cast("int"))
