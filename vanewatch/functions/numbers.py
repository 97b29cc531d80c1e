"""Numeric expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of at least this magnitude are already integers and may overflow the bigint that floor() returns.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def is_number(column: str | Column) -> Column:
    """Return true if the value is neither null nor NaN."""
    return F.isnotnull(column) & ~F.isnan(column)


def is_finite(column: str | Column) -> Column:
    """Return true if the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(column) < math.inf


def floor_to(column: str, step: float) -> Column:
    """Round the value down to the nearest multiple of ``step``."""
    scaled = F.col(column) / step
    return (
        F.when(
            F.abs(scaled) < _DOUBLE_INTEGER_THRESHOLD, F.floor(scaled).cast("double")
        ).otherwise(scaled)
        * step
    )


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
