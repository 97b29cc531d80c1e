"""Interval joins and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions.times import period_number

BUCKET_WIDTH = timedelta(days=7)
NUM_BUCKETS = 512


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping one copy of the join keys."""
    aliases = {key: f"_right_{idx}" for idx, key in enumerate(keys)}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    how: str = "inner",
    *,
    start: str = "span_start",
    end: str = "span_end",
    merge_overlaps: bool = False,
    slot_width: timedelta = BUCKET_WIDTH,
    slot_count: int = NUM_BUCKETS,
) -> DataFrame:
    """Join points to intervals on ``key`` and ``start <= time_col <= end``, dropping both bound columns.

    ``how`` is inner, left, semi or anti. Null keys, null bounds and inverted intervals never match. With
    ``merge_overlaps``, intervals that are equal in all other columns are merged and match a point only once.

    Time is bucketed by ``slot_width`` and the bucket is added to the join key. This distributes hot keys
    across tasks and compares each point only with nearby intervals. Bucket IDs wrap modulo ``slot_count``,
    which bounds row replication even for an interval ending in the year 9999.
    """
    start_bucket = period_number(start, slot_width)
    end_bucket = period_number(end, slot_width)
    valid_df = intervals.filter(
        F.col(key).isNotNull() & (F.col(start) <= F.col(end))
    ).withColumnRenamed(key, "_span_key")
    bucketed_df = (
        (valid_df.distinct() if merge_overlaps else valid_df)
        .withColumn(
            "_slot",
            F.explode(
                F.sequence(
                    start_bucket, F.least(end_bucket, start_bucket + (slot_count - 1))
                )
            ),
        )
        .withColumn("_slot", F.pmod("_slot", F.lit(slot_count)))
    )
    condition = [
        F.col(key) == F.col("_span_key"),
        F.pmod(period_number(time_col, slot_width), F.lit(slot_count))
        == F.col("_slot"),
        F.col(time_col).between(F.col(start), F.col(end)),
    ]
    if merge_overlaps:
        group_cols = [name for name in bucketed_df.columns if name not in (start, end)]
        preceding = (
            Window.partitionBy(*group_cols)
            .orderBy(start, end)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        bucketed_df = bucketed_df.withColumn("_covered", F.max(end).over(preceding))
        bucketed_df = bucketed_df.filter(
            F.isnull("_covered") | (F.col(end) > F.col("_covered"))
        )
        condition.append(F.isnull("_covered") | (F.col(time_col) > F.col("_covered")))
    return points.join(bucketed_df, condition, how).drop(
        "_span_key", "_slot", "_covered", start, end
    )
