"""Deduplication by key. Null is treated as a regular key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so each task shuffles at most ``limit``
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def deduplicate(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def get_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the rows that :func:`deduplicate` drops.

    To avoid skew, keys are salted with the input partition ID and only each partition's top row is
    ranked globally. The remaining duplicates of a hot key stay as distributed as they were in the input.
    """
    window = Window.partitionBy(*keys, "_salt").orderBy(*order_by)
    salted_df = df.withColumn("_salt", F.spark_partition_id())
    top_unsalted_df = salted_df.withColumn(
        "_salt", F.when(F.row_number().over(window) > 1, F.col("_salt"))
    )
    is_duplicate = F.col("_salt").isNotNull() | (F.row_number().over(window) > 1)
    return (
        top_unsalted_df.withColumn("_lost", is_duplicate)
        .filter("_lost")
        .drop("_salt", "_lost")
    )
