"""Operators over keyed time series.

To avoid sorting an entire series in one task, each series is partitioned into time blocks, and each
block is padded with the few preceding rows that its results depend on.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vanewatch.functions.moments import trailing_moments
from vanewatch.functions.times import period_number
from vanewatch.operators.dedup import top_n_per_key

BLOCK_DURATION = timedelta(days=90)


def latest_n_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, n: int
) -> DataFrame:
    """Return the latest ``n`` rows for each key."""
    return top_n_per_key(df, keys, [F.desc(time_col)], n, "_age").drop("_age")


def compute_rolling_stats(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    frames: Sequence[int],
    *,
    name: str = "{column}_{statistic}_{frame}",
    history: DataFrame | None = None,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Replace ``columns`` with their per-key rolling mean and sample standard deviation for each size in ``frames``.

    Frames are row-based, include the current row and are shorter at the start of a series. Nulls count
    toward the frame size but are not aggregated; a mean needs one value and a standard deviation two.
    ``time_col`` must be non-null and unique per key. ``history`` supplies lookback rows that are not returned.

    Spark's sliding windows recompute the whole frame for every row. Merging partial moments over Arrow
    batches gives the same results at a cost that is logarithmic in the frame size.
    """
    flagged_df = df.withColumn("_wanted", F.lit(True))
    if history is not None:
        lookback_df = history.select(
            key, time_col, *columns, F.lit(False).alias("_wanted")
        )
        flagged_df = flagged_df.unionByName(lookback_df, allowMissingColumns=True)
    blocks_df = _split_into_overlapping_blocks(
        flagged_df, key, time_col, max(frames) - 1, block
    )

    passthrough_fields = [field for field in df.schema if field.name not in columns]
    output_cols = [
        name.format(column=column, statistic=statistic, frame=frame)
        for statistic in ("mean", "stddev")
        for column in columns
        for frame in frames
    ]
    compute = partial(
        trailing_moments,
        series=[key, "_block"],
        wanted="_wanted",
        columns=list(columns),
        frames=list(frames),
        kept=[field.name for field in passthrough_fields],
        names=output_cols,
    )
    schema = StructType(
        [
            *passthrough_fields,
            *(StructField(output_col, DoubleType()) for output_col in output_cols),
        ]
    )
    return (
        blocks_df.repartition(key, "_block")
        .sortWithinPartitions(key, "_block", time_col)
        .mapInArrow(compute, schema)
    )


def with_previous_time(
    df: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add the previous timestamp for the same key as ``output_col``, or null for the key's first row."""
    blocks_df = _split_into_overlapping_blocks(
        df.withColumn("_wanted", F.lit(True)), key, time_col, 1, block
    )
    previous_time = F.lag(time_col).over(
        Window.partitionBy(key, "_block").orderBy(time_col)
    )
    return (
        blocks_df.withColumn(output_col, previous_time)
        .filter("_wanted")
        .drop("_block", "_wanted")
    )


def with_time_as_of(
    left: DataFrame,
    right: DataFrame,
    key: str,
    as_of_col: str,
    time_col: str,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add to each ``left`` row the latest ``time_col`` in ``right`` for its key at or before ``as_of_col``.

    The lookback is unbounded, and unmatched rows are dropped. Join the result to ``right`` on ``key`` and
    ``time_col`` to complete an as-of join. The lookup itself shuffles only keys and timestamps from ``right``.
    """
    times_df = right.select(
        key, period_number(time_col, block).alias("_block"), time_col
    )
    probes_df = left.dropna(subset=[key, as_of_col]).withColumn(
        "_block", period_number(as_of_col, block)
    )

    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        times_df.unionByName(probes_df.select(key, "_block"), allowMissingColumns=True)
        .groupBy(key, "_block")
        .agg(F.max(time_col).alias(time_col))
        .withColumn(time_col, F.max(time_col).over(preceding_blocks))
    )
    # The default range frame includes rows whose timestamp equals the as-of time.
    as_of_window = Window.partitionBy(key, "_block").orderBy(
        F.coalesce(as_of_col, time_col)
    )
    matched_df = (
        probes_df.unionByName(
            times_df.unionByName(carry_forward_df), allowMissingColumns=True
        )
        .withColumn(time_col, F.max(time_col).over(as_of_window))
        .filter(F.col(as_of_col).isNotNull())
    )
    return matched_df.filter(F.col(time_col).isNotNull()).drop("_block")


def _split_into_overlapping_blocks(
    df: DataFrame, key: str, time_col: str, lookback: int, block: timedelta
) -> DataFrame:
    """Assign each row a ``_block`` and copy the preceding ``lookback`` rows into each block with ``_wanted`` false.

    Later blocks can only depend on a block's last ``lookback`` rows, so only those are sorted per key.
    Smaller blocks are included in full, so row offsets across them remain exact.
    """
    blocks_df = df.withColumn("_block", period_number(time_col, block))
    if lookback == 0:
        return blocks_df
    # Copy each row into every later block that contains one of its next ``lookback`` rows.
    following_rows = Window.partitionBy(key).orderBy(time_col).rowsBetween(1, lookback)
    overlap_df = (
        latest_n_per_key(blocks_df, [key, "_block"], time_col, lookback)
        .withColumn(
            "_needed_by",
            F.array_remove(
                F.collect_set("_block").over(following_rows), F.col("_block")
            ),
        )
        .withColumn("_block", F.explode("_needed_by"))
        .withColumn("_wanted", F.lit(False))
        .drop("_needed_by")
    )
    return blocks_df.unionByName(overlap_df)
