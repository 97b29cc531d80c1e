"""Cumulative sums and row numbers over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.operators.joins import null_safe_join
from vanewatch.sources.storage import materialize


def with_cumulative_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive cumulative sum) and ``<col>_total`` per group for each value column.

    ``order_by`` must be unique within a group. Rows are range-partitioned into roughly equal sizes,
    regardless of skew. Each partition is summed independently, then offset by the totals of the preceding
    partitions. The partitioned data is materialized because range bounds are sampled and both consumers
    must see the same bounds. The offsets are materialized so that the planner knows how small they are.
    """
    ranged_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        ranged_df.groupBy(*group_cols, "_range")
        .agg(*[F.sum(col).alias(col) for col in value_cols])
        .select(
            *group_cols,
            "_range",
            *[
                F.coalesce(F.sum(col).over(preceding_ranges), F.lit(0)).alias(
                    f"{col}_so_far"
                )
                for col in value_cols
            ],
            *[
                F.sum(col).over(group_window).alias(f"{col}_total")
                for col in value_cols
            ],
        )
    )
    local_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"{col}_so_far": F.col(f"{col}_so_far") + F.sum(col).over(local_window)
        for col in value_cols
    }
    # Assign one range per task; hash partitioning would give some tasks several ranges and others none.
    balanced_df = ranged_df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
    )
    return (
        null_safe_join(balanced_df, materialize(offsets_df), [*group_cols, "_range"])
        .withColumns(sums)
        .drop("_range")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``, as the bigint column ``rank_col``."""
    numbered_df = with_cumulative_sums(
        df.withColumn("_one", F.lit(1)), group_cols, order_by, ["_one"]
    )
    return numbered_df.withColumnRenamed("_one_so_far", rank_col).drop(
        "_one", "_one_total"
    )
