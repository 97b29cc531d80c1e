"""Durable intermediate results for multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vanewatch.session import by_default
from vanewatch.sources.storage import materialize

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is materialised.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit the batch size, as the JVM and the Python worker each hold a few batches off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared storage, clean up its shuffle files, and read it back.

    The result survives the loss of any executor. The session configuration is restored afterwards.
    """
    with by_default(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)
