"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Readings expand to about ten times their on-disk size when sorted or grouped, so scans use a quarter of the
# default split size. The file open cost is scaled to match, so each task still reads as many small files.
SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}

# Performance-only settings that can be changed at runtime.
EXECUTION_SETTINGS = {
    **SCAN_SETTINGS,
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow rows fan out into features and into a file per turbine, so small shuffles still need all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Whole-stage codegen emits one long method for wide rows, such as features or parsed records. The JIT compiles
    # such methods late, and never above 8,000 bytes; per-expression codegen is several times faster.
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # State for the open hourly windows of a large backlog does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Additional settings for sessions created by this library. These do not affect results either.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Training matrices are checkpointed; let Spark delete them once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more than the 100 classes cached by default, and would recompile them for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("vanewatch").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return tune((builder.master(master) if master else builder).getOrCreate())


def tune(spark: SparkSession) -> SparkSession:
    """Apply any execution settings not already set for the rest of the session, and return the session."""
    _set_missing(spark, get_execution_settings(spark))
    return spark


def tuned(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the :func:`tune` settings and reverts them on exit.

    A file stream lists and splits its input using the current settings of the session that defined it, not those
    of its cloned session, so keep the context open for the lifetime of the stream.
    """
    return by_default(spark, get_execution_settings(spark))


def get_execution_settings(spark: SparkSession) -> dict[str, str]:
    """Return ``EXECUTION_SETTINGS`` merged with :func:`get_listing_settings` and any local mode settings."""
    settings = EXECUTION_SETTINGS | get_listing_settings(spark)
    if is_local(spark):
        # A stream keeps a state store per shuffle partition, and the default of 200 overwhelms one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Listing the 100 files of a batch on the driver is faster than a job with one task per file.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "10000"
    return settings


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing at one task per core, instead of one per directory (up to 10,000)."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, and unset them on exit."""
    applied_keys = _set_missing(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 16
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group, so cancelling it cancels them all.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
