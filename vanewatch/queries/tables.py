"""Backfill jobs for the clean, hourly, base and labeled tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.plans import names, tables
from vanewatch.plans.merging import MergedHourly
from vanewatch.queries.history import HistoricalDataset, split_at_restart
from vanewatch.schemas import TURBINE_ID_COL
from vanewatch.session import run_concurrently
from vanewatch.sources.snapshots import export_json


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated readings with non-null energy and a valid timestamp, keeping the first arrival even if late."""
    history = HistoricalDataset(spark, data_dir)
    return history.lake.replace(names.CLEAN_READINGS, history.readings)


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings dropped during cleaning, each with its rejection reason."""
    return tables.get_rejected_readings(HistoricalDataset(spark, data_dir).raw_readings)


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sums, means and counts per turbine and clock hour over the full history."""
    history = HistoricalDataset(spark, data_dir)
    return history.lake.replace(names.HOURLY, history.hourly)


def hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly aggregates as of the restart, then upsert the hours affected by later arrivals."""
    history = HistoricalDataset(spark, data_dir)
    hourly_table = MergedHourly(history.lake)
    for batch_df in split_at_restart(history.raw_readings):
        hourly_table.merge(batch_df)
    return hourly_table.read()


def clean_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failure records that have a valid start timestamp."""
    history = HistoricalDataset(spark, data_dir)
    return history.lake.replace(names.CLEAN_FAILURES, history.failures)


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attribute columns of the turbine metadata."""
    history = HistoricalDataset(spark, data_dir)
    return history.lake.replace(names.CLEAN_METADATA, history.metadata)


def failure_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base table: hourly aggregates joined to active failures and turbine attributes."""
    history = HistoricalDataset(spark, data_dir)
    return history.lake.replace(names.FAILURE_BASE, history.base)


def labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base table rows with an early-warning label per horizon and the failure cause."""
    history = HistoricalDataset(spark, data_dir)
    return history.lake.replace(names.LABELED, tables.build_labeled_table(history.base))


def export_json_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metadata, hourly and failure tables as JSON, and summarize the exported data per turbine."""
    history = HistoricalDataset(spark, data_dir)
    lake = history.lake

    def export_and_summarize(
        dataset: str, df: DataFrame, timestamp_expr: str, measure_col: str
    ) -> DataFrame:
        non_null_count_expr = " + ".join(
            f"int({name} IS NOT NULL)" for name in df.columns
        )
        return (
            export_json(lake, dataset, df)
            .groupBy(F.lit(dataset).alias("dataset"), TURBINE_ID_COL)
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr(f"sum({non_null_count_expr}) AS filled_values"),
                F.expr(f"min({timestamp_expr}) AS first_ts"),
                F.expr(f"max({timestamp_expr}) AS last_ts"),
                F.expr(f"sum({measure_col}) AS total"),
            )
        )

    exports = [
        partial(
            export_and_summarize,
            "metadata",
            history.metadata,
            "timestamp(NULL)",
            "rated_power_kw",
        ),
        partial(
            export_and_summarize,
            "hourly",
            history.hourly,
            "hour_start",
            "energy_kwh_sum",
        ),
        partial(
            export_and_summarize,
            "failures",
            history.failures,
            "failure_ts",
            "downtime_hours",
        ),
    ]
    return reduce(DataFrame.union, run_concurrently(spark, exports))
