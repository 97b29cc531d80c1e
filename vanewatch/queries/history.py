"""Archived fleet data and the derived tables shared across jobs."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.functions.sql import array_of
from vanewatch.plans import features, tables
from vanewatch.schemas import FEATURES, HOUR_KEY, TARGETS, TRACKED_SENSORS
from vanewatch.sources.archive import read_table
from vanewatch.sources.lake import Lake
from vanewatch.sources.storage import materialize

# Jobs that replay the history in two runs stop and resume at this arrival time.
RESTART_AT = datetime(2023, 7, 1, tzinfo=UTC)


class HistoricalDataset:
    """Provides access to the archived tables in ``data_dir``. Derived tables are evaluated lazily."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw archived table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def lake(self) -> Lake:
        """An initially empty scratch lake for the job's output."""
        return Lake.scratch(self.spark)

    @cached_property
    def raw_readings(self) -> DataFrame:
        """Raw sensor readings."""
        return self.table("scada_readings")

    @cached_property
    def readings(self) -> DataFrame:
        """Cleaned sensor readings."""
        return tables.clean_readings(self.raw_readings)

    @cached_property
    def hourly(self) -> DataFrame:
        """Hourly sensor aggregates."""
        return tables.backfill_hourly(self.raw_readings)

    @cached_property
    def tracked_hourly(self) -> DataFrame:
        """Hourly aggregates for the sensors used to compute features."""
        return tables.backfill_hourly(self.raw_readings, TRACKED_SENSORS)

    @cached_property
    def failures(self) -> DataFrame:
        """Cleaned failure records."""
        return tables.clean_failures(self.table("failure_logs"))

    @cached_property
    def metadata(self) -> DataFrame:
        """Cleaned turbine metadata."""
        return tables.clean_metadata(self.table("turbine_metadata"))

    @cached_property
    def base(self) -> DataFrame:
        """Hourly aggregates joined to failures and turbine attributes."""
        return tables.build_base_table(self.hourly, self.failures, self.metadata)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table."""
        return features.build_feature_table(self.tracked_hourly, self.failures)

    @cached_property
    def scores(self) -> DataFrame:
        """Failure probabilities logged by model runs."""
        return self.table("model_scores")

    @cached_property
    def runs(self) -> DataFrame:
        """Model runs and their hyperparameters."""
        return self.table("model_runs")

    def keep_hourly(self) -> None:
        """Materialize the hourly table to avoid recomputing it in jobs that read it more than once."""
        self.hourly = self.tracked_hourly = materialize(self.hourly)

    def store_features(self) -> DataFrame:
        """Write the feature table to the lake, publish the training tables, and return the stored rows."""
        stored_df = features.write_feature_table(self.lake, self.features)
        features.publish_training_tables(self.lake)
        return stored_df


def split_at_restart(
    df: DataFrame, arrival_col: str = "arrived_at"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that arrived before ``RESTART_AT`` and rows that arrived at or after it."""
    is_before_restart = F.col(arrival_col) < RESTART_AT
    return df.filter(is_before_restart), df.filter(~is_before_restart)


def with_target_array(features_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the keys, the features, a ``targets`` array of the six target columns, and any ``extra_exprs``."""
    return features_df.selectExpr(
        *HOUR_KEY, *FEATURES, f"{array_of(TARGETS)} AS targets", *extra_exprs
    )
