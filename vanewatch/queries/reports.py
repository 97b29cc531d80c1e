"""Reports on fleet performance, failures and training data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vanewatch.plans import reports
from vanewatch.plans.tables import get_hourly_keys, filter_valid_readings
from vanewatch.plans.training import DEFAULT_SPLIT
from vanewatch.queries.history import HistoricalDataset


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each turbine's hourly data, which make rolling windows span more than their nominal duration."""
    return reports.hourly_gaps(
        get_hourly_keys(HistoricalDataset(spark, data_dir).raw_readings)
    )


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings each candidate watermark delay would drop, to help tune the allowed lateness."""
    return reports.lateness_tradeoff(
        filter_valid_readings(HistoricalDataset(spark, data_dir).raw_readings)
    )


def feature_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labeled rows that would violate the feature table's primary key: null IDs and duplicates from join fan-out."""
    history = HistoricalDataset(spark, data_dir)
    return reports.feature_key_violations(
        get_hourly_keys(history.raw_readings), history.failures, history.metadata
    )


def failure_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labeled hours per failure to identify failures with no training examples."""
    history = HistoricalDataset(spark, data_dir)
    return reports.failure_label_coverage(
        get_hourly_keys(history.raw_readings), history.failures
    )


def failure_sensor_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean readings by failure type and phase: normal operation, early wear, last 24 hours and downtime."""
    history = HistoricalDataset(spark, data_dir)
    return reports.failure_sensor_signature(history.readings, history.failures)


def features_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up point-in-time turbine features as of 6, 12, 24 and 72 hours before each failure."""
    history = HistoricalDataset(spark, data_dir)
    return reports.features_before_failure(history.hourly, history.failures)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each feature and each early-warning label over the training period."""
    history = HistoricalDataset(spark, data_dir)
    return reports.feature_label_correlation(
        history.hourly.filter(DEFAULT_SPLIT.is_train), history.failures
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift since the training period, which can indicate that models need retraining."""
    return reports.feature_drift(
        HistoricalDataset(spark, data_dir).hourly, DEFAULT_SPLIT
    )


def power_curve_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical power curve of each turbine model from hours without curtailment or shutdown."""
    history = HistoricalDataset(spark, data_dir)
    return reports.power_curve_by_model(history.hourly, history.metadata)


def daily_fleet_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy, curtailed hours and shutdown hours by country, state and day."""
    history = HistoricalDataset(spark, data_dir)
    return reports.daily_fleet_production(
        history.hourly, history.table("turbine_metadata")
    )


def outage_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge failure records into outages and compute each outage's downtime, preceding uptime and energy loss."""
    history = HistoricalDataset(spark, data_dir)
    return reports.outage_energy_loss(history.hourly, history.failures)
