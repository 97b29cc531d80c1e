"""Data profiling jobs for the joined base table and the raw readings."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.operators import profiling
from vanewatch.operators.correlation import correlations
from vanewatch.operators.running import with_row_number
from vanewatch.plans.reports import POWER_BIN_WIDTH_KW, WIND_BIN_WIDTH_M_S
from vanewatch.queries.history import HistoricalDataset
from vanewatch.schemas import MEASURES, SENSORS, TURBINE_ID_COL
from vanewatch.sources.storage import materialize

PERCENTILES = (1, 25, 50, 75, 99)


def profile_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and summary statistics of each base table column."""
    return profiling.column_profile(HistoricalDataset(spark, data_dir).base)


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each string column of the base table, ranked by descending frequency."""
    counts = profiling.value_counts(HistoricalDataset(spark, data_dir).base)
    return with_row_number(
        counts, ["column_name"], [F.desc("row_count"), "column_value"], "value_rank"
    )


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each numeric column of the base table."""
    base_df = HistoricalDataset(spark, data_dir).base
    return profiling.histograms(
        materialize(base_df.select(*_numeric_columns(base_df))), bins=20
    )


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the base table's numeric columns over all rows, treating nulls as zero."""
    base_df = HistoricalDataset(spark, data_dir).base
    return correlations(
        base_df, list(combinations(_numeric_columns(base_df), 2)), nulls_as_zero=True
    ).drop("pair_count")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower triangle of the base table's correlation matrix, using pairwise-complete rows."""
    return profiling.correlation_matrix(HistoricalDataset(spark, data_dir).base)


def power_wind_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of wind speed and power over the base table."""
    base_df = HistoricalDataset(spark, data_dir).base
    histogram = profiling.histogram_2d(
        base_df,
        "wind_speed_m_s_avg",
        WIND_BIN_WIDTH_M_S,
        "power_kw_avg",
        POWER_BIN_WIDTH_KW,
    )
    return histogram.toDF("wind_from", "power_from", "row_count")


def profile_turbine_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw readings by turbine and sensor to detect dead sensors or implausible values."""
    profile = profiling.column_profile(
        HistoricalDataset(spark, data_dir).raw_readings.select(
            TURBINE_ID_COL, *SENSORS
        ),
        by=[TURBINE_ID_COL],
    )
    return profile.selectExpr(
        TURBINE_ID_COL,
        "column_name AS sensor",
        "filled_count",
        "null_count",
        "mean",
        "stddev",
        "min_number AS min_value",
        "max_number AS max_value",
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of each measure per turbine in the raw readings."""
    estimates = profiling.approximate_percentiles(
        HistoricalDataset(spark, data_dir).raw_readings,
        [TURBINE_ID_COL],
        MEASURES,
        PERCENTILES,
    )
    return estimates.withColumnRenamed("column_name", "sensor")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each column in the raw readings."""
    return profiling.approximate_distinct_counts(
        HistoricalDataset(spark, data_dir).raw_readings
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return sorted(profiling.get_columns_by_category(df, profiling.NUMERIC))
