"""Reports on fleet performance, failures and training data quality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vanewatch.functions.labels import encode
from vanewatch.functions.numbers import floor_to, is_finite, safe_divide
from vanewatch.functions.sql import aggregate_rows
from vanewatch.functions.times import (
    add_hours,
    clock_hour,
    hours_between,
    previous_instant,
    utc_date,
)
from vanewatch.models.inputs import TEST, TRAIN, TimeSplit
from vanewatch.operators.correlation import correlations
from vanewatch.operators.dedup import deduplicate
from vanewatch.operators.joins import interval_join
from vanewatch.operators.quality import classify_key_violation
from vanewatch.operators.series import with_previous_time, with_time_as_of
from vanewatch.plans import names
from vanewatch.plans.features import (
    select_feature_inputs,
    build_feature_table,
    compute_rolling_features,
)
from vanewatch.plans.tables import (
    READING_KEY,
    with_failure_spans,
    horizon_label_columns,
)
from vanewatch.schemas import (
    FEATURES,
    HORIZON_HOURS,
    HOUR_KEY,
    LABELS,
    TRACKED_SENSORS,
    TURBINE_ID_COL,
    get_label_name,
)
from vanewatch.sources.storage import materialize

WIND_BIN_WIDTH_M_S = 0.5
POWER_BIN_WIDTH_KW = 100.0
LATENESS_THRESHOLDS_HOURS = (1, 2, 4, 6, 12, 24, 48, 72)


def hourly_gaps(hourly: DataFrame) -> DataFrame:
    """Find the ranges of consecutive missing clock hours between each turbine's first and last reading."""
    series = hourly.filter(F.col(TURBINE_ID_COL).isNotNull()).select(
        TURBINE_ID_COL, F.col("clock_hour").alias("gap_end")
    )
    candidate_gaps = with_previous_time(
        series, TURBINE_ID_COL, "gap_end", "previous"
    ).withColumn("gap_start", add_hours("previous", 1))
    missing_hours = (
        hours_between("gap_start", "gap_end").cast("bigint").alias("missing_hours")
    )
    return candidate_gaps.filter("gap_start < gap_end").select(
        TURBINE_ID_COL, "gap_start", "gap_end", missing_hours
    )


def lateness_tradeoff(
    valid_readings: DataFrame, allowed_hours: Sequence[int] = LATENESS_THRESHOLDS_HOURS
) -> DataFrame:
    """Count the distinct readings that a cleaning stream with hourly batches would drop at each allowed lateness.

    A reading is dropped if, on first arrival, its event time is at or before the watermark set by earlier batches.
    """
    first_arrivals = valid_readings.groupBy(*READING_KEY).agg(
        F.min(clock_hour("arrived_at")).alias("batch")
    )
    batch_max_times = first_arrivals.groupBy("batch").agg(
        F.max("event_ts").alias("newest")
    )
    # An unpartitioned window is safe here: there is one row per calendar hour, regardless of fleet size.
    prior_batches_window = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_times = batch_max_times.withColumn(
        "newest", F.max("newest").over(prior_batches_window)
    )
    lateness = first_arrivals.join(prior_max_times, "batch").select(
        hours_between("event_ts", "newest").alias("hours")
    )
    threshold_aggregates = [
        f"struct({hours} AS allowed_hours, count(*) AS reading_count, count_if(hours >= {hours}) AS lost_count)"
        for hours in allowed_hours
    ]
    return aggregate_rows(lateness, threshold_aggregates).withColumn(
        "lost_share", safe_divide("lost_count", "reading_count")
    )


def feature_key_violations(
    hourly: DataFrame, failures: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Find hourly rows that have a null turbine ID or that fan out in the labeled table's joins.

    Matches are counted per join and multiplied, so the fanned-out rows are never built.
    """
    spans = (
        with_failure_spans(failures)
        .groupBy(TURBINE_ID_COL, "span_start", "span_end")
        .agg(F.count("*").alias("records"))
    )
    metadata_counts = metadata.groupBy(TURBINE_ID_COL).agg(
        F.count("*").alias("metadata_matches")
    )
    match_counts = (
        interval_join(hourly, spans, TURBINE_ID_COL, "hour_start", "left")
        .groupBy(*HOUR_KEY)
        .agg(F.sum("records").alias("failure_matches"))
        .join(metadata_counts, TURBINE_ID_COL, "left")
        .fillna(0, ["failure_matches", "metadata_matches"])
        .withColumn(
            "row_count",
            F.expr("greatest(failure_matches, 1) * greatest(metadata_matches, 1)"),
        )
        .withColumn("violation", classify_key_violation(HOUR_KEY, "row_count"))
    )
    violations = match_counts.filter("violation IS NOT NULL")
    return violations.select(
        *HOUR_KEY, "violation", "row_count", "failure_matches", "metadata_matches"
    )


def failure_label_coverage(hourly: DataFrame, failures: DataFrame) -> DataFrame:
    """Count matched, positive and downtime hours per failure. Unmatched failures are kept with zero counts."""
    failure_key = [TURBINE_ID_COL, "failure_ts"]
    spans = with_failure_spans(failures).select(*failure_key, "span_start", "span_end")
    matched = interval_join(
        hourly, spans, TURBINE_ID_COL, "hour_start", merge_overlaps=True
    ).withColumns(horizon_label_columns())
    hour_counts = matched.groupBy(*failure_key).agg(
        F.count("*").alias("matched_hours"),
        *[
            F.sum(get_label_name(horizon)).alias(f"positive_hours_{horizon}h")
            for horizon in HORIZON_HOURS
        ],
        F.expr("count_if(hour_start >= failure_ts) AS down_hours"),
    )
    record_counts = (
        failures.filter(F.col(TURBINE_ID_COL).isNotNull())
        .groupBy(*failure_key)
        .agg(F.count("*").alias("record_count"))
    )
    return record_counts.join(hour_counts, failure_key, "left").fillna(0)


def failure_sensor_signature(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Compute sensor means per failure type and phase (early wear, last 24 hours, downtime) and for normal operation.

    Failure spans are split into phases and overlaps are merged before the join, so a reading matches each group
    at most once and the result needs no further deduplication.
    """
    span_start = F.col("span_start")
    failure_ts = F.col("failure_ts")
    span_end = F.col("span_end")
    last_24h_start = add_hours("failure_ts", -24)
    phase_bounds = {
        "early": (span_start, F.least(span_end, previous_instant(last_24h_start))),
        "last_24h": (
            F.greatest(span_start, last_24h_start),
            F.least(span_end, previous_instant(failure_ts)),
        ),
        "down": (F.greatest(span_start, failure_ts), span_end),
    }
    phases = [
        F.struct(
            F.lit(phase).alias("phase"),
            start.alias("span_start"),
            end.alias("span_end"),
        )
        for phase, (start, end) in phase_bounds.items()
    ]
    spans = (
        with_failure_spans(failures)
        .filter(span_start <= span_end)
        .select(TURBINE_ID_COL, "failure_type", F.inline(F.array(*phases)))
    )
    matched = interval_join(
        readings, spans, TURBINE_ID_COL, "event_ts", "left", merge_overlaps=True
    )
    groups = matched.fillna({"phase": "normal"}).groupBy("failure_type", "phase")
    means = [F.avg(sensor).alias(f"{sensor}_mean") for sensor in TRACKED_SENSORS]
    return groups.agg(F.count("*").alias("reading_count"), *means)


def features_before_failure(hourly: DataFrame, failures: DataFrame) -> DataFrame:
    """Return each failed turbine's latest feature row as of every horizon before the failure."""
    lookup_times = (
        failures.select(TURBINE_ID_COL, "failure_ts")
        .distinct()
        .withColumn("lead_hours", F.explode(F.lit(list(HORIZON_HOURS))))
        .withColumn("as_of", add_hours("failure_ts", -F.col("lead_hours")))
    )
    inputs = materialize(select_feature_inputs(hourly))
    matched = materialize(
        with_time_as_of(lookup_times, inputs, TURBINE_ID_COL, "as_of", "hour_start")
    )
    join_keys = list(HOUR_KEY)
    # Compute wide feature rows only for the matched hours; the rest serve as history for the window frames.
    features = compute_rolling_features(
        inputs.join(matched, join_keys, "semi"),
        history=inputs.join(matched, join_keys, "anti"),
    )
    return matched.join(features, join_keys).selectExpr(
        TURBINE_ID_COL, "failure_ts", "lead_hours", "hour_start", *FEATURES
    )


def feature_label_correlation(hourly: DataFrame, failures: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each feature and each horizon label over the given hourly rows."""
    coefficients = correlations(
        build_feature_table(hourly, failures), list(product(FEATURES, LABELS))
    )
    horizon = encode("column_b", dict(zip(LABELS, HORIZON_HOURS, strict=True))).alias(
        "horizon_hours"
    )
    return coefficients.select(
        F.col("column_a").alias("feature_name"), horizon, "pair_count", "correlation"
    )


def feature_drift(hourly: DataFrame, split: TimeSplit) -> DataFrame:
    """Compute each feature's mean shift from the training to the test period, in training standard deviations."""
    features = compute_rolling_features(materialize(select_feature_inputs(hourly)))
    unpivoted = features.withColumn("period", split.name).unpivot(
        "period", list(FEATURES), "feature_name", "value"
    )
    statistics = [
        F.expr(
            f"{aggregate}(value) FILTER (WHERE period = '{period}') AS {period}_{name}"
        )
        for period in (TRAIN, TEST)
        for name, aggregate in (
            ("count", "count"),
            ("mean", "avg"),
            ("stddev", "stddev_samp"),
        )
    ]
    feature_stats = unpivoted.groupBy("feature_name").agg(*statistics)
    return feature_stats.withColumn(
        "shift", F.expr("try_divide(test_mean - train_mean, train_stddev)")
    )


def power_curve_by_model(hourly: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute mean power per turbine model and wind speed bin, excluding hours with curtailment or shutdown."""
    valid_hours = hourly.filter(
        is_finite("wind_speed_m_s_avg") & is_finite("power_kw_avg")
    )
    normal_hours = valid_hours.filter(
        "curtailment_flag_sum = 0 AND shutdown_flag_sum = 0"
    )
    turbine_models = metadata.select(TURBINE_ID_COL, "manufacturer", "model").distinct()
    wind_bin = floor_to("wind_speed_m_s_avg", WIND_BIN_WIDTH_M_S).alias("wind_from")
    return (
        normal_hours.join(turbine_models, TURBINE_ID_COL)
        .groupBy("manufacturer", "model", wind_bin)
        .agg(
            F.count("*").alias("hour_count"),
            F.count_distinct(TURBINE_ID_COL).alias("turbine_count"),
            F.avg("power_kw_avg").alias("power_kw_mean"),
            F.stddev_samp("power_kw_avg").alias("power_kw_stddev"),
        )
    )


def daily_fleet_production(
    hourly: DataFrame, metadata: DataFrame, created_at_col: str = "created_at"
) -> DataFrame:
    """Aggregate energy, curtailment and shutdowns per country, state and UTC day.

    A turbine's location comes from its latest metadata record by ``created_at_col``, so duplicate
    records never double-count its energy.
    """
    newest_first = [
        F.desc_nulls_last(created_at_col),
        F.asc_nulls_last("country"),
        F.asc_nulls_last("state"),
    ]
    locations = deduplicate(metadata, [TURBINE_ID_COL], newest_first).select(
        TURBINE_ID_COL, "country", "state"
    )
    return (
        hourly.join(locations, TURBINE_ID_COL, "left")
        .groupBy("country", "state", utc_date("hour_start").alias("production_date"))
        .agg(
            F.count_distinct(TURBINE_ID_COL).alias("turbine_count"),
            F.count("*").alias("hour_count"),
            F.sum("energy_kwh_sum").alias("energy_kwh"),
            F.expr("count_if(curtailment_flag_sum > 0) AS curtailed_hours"),
            F.expr("count_if(shutdown_flag_sum > 0) AS shutdown_hours"),
        )
    )


def compute_outages(failures: DataFrame) -> DataFrame:
    """Merge each turbine's overlapping or adjacent failure-to-repair spans, and compute downtime and preceding uptime."""
    spans = with_failure_spans(failures).filter(
        F.col(TURBINE_ID_COL).isNotNull() & (F.col("failure_ts") < F.col("span_end"))
    )
    turbine_window = Window.partitionBy(TURBINE_ID_COL).orderBy("failure_ts")
    prior_repair_ts = F.max("span_end").over(
        turbine_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_outage_start = F.when(
        F.col("repaired").isNull() | (F.col("repaired") < F.col("failure_ts")),
        F.col("failure_ts"),
    )
    outage_groups = (
        spans.groupBy(TURBINE_ID_COL, "failure_ts")
        .agg(F.max("span_end").alias("span_end"))
        .withColumn("repaired", prior_repair_ts)
        .withColumn("outage_start", F.max(new_outage_start).over(turbine_window))
        .groupBy(TURBINE_ID_COL, "outage_start")
    )
    return outage_groups.agg(
        F.max("span_end").alias("outage_end"),
        F.count("*").alias("failure_count"),
        hours_between("outage_start", F.max("span_end")).alias("down_hours"),
        hours_between(F.min_by("repaired", "failure_ts"), "outage_start").alias(
            "up_hours"
        ),
    )


def outage_energy_loss(hourly: DataFrame, failures: DataFrame) -> DataFrame:
    """Estimate energy lost per outage: the turbine's normal mean output for each wind speed bin minus actual output."""
    valid_hours = hourly.filter(
        F.col(TURBINE_ID_COL).isNotNull()
        & is_finite("wind_speed_m_s_avg")
        & is_finite("energy_kwh_sum")
    )
    is_normal_operation = F.expr(
        "curtailment_flag_sum = 0 AND shutdown_flag_sum = 0 AS undisturbed"
    )
    wind_bin = floor_to("wind_speed_m_s_avg", WIND_BIN_WIDTH_M_S).alias("band")
    binned_hours = materialize(
        valid_hours.select(*HOUR_KEY, wind_bin, "energy_kwh_sum", is_normal_operation)
    )
    expected_energy = (
        binned_hours.filter("undisturbed")
        .groupBy(TURBINE_ID_COL, "band")
        .agg(F.avg("energy_kwh_sum").alias("expected"))
    )

    outages = materialize(compute_outages(failures))
    outage_key = [TURBINE_ID_COL, "outage_start"]
    bounds = F.col("outage_start").alias("span_start"), previous_instant(
        "outage_end"
    ).alias("span_end")
    losses = (
        interval_join(
            binned_hours,
            outages.select(*outage_key, *bounds),
            TURBINE_ID_COL,
            "hour_start",
        )
        .join(expected_energy, [TURBINE_ID_COL, "band"])
        .groupBy(*outage_key)
        .agg(
            F.count("*").alias("estimated_hours"),
            F.expr("sum(expected - energy_kwh_sum) AS lost_kwh"),
        )
    )
    return outages.join(losses, outage_key, "left").fillna(0, ["estimated_hours"])


def audit_published_tables(spark: SparkSession) -> DataFrame:
    """Report column, row and turbine counts and the latest timestamp for each published table, read from the catalog."""

    def profile_table(name: str, time_col: str | None) -> DataFrame:
        table = spark.table(name)
        per_turbine = table.groupBy(TURBINE_ID_COL).agg(
            F.expr("count(*) AS n"), F.expr(f"max({time_col or 'NULL'}) AS newest")
        )
        return per_turbine.selectExpr(
            f"'{name}' AS dataset",
            f"int({'NULL' if name in names.SCHEMA_EVOLVING_TABLES else len(table.columns)}) AS column_count",
            "coalesce(sum(n), 0) AS row_count",
            f"coalesce(sum(n) FILTER (WHERE {TURBINE_ID_COL} IS NULL), 0) AS null_id_rows",
            f"count({TURBINE_ID_COL}) AS turbine_count",
            "timestamp(max(newest)) AS newest_ts",
        )

    return reduce(
        DataFrame.union,
        [
            profile_table(name, time_col)
            for name, time_col in names.PUBLISHED_TABLES.items()
        ],
    )
