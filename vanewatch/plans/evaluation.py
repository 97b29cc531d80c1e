"""Evaluate logged failure scores against the failure log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions.labels import (
    predict_label,
    predict_label_at_threshold,
    starts_within,
)
from vanewatch.functions.numbers import is_number, safe_divide
from vanewatch.functions.times import (
    add_hours,
    clock_hour,
    hours_between,
    previous_instant,
    utc_date,
)
from vanewatch.operators import curves
from vanewatch.operators.dedup import deduplicate, top_n_per_key
from vanewatch.operators.joins import interval_join
from vanewatch.plans.features import build_primary_failure_periods, build_label_spans
from vanewatch.plans.tables import HOURLY_FIELDS
from vanewatch.schemas import HYPERPARAMETER_FIELDS, TURBINE_ID_COL
from vanewatch.sources.storage import materialize

RUN_ID_COL = "run_id"


def filter_valid_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep numeric scores that belong to a known run, and add that run's horizon."""
    return scores.filter(is_number("score")).join(
        runs.select(RUN_ID_COL, "horizon_hours"), RUN_ID_COL
    )


def label_scores(scores: DataFrame, runs: DataFrame, failures: DataFrame) -> DataFrame:
    """Label each valid score with its ``outcome``: 1 if it is in a failure span and the failure starts within the horizon.

    Failure spans are split into disjoint periods first, so the scores are scanned once and the join cannot fan out.
    """
    periods = materialize(build_primary_failure_periods(build_label_spans(failures)))
    joined = interval_join(
        filter_valid_scores(scores, runs),
        periods,
        TURBINE_ID_COL,
        "scored_hour",
        "left",
    )
    outcome = starts_within("scored_hour", "failure_ts", "horizon_hours")
    return joined.select(
        RUN_ID_COL,
        "horizon_hours",
        TURBINE_ID_COL,
        "scored_hour",
        "score",
        outcome.alias("outcome"),
    )


def compute_run_metrics(labeled_scores: DataFrame) -> DataFrame:
    """Compute each run's classification metrics at its best threshold."""
    return curves.classification_metrics(labeled_scores, [RUN_ID_COL])


def with_predictions(scores: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add each run's ``threshold`` and the resulting ``prediction`` to its scores."""
    # Materialize so the planner knows the thresholds are small enough to broadcast and does not shuffle the scores.
    thresholds = materialize(metrics.select(RUN_ID_COL, "threshold"))
    return scores.join(thresholds, RUN_ID_COL, "left").withColumn(
        "prediction", predict_label_at_threshold("score", F.col("threshold"))
    )


def select_champions(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Select the run with the highest F1 per horizon and run type, breaking ties by earliest run."""
    best_run = F.min_by(
        F.struct(RUN_ID_COL, "family", "threshold", "f1"),
        F.struct(-F.col("f1"), RUN_ID_COL),
    )
    grouped_runs = runs.join(metrics, RUN_ID_COL).groupBy("horizon_hours", "run_type")
    champions = grouped_runs.agg(
        best_run.alias("best"), F.count("*").alias("candidate_count")
    )
    return champions.select("horizon_hours", "run_type", "best.*", "candidate_count")


def trial_leaderboard(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank search trials by F1 within each horizon and model family, and include their hyperparameters."""
    rank_window = Window.partitionBy("horizon_hours", "family").orderBy(
        F.desc_nulls_last("f1"), RUN_ID_COL
    )
    return (
        runs.filter("run_type = 'trial'")
        .join(metrics, RUN_ID_COL, "left")
        .select(
            RUN_ID_COL,
            "horizon_hours",
            "family",
            "trial_number",
            *HYPERPARAMETER_FIELDS,
            "f1",
        )
        .withColumn("trial_rank", F.row_number().over(rank_window))
        .withColumn("is_best", F.expr("trial_rank = 1 AND f1 IS NOT NULL"))
    )


def attach_predictions(scores: DataFrame, hourly: DataFrame) -> DataFrame:
    """Join logged scores to their hourly rows and add a ``prediction``. ``hourly`` must include ``clock_hour``."""
    joined = scores.withColumn("clock_hour", clock_hour("scored_hour")).join(
        hourly, [TURBINE_ID_COL, "clock_hour"]
    )
    return joined.select(
        RUN_ID_COL, *HOURLY_FIELDS, "score", predict_label("score").alias("prediction")
    )


def warning_lead_time(
    scores: DataFrame, runs: DataFrame, failures: DataFrame
) -> DataFrame:
    """Compute scored hours, alert hours and first-alert lead time within the horizon, per run and failure."""
    # Each score covers the horizon that follows it, so in this join scores are the intervals and failures the points.
    score_intervals = filter_valid_scores(scores, runs).withColumns(
        {
            "span_start": F.col("scored_hour"),
            "span_end": previous_instant(
                add_hours("scored_hour", F.col("horizon_hours"))
            ),
        }
    )
    failure_starts = (
        failures.select(TURBINE_ID_COL, "failure_ts")
        .distinct()
        .withColumn("last_running", previous_instant("failure_ts"))
    )
    hourly_alerts = (
        interval_join(failure_starts, score_intervals, TURBINE_ID_COL, "last_running")
        .groupBy(RUN_ID_COL, TURBINE_ID_COL, "failure_ts", "scored_hour")
        .agg(F.max(predict_label("score")).alias("alert"))
    )
    alert_summary = hourly_alerts.groupBy(RUN_ID_COL, TURBINE_ID_COL, "failure_ts").agg(
        F.expr("count(*) AS scored_hours"),
        F.expr("count_if(alert = 1) AS alert_hours"),
        F.expr("min(scored_hour) FILTER (WHERE alert = 1) AS first_alert_ts"),
    )
    return alert_summary.withColumn(
        "lead_hours", hours_between("first_alert_ts", "failure_ts")
    )


def metrics_by_attribute(
    labeled_scores: DataFrame, metadata: DataFrame, attribute: str
) -> DataFrame:
    """Compute precision and recall per run and turbine attribute value, at the run's fleet-wide threshold.

    A score counts once for each distinct value in its turbine's metadata, or under null if there is none.
    """
    conditions = {
        "case_count": "true",
        "true_positives": "prediction = 1 AND outcome = 1",
        "false_positives": "prediction = 1 AND outcome = 0",
        "false_negatives": "prediction = 0 AND outcome = 1",
    }
    labeled_scores = materialize(
        labeled_scores.select(RUN_ID_COL, TURBINE_ID_COL, "score", "outcome")
    )
    per_turbine = (
        with_predictions(labeled_scores, compute_run_metrics(labeled_scores))
        .groupBy(RUN_ID_COL, TURBINE_ID_COL)
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )
    counts = (
        per_turbine.join(
            metadata.select(TURBINE_ID_COL, attribute).distinct(),
            TURBINE_ID_COL,
            "left",
        )
        .groupBy(RUN_ID_COL, attribute)
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )
    return counts.withColumns(
        {
            "precision": safe_divide(
                "true_positives", F.expr("true_positives + false_positives")
            ),
            "recall": safe_divide(
                "true_positives", F.expr("true_positives + false_negatives")
            ),
        }
    )


def compute_calibration(labeled_scores: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean score and observed positive rate per run and score bin.

    Class weights inflate scores, so a score of 0.8 rarely corresponds to an 80% probability.
    """
    score_bin = F.expr(
        f"int(least(greatest(floor(score * {bins}), 0), {bins - 1})) + 1 AS bin_no"
    )
    return labeled_scores.groupBy(RUN_ID_COL, score_bin).agg(
        F.count("*").alias("case_count"),
        F.sum("outcome").alias("positive_count"),
        F.avg("score").alias("mean_score"),
        F.avg("outcome").alias("positive_share"),
    )


def daily_risk_ranking(scores: DataFrame, length: int = 10) -> DataFrame:
    """Return the top ``length`` turbines by peak score per run and UTC day, to prioritize inspections."""
    dated_scores = scores.filter(is_number("score")).withColumn(
        "score_date", utc_date("scored_hour")
    )
    daily_peaks = deduplicate(
        dated_scores,
        [TURBINE_ID_COL, RUN_ID_COL, "score_date"],
        [F.desc("score"), "scored_hour"],
    )
    top_turbines = top_n_per_key(
        daily_peaks,
        [RUN_ID_COL, "score_date"],
        [F.desc("score"), TURBINE_ID_COL],
        length,
        "risk_rank",
    )
    return top_turbines.selectExpr(
        RUN_ID_COL,
        "score_date",
        "risk_rank",
        TURBINE_ID_COL,
        "score AS peak_score",
        "scored_hour AS peak_hour",
    )
