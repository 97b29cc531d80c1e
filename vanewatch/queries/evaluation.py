"""Jobs that evaluate the scores logged by model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vanewatch.operators import curves
from vanewatch.plans import evaluation, tables
from vanewatch.plans.evaluation import RUN_ID_COL
from vanewatch.queries.history import HistoricalDataset


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid logged score with its ground-truth outcome from the failure log."""
    return _build_labeled_scores(HistoricalDataset(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact precision-recall curve, with a point at every distinct score."""
    return curves.pr_curve(score_outcomes(spark, data_dir), [RUN_ID_COL]).drop(
        "positives", "negatives"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, precision, recall and F1 at its best threshold, plus average precision."""
    return _build_run_metrics(HistoricalDataset(spark, data_dir)).drop(
        "case_count", "positive_count"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's average precision and positive rate, the baseline for a random classifier."""
    return _build_run_metrics(HistoricalDataset(spark, data_dir)).selectExpr(
        RUN_ID_COL,
        "case_count",
        "positive_count",
        "positive_count / case_count AS positive_share",
        "pr_auc",
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each run."""
    return _build_run_metrics(HistoricalDataset(spark, data_dir)).select(
        RUN_ID_COL, "threshold", "f1"
    )


def approx_pr_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's average precision and best threshold to within 0.01, without sorting its scores."""
    metrics_df = curves.curve_metrics(
        curves.approximate_pr_curve(score_outcomes(spark, data_dir), [RUN_ID_COL]),
        [RUN_ID_COL],
    )
    return metrics_df.selectExpr(
        RUN_ID_COL,
        "case_count",
        "positive_count",
        "pr_auc AS pr_auc_estimate",
        "threshold",
        "f1 AS f1_estimate",
    )


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every logged score to a binary prediction using its run's best threshold."""
    history = HistoricalDataset(spark, data_dir)
    return evaluation.with_predictions(history.scores, _build_run_metrics(history))


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the run to register for each horizon, separately for preset runs and search trials."""
    history = HistoricalDataset(spark, data_dir)
    return evaluation.select_champions(history.runs, _build_run_metrics(history))


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged search trials by F1 within each horizon and model family."""
    history = HistoricalDataset(spark, data_dir)
    return evaluation.trial_leaderboard(history.runs, _build_run_metrics(history))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to the hourly sensor aggregates on turbine and clock hour."""
    history = HistoricalDataset(spark, data_dir)
    return evaluation.attach_predictions(
        history.scores, tables.aggregate_by_clock_hour(history.readings)
    )


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run and failure, report whether the model raised an alert and the lead time in hours."""
    history = HistoricalDataset(spark, data_dir)
    return evaluation.warning_lead_time(history.scores, history.runs, history.failures)


def metrics_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall by manufacturer, using its fleet-wide threshold."""
    history = HistoricalDataset(spark, data_dir)
    return evaluation.metrics_by_attribute(
        _build_labeled_scores(history), history.metadata, "manufacturer"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean score with the observed failure rate across ten score bins."""
    return evaluation.compute_calibration(score_outcomes(spark, data_dir), bins=10)


def fleet_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk turbines for each run and day."""
    return evaluation.daily_risk_ranking(
        HistoricalDataset(spark, data_dir).scores, length=10
    )


def _build_labeled_scores(history: HistoricalDataset) -> DataFrame:
    return evaluation.label_scores(history.scores, history.runs, history.failures)


def _build_run_metrics(history: HistoricalDataset) -> DataFrame:
    return evaluation.compute_run_metrics(_build_labeled_scores(history))
