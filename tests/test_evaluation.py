"""Tests for the evaluation jobs, using a synthetic archive with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import (
    at,
    failure,
    raw_failures,
    raw_readings,
    reading,
    register,
    table,
    collect_sorted_tuples,
    write_archive,
)
from vanewatch.functions.sql import to_ddl
from vanewatch.plans.evaluation import daily_risk_ranking
from vanewatch.queries import evaluation
from vanewatch.schemas import HYPERPARAMETER_FIELDS
from vanewatch.sources.storage import create_local_dataframe

SCORES_SCHEMA = "run_id bigint, turbine_id string, scored_hour timestamp, score double"
RUNS_SCHEMA = f"run_id bigint, horizon_hours int, family string, run_type string, trial_number int, {to_ddl(HYPERPARAMETER_FIELDS)}"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write a synthetic archive and return its path.

    Turbine A degrades from hour 10 and fails at 40. B degrades from 30 and fails at 40 and again at 44.
    Runs 1 and 2 log identical scores, run 3 ranks worse, run 4 has no scores, run 5 has a 72-hour horizon and run 9
    is missing from ``model_runs``.
    """
    failures = [
        failure(10, 40, 45),
        failure(10, 40, 45),
        failure(30, 40, 50, "B"),
        failure(30, 44, 50, "B"),
    ]
    shared_scores = [
        ("A", 15, 0.5),
        ("A", 16, 0.5),
        ("A", 39, 1.0),
        ("A", 39, 1.0),
        ("A", 40, 0.1),
        ("B", 29, 0.6),
    ]
    shared_scores += [
        ("B", 30, 0.7),
        ("B", 40, 0.5),
        ("A", 20, math.nan),
        ("A", 21, None),
    ]
    scores = [(run, *score) for run in (1, 2) for score in shared_scores]
    scores += [
        (3, "A", 15, 0.9),
        (3, "A", 16, 0.2),
        (5, "A", 9, 0.0),
        (5, "A", 10, 0.3),
        (9, "A", 16, 0.8),
    ]
    run_specs = {
        1: (24, "trial"),
        2: (24, "trial"),
        3: (24, "trial"),
        4: (24, "trial"),
        5: (72, "fixed"),
    }
    runs = [
        {"run_id": run, "horizon_hours": h, "family": "f", "run_type": run_type}
        for run, (h, run_type) in run_specs.items()
    ]
    return write_archive(
        tmp_path_factory.mktemp("archive"),
        failure_logs=raw_failures(spark, [*failures, failure(0, 20, 99, None)]),
        model_scores=table(
            spark,
            SCORES_SCHEMA,
            [(run, turbine, at(hour), score) for run, turbine, hour, score in scores],
        ),
        model_runs=create_local_dataframe(spark, runs, RUNS_SCHEMA),
        scada_readings=raw_readings(
            spark, [reading(16.25), reading(16.75), reading(17), reading(16, "a")]
        ),
        turbine_metadata=register(
            spark,
            [
                {"turbine_id": "A", "manufacturer": manufacturer}
                for manufacturer in "XXY"
            ],
        ),
    )


def test_positive_labels_include_degradation_start_and_horizon_boundary_but_not_failure_time(
    spark, archive
):
    labelled_df = evaluation.score_outcomes(spark, archive).filter(
        "run_id IN (1, 5, 9)"
    )
    expected = [
        (1, "A", 15, 0),
        (1, "A", 16, 1),
        (1, "A", 39, 1),
        (1, "A", 39, 1),
        (1, "A", 40, 0),
    ]
    expected += [
        (1, "B", 29, 0),
        (1, "B", 30, 1),
        (1, "B", 40, 1),
        (5, "A", 9, 0),
        (5, "A", 10, 1),
    ]
    actual = collect_sorted_tuples(
        labelled_df, "run_id", "turbine_id", "scored_hour", "outcome"
    )
    assert actual == [
        (run, turbine, at(hour), outcome) for run, turbine, hour, outcome in expected
    ]


def test_threshold_is_inclusive_and_invalid_scores_get_null_predictions(spark, archive):
    predictions_df = evaluation.apply_threshold(spark, archive).filter(
        "run_id IN (1, 9)"
    )
    assert collect_sorted_tuples(
        predictions_df.groupBy("run_id", "threshold", "prediction").count()
    ) == [
        (1, 0.5, None, 2),
        (1, 0.5, 0, 1),
        (1, 0.5, 1, 7),
        (9, None, None, 1),
    ]


def test_ranking_breaks_ties_by_earliest_run_and_puts_unscored_runs_last(
    spark, archive
):
    champions = collect_sorted_tuples(
        evaluation.select_champion(spark, archive),
        "horizon_hours",
        "run_id",
        "candidate_count",
        "f1",
    )
    assert champions == [
        (24, 1, 3, pytest.approx(10 / 12)),
        (72, 5, 1, pytest.approx(1)),
    ]
    leaderboard = collect_sorted_tuples(
        evaluation.trial_leaderboard(spark, archive), "run_id", "trial_rank", "is_best"
    )
    assert leaderboard == [(1, 1, True), (2, 2, False), (3, 3, False), (4, 4, False)]


def test_predictions_join_on_clock_hour_and_exact_turbine_id(spark, archive):
    joined_df = evaluation.attach_predictions(spark, archive)
    actual = collect_sorted_tuples(
        joined_df, "run_id", "turbine_id", "hour_start", "record_count", "prediction"
    )
    assert actual == [(run, "A", at(16.25), 2, int(run == 9)) for run in (1, 2, 3, 9)]


def test_warning_lead_time_counts_distinct_hours_within_horizon_before_failure(
    spark, archive
):
    lead_times_df = evaluation.warning_lead_time(spark, archive).filter(
        "run_id IN (1, 3)"
    )
    assert collect_sorted_tuples(
        lead_times_df,
        "run_id",
        "turbine_id",
        "failure_ts",
        "scored_hours",
        "alert_hours",
        "lead_hours",
    ) == [
        (1, "A", at(40), 2, 1, 1.0),
        (1, "B", at(40), 2, 2, 11.0),
        (1, "B", at(44), 3, 2, 15.0),
        (3, "A", at(40), 1, 0, None),
    ]


def test_metrics_count_each_case_once_per_distinct_manufacturer(spark, archive):
    metrics_df = evaluation.metrics_by_manufacturer(spark, archive).filter("run_id = 1")
    actual = collect_sorted_tuples(
        metrics_df,
        "manufacturer",
        "case_count",
        "true_positives",
        "false_positives",
        "precision",
        "recall",
    )
    assert actual == [
        (None, 3, 2, 1, 2 / 3, 1),
        ("X", 5, 3, 1, 0.75, 1),
        ("Y", 5, 3, 1, 0.75, 1),
    ]


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(spark, archive):
    bins_df = evaluation.score_calibration(spark, archive).filter("run_id = 1")
    actual = collect_sorted_tuples(bins_df, "bin_no", "case_count", "positive_count")
    assert actual == [(2, 1, 0), (6, 3, 2), (7, 1, 0), (8, 1, 1), (10, 2, 2)]


def test_daily_risk_ranking_breaks_ties_by_turbine_and_reports_earliest_peak(spark):
    scores = [
        ("C", 1, 0.7),
        ("B", 9, 0.7),
        ("B", 2, 0.7),
        ("B", 3, 0.1),
        ("A", 23, 0.2),
        ("A", 24, 0.0),
    ]
    rows = [
        (1, turbine, at(hour), score)
        for turbine, hour, score in (*scores, ("D", 1, math.nan))
    ]
    assert collect_sorted_tuples(
        daily_risk_ranking(table(spark, SCORES_SCHEMA, rows), length=2).drop("run_id")
    ) == [
        (date(2023, 6, 20), 1, "B", 0.7, at(2)),
        (date(2023, 6, 20), 2, "C", 0.7, at(1)),
        (date(2023, 6, 21), 1, "A", 0.0, at(24)),
    ]
