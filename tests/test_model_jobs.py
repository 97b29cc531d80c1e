"""Tests for the held-out accuracy and invariants of the model jobs.

Every test runs on a small synthetic fleet with edge-case rows, with boosting limited to a few trees. With
``pytest -m full_size`` the same tests run on the sample data with all trees, which takes minutes per job.
"""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    at,
    failure,
    create_lines_df,
    raw_failures,
    raw_readings,
    reading,
    run_sql,
)
from vanewatch.models.settings import GBTParams
from vanewatch.queries import features_sql, landing_sql, models, streams_sql
from vanewatch.schemas import FEATURES, HORIZON_HOURS, HOUR_KEY, LABELS, get_label_name

KEY_COLUMNS = list(HOUR_KEY)
TEST_PERIOD_FILTER = "hour_start >= '2023-07-01'"


def write_fleet(spark, output_dir):
    """Write 20 days of data for four turbines, each with its own failure type preceded by rising heat or vibration."""
    sensor_by_cause = {
        "gearbox": "gearbox_temp_c",
        "generator": "generator_temp_c",
        "rotor": "vibration_mm_s",
        "bearing": "vibration_mm_s",
    }
    rng, readings, failures = random.Random(8), [], []
    for turbine, (cause, affected_sensor) in zip(
        ("007", "7", "", "é"), sensor_by_cause.items()
    ):
        starts = (80, 200, 400)
        failures += [
            failure(start - 48, start, start + 2, turbine, failure_type=cause)
            for start in starts
        ] * 2
        for hour in range(480):
            values = {
                sensor: rng.gauss(10, 1)
                for sensor in sensor_by_cause.values()
                if rng.random() > 0.05
            }
            values[affected_sensor] = rng.gauss(10, 1) + sum(
                hour - start + 48 for start in starts if 0 < start - hour < 48
            )
            readings += [reading(hour, turbine, **values)] * rng.choice(
                [0, 2] + [1] * 30
            )
    readings += [
        reading(5, None),
        reading(6, event_ts="N/A"),
        reading(7, energy_kwh=None),
        reading(300, "once"),
    ]

    tables = {
        "scada_readings": raw_readings(spark, readings),
        "failure_logs": raw_failures(spark, failures),
        "scada_json_lines": create_lines_df(
            spark, a=[*(json.dumps(row, default=str) for row in readings), '{"cut', ""]
        ),
        "failure_json_lines": create_lines_df(
            spark, a=[json.dumps(row) for row in failures]
        ),
        "metadata_csv_lines": create_lines_df(
            spark, a=["turbine_id,model", "007,M1", "007,M2"]
        ),
    }
    for name, df in tables.items():
        output_df = (
            df
            if "arrived_at" in df.columns
            else df.withColumn("arrived_at", F.lit(at(0)))
        )
        output_df.write.parquet(f"{output_dir}/{name}.parquet")
    return output_dir


@pytest.fixture(
    scope="module",
    params=["made_up", pytest.param("sample", marks=pytest.mark.full_size)],
)
def data_dir(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        yield data_dir
        return
    original_estimator = GBTParams.estimator
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            GBTParams,
            "estimator",
            lambda params: original_estimator(params).setMaxIter(4),
        )
        yield write_fleet(spark, str(tmp_path_factory.mktemp("fleet")))


@pytest.fixture(scope="module")
def feature_rows(data_dir):
    return run_sql(features_sql.STORED_FEATURES_SQL, data_dir)


@pytest.fixture(scope="module")
def truth(feature_rows):
    return feature_rows.select(
        [*KEY_COLUMNS, *LABELS, "failure_cause_label"]
    ).to_pandas()


def to_pandas(df):
    pdf = df.toArrow().to_pandas()
    return (
        pdf.assign(hour_start=pdf.hour_start.dt.tz_convert(None))
        if "hour_start" in pdf
        else pdf
    )


def join_one_to_one(actual, expected):
    """Join on all shared columns, asserting a one-to-one match with no unmatched rows on either side."""
    joined_pdf = actual.merge(expected, validate="1:1")
    assert len(joined_pdf) == len(actual) == len(expected)
    return joined_pdf


def assert_beats_chance(pdf, score_col, label_col):
    assert pdf[score_col].between(0, 1).all()
    test_pdf = pdf.query(TEST_PERIOD_FILTER)
    scores = test_pdf[score_col].to_numpy()
    labels = test_pdf[label_col].to_numpy()
    average_precision = np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )
    assert average_precision >= 2 * labels.mean()


def assert_consistent_records(metrics, truth, label_col):
    test_pdf = truth.query(TEST_PERIOD_FILTER)
    assert set(metrics.train_rows) == {len(truth.query("hour_start <= '2023-06-30'"))}
    assert (set(metrics.test_rows), set(metrics.test_positives)) == (
        {len(test_pdf)},
        {test_pdf[label_col].sum()},
    )
    f1 = (
        2
        * metrics.true_positives
        / (metrics.true_positives + metrics.false_positives + metrics.test_positives)
    )
    np.testing.assert_allclose(metrics.f1, f1, atol=1e-8)


def test_batch_predict_preserves_rows_and_features(
    spark, data_dir, feature_rows, truth
):
    predictions_df = models.batch_predict(spark, data_dir)
    assert_same_table(
        predictions_df.drop("score", "prediction").toArrow(),
        feature_rows.select([*KEY_COLUMNS, *FEATURES]),
    )
    pdf = join_one_to_one(to_pandas(predictions_df.drop(*FEATURES)), truth)
    assert (pdf.prediction == (pdf.score > 0.5)).all()
    assert_beats_chance(pdf, "score", get_label_name(24))


def test_predictions_use_saved_threshold_and_beat_all_positive_baseline(
    spark, data_dir, truth
):
    pdf = join_one_to_one(
        to_pandas(models.predict_at_saved_threshold(spark, data_dir)),
        truth.query(TEST_PERIOD_FILTER),
    )
    assert (pdf.prediction == (pdf.score >= pdf.threshold)).all()
    positives = pdf.label_fail_24h.sum()
    true_positives = (pdf.prediction * pdf.label_fail_24h).sum()
    assert true_positives / (positives + pdf.prediction.sum()) > positives / (
        positives + len(pdf)
    )


def test_multi_model_predict_scores_with_all_four_models(spark, data_dir, truth):
    pdf = join_one_to_one(to_pandas(models.multi_model_predict(spark, data_dir)), truth)
    for hours in (24, 72):
        assert not pdf[f"score_fixed_{hours}h"].equals(pdf[f"score_tuned_{hours}h"])
        for model in (f"fixed_{hours}h", f"tuned_{hours}h"):
            assert (pdf[f"prediction_{model}"] == (pdf[f"score_{model}"] > 0.5)).all()
            assert_beats_chance(pdf, f"score_{model}", get_label_name(hours))


def test_every_horizon_beats_chance(spark, data_dir, truth):
    pdf = to_pandas(models.train_all_horizons(spark, data_dir))
    for hours in HORIZON_HOURS:
        horizon_pdf = pdf[pdf.horizon_hours == hours].rename(
            columns={"label": get_label_name(hours)}
        )
        assert_beats_chance(
            join_one_to_one(horizon_pdf, truth.query(TEST_PERIOD_FILTER)),
            "score",
            get_label_name(hours),
        )


def test_save_and_load_preserves_scores_for_both_model_versions(spark, data_dir, truth):
    pdf = to_pandas(models.model_version_roundtrip(spark, data_dir))
    assert pdf.score_before.equals(pdf.score_after)
    assert pdf.groupby(KEY_COLUMNS).score_after.nunique().max() == 2
    for version in (1, 2):
        assert_beats_chance(
            join_one_to_one(pdf[pdf.model_version == version], truth),
            "score_after",
            get_label_name(24),
        )


def test_cause_classifier_meets_minimum_macro_recall(spark, data_dir, truth):
    pdf = join_one_to_one(
        to_pandas(models.train_cause_classifier(spark, data_dir)),
        truth.query(TEST_PERIOD_FILTER),
    )
    np.testing.assert_allclose(pdf.filter(like="probability_").sum(axis=1), 1)
    assert (pdf.predicted_cause == pdf.failure_cause_label).groupby(
        pdf.failure_cause_label
    ).mean().mean() >= 0.35


def test_stream_predict_scores_each_closed_hour_in_test_period_once(
    spark, data_dir, truth
):
    closed_hours = (
        run_sql(streams_sql.CLOSED_HOURS_SQL, data_dir).select(KEY_COLUMNS).to_pandas()
    )
    pdf = join_one_to_one(
        to_pandas(models.stream_predict(spark, data_dir)),
        truth.merge(closed_hours).query(TEST_PERIOD_FILTER),
    )
    assert_beats_chance(pdf, "score", get_label_name(24))


def test_files_to_predictions_end_to_end(spark, data_dir):
    labels_sql = f"SELECT turbine_id, hour_start, targets[3] AS label_fail_24h FROM ({landing_sql.FEATURES_FROM_FILES_SQL})"
    pdf = join_one_to_one(
        to_pandas(models.files_to_predictions(spark, data_dir)),
        run_sql(labels_sql, data_dir).to_pandas(),
    )
    assert set(pdf.query("'2023-06-30' < hour_start < '2023-07-01'").split_name) == {
        "gap"
    }
    mean_scores = (
        pdf.query("split_name == 'train'").groupby(get_label_name(24)).score.mean()
    )
    assert mean_scores[1] > mean_scores[0]


@pytest.mark.parametrize(
    "job", [models.train_depth_limited_trees, models.train_leaf_limited_trees]
)
def test_presets_beat_chance(spark, data_dir, truth, job):
    assert_beats_chance(
        join_one_to_one(
            to_pandas(job(spark, data_dir)), truth.query(TEST_PERIOD_FILTER)
        ),
        "score",
        get_label_name(24),
    )


@pytest.mark.parametrize(
    "job", [models.train_fixed_champion, models.train_tuned_champion]
)
def test_candidate_with_highest_f1_is_champion(spark, data_dir, truth, job):
    metrics = to_pandas(job(spark, data_dir)).sort_values(
        ["f1", "family"], ascending=[False, True]
    )
    assert_consistent_records(metrics, truth, get_label_name(24))
    assert metrics.is_champion.tolist() == [True, False]
    assert (metrics.pr_auc >= 2 * metrics.test_positives / metrics.test_rows).all()


def test_best_trials_beat_all_positive_baseline(spark, data_dir, truth):
    trials = to_pandas(models.tune_with_trial_log(spark, data_dir))
    assert_consistent_records(trials, truth, get_label_name(72))
    assert (
        trials.groupby("family").trial_number.apply(sorted).tolist()
        == [[0, 1, 2, 3, 4]] * 2
    )
    best_trials = trials[trials.is_best].sort_values("family")
    assert best_trials.f1.tolist() == trials.groupby("family").f1.max().tolist()
    assert (
        best_trials.f1
        >= 2
        * best_trials.test_positives
        / (best_trials.test_positives + best_trials.test_rows)
        + 0.1
    ).all()


def test_registered_champions_reproduce_saved_metrics(spark, data_dir, truth):
    pdf = to_pandas(models.score_registered_champions(spark, data_dir))
    assert set(pdf.model_name) == {
        "failure_24h",
        "failure_72h",
        "failure_tuned_24h",
        "failure_tuned_72h",
    }
    metadata_columns = [
        "model_name",
        "model_version",
        "horizon_hours",
        "saved_threshold",
        "saved_f1",
    ]
    for (_, version, hours, threshold, f1), model_pdf in pdf.groupby(metadata_columns):
        label_col = get_label_name(hours)
        assert_beats_chance(
            join_one_to_one(model_pdf.rename(columns={"label": label_col}), truth),
            "score",
            label_col,
        )
        test_pdf = model_pdf.query(TEST_PERIOD_FILTER)
        flagged_pdf = test_pdf[test_pdf.score >= threshold]
        assert version == 1 and f1 == pytest.approx(
            2 * flagged_pdf.label.sum() / (len(flagged_pdf) + test_pdf.label.sum())
        )


def test_only_best_validation_trial_is_evaluated_on_test_set(spark, data_dir, truth):
    trials = to_pandas(models.tune_on_validation(spark, data_dir))
    ranked_trials = trials.sort_values(
        ["f1", "family", "trial_number"], ascending=[False, True, True]
    )
    assert (
        ranked_trials.is_champion.tolist()
        == ranked_trials.test_pr_auc.notna().tolist()
        == [True] + [False] * 9
    )
    assert set(trials.fit_rows) == {len(truth.query("hour_start <= '2023-06-24'"))}
    assert set(trials.validation_rows) == {
        len(truth.query("'2023-06-25' <= hour_start <= '2023-06-30'"))
    }
    assert (
        trials.test_pr_auc.max()
        >= 2 * truth.query(TEST_PERIOD_FILTER).label_fail_24h.mean()
    )


def test_temperature_or_vibration_is_top_contributor_for_positive_labels(
    spark, data_dir, truth
):
    pdf = to_pandas(models.explain_predictions(spark, data_dir))
    join_one_to_one(pdf[pdf.sensor_rank == 7], truth.query(TEST_PERIOD_FILTER))
    sorted_pdf = pdf.sort_values(
        [*KEY_COLUMNS, "contribution", "sensor"], ascending=[True, True, False, True]
    )
    assert sorted_pdf.sensor_rank.tolist() == [1, 2, 3, 4, 5, 6, 7] * (len(pdf) // 7)
    assert pdf.contribution.equals(pdf.score - pdf.score_at_usual)
    mean_contributions = (
        pdf[pdf.label_fail_24h == 1].groupby("sensor").contribution.mean()
    )
    assert mean_contributions.max() > 0 and mean_contributions.idxmax().endswith(
        ("_temp_c", "vibration_mm_s")
    )


def test_backtest_scores_every_hour_from_first_cutoff_with_latest_prior_model(
    spark, data_dir, truth
):
    pdf = join_one_to_one(
        to_pandas(models.walk_forward_backtest(spark, data_dir)),
        truth.query("hour_start >= '2023-06-24'"),
    )
    assert (
        (pdf.hour_start - pdf.cutoff_ts.dt.tz_convert(None)).dt.days.between(0, 6).all()
    )
    assert pdf.groupby("cutoff_ts").train_rows.max().diff().dropna().gt(0).all()
    assert_beats_chance(pdf, "score", get_label_name(24))
