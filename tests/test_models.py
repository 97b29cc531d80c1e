"""Tests for model training, tuning, registration and scoring on a small synthetic dataset with a known signal."""

from __future__ import annotations

import math
import random
from dataclasses import astuple, replace
from datetime import timedelta

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.support import at, raw_readings, records, table, collect_sorted_tuples
from vanewatch import Lake
from vanewatch.models import fitting, settings
from vanewatch.models.classifier import SignatureError
from vanewatch.models.fitting import evaluate
from vanewatch.models.inputs import TimeSplit, build_weighted_matrix
from vanewatch.models.settings import GBTParams, RandomForestParams
from vanewatch.plans import names, training
from vanewatch.plans.training import TrainingTask
from vanewatch.queries.history import HistoricalDataset

TARGET = "label_fail_24h"
CAUSE = "failure_cause_label"
SCHEMA = f"turbine_id string, hour_start timestamp, heat double, noise double, dead double, {TARGET} int, {CAUSE} int"
SPLIT = TimeSplit("hour_start", at(199), at(210))
VALIDATION_SPLIT = SPLIT.for_validation(
    held_out=timedelta(hours=49), gap=timedelta(hours=11)
)
TASK = TrainingTask("hours", TARGET, 24, split=SPLIT)
SMALL_TREES = GBTParams(n_estimators=4, learning_rate=0.3, max_depth=3, subsample=0.8)
STUMP = GBTParams(n_estimators=1, learning_rate=0.1, num_leaves=2)


@pytest.fixture(scope="module")
def hours(spark, tmp_path_factory):
    """Hourly rows where high or low `heat` signals failure. `noise` includes null, NaN and inf; `dead` is all null."""
    rng, rows = random.Random(7), []
    for turbine in "ABCDE":
        for hour in range(300):
            cause = rng.choices([0, 1, 2], [88, 6, 6])[0]
            noise = rng.choice([rng.random()] * 9 + [None, math.nan, math.inf])
            rows.append(
                (
                    turbine,
                    at(hour),
                    rng.gauss((60, 66, 54)[cause], 1),
                    noise,
                    None,
                    min(cause, 1),
                    cause,
                )
            )
    return Lake(spark, str(tmp_path_factory.mktemp("hours"))).replace(
        "hours", table(spark, SCHEMA, rows)
    )


@pytest.fixture(scope="module")
def model(hours):
    return training.training_set(hours, [TARGET], SPLIT).fit(TARGET, SMALL_TREES)


def scores(model, df):
    return collect_sorted_tuples(
        model.with_score(df), "turbine_id", "hour_start", "score"
    )


def test_imputation_and_weights_use_only_training_rows(spark):
    values = [
        (0, 2.0, 0),
        (1, 4.0, 0),
        (199, math.nan, 1),
        (199.1, 50.0, 1),
        (210, None, 1),
        (211, 99.0, 0),
    ]
    schema = "hour_start timestamp, x double, dead double, y int"
    df = table(spark, schema, [(at(hour), x, None, y) for hour, x, y in values])
    assert collect_sorted_tuples(
        build_weighted_matrix(df, ["x", "dead"], "y", SPLIT),
        "hour_start",
        "x",
        "dead",
        "row_weight",
    ) == [
        (at(0), 2.0, 0.0, 1.0),
        (at(1), 4.0, 0.0, 1.0),
        (at(199), 3.0, 0.0, 2.0),
        (at(210), 3.0, 0.0, 1.0),
        (at(211), 99.0, 0.0, 1.0),
    ]


def test_rejects_overlapping_train_and_test_sets():
    with pytest.raises(ValueError, match="before testing"):
        TimeSplit("hour_start", at(1), at(1))


def test_model_learns_signal_and_excludes_keys_and_other_targets(model, hours):
    assert list(model.signature) == ["heat", "noise", "dead"]
    assert all(0 <= score <= 1 for _, _, score in scores(model, hours))
    assert evaluate([model], hours.filter(SPLIT.is_test))[0].metrics["pr_auc"] > 0.9


def test_model_is_independent_of_holdout_rows_and_partitioning(model, hours):
    perturbed_df = hours.withColumn(
        "heat", F.when(SPLIT.is_train, F.col("heat")).otherwise(1e6)
    ).repartition(7)
    refitted = training.training_set(perturbed_df, [TARGET], SPLIT).fit(
        TARGET, SMALL_TREES
    )
    expected = [
        (*key, pytest.approx(score, abs=1e-9)) for *key, score in scores(model, hours)
    ]
    assert scores(refitted, hours) == expected


@pytest.mark.parametrize("label", [0, 1])
def test_fits_model_on_single_class(hours, label):
    fitted = training.training_set(
        hours.withColumn(TARGET, F.lit(label)), [TARGET], SPLIT
    ).fit(TARGET, STUMP)
    assert set(collect_sorted_tuples(fitted.predict(hours), "prediction")) == {(label,)}


def test_rejects_empty_training_set(hours):
    with pytest.raises(ValueError, match="no training rows"):
        training.training_set(hours.filter(SPLIT.is_test), [TARGET], SPLIT)


def test_model_versions_round_trip_and_match_features_by_name(lake, model, hours):
    registry = training.get_model_registry(lake)
    assert registry.publish("failure_24h", model) == 1
    assert (
        registry.publish("failure_24h", replace(model, metrics={"threshold": 0.25}))
        == 2
    )

    model_v1 = registry.load("failure_24h", 1)
    assert scores(model_v1, hours.select(*reversed(hours.columns))) == scores(
        model, hours
    )
    assert (
        model_v1.threshold,
        model_v1.example,
        registry.load("failure_24h").threshold,
    ) == (None, model.example, 0.25)
    with pytest.raises(LookupError):
        registry.load("failure_24h", 3)
    with pytest.raises(ValueError, match="model name"):
        registry.versions("../elsewhere")


def test_predict_rejects_signature_mismatch(model, hours):
    for invalid_df in (hours.drop("noise"), hours.withColumn("noise", F.lit("loud"))):
        with pytest.raises(SignatureError, match="noise double"):
            model.predict(invalid_df)


def test_registers_champion_with_metrics_matching_its_predictions(lake, hours):
    lake.replace(TASK.table, hours)
    result = training.train_champion(lake, TASK, [STUMP, SMALL_TREES])
    runner_up, best = records(result.finalists, "f1")
    assert (best["family"], best["is_champion"], runner_up["is_champion"]) == (
        "depth_limited",
        True,
        False,
    )
    assert (best["train_rows"], best["test_rows"]) == (1000, 450)

    champion = training.get_model_registry(lake).load("failure_24h", result.version)
    flagged_df = champion.predict(
        hours.filter(SPLIT.is_test), threshold=champion.threshold
    ).filter("prediction = 1")
    labels = [label for (label,) in collect_sorted_tuples(flagged_df, TARGET)]
    assert (labels.count(1), labels.count(0)) == (
        best["true_positives"],
        best["false_positives"],
    )
    assert lake.read(names.MODEL_LOG).count() == 2


@pytest.mark.parametrize(
    "validation", [None, VALIDATION_SPLIT], ids=["test", "validation"]
)
def test_tuning_logs_all_trials_and_refits_best_per_family(lake, hours, validation):
    lake.replace(TASK.table, hours)
    trials = [
        replace(SMALL_TREES, n_estimators=1, max_depth=1),
        SMALL_TREES,
        STUMP,
        STUMP,
    ]
    result = training.tune_champion(lake, TASK, trials, validation)
    split_sizes = (1000, 450) if validation is None else (700, 250)
    assert collect_sorted_tuples(
        lake.read(names.TRIAL_LOG),
        "family",
        "trial_number",
        "is_best",
        "train_rows",
        "test_rows",
    ) == [
        ("depth_limited", 0, False, *split_sizes),
        ("depth_limited", 1, True, *split_sizes),
        ("leaf_limited", 0, True, *split_sizes),
        ("leaf_limited", 1, False, *split_sizes),
    ]
    assert collect_sorted_tuples(
        result.finalists, "family", "n_estimators", "train_rows", "is_champion"
    ) == [
        ("depth_limited", 4, 1000, True),
        ("leaf_limited", 1, 1000, False),
    ]


def test_preset_params_are_passed_to_estimator(spark):
    param_names = (
        "maxIter",
        "maxDepth",
        "stepSize",
        "subsamplingRate",
        "featureSubsetStrategy",
        "seed",
    )
    assert [
        tuple(map(preset.estimator().getOrDefault, param_names))
        for preset in settings.PRESETS
    ] == [
        (300, 6, 0.05, 0.8, "0.8", 42),
        (300, 5, 0.05, 1.0, "1.0", 42),
    ]


@pytest.mark.parametrize("family", settings.FAMILIES)
def test_trials_are_distinct_and_within_search_ranges(spark, family):
    trials = settings.sample_trial_params(family, 5)
    assert trials == settings.sample_trial_params(family, 5)
    assert len({astuple(trial) for trial in trials}) == 5
    for trial in trials:
        assert trial.family == family
        assert 200 <= trial.n_estimators <= 500 and 0.01 <= trial.learning_rate <= 0.1
        assert 0.6 <= trial.subsample <= 0.9 and 0.6 <= trial.colsample_bytree <= 0.9
        depth = trial.estimator().getMaxDepth()
        assert (
            4 <= depth <= 8
            if trial.num_leaves is None
            else 31 <= 2**depth == trial.num_leaves <= 128
        )


@pytest.mark.parametrize("seed", [42, 1, 2])
def test_trials_cover_top_and_bottom_fifth_of_each_search_range(seed):
    shared_ranges = {
        "n_estimators": settings.N_ESTIMATORS_RANGE,
        "learning_rate": settings.LEARNING_RATE_RANGE,
        **dict.fromkeys(
            ("subsample", "colsample_bytree"), settings.SAMPLE_FRACTION_RANGE
        ),
    }
    for family, tree_size_range in zip(
        settings.FAMILIES,
        (
            {"max_depth": settings.MAX_DEPTH_RANGE},
            {"num_leaves": settings.NUM_LEAVES_RANGE},
        ),
    ):
        for name, (low, high) in (shared_ranges | tree_size_range).items():
            values = [
                getattr(trial, name)
                for trial in settings.sample_trial_params(family, 5, seed)
            ]
            assert (
                min(values) <= low + (high - low) / 5
                and max(values) >= high - (high - low) / 5
            )


def test_partition_count_is_independent_of_cluster_size(hours, lake, monkeypatch):
    monkeypatch.setattr(fitting, "MIN_ROWS_PER_TASK", 250)
    for cores in (2, 1000):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        fitted = training.training_set(hours, [TARGET], SPLIT).fit(TARGET, STUMP)
        assert fitted.partitions == 4
    registry = training.get_model_registry(lake)
    assert registry.load("model", registry.publish("model", fitted)).partitions == 4


def test_model_selection_on_validation_set_ignores_test_rows(lake, hours):
    trial_results = []
    for df in (hours, hours.withColumn("heat", F.when(SPLIT.is_train, F.col("heat")))):
        lake.replace(TASK.table, df)
        result = training.tune_on_validation(
            lake, TASK, VALIDATION_SPLIT, [SMALL_TREES, SMALL_TREES, STUMP]
        )
        trial_results.append(
            collect_sorted_tuples(
                result.trials, "family", "trial_number", "is_champion", "true_positives"
            )
        )
        (logged,), model = records(result.finalists), training.get_model_registry(
            lake
        ).load("failure_24h", result.version)
        flagged_df = model.predict(
            df.filter(SPLIT.is_test), threshold=logged["threshold"]
        ).filter("prediction = 1")
        assert model.threshold == logged["threshold"]
        assert (
            flagged_df.count()
            == logged["test_true_positives"] + logged["test_false_positives"]
        )
    assert trial_results[0] == trial_results[1] and [
        row[2] for row in trial_results[0]
    ] == [True, False, False]


def test_explanation_matches_scoring_with_features_set_to_training_mean(model, hours):
    explanation_df = model.explain(
        hours, {"warmth": ["heat"], "b": ["dead"], "a": ["dead"]}
    )
    baseline_df = hours.withColumn(
        "heat", F.lit(hours.filter(SPLIT.is_train).agg(F.avg("heat")).first()[0])
    )
    baseline_scores = collect_sorted_tuples(
        explanation_df.filter("group = 'warmth'"),
        "turbine_id",
        "hour_start",
        "score_at_usual",
    )
    assert baseline_scores == scores(model, baseline_df)
    assert set(
        collect_sorted_tuples(explanation_df.filter("score > 0.5"), "rank", "group")
    ) == {(1, "warmth"), (2, "a"), (3, "b")}


def test_unseen_causes_have_zero_probability(hours):
    forest = training.training_set(hours, [CAUSE], SPLIT).fit(
        CAUSE, RandomForestParams(n_estimators=10, max_depth=3)
    )
    predictions = records(training.classify_causes(forest, hours.filter(SPLIT.is_test)))
    for row in predictions:
        probabilities = [row[f"probability_{code}"] for code in range(5)]
        assert sum(probabilities) == pytest.approx(1) and probabilities[3:] == [0, 0]
        assert row["predicted_cause"] == probabilities.index(max(probabilities))
    assert sum(row["predicted_cause"] == row[CAUSE] for row in predictions) > 0.9 * len(
        predictions
    )


def test_full_preset_beats_random_baseline_on_sample_data(spark, data_dir):
    features_df = HistoricalDataset(spark, data_dir).store_features()
    train_set = training.training_set(features_df, [TARGET])
    fitted = train_set.fit(TARGET, settings.LEAF_LIMITED_PRESET)
    metrics = evaluate([fitted], features_df.filter(training.DEFAULT_SPLIT.is_test))[
        0
    ].metrics
    assert train_set.row_count >= 5000 and fitted.fitted.stages[0].getNumTrees == 300
    assert metrics["pr_auc"] >= 2 * metrics["positive_count"] / metrics["case_count"]
