"""Model training, tuning, registration and inference jobs on the historical dataset.

Jobs default to the full presets and hyperparameter searches. Override them with ``settings`` or ``trials`` where available.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.functions.sql import array_of
from vanewatch.models.classifier import Classifier
from vanewatch.models.settings import (
    DEPTH_LIMITED_PRESET,
    LEAF_LIMITED_PRESET,
    PRESETS,
    SEED,
    TRIALS_PER_MODEL_FAMILY,
    GBTParams,
    sample_search_params,
)
from vanewatch.plans import names, scoring, training
from vanewatch.plans.live import start_live_features, start_live_predictions
from vanewatch.plans.training import (
    DEFAULT_SPLIT,
    TUNED_PREFIX,
    VALIDATED_PREFIX,
    TrainingTask,
)
from vanewatch.queries.history import HistoricalDataset
from vanewatch.queries.landing import restore_landing
from vanewatch.queries.streams import closed_hours_in_two_runs
from vanewatch.schemas import (
    FEATURES,
    HORIZON_HOURS,
    HOUR_KEY,
    HYPERPARAMETER_FIELDS,
    get_label_name,
)
from vanewatch.session import run_concurrently
from vanewatch.sources.lake import Lake
from vanewatch.streaming.control import await_all_termination

NEXT_DAY_TASK = TrainingTask.for_horizon(24)
VALIDATION_SPLIT = DEFAULT_SPLIT.for_validation(
    held_out=timedelta(days=5), gap=timedelta(days=1)
)
WEEKLY_CUTOFFS = tuple(
    datetime(2023, 6, 24, tzinfo=UTC) + timedelta(weeks=week) for week in range(3)
)


def train_depth_limited_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 300 boosted trees of depth 6 and predict failure probabilities for the test set."""
    return _score_test_set(HistoricalDataset(spark, data_dir), DEPTH_LIMITED_PRESET)


def train_leaf_limited_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 300 boosted trees of up to 32 leaves and predict failure probabilities for the test set."""
    return _score_test_set(HistoricalDataset(spark, data_dir), LEAF_LIMITED_PRESET)


def train_fixed_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both presets for the 24-hour horizon, evaluate them on the test set and register the better one."""
    selection = training.train_champion(
        _prepare_training_lake(spark, data_dir), NEXT_DAY_TASK
    )
    return selection.finalists.drop(*HYPERPARAMETER_FIELDS, "model_id")


def train_tuned_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune both model families for the 24-hour horizon, refit the best of each and register the champion."""
    selection = training.tune_champion(
        _prepare_training_lake(spark, data_dir),
        TrainingTask.for_horizon(24, TUNED_PREFIX),
    )
    trial_counts = (
        selection.trials.groupBy("family")
        .count()
        .selectExpr("family", "int(count) AS trials")
    )
    return trial_counts.join(selection.finalists.drop("model_id"), "family")


def tune_with_trial_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and register the 72-hour classifier, and return the log of all its trials."""
    return training.tune_champion(
        _prepare_training_lake(spark, data_dir),
        TrainingTask.for_horizon(72, TUNED_PREFIX),
    ).trials


def tune_on_validation(
    spark: SparkSession,
    data_dir: str,
    trials: int = TRIALS_PER_MODEL_FAMILY,
    seed: int = SEED,
) -> DataFrame:
    """Select the 24-hour model and its threshold on the validation set, then evaluate it on the test set."""
    lake = _prepare_training_lake(spark, data_dir)
    task = TrainingTask.for_horizon(24, VALIDATED_PREFIX)
    return training.tune_on_validation(
        lake, task, VALIDATION_SPLIT, sample_search_params(trials, seed)
    ).trials


def train_all_horizons(
    spark: SparkSession, data_dir: str, settings: GBTParams = DEPTH_LIMITED_PRESET
) -> DataFrame:
    """Register a classifier for each horizon and score the test set with all of them in one scan."""
    history = HistoricalDataset(spark, data_dir)
    features_df = history.store_features()
    model_specs = {
        task.model_name: (task.target, settings)
        for task in map(TrainingTask.for_horizon, HORIZON_HOURS)
    }
    scored = features_df.filter(DEFAULT_SPLIT.is_test)
    struct_exprs = []
    for hours, model in zip(
        HORIZON_HOURS,
        _train_and_load_models(history.lake, features_df, model_specs),
        strict=True,
    ):
        scored = model.with_score(scored, f"score_{hours}")
        struct_exprs.append(
            f"struct({hours} AS horizon_hours, {get_label_name(hours)} AS label, score_{hours} AS score)"
        )
    unpivoted = scored.selectExpr(*HOUR_KEY, f"inline({array_of(struct_exprs)})")
    return unpivoted.select("horizon_hours", *HOUR_KEY, "label", "score")


def train_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict the failing component and apply it to the test set."""
    lake = _prepare_training_lake(spark, data_dir)
    test_df = lake.read(names.CAUSE_TRAINING).filter(DEFAULT_SPLIT.is_test)
    return training.classify_causes(training.train_cause_model(lake), test_df).drop(
        *FEATURES
    )


def batch_predict(
    spark: SparkSession, data_dir: str, settings: GBTParams = DEPTH_LIMITED_PRESET
) -> DataFrame:
    """Register a 24-hour model, load it by name and version, and run batch inference on all hourly rows."""
    history = HistoricalDataset(spark, data_dir)
    model = _train_next_day_model(history, settings)
    return model.predict(
        history.lake.read(NEXT_DAY_TASK.table).drop(NEXT_DAY_TASK.target)
    )


def predict_at_saved_threshold(
    spark: SparkSession, data_dir: str, settings: Sequence[GBTParams] = PRESETS
) -> DataFrame:
    """Classify the test set using the champion model's saved decision threshold.

    The champion and threshold are selected on a validation set at the end of the training period, so
    the test data is unseen and the predictions reflect production behavior.
    """
    lake = _prepare_training_lake(spark, data_dir)
    features_df = lake.read(NEXT_DAY_TASK.table)
    selection = training.train_champion(
        lake, replace(NEXT_DAY_TASK, split=VALIDATION_SPLIT), settings
    )
    model = training.get_model_registry(lake).load(
        NEXT_DAY_TASK.model_name, selection.version
    )
    predictions = model.predict(
        features_df.filter(DEFAULT_SPLIT.is_test), threshold=model.threshold
    )
    threshold = F.lit(model.threshold).alias("threshold")
    return predictions.select(
        *HOUR_KEY, NEXT_DAY_TASK.target, "score", threshold, "prediction"
    )


def multi_model_predict(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[GBTParams] = PRESETS,
    trials: int = TRIALS_PER_MODEL_FAMILY,
) -> DataFrame:
    """Register preset and tuned champions for the 24- and 72-hour horizons and return their scores in wide format."""
    history = HistoricalDataset(spark, data_dir)
    scored = history.store_features()
    versions = training.register_champions(
        history.lake, (24, 72), settings, sample_search_params(trials)
    )
    loaded_models = scoring.load_registered(
        history.lake, [(task.model_name, version) for task, version in versions.items()]
    )
    output_cols = []
    for task, (_, _, model) in zip(versions, loaded_models, strict=True):
        suffix = f"_{'tuned' if task.model_prefix == TUNED_PREFIX else 'fixed'}_{task.horizon_hours}h"
        scored = model.predict(scored, suffix)
        output_cols += [f"score{suffix}", f"prediction{suffix}"]
    return scored.select(
        *HOUR_KEY, get_label_name(24), get_label_name(72), *output_cols
    )


def score_registered_champions(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[GBTParams] = PRESETS,
    trials: int = TRIALS_PER_MODEL_FAMILY,
) -> DataFrame:
    """Register the four ``multi_model_predict`` champions and return a row per hour and model, with training metadata."""
    history = HistoricalDataset(spark, data_dir)
    features_df = history.store_features()
    versions = training.register_champions(
        history.lake, (24, 72), settings, sample_search_params(trials)
    )
    model_refs = [(task.model_name, version) for task, version in versions.items()]
    return scoring.score_registered(history.lake, model_refs, features_df)


def explain_predictions(
    spark: SparkSession, data_dir: str, settings: GBTParams = DEPTH_LIMITED_PRESET
) -> DataFrame:
    """Compute per-sensor contributions to a registered model's failure score for each test row."""
    history = HistoricalDataset(spark, data_dir)
    model = _train_next_day_model(history, settings)
    return scoring.sensor_contributions(
        model, history.lake.read(NEXT_DAY_TASK.table).filter(DEFAULT_SPLIT.is_test)
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: GBTParams = DEPTH_LIMITED_PRESET
) -> DataFrame:
    """Backtest weekly retraining: fit on the data available at each cutoff and score the next period as in production."""
    history = HistoricalDataset(spark, data_dir)
    return scoring.walk_forward(
        history.raw_readings,
        history.table("failure_logs"),
        WEEKLY_CUTOFFS,
        24,
        settings,
    )


def model_version_roundtrip(
    spark: SparkSession, data_dir: str, settings: Sequence[GBTParams] = PRESETS
) -> DataFrame:
    """Register two versions of a model and score all hourly rows with each, before and after reloading.

    The reloaded models receive the feature columns in reverse order to show that they are resolved by name.
    """
    lake = _prepare_training_lake(spark, data_dir)
    features_df = lake.read(NEXT_DAY_TASK.table)
    registry = training.get_model_registry(lake)
    train_set = training.training_set(features_df, [NEXT_DAY_TASK.target])
    fitted_models = train_set.fit_all(
        [(NEXT_DAY_TASK.target, params) for params in settings]
    )
    versions = [
        registry.publish(NEXT_DAY_TASK.model_name, model) for model in fitted_models
    ]

    def compare_scores(model: Classifier, version: int) -> DataFrame:
        passthrough_cols = [*HOUR_KEY, NEXT_DAY_TASK.target, "score_before"]
        reversed_input = model.with_score(features_df, "score_before").selectExpr(
            *passthrough_cols, *reversed(FEATURES)
        )
        scored = registry.load(NEXT_DAY_TASK.model_name, version).with_score(
            reversed_input, "score_after"
        )
        return scored.selectExpr(
            f"{version} AS model_version", *passthrough_cols, "score_after"
        )

    comparisons = [
        partial(compare_scores, model, version)
        for model, version in zip(fitted_models, versions, strict=True)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, comparisons))


def stream_predict(
    spark: SparkSession, data_dir: str, settings: GBTParams = DEPTH_LIMITED_PRESET
) -> DataFrame:
    """Register a 24-hour model, then run streaming inference on the test period as hourly windows close."""
    history = HistoricalDataset(spark, data_dir)
    hourly_batches = closed_hours_in_two_runs(history)
    model = _train_next_day_model(history, settings)
    for batch_df in hourly_batches:
        batch_df.write.mode("append").parquet(history.lake.path(names.HOURLY))
        await_all_termination(start_live_features(history.lake))
        await_all_termination(
            start_live_predictions(history.lake, model, since=DEFAULT_SPLIT.test_from)
        )
    return history.lake.read(names.LIVE_PREDICTIONS)


def files_to_predictions(
    spark: SparkSession, data_dir: str, settings: GBTParams = DEPTH_LIMITED_PRESET
) -> DataFrame:
    """Run the pipeline end to end: ingest landing files, build tables, register a model and score all hourly rows."""
    history = HistoricalDataset(spark, data_dir)
    predictions = training.refresh_and_predict(
        history.lake, restore_landing(history), NEXT_DAY_TASK, settings
    )
    return predictions.select(
        *HOUR_KEY, "split_name", NEXT_DAY_TASK.target, "score", "prediction"
    )


def _prepare_training_lake(spark: SparkSession, data_dir: str) -> Lake:
    history = HistoricalDataset(spark, data_dir)
    history.store_features()
    return history.lake


def _score_test_set(history: HistoricalDataset, settings: GBTParams) -> DataFrame:
    features_df = history.store_features()
    model = training.training_set(features_df, [NEXT_DAY_TASK.target]).fit(
        NEXT_DAY_TASK.target, settings
    )
    return model.with_score(features_df.filter(DEFAULT_SPLIT.is_test)).select(
        *HOUR_KEY, NEXT_DAY_TASK.target, "score"
    )


def _train_next_day_model(
    history: HistoricalDataset, settings: GBTParams
) -> Classifier:
    return _train_and_load_models(
        history.lake,
        history.store_features(),
        {NEXT_DAY_TASK.model_name: (NEXT_DAY_TASK.target, settings)},
    )[0]


def _train_and_load_models(
    lake: Lake, features_df: DataFrame, wanted: dict[str, tuple[str, GBTParams]]
) -> list[Classifier]:
    """Train and register the requested models, then reload them by name and version."""
    versions = training.train_and_register(lake, features_df, wanted)
    return [
        entry.model for entry in scoring.load_registered(lake, list(versions.items()))
    ]
