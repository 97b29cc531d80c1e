"""Training, tuning and registering failure classifiers."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.sql import to_ddl
from vanewatch.models.classifier import Classifier
from vanewatch.models.fitting import (
    TrainingSet,
    select_best_model,
    evaluate,
    evaluate_at_threshold,
)
from vanewatch.models.inputs import TimeSplit
from vanewatch.models.registry import ModelRegistry
from vanewatch.models.settings import (
    DEPTH_LIMITED_PRESET,
    PRESETS,
    GBTParams,
    RandomForestParams,
    ModelParams,
    sample_search_params,
)
from vanewatch.plans import names
from vanewatch.plans.features import open_table
from vanewatch.plans.refresh import refresh
from vanewatch.schemas import (
    CAUSE_LABEL,
    CAUSE_CODES,
    HOUR_KEY,
    HYPERPARAMETER_FIELDS,
    TARGETS,
    get_label_name,
)
from vanewatch.session import run_concurrently
from vanewatch.sources.lake import Lake
from vanewatch.sources.storage import create_local_dataframe

DEFAULT_SPLIT = TimeSplit(
    "hour_start", datetime(2023, 6, 30, tzinfo=UTC), datetime(2023, 7, 1, tzinfo=UTC)
)
FIXED_PREFIX = "failure"
TUNED_PREFIX = "failure_tuned"
VALIDATED_PREFIX = "failure_validated"

CAUSE_MODEL_PARAMS = RandomForestParams(n_estimators=60, max_depth=6)

_PARAMS_DDL = to_ddl(HYPERPARAMETER_FIELDS)
_COUNTS_DDL = "train_rows bigint, test_rows bigint, test_positives bigint"
_MODEL_LOG_SCHEMA = (
    f"family string, {_PARAMS_DDL}, {_COUNTS_DDL}, scale_pos_weight double, threshold double, true_positives bigint,"
    " false_positives bigint, precision double, recall double, f1 double, pr_auc double, is_champion boolean,"
    " model_id string"
)
_TRIAL_LOG_SCHEMA = (
    f"family string, trial_number int, {_PARAMS_DDL}, {_COUNTS_DDL}, true_positives bigint, false_positives bigint,"
    " f1 double, is_best boolean"
)
_VALIDATION_LOG_SCHEMA = (
    f"family string, trial_number int, {_PARAMS_DDL}, fit_rows bigint, validation_rows bigint,"
    " validation_positives bigint, threshold double, true_positives bigint, false_positives bigint, f1 double,"
    " is_champion boolean, test_rows bigint, test_positives bigint, test_true_positives bigint,"
    " test_false_positives bigint, test_pr_auc double"
)
# Serialize log writes: concurrent appends to one path would share Spark's temporary directory.
_log_append_lock = threading.Lock()


@dataclass(frozen=True)
class TrainingTask:
    """A lake table and the ``target`` column to predict. All columns except keys and targets are features."""

    table: str
    target: str
    horizon_hours: int
    model_prefix: str = FIXED_PREFIX
    split: TimeSplit = DEFAULT_SPLIT

    @classmethod
    def for_horizon(
        cls, hours: int, prefix: str = FIXED_PREFIX, split: TimeSplit = DEFAULT_SPLIT
    ) -> TrainingTask:
        """Create a task that predicts failures within ``hours`` from that horizon's training table."""
        return cls(
            names.horizon_training(hours), get_label_name(hours), hours, prefix, split
        )

    @property
    def model_name(self) -> str:
        """The name under which the task's champion model is registered."""
        return f"{self.model_prefix}_{self.horizon_hours}h"


@dataclass(frozen=True)
class ModelSelectionResult:
    """Test metrics for the ``finalists``, the champion's registered ``version``, and an optional ``trials`` log."""

    finalists: DataFrame
    version: int
    trials: DataFrame | None = None


def get_model_registry(lake: Lake) -> ModelRegistry:
    """Return the lake's model registry."""
    return ModelRegistry(lake.spark, lake.path(names.MODELS))


def training_set(
    table: DataFrame,
    targets: Sequence[str],
    split: TimeSplit = DEFAULT_SPLIT,
    as_vectors: bool = False,
    fits_at_once: int = 1,
) -> TrainingSet:
    """Build a training set from the train split. Features exclude keys and all targets, even unrequested ones."""
    feature_cols = [
        name for name in table.columns if name not in {*HOUR_KEY, *TARGETS, *targets}
    ]
    return TrainingSet(
        table.filter(split.is_train),
        HOUR_KEY,
        feature_cols,
        targets,
        as_vectors,
        fits_at_once,
    )


def train_champion(
    lake: Lake,
    task: TrainingTask,
    candidates: Sequence[GBTParams] = PRESETS,
    fits_at_once: int = 1,
) -> ModelSelectionResult:
    """Fit the candidates, evaluate them on the test set, save them all and register the best."""
    df = open_table(lake, task.table)
    train_set = training_set(df, [task.target], task.split, fits_at_once=fits_at_once)
    return ModelSelectionResult(
        *_select_and_register_champion(lake, task, df, train_set, candidates)
    )


def tune_champion(
    lake: Lake,
    task: TrainingTask,
    trials: Sequence[GBTParams] | None = None,
    validation: TimeSplit | None = None,
    fits_at_once: int = 1,
) -> ModelSelectionResult:
    """Run a hyperparameter search, log every trial, refit each model family's best and register the best refit.

    By default, trials are ranked by their best F1 on the test set, which biases the final metrics upward. To avoid
    this leakage, pass a ``validation`` split from ``task.split.for_validation`` so the search excludes the test set.
    """
    trials = trials or sample_search_params()
    df = open_table(lake, task.table)
    build_training_set = partial(
        training_set, df, [task.target], fits_at_once=fits_at_once
    )
    refit_set = build_training_set(task.split)
    if validation is None:
        search_set = refit_set
        holdout_df = df.filter(task.split.is_test)
    else:
        search_set = build_training_set(validation)
        holdout_df = df.filter(validation.is_test)
    trial_models = evaluate(
        search_set.fit_all(
            [(task.target, params) for params in trials], scores_only=True
        ),
        holdout_df,
    )

    records, best_params = [], []
    for family in dict.fromkeys(params.family for params in trials):
        family_models = [
            model
            for model, params in zip(trial_models, trials, strict=True)
            if params.family == family
        ]
        best_model = select_best_model(family_models)
        best_params.append(GBTParams(**best_model.settings))
        for trial_number, model in enumerate(family_models):
            records.append(
                {
                    **_build_log_record(model, search_set),
                    "trial_number": trial_number,
                    "is_best": model is best_model,
                }
            )
    log_df = _append_to_log(lake, names.TRIAL_LOG, task, records, _TRIAL_LOG_SCHEMA)
    return ModelSelectionResult(
        *_select_and_register_champion(lake, task, df, refit_set, best_params), log_df
    )


def tune_on_validation(
    lake: Lake,
    task: TrainingTask,
    validation: TimeSplit,
    trials: Sequence[GBTParams] | None = None,
) -> ModelSelectionResult:
    """Select hyperparameters, model family and threshold on ``validation`` only, then refit, evaluate and register.

    The test set is not used for model selection, so the saved metrics reflect production performance.
    """
    trials = trials or sample_search_params()
    df = open_table(lake, task.table)
    search_set = training_set(df, [task.target], validation)
    fitted_models = search_set.fit_all(
        [(task.target, params) for params in trials], scores_only=True
    )
    trial_models = evaluate(fitted_models, df.filter(validation.is_test))
    best_model = select_best_model(trial_models)
    refit_model = training_set(df, [task.target], task.split).fit(
        task.target, GBTParams(**best_model.settings)
    )
    champion = evaluate_at_threshold(
        refit_model, df.filter(task.split.is_test), best_model.threshold
    )

    records = []
    for index, model in enumerate(trial_models):
        record = {
            **_build_log_record(model, search_set),
            "trial_number": sum(
                prior_trial.family == trials[index].family
                for prior_trial in trials[:index]
            ),
            "fit_rows": search_set.row_count,
            "validation_rows": model.metrics["case_count"],
            "validation_positives": model.metrics["positive_count"],
            "is_champion": model is best_model,
            "test_rows": champion.metrics["case_count"],
            "test_positives": champion.metrics["positive_count"],
        }
        records.append(
            record
            | {
                f"test_{name}": value
                for name, value in champion.metrics.items()
                if model is best_model
            }
        )
    log_df = _append_to_log(
        lake, names.VALIDATION_LOG, task, records, _VALIDATION_LOG_SCHEMA
    )
    return ModelSelectionResult(
        log_df.filter("is_champion"),
        get_model_registry(lake).publish(task.model_name, champion),
        log_df,
    )


def register_champions(
    lake: Lake,
    horizons: Sequence[int],
    candidates: Sequence[GBTParams] = PRESETS,
    trials: Sequence[GBTParams] | None = None,
) -> dict[TrainingTask, int]:
    """For each horizon, register the best of the ``candidates`` and the best tuned model; return their versions."""
    training_jobs = {}
    for hours in horizons:
        fixed_task, tuned_task = (
            TrainingTask.for_horizon(hours, prefix)
            for prefix in (FIXED_PREFIX, TUNED_PREFIX)
        )
        # Open the table up front: this may publish the training tables, which jobs must not do concurrently.
        open_table(lake, fixed_task.table)
        training_jobs[fixed_task] = partial(
            train_champion, lake, fixed_task, candidates
        )
        training_jobs[tuned_task] = partial(tune_champion, lake, tuned_task, trials)
    results = run_concurrently(
        lake.spark,
        [
            partial(job, fits_at_once=len(training_jobs))
            for job in training_jobs.values()
        ],
    )
    return {
        task: result.version
        for task, result in zip(training_jobs, results, strict=True)
    }


def train_and_register(
    lake: Lake,
    table: DataFrame,
    wanted: Mapping[str, tuple[str, ModelParams]],
    split: TimeSplit = DEFAULT_SPLIT,
) -> dict[str, int]:
    """Fit and register a model for each ``name: (target, params)`` entry in ``wanted``; return versions by name."""
    targets = list(dict.fromkeys(target for target, _ in wanted.values()))
    train_set = training_set(table, targets, split, fits_at_once=len(wanted))
    registry = get_model_registry(lake)

    def fit_and_publish(name: str) -> tuple[str, int]:
        return name, registry.publish(name, train_set.fit(*wanted[name]))

    return dict(
        run_concurrently(
            lake.spark, [partial(fit_and_publish, name) for name in wanted]
        )
    )


def classify_causes(model: Classifier, df: DataFrame) -> DataFrame:
    """Add per-class probabilities and ``predicted_cause``, the most probable class (ties go to the lowest code)."""
    # MLlib omits classes above the highest label seen in training, so default their probabilities to 0.
    probability_exprs = [
        f"coalesce(get(_causes, {code}), 0D) AS probability_{code}"
        for code in (0, *CAUSE_CODES.values())
    ]
    prediction_expr = (
        "int(array_position(_causes, array_max(_causes)) - 1) AS predicted_cause"
    )
    return model.with_probabilities(df, "_causes").selectExpr(
        "* EXCEPT (_causes)", prediction_expr, *probability_exprs
    )


def train_cause_model(
    lake: Lake,
    split: TimeSplit = DEFAULT_SPLIT,
    params: RandomForestParams = CAUSE_MODEL_PARAMS,
) -> Classifier:
    """Train a classifier on the cause training table to predict which component is failing."""
    return training_set(
        open_table(lake, names.CAUSE_TRAINING), [CAUSE_LABEL], split, as_vectors=True
    ).fit(CAUSE_LABEL, params)


def refresh_and_predict(
    lake: Lake,
    landing_dir: str,
    task: TrainingTask,
    params: GBTParams = DEPTH_LIMITED_PRESET,
) -> DataFrame:
    """Run the pipeline end to end: refresh the tables, train and register a model, and score every hourly row."""
    refresh(lake, landing_dir)
    df = open_table(lake, task.table)
    versions = train_and_register(
        lake, df, {task.model_name: (task.target, params)}, task.split
    )
    model = get_model_registry(lake).load(task.model_name, versions[task.model_name])
    return model.predict(df).withColumn("split_name", task.split.name)


def _select_and_register_champion(
    lake: Lake,
    task: TrainingTask,
    table: DataFrame,
    train_set: TrainingSet,
    candidates: Sequence[GBTParams],
) -> tuple[DataFrame, int]:
    """Fit, evaluate, save and log the candidates; return their log records and the champion's new version."""
    fitted_models = train_set.fit_all([(task.target, params) for params in candidates])
    models = evaluate(fitted_models, table.filter(task.split.is_test))
    registry = get_model_registry(lake)
    champion = select_best_model(models)
    model_ids = run_concurrently(
        lake.spark, [partial(registry.save, model) for model in models]
    )
    records = [
        {
            **_build_log_record(model, train_set),
            "is_champion": model is champion,
            "model_id": model_id,
        }
        for model, model_id in zip(models, model_ids, strict=True)
    ]
    finalists_df = _append_to_log(
        lake, names.MODEL_LOG, task, records, _MODEL_LOG_SCHEMA
    )
    champion_id = next(
        record["model_id"] for record in records if record["is_champion"]
    )
    return finalists_df, registry.register(task.model_name, champion_id)


def _build_log_record(model: Classifier, train_set: TrainingSet) -> dict[str, Any]:
    class_counts = train_set.class_counts[model.target]
    return {
        **model.settings,
        **model.metrics,
        "family": GBTParams(**model.settings).family,
        "train_rows": train_set.row_count,
        "test_rows": model.metrics["case_count"],
        "test_positives": model.metrics["positive_count"],
        "scale_pos_weight": class_counts.get(0, 0) / max(class_counts.get(1, 0), 1),
    }


def _append_to_log(
    lake: Lake,
    table: str,
    task: TrainingTask,
    records: Sequence[Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Append one record per model to a log table, and return the records as a DataFrame."""
    records_df = create_local_dataframe(lake.spark, records, schema)
    log_df = records_df.withColumns(
        {"model_name": F.lit(task.model_name), "logged_at": F.current_timestamp()}
    )
    with _log_append_lock:
        log_df.hint("rebalance").write.mode("append").parquet(lake.path(table))
    return records_df
