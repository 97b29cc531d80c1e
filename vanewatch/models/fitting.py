"""Fitting classifiers on a shared feature matrix and evaluating them together."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.sql import array_of, quoted
from vanewatch.models.boosting import fit_boosted_models
from vanewatch.models.classifier import (
    LABEL,
    PROBABILITY,
    VECTOR,
    WEIGHT,
    Classifier,
    feature_array,
    feature_vector,
    finite_or_null,
)
from vanewatch.models.settings import GBTParams, ModelParams
from vanewatch.operators.curves import classification_metrics
from vanewatch.session import run_concurrently
from vanewatch.sources.storage import get_shared_folder

# A fit runs hundreds of short stages. Below the minimum, task launch overhead exceeds the run time;
# above the maximum, a task holds too much of the cached matrix.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 500_000
# Tasks stay near the minimum size until there are this many, and then grow towards the maximum.
_SMALL_TASKS = 8


def partition_count(row_count: int) -> int:
    """Return the partition count for a matrix. Sampling is per partition, so this must depend only on the data."""
    small_tasks = min(_SMALL_TASKS, math.ceil(row_count / MIN_ROWS_PER_TASK))
    return max(2, small_tasks, math.ceil(row_count / MAX_ROWS_PER_TASK))


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


class TrainingSet:
    """A checkpointed feature matrix that can be reused to fit any number of models.

    ``keys`` uniquely identify a row and determine its partition and sort order, so a hot key is spread out and a
    seed yields the same samples on any cluster, even when tasks are retried. ``df`` is scanned twice.

    Boosting reads arrays, while random forests read MLlib vectors. Either can be fitted from any training set,
    but conversion is slow, so set ``as_vectors`` when training forests.

    For better performance, set ``fits_at_once`` to the number of concurrent fits on this or other training sets.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        targets: Sequence[str],
        as_vectors: bool = False,
        fits_at_once: int = 1,
    ) -> None:
        self.spark = df.sparkSession
        self.fits_at_once = fits_at_once
        dtypes = dict(df.dtypes)
        self.signature = {name: dtypes[name] for name in features}
        self.class_counts, self.fill_values = _compute_counts_and_means(
            df, targets, features
        )
        self.row_count = sum(self.class_counts[targets[0]].values())
        if not self.row_count:
            raise EmptyTrainingSetError("there are no training rows")
        self.partitions = partition_count(self.row_count)

        get_shared_folder(self.spark)
        assembled = (feature_vector if as_vectors else feature_array)(self.fill_values)
        features_col = F.col(VECTOR)
        self._array = vector_to_array(features_col) if as_vectors else features_col
        self._vector = features_col if as_vectors else array_to_vector(features_col)
        self._matrix = (
            df.select(*keys, *targets, assembled.alias(VECTOR))
            .repartition(self.partitions, *keys)
            .sortWithinPartitions(*keys)
            .drop(*keys)
            .checkpoint()
        )
        self.example = dict(
            zip(features, map(float, self._matrix.first()[VECTOR]), strict=True)
        )

    def fit(self, target: str, params: ModelParams) -> Classifier:
        """Fit one class-weighted model."""
        return self.fit_all([(target, params)])[0]

    def fit_all(
        self, wanted: Sequence[tuple[str, ModelParams]], scores_only: bool = False
    ) -> list[Classifier]:
        """Fit a model for each (target, params) pair. Boosted models with the same target share passes over the data.

        Models fitted with ``scores_only``, such as hyperparameter search trials, finish sooner but cannot be saved.
        """
        groups = defaultdict(list)
        for target, params in wanted:
            groups[target, type(params)].append(params)
        fits = [
            partial(self._fit_alike, target, param_sets, scores_only)
            for (target, _), param_sets in groups.items()
        ]
        models = dict(
            zip(groups, map(iter, run_concurrently(self.spark, fits)), strict=True)
        )
        return [next(models[target, type(params)]) for target, params in wanted]

    def _fit_alike(
        self, target: str, param_sets: Sequence[ModelParams], scores_only: bool
    ) -> list[Classifier]:
        weights = param_sets[0].class_weights(self.class_counts[target])
        df = self._matrix.select(VECTOR, F.col(target).alias(LABEL))
        estimators = [
            params.estimator().setParams(featuresCol=VECTOR, labelCol=LABEL)
            for params in param_sets
        ]
        if isinstance(param_sets[0], GBTParams):
            fitted = fit_boosted_models(
                df.withColumn(VECTOR, self._array),
                weights,
                estimators,
                scores_only,
                self.fits_at_once,
            )
        else:
            weight = F.create_map(
                *[F.lit(item) for pair in weights.items() for item in pair]
            )[F.col(LABEL)]
            weighted_df = df.withColumns({VECTOR: self._vector, WEIGHT: weight})
            fitted = [
                (estimator.setWeightCol(WEIGHT).fit(weighted_df), None)
                for estimator in estimators
            ]
        input_metadata = self.signature, self.fill_values, self.example
        return [
            Classifier(
                _as_pipeline(model),
                target,
                *input_metadata,
                asdict(params),
                {},
                self.partitions,
                ensemble,
            )
            for (model, ensemble), params in zip(fitted, param_sets, strict=True)
        ]


def _as_pipeline(
    model: ProbabilisticClassificationModel | None,
) -> PipelineModel | None:
    if model is None:
        return None
    return PipelineModel(
        [
            model.setProbabilityCol(PROBABILITY)
            .setPredictionCol("")
            .setRawPredictionCol("")
        ]
    )


def _compute_counts_and_means(
    df: DataFrame, targets: Sequence[str], features: Sequence[str]
) -> tuple[dict[str, Counter[int]], dict[str, float]]:
    """Compute each target's class counts and each feature's mean over finite values (0 if none) in a single scan."""
    aggregates = [
        F.expr(array_of(f"{func}({finite_or_null(name)})" for name in features))
        for func in ("sum", "count")
    ]
    # One row per combination of classes.
    groups = df.groupBy(F.array(*targets)).agg(F.count("*"), *aggregates).collect()
    class_counts = {target: Counter() for target in targets}
    for labels, count, _, _ in groups:
        for target, label in zip(targets, labels, strict=True):
            if label is None:
                raise ValueError(f"some training rows have no {target}")
            class_counts[target][label] += count
    means = {
        name: math.fsum(sums[i] or 0 for *_, sums, _ in groups)
        / max(sum(counts[i] for *_, counts in groups), 1)
        for i, name in enumerate(features)
    }
    return class_counts, means


def evaluate(models: Sequence[Classifier], held_out: DataFrame) -> list[Classifier]:
    """Return the binary classifiers with their ``metrics``, all computed in a single scan of ``held_out``."""
    scored_df, structs = held_out, []
    for index, model in enumerate(models):
        scored_df = model.with_score(scored_df, f"_score_{index}")
        structs.append(
            f"struct({index} AS model, _score_{index} AS score, {quoted(model.target)} AS outcome)"
        )
    stacked_df = scored_df.selectExpr(f"inline({array_of(structs)})")
    metrics_by_model = {
        row.model: row.asDict()
        for row in classification_metrics(stacked_df, ["model"]).collect()
    }
    if not metrics_by_model:
        raise ValueError("there are no held-out rows")
    return [
        replace(
            model,
            metrics={
                name: value
                for name, value in metrics_by_model[index].items()
                if name != "model"
            },
        )
        for index, model in enumerate(models)
    ]


def evaluate_at_threshold(
    model: Classifier, held_out: DataFrame, threshold: float
) -> Classifier:
    """Return the binary classifier with its ``metrics`` on ``held_out`` at an independently chosen threshold."""
    metrics = evaluate([model], held_out)[0].metrics
    flagged_df = model.predict(held_out, threshold=threshold).filter("prediction = 1")
    predicted_positives, true_positives = flagged_df.agg(
        F.count("*"), F.count_if(F.col(model.target) == 1)
    ).first()
    actual_positives = metrics["positive_count"]
    threshold_metrics = {
        "threshold": threshold,
        "true_positives": true_positives,
        "false_positives": predicted_positives - true_positives,
        "false_negatives": actual_positives - true_positives,
        "true_negatives": metrics["case_count"]
        - actual_positives
        - (predicted_positives - true_positives),
        "precision": true_positives / max(predicted_positives, 1),
        "recall": true_positives / max(actual_positives, 1),
        "f1": 2 * true_positives / max(predicted_positives + actual_positives, 1),
    }
    return replace(model, metrics=metrics | threshold_metrics)


def select_best_model(models: Sequence[Classifier]) -> Classifier:
    """Return the evaluated model with the highest F1, choosing the first in case of a tie."""
    return max(models, key=lambda model: model.metrics["f1"])
