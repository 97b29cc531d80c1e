"""A second-order factorisation machine (Rendle, 2010) for sparse rows, with logistic loss.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each pass, every task trains a copy of
the current model on its own shard of the examples, and Spark averages the resulting parameters.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from vanewatch.llm.batches import sizes_to_offsets, concat_ranges
from vanewatch.llm.steps import stored

_RATE, _PENALTY = 0.1, 1e-3
_BATCH_ROWS, _ROWS_PER_PASS = 64, 7_000


class SparseRows(NamedTuple):
    """A CSR matrix with no empty rows. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        value_indices = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.features[value_indices],
            self.values[value_indices],
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. Its last axis must have one entry per stored value."""
        return np.add.reduceat(terms, self.offsets[:-1], axis=-1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass
class FactorisationMachine:
    """A bias, linear weights and latent ``factors`` (a column per feature) whose dot products weight interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return sigmoid(self.margins(rows)[0])

    def margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and its sum of scaled factors.

        The pairwise interaction term is computed as (square of the sum - sum of the squares) / 2, so the cost is
        linear in the number of features.
        """
        scaled_factors = self.factors.take(rows.features, axis=1) * rows.values
        factor_sums = rows.sums(scaled_factors)
        interactions = (factor_sums**2 - rows.sums(scaled_factors**2)).sum(axis=0) / 2
        return (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions,
            factor_sums,
        )

    def improved(
        self, rows: SparseRows, labels: np.ndarray, seed: int
    ) -> FactorisationMachine:
        """Return a copy of the model trained with AdaGrad on shuffled mini-batches. Smaller inputs get more epochs."""
        model = FactorisationMachine(
            self.bias, self.weights.copy(), self.factors.copy()
        )
        squared_grad_sums = np.ones((len(self.factors) + 1, len(self.weights)))
        rng = np.random.default_rng(seed)
        for _ in range(ceil(_ROWS_PER_PASS / max(len(labels), 100))):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), ceil(len(labels) / _BATCH_ROWS)
            ):
                active_features, gradient = model._gradient(
                    rows.take(batch_indices), labels[batch_indices]
                )
                squared_grad_sums[:, active_features] += gradient**2
                step = _RATE * gradient / np.sqrt(squared_grad_sums[:, active_features])
                model.weights[active_features] -= step[0]
                model.factors[:, active_features] -= step[1:]
        return model

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the loss gradient for their weights (first row) and factors."""
        logits, factor_sums = self.margins(rows)
        sizes = np.diff(rows.offsets)
        weight_grads = np.repeat(sigmoid(logits) - labels, sizes) * rows.values
        other_factor_sums = (
            np.repeat(factor_sums, sizes, axis=1)
            - self.factors.take(rows.features, axis=1) * rows.values
        )
        active_features = np.flatnonzero(np.bincount(rows.features))
        gradient = np.stack(
            [
                np.bincount(rows.features, terms)[active_features]
                for terms in (weight_grads, *(weight_grads * other_factor_sums))
            ]
        )
        return active_features, gradient + _PENALTY * np.vstack(
            [self.weights[active_features], self.factors[:, active_features]]
        )


def fit_factorisation_machine(
    examples_df: DataFrame,
    width: int,
    rank: int = 4,
    passes: int = 3,
    shard_rows: int = 2_500,
) -> FactorisationMachine:
    """Fit a model with ``width`` features on rows with a binary ``label`` and ``features`` and ``values`` arrays.

    Each task holds about ``shard_rows`` distinct examples, and only parameters are collected to the driver. If
    either class is missing, the model predicts the smoothed positive rate for every row.
    """
    # Deduplicate so that repeated examples cannot skew a shard or dominate the fit.
    distinct_df = stored(
        examples_df.distinct().withColumn(
            "order", F.xxhash64("label", "features", "values")
        )
    )
    num_examples, num_positives = distinct_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    bias = float(np.log((num_positives + 1) / (num_examples - num_positives + 1)))
    if num_positives in (0, num_examples):
        return FactorisationMachine(bias, np.zeros(width), np.zeros((rank, width)))

    shards = distinct_df.groupBy(
        F.pmod("order", F.lit(ceil(num_examples / shard_rows)))
    )
    model = FactorisationMachine(
        bias, np.zeros(width), np.random.default_rng(0).normal(0, 0.01, (rank, width))
    )
    for pass_index in range(passes):
        model = _train_and_average_shards(model, shards, seed=pass_index)
    return model


def _train_and_average_shards(
    model: FactorisationMachine, shards: GroupedData, seed: int
) -> FactorisationMachine:
    param_columns = ["weight", *(f"factor_{i}" for i in range(len(model.factors)))]

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        features = shard["features"].combine_chunks()
        values = shard["values"].combine_chunks()
        offsets = sizes_to_offsets(features.value_lengths().to_numpy())
        rows = SparseRows(
            offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
        )
        local_model = model.improved(rows, shard["label"].to_numpy(), seed)
        return pa.table(
            [
                np.arange(len(local_model.weights)),
                local_model.weights,
                *local_model.factors,
            ],
            ["feature", *param_columns],
        )

    shard_params_df = shards.applyInArrow(
        train_shard,
        ", ".join(["feature long", *(f"{name} double" for name in param_columns)]),
    )
    mean_params = (
        shard_params_df.groupBy("feature")
        .avg(*param_columns)
        .toArrow()
        .sort_by("feature")
    )
    weights, *factors = (column.to_numpy() for column in mean_params.columns[1:])
    return FactorisationMachine(model.bias, weights, np.stack(factors))
