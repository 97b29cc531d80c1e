"""Boosted trees flattened into lookup tables for vectorised scoring of Arrow batches.

MLlib traverses every tree for every row. Here each split is evaluated once per batch, giving a bitmask with one bit
per row, and all rows traverse a tree together using bitwise operations.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypedDict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from vanewatch.functions.sql import quoted
from vanewatch.models.trees import Tree

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row's path through a tree must fit in one byte. Deeper trees fall back to MLlib.
MAX_DEPTH = 8
_TREES_PER_BATCH = 8


class Ensemble(TypedDict):
    """Trees padded to a uniform depth. Each level lists all left children before all right children.

    ``splits`` holds, for each tree's internal nodes, the index of the threshold in the flattened ``edges``.
    ``values`` holds each tree's leaf contributions to the margin.
    """

    edges: list[list[float]]
    splits: list[list[int]]
    values: list[list[float]]


def as_ensemble(trees: Sequence[Tree], edges: np.ndarray) -> Ensemble | None:
    """Flatten the trees into lookup tables, or return None if any is deeper than ``MAX_DEPTH``."""
    depth = max(tree.depth for tree in trees)
    if depth > MAX_DEPTH:
        return None
    ensemble = Ensemble(edges=edges.tolist(), splits=[], values=[])
    for tree in trees:
        nodes, splits = [0], []
        for _ in range(depth):
            level_splits = [tree.splits.get(node, (0, 0, node)) for node in nodes]
            splits += [
                feature * edges.shape[1] + split_bin
                for feature, split_bin, _ in level_splits
            ]
            left_nodes = [left for _, _, left in level_splits]
            # Pad a leaf above the last level by using it as both of its own children.
            nodes = left_nodes + [
                left + (node in tree.splits)
                for node, left in zip(nodes, left_nodes, strict=True)
            ]
        ensemble["splits"].append(splits)
        ensemble["values"].append(tree.values(nodes).tolist())
    return ensemble


def ensemble_score(
    ensemble: Ensemble,
    fill_values: Mapping[str, float],
    ablated_cols: Sequence[str] = (),
) -> Column:
    """Return the probability of class 1, imputing nulls, non-finite values and all columns in ``ablated_cols``."""
    scorer = _make_scorer(ensemble, fill_values, [ablated_cols])

    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(next(scorer(columns)))

    return F.arrow_udf(score, "double")(*_input_columns(fill_values))


def ensemble_scores(
    ensemble: Ensemble,
    fill_values: Mapping[str, float],
    scenarios: Sequence[Sequence[str]],
) -> Column:
    """Return an array with one :func:`ensemble_score` per scenario, each of which lists the columns to ablate."""
    scorer = _make_scorer(ensemble, fill_values, scenarios)

    def score(*columns: pa.Array) -> pa.Array:
        flat_scores = np.column_stack(list(scorer(columns))).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat_scores) + 1, len(scenarios), np.int32), flat_scores
        )

    return F.arrow_udf(score, "array<double>")(*_input_columns(fill_values))


def _input_columns(fill_values: Mapping[str, float]) -> list[Column]:
    return [F.expr(f"double({quoted(name)})") for name in fill_values]


def _make_scorer(
    ensemble: Ensemble,
    fill_values: Mapping[str, float],
    scenarios: Sequence[Sequence[str]],
) -> Callable[[Sequence[pa.Array]], Iterator[np.ndarray]]:
    """Build a function that yields a batch's scores per scenario, comparing its values to the bin edges only once."""
    edges = np.array(ensemble["edges"])
    leaf_values = np.array(ensemble["values"])
    splits = np.array(ensemble["splits"], np.min_scalar_type(edges.size))
    defaults = np.array([[value] for value in fill_values.values()])
    default_masks = (defaults > edges)[..., None] * np.uint8(255)
    ablated_indices = [
        [i for i, name in enumerate(fill_values) if name in scenario]
        for scenario in scenarios
    ]

    def score_batch(columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        inputs = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        features = zip(
            np.where(np.isfinite(inputs), inputs, defaults), edges, strict=True
        )
        split_masks = np.array(
            [
                np.packbits(values > bounds[:, None], axis=1)
                for values, bounds in features
            ]
        )
        for indices in ablated_indices:
            scenario_masks = split_masks.copy()
            scenario_masks[indices] = default_masks[indices]
            margins = _compute_margins(
                scenario_masks.reshape(edges.size, -1),
                inputs.shape[1],
                splits,
                leaf_values,
            )
            with np.errstate(over="ignore"):
                odds_against = np.exp(-2 * margins)
            yield 1 / (1 + odds_against)

    return score_batch


def _compute_margins(
    split_masks: np.ndarray, row_count: int, splits: np.ndarray, leaf_values: np.ndarray
) -> np.ndarray:
    margins = np.zeros(row_count)
    for start in range(0, len(splits), _TREES_PER_BATCH):
        tree_slice = slice(start, start + _TREES_PER_BATCH)
        node_masks = np.full(
            (len(splits[tree_slice]), 1, split_masks.shape[1]), 255, np.uint8
        )
        paths = np.zeros((len(node_masks), len(margins)), np.uint8)
        while (width := node_masks.shape[1]) < leaf_values.shape[1]:
            right = (
                node_masks & split_masks[splits[tree_slice, width - 1 : 2 * width - 1]]
            )
            paths |= np.unpackbits(
                np.bitwise_or.reduce(right, axis=1), axis=1, count=len(margins)
            ) * np.uint8(width)
            node_masks = np.concatenate([node_masks ^ right, right], axis=1)
        for leaves, path in zip(leaf_values[tree_slice], paths, strict=True):
            margins += leaves.take(path)
    return margins
