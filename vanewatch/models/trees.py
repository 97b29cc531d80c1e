"""Histogram-based regression trees and their conversion to MLlib models for scoring and persistence."""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from vanewatch.sources.storage import Folder, create_local_dataframe, get_shared_folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,"
    " rawCount bigint, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class Tree:
    """A regression tree that adds the leaf's mean residual, scaled by ``rate``, to each row's margin.

    Node IDs are assigned in creation order. ``splits`` maps each internal node to its feature index, the highest
    bin routed left, and its left child ID; the right child has the next ID. ``totals`` holds each node's residual
    sum, weight and row count. ``candidates`` holds the candidate features for the next split of each leaf.
    """

    number: int
    rate: float
    depth: int = 0
    splits: dict[int, tuple[int, int, int]] = field(default_factory=dict)
    totals: np.ndarray = field(default_factory=lambda: np.zeros((1, 3)))
    leaves: list[int] = field(default_factory=lambda: [0])
    candidates: np.ndarray | None = None

    def places(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf as an index into ``leaves``."""
        indices = np.arange(
            len(self.leaves), dtype=np.min_scalar_type(len(self.leaves) - 1)
        )
        return np.broadcast_to(
            self._choose(bins, dict(zip(self.leaves, indices, strict=True)), 0),
            bins.shape[1],
        )

    def contribution(self, bins: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's margin."""
        return self.values(self.leaves).take(self.places(bins))

    def values(self, nodes: list[int]) -> np.ndarray:
        """Return each node's margin contribution: its mean residual scaled by ``rate``."""
        return self.rate * _mean(self.totals[nodes].T)

    def grow(
        self,
        residuals: np.ndarray,
        counts: np.ndarray,
        weights: Mapping[int, float],
        min_rows: int,
    ) -> None:
        """Split each leaf to minimize weighted squared error, requiring at least ``min_rows`` rows per child.

        ``residuals`` and the per-class ``counts`` are histograms indexed by leaf, candidate feature and bin.
        """
        negatives, positives = counts.cumsum(axis=-1, dtype=float)
        left = (
            residuals.cumsum(axis=-1),
            negatives * weights[0] + positives * weights[1],
            negatives + positives,
        )
        right = [sums[..., -1:] - sums for sums in left]
        gains = _split_gain(left, right) * (np.minimum(left[2], right[2]) >= min_rows)
        children = []
        for leaf_idx, node in enumerate(self.leaves):
            self.totals[node] = [sums[leaf_idx, 0, -1] for sums in left]
            candidate, split_bin = divmod(
                int(gains[leaf_idx].argmax()), gains.shape[-1]
            )
            if gains[leaf_idx, candidate, split_bin] > 1e-15:
                self.splits[node] = (
                    int(self.candidates[leaf_idx, candidate]),
                    split_bin,
                    len(self.totals) + len(children),
                )
                children += [
                    [sums[leaf_idx, candidate, split_bin] for sums in side]
                    for side in (left, right)
                ]
        self.totals = np.vstack([self.totals, np.reshape(children, (-1, 3))])
        self.leaves = [
            node for node in range(len(self.totals)) if node not in self.splits
        ]
        self.depth += 1

    def _choose(
        self, bins: np.ndarray, leaf_indices: Mapping[int, np.integer], node: int
    ) -> np.ndarray | np.integer:
        if node not in self.splits:
            return leaf_indices[node]
        feature, split_bin, left_child = self.splits[node]
        left = self._choose(bins, leaf_indices, left_child)
        right = self._choose(bins, leaf_indices, left_child + 1)
        # A branchless select on bytes is much faster than np.where or a per-row node lookup.
        return left ^ (bins[feature] > split_bin).view(np.uint8) * (left ^ right)


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    bin_edges: np.ndarray,
    params: Mapping[str, Any],
) -> GBTClassificationModel:
    """Convert trees to an MLlib model that scores unbinned features.

    MLlib only accepts prebuilt trees in its persistence format, so they are written out and loaded back.
    """

    def build_metadata(class_name: str, params: Mapping[str, Any], **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uuid.uuid4().hex,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "timestamp": 0,
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    sizes = {"numFeatures": len(bin_edges), "numTrees": len(trees)}
    metadata = build_metadata("classification.GBTClassificationModel", params, **sizes)
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        {"treeID": tree.number, "metadata": tree_metadata, "weights": tree.rate}
        for tree in trees
    ]
    node_rows = [
        {"treeID": tree.number, "nodeData": node}
        for tree in trees
        for node in _serialize_nodes(tree, bin_edges)
    ]
    with Folder(spark, get_shared_folder(spark)).scratch() as temp_dir:
        path = f"{temp_dir}/model"
        create_local_dataframe(spark, [{"value": metadata}], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        tree_metadata_df = create_local_dataframe(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        create_local_dataframe(spark, node_rows, _NODE_SCHEMA).write.parquet(
            f"{path}/data"
        )
        return GBTClassificationModel.load(path)


def _mean(totals: Sequence[np.ndarray]) -> np.ndarray:
    return totals[0] / np.maximum(totals[1], 1e-100)


def _split_gain(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> np.ndarray:
    """Return the weighted variance reduction from splitting a node into ``left`` and ``right``."""
    denominator = left[1] * right[1] * (left[1] + right[1]) ** 2
    return (left[0] * right[1] - right[0] * left[1]) ** 2 / np.maximum(
        denominator, 1e-100
    )


def _serialize_nodes(tree: Tree, bin_edges: np.ndarray) -> Iterator[dict[str, Any]]:
    """Yield nodes in MLlib's format. Impurity is left at zero, as scoring and feature importances do not use it."""
    totals = tree.totals.tolist()
    for node, ((total, weight, count), mean) in enumerate(
        zip(totals, _mean(tree.totals.T).tolist(), strict=True)
    ):
        is_internal = node in tree.splits
        feature, split_bin, left_child = tree.splits.get(node, (-1, -1, -1))
        threshold = [bin_edges[feature, split_bin]] if is_internal else []
        yield {
            "id": node,
            "prediction": mean,
            "impurity": 0.0,
            "impurityStats": [weight, total, total * mean],
            "rawCount": int(count),
            "gain": (
                _split_gain(totals[left_child], totals[left_child + 1])
                if is_internal
                else -1.0
            ),
            "leftChild": left_child,
            "rightChild": left_child + 1 if is_internal else -1,
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }
