"""Histogram-based gradient boosting with one Spark job per tree, shared across models.

Tasks aggregate the residuals of all their rows by node, feature and bin, and splits are chosen from the merged
histograms. The loss, split criterion and leaf values match ``GBTClassifier``, which grows trees sequentially and
needs a job for every level of every tree. Here trees are pipelined: each job starts a tree and adds a level to those
in progress. Upper splits are therefore chosen before the few preceding trees are complete, while the final splits
and all leaf values fit the residuals of all earlier trees.
"""

from __future__ import annotations

import gc
import math
import sys
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame

from vanewatch.models.blocks import (
    COUNT_BITS,
    ERROR_UNITS,
    Block,
    compute_bin_edges,
    build_binned_blocks,
    encode_bin_pairs,
    build_histograms,
)
from vanewatch.models.ensemble import Ensemble, as_ensemble
from vanewatch.models.trees import Tree, to_mllib_model
from vanewatch.session import run_concurrently

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks re-evaluate recently completed trees in every job until those trees are added to the cached margins.
JOBS_PER_CACHE, CACHES_PER_CHECKPOINT = 12, 10
# Maximum number of model groups trained concurrently, so one group's tasks run while another's splits are chosen.
TEAMS = 4
# Every task returns histograms of the same size, so concurrent groups use fewer, larger tasks. These set the maximum
# rows per task and the total tasks per core, which is enough to keep the cores busy while splits are chosen.
ROWS_PER_SHARING_TASK = 400_000
TASKS_PER_CORE = 1.5
# With more tasks than this, histograms are partially merged on the executors first.
_MERGE_FAN_IN = 32
_GC_FREEZE_THRESHOLD = 50_000

# Signed, weighted error sums and per-class row counts for a growing tree, by leaf, candidate feature and bin.
Histograms = tuple[np.ndarray, np.ndarray]
# The same trees as an MLlib model and as an ensemble for vectorised scoring.
BoostingResult = tuple[GBTClassificationModel | None, Ensemble | None]


@dataclass
class _FitState:
    """Training state of a model: hyperparameters, ``growing`` trees, and ``recent`` trees not yet in the margins."""

    tree_count: int
    max_depth: int
    rate: float
    row_share: float
    column_share: float
    min_rows: int
    seed: int
    started: int = 0
    growing: list[Tree] = field(default_factory=list)
    recent: list[Tree] = field(default_factory=list)

    @classmethod
    def of(cls, estimator: GBTClassifier) -> _FitState:
        limits = estimator.getMaxIter(), estimator.getMaxDepth()
        fractions = estimator.getSubsamplingRate(), float(
            estimator.getFeatureSubsetStrategy()
        )
        if min(limits) < 1 or not all(
            0 < fraction <= 1 for fraction in (estimator.getStepSize(), *fractions)
        ):
            raise ValueError(
                "boosting needs a tree with a split, and a rate and shares above 0 and up to 1"
            )
        seed = estimator.getSeed() % 2**64
        return cls(
            *limits,
            estimator.getStepSize(),
            *fractions,
            estimator.getMinInstancesPerNode(),
            seed,
        )

    def prepare(self, feature_count: int) -> None:
        """Start the next tree and sample the candidate split features for each leaf."""
        # The first tree has no shrinkage, so its update is too large to overlap with later trees.
        if self.started < self.tree_count and not (self.started == 1 and self.growing):
            self.growing.append(Tree(self.started, self.rate if self.started else 1.0))
            self.started += 1
        for tree in self.growing:
            rng = np.random.default_rng([self.seed, 0, tree.number, tree.depth])
            order = rng.random((len(tree.leaves), feature_count)).argsort()
            sampled_features = np.sort(
                order[:, : math.ceil(self.column_share * feature_count)]
            )
            tree.candidates = sampled_features.astype(np.min_scalar_type(feature_count))

    def grouping(self, tree: Tree, block: Block) -> tuple[np.ndarray, int]:
        """Return each row's leaf index and the group count, with an extra group for out-of-bag rows if subsampling."""
        leaf_ids = tree.places(block.bins)
        leaf_count = len(tree.leaves)
        if self.row_share == 1:
            return leaf_ids, leaf_count
        # Seed deterministically so that every job and task retry samples the same rows.
        rng = np.random.default_rng([self.seed, 1, tree.number, block.number])
        out_of_bag = rng.integers(
            2**16, size=len(leaf_ids), dtype=np.uint16
        ) >= math.ceil(self.row_share * 2**16)
        return (
            np.maximum(
                leaf_ids, out_of_bag * np.min_scalar_type(leaf_count).type(leaf_count)
            ),
            leaf_count + 1,
        )

    def advance(
        self, histograms: Iterator[Histograms], weights: Mapping[int, float]
    ) -> None:
        """Add a level to each growing tree, consuming its histograms from the iterator."""
        for tree in self.growing:
            errors, counts = next(histograms)
            # The first tree fits the labels as -1 and 1; the others fit the residuals of the logistic loss.
            tree.grow(
                errors * ((4 if tree.number else 2) / ERROR_UNITS),
                counts,
                weights,
                self.min_rows,
            )
        if self.growing and self.growing[0].depth == self.max_depth:
            self.recent.append(self.growing.pop(0))
            self.recent[-1].candidates = None


def fit_boosted_models(
    df: DataFrame,
    weights: Mapping[int, float],
    estimators: Sequence[GBTClassifier],
    scores_only: bool = False,
    fits_at_once: int = 1,
) -> list[BoostingResult]:
    """Fit one model per estimator's parameters to the feature arrays and labels in ``df``, which is scanned twice.

    Each model depends on the data and its partitioning, but not on the cluster or the models fitted alongside it.
    With ``scores_only``, an MLlib model is built only if the trees are too deep for vectorised scoring.
    ``fits_at_once`` is the number of concurrent calls sharing the cluster.
    """
    spark = df.sparkSession
    (bin_count,) = {estimator.getMaxBins() for estimator in estimators}
    fits = [_FitState.of(estimator) for estimator in estimators]
    fit_groups = _group_fits_by_workload(fits)
    edges = compute_bin_edges(df, weights, bin_count)
    blocks = build_binned_blocks(df, edges).persist(StorageLevel.MEMORY_AND_DISK)

    def train_group(indices: Sequence[int]) -> dict[int, BoostingResult]:
        trees_per_fit = _grow(
            balanced_blocks, [fits[i] for i in indices], weights, len(edges), bin_count
        )
        return {
            i: build_result(trees, estimators[i])
            for i, trees in zip(indices, trees_per_fit, strict=True)
        }

    def build_result(trees: Sequence[Tree], estimator: GBTClassifier) -> BoostingResult:
        ensemble = as_ensemble(trees, edges)
        if scores_only and ensemble:
            return None, ensemble
        parameters = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        return to_mllib_model(spark, trees, edges, parameters), ensemble

    try:
        balanced_blocks = _rebalance_blocks(blocks, len(fit_groups) * fits_at_once)
        results = ChainMap(
            *run_concurrently(
                spark, [partial(train_group, indices) for indices in fit_groups]
            )
        )
    finally:
        blocks.unpersist()
    return [results[i] for i in range(len(estimators))]


def _group_fits_by_workload(fits: Sequence[_FitState]) -> list[list[int]]:
    """Split the fit indices into groups with similar workloads to avoid stragglers."""
    # Deeper levels share fewer passes and evaluate more splits, so cost is roughly quadratic in depth.
    costs = [fit.tree_count * fit.max_depth**2 for fit in fits]
    groups: list[list[int]] = [[] for _ in range(min(TEAMS, len(fits)))]
    for index in sorted(range(len(fits)), key=lambda i: -costs[i]):
        min(groups, key=lambda group: sum(costs[i] for i in group)).append(index)
    return groups


def _rebalance_blocks(blocks: RDD[Block], concurrency: int) -> RDD[Block]:
    """Repartition the blocks to balance row counts, given that ``concurrency`` model groups share the cores."""
    sizes = sorted(
        blocks.map(lambda block: (block.bins.shape[1], block.number)).collect()
    )
    cores = blocks.context.defaultParallelism
    target_tasks = max(
        TASKS_PER_CORE * cores / concurrency,
        sum(size for size, _ in sizes) / ROWS_PER_SHARING_TASK,
    )
    partition_count = min(
        blocks.getNumPartitions(), max(2, min(cores, math.ceil(target_tasks)))
    )
    size_ranks = {block_id: rank for rank, (_, block_id) in enumerate(sizes)}
    return (
        blocks.keyBy(lambda block: size_ranks[block.number])
        .partitionBy(partition_count, int)
        .values()
    )


def _grow(
    blocks: RDD[Block],
    fits: Sequence[_FitState],
    weights: Mapping[int, float],
    feature_count: int,
    bin_count: int,
) -> list[list[Tree]]:
    """Run the boosting loop and return all trees for each fit."""
    completed_trees: list[list[Tree]] = [[] for _ in fits]
    cached_rdds = [_update_margins(blocks, fits)]
    merge_depth = 1 if blocks.getNumPartitions() <= _MERGE_FAN_IN else 2
    try:
        for job in count(1):
            for fit in fits:
                fit.prepare(feature_count)
            if not any(fit.growing for fit in fits):
                break
            partials_rdd = cached_rdds[-1].mapPartitions(
                partial(_build_partition_histograms, fits, weights, bin_count)
            )
            histograms = iter(partials_rdd.treeReduce(_merge_histograms, merge_depth))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for fit in fits:
                fit.advance(histograms, weights)
            if job % JOBS_PER_CACHE == 0:
                cached_rdds.append(_update_margins(cached_rdds[-1], fits))
                if job % (JOBS_PER_CACHE * CACHES_PER_CHECKPOINT) == 0:
                    cached_rdds[-1].checkpoint()
                for trees, fit in zip(completed_trees, fits, strict=True):
                    trees += fit.recent
                    fit.recent = []
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return [
        trees + fit.recent for trees, fit in zip(completed_trees, fits, strict=True)
    ]


def _update_margins(blocks: RDD[Block], fits: Sequence[_FitState]) -> RDD[Block]:
    # Broadcast the trees to keep them out of later task closures. Default pickling would omit their class definition.
    trees_bc = blocks.context.broadcast(cloudpickle.dumps([fit.recent for fit in fits]))
    updated = blocks.map(
        lambda block: block._replace(
            margins=_compute_margins(block, cloudpickle.loads(trees_bc.value))
        )
    )
    return updated.persist(StorageLevel.MEMORY_AND_DISK)


def _compute_margins(
    block: Block, recent_trees: Sequence[Sequence[Tree]]
) -> np.ndarray:
    shape = len(recent_trees), block.bins.shape[1]
    margins = np.zeros(shape) if block.margins is None else block.margins.copy()
    for margin, trees in zip(margins, recent_trees, strict=True):
        for tree in trees:
            margin += tree.contribution(block.bins)
    return margins


def _build_partition_histograms(
    fits: Sequence[_FitState],
    weights: Mapping[int, float],
    bin_count: int,
    blocks: Iterable[Block],
) -> list[list[Histograms]]:
    # Workers run garbage collection after each task, and scanning all imported modules takes longer than a short task.
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()
    return [
        reduce(
            _merge_histograms,
            (
                list(_build_block_histograms(fits, weights, bin_count, block))
                for block in blocks
            ),
            [],
        )
    ]


def _build_block_histograms(
    fits: Sequence[_FitState],
    weights: Mapping[int, float],
    bin_count: int,
    block: Block,
) -> Iterator[Histograms]:
    sign = 2 * block.label - 1
    pairs = encode_bin_pairs(block.bins, bin_count)
    for fit, margin in zip(
        fits, _compute_margins(block, [fit.recent for fit in fits]), strict=True
    ):
        # The predicted probability of the wrong class.
        errors = (1 - np.tanh(sign * margin)) / 2
        packed_values = np.rint(errors * ERROR_UNITS) * 2**COUNT_BITS + 1
        groupings = [fit.grouping(tree, block) for tree in fit.growing]
        histograms = build_histograms(
            block.bins, pairs, bin_count, groupings, packed_values
        )
        for tree, histogram in zip(fit.growing, histograms, strict=True):
            histogram = histogram[tree.candidates, np.arange(len(tree.leaves))[:, None]]
            counts = np.zeros((2, *histogram.shape), np.uint32)
            counts[block.label] = histogram & (2**COUNT_BITS - 1)
            yield np.rint(
                (histogram >> COUNT_BITS) * (sign * weights[block.label])
            ).astype(np.int64), counts


def _merge_histograms(
    first: list[Histograms], second: list[Histograms]
) -> list[Histograms]:
    if not first or not second:
        return first or second
    return [
        (left[0] + right[0], left[1] + right[1])
        for left, right in zip(first, second, strict=True)
    ]
