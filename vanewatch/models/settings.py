"""Tree ensemble hyperparameters and search space sampling."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

DEPTH_LIMITED = "depth_limited"
LEAF_LIMITED = "leaf_limited"
FAMILIES = (DEPTH_LIMITED, LEAF_LIMITED)
SEED = 42
TRIALS_PER_MODEL_FAMILY = 5

# Hyperparameter search ranges (inclusive).
N_ESTIMATORS_RANGE = (200, 500)
MAX_DEPTH_RANGE = (4, 8)
NUM_LEAVES_RANGE = (31, 128)
LEARNING_RATE_RANGE = (0.01, 0.1)
SAMPLE_FRACTION_RANGE = (0.6, 0.9)

# Consecutive hours are highly correlated, so smaller leaves would overfit to individual failures.
MIN_LEAF_ROWS = 20


@dataclass(frozen=True)
class GBTParams:
    """Hyperparameters for a binary gradient-boosted tree classifier, limited by either depth or leaf count.

    Trees grow level-wise, so ``num_leaves`` is converted to the maximum depth that stays within the limit.
    ``colsample_bytree`` samples features per node rather than per tree.
    """

    n_estimators: int
    learning_rate: float
    max_depth: int | None = None
    num_leaves: int | None = None
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if (self.max_depth is None) == (self.num_leaves is None):
            raise ValueError("give either max_depth or num_leaves")

    @property
    def family(self) -> str:
        """The model family: depth-limited or leaf-limited."""
        return LEAF_LIMITED if self.max_depth is None else DEPTH_LIMITED

    def estimator(self) -> GBTClassifier:
        """Build the MLlib estimator whose params ``boosting.fit_boosted_models`` uses and stores on the model."""
        return GBTClassifier(
            maxIter=self.n_estimators,
            maxDepth=(
                self.num_leaves.bit_length() - 1
                if self.max_depth is None
                else self.max_depth
            ),
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample_bytree)),
            minInstancesPerNode=MIN_LEAF_ROWS,
            seed=self.seed,
        )

    @staticmethod
    def class_weights(counts: dict[int, int]) -> dict[int, float]:
        """Return balanced class weights: 1 for negatives and the negative-to-positive ratio for positives."""
        return {0: 1.0, 1: max(counts.get(0, 0), 1) / max(counts.get(1, 0), 1)}


@dataclass(frozen=True)
class RandomForestParams:
    """Hyperparameters for a binary or multiclass random forest classifier."""

    n_estimators: int
    max_depth: int
    seed: int = SEED

    def estimator(self) -> RandomForestClassifier:
        """Build an MLlib estimator with these hyperparameters."""
        return RandomForestClassifier(
            numTrees=self.n_estimators,
            maxDepth=self.max_depth,
            minInstancesPerNode=MIN_LEAF_ROWS,
            seed=self.seed,
        )

    @staticmethod
    def class_weights(counts: dict[int, int]) -> dict[int, float]:
        """Return weights that give every class the same total weight as the majority class."""
        return {label: max(counts.values()) / count for label, count in counts.items()}


ModelParams = GBTParams | RandomForestParams

DEPTH_LIMITED_PRESET = GBTParams(
    300, learning_rate=0.05, max_depth=6, subsample=0.8, colsample_bytree=0.8
)
LEAF_LIMITED_PRESET = GBTParams(300, learning_rate=0.05, num_leaves=32)
PRESETS = (DEPTH_LIMITED_PRESET, LEAF_LIMITED_PRESET)


def sample_trial_params(
    family: str, num_trials: int = TRIALS_PER_MODEL_FAMILY, seed: int = SEED
) -> list[GBTParams]:
    """Sample hyperparameters for one model family using Latin hypercube sampling.

    Each range is split into one stratum per trial. Every stratum is sampled once and randomly paired with strata
    from the other ranges. Trials do not depend on each other, so they can be fitted in parallel.
    """
    if num_trials < 1:
        raise ValueError("a search needs at least one trial per family")
    rng = random.Random(f"{family}-{seed}")

    def sample_unit_interval() -> list[float]:
        return [
            (stratum + rng.random()) / num_trials
            for stratum in rng.sample(range(num_trials), num_trials)
        ]

    def sample_uniform(low: float, high: float) -> list[float]:
        return [
            round(low + (high - low) * fraction, 4)
            for fraction in sample_unit_interval()
        ]

    def sample_discrete(choices: Sequence[int]) -> list[int]:
        return [
            choices[int(len(choices) * fraction)] for fraction in sample_unit_interval()
        ]

    if family == DEPTH_LIMITED:
        size_param = "max_depth"
        sizes = range(MAX_DEPTH_RANGE[0], MAX_DEPTH_RANGE[1] + 1)
    else:
        size_param = "num_leaves"
        sizes = [
            n
            for n in range(NUM_LEAVES_RANGE[0], NUM_LEAVES_RANGE[1] + 1)
            if n.bit_count() == 1
        ]
    samples = {
        "n_estimators": sample_discrete(
            range(N_ESTIMATORS_RANGE[0], N_ESTIMATORS_RANGE[1] + 1)
        ),
        size_param: sample_discrete(sizes),
        "learning_rate": sample_uniform(*LEARNING_RATE_RANGE),
        "subsample": sample_uniform(*SAMPLE_FRACTION_RANGE),
        "colsample_bytree": sample_uniform(*SAMPLE_FRACTION_RANGE),
    }
    return [
        GBTParams(**dict(zip(samples, values, strict=True)), seed=seed)
        for values in zip(*samples.values())
    ]


def sample_search_params(
    num_trials: int = TRIALS_PER_MODEL_FAMILY, seed: int = SEED
) -> list[GBTParams]:
    """Sample ``num_trials`` hyperparameter sets for each model family, ordered by family."""
    return [
        params
        for family in FAMILIES
        for params in sample_trial_params(family, num_trials, seed)
    ]
