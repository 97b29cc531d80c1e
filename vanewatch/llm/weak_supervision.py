"""Weak supervision: learning from the votes of noisy labelers (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted on counts of distinct vote patterns. These are sufficient statistics, so they represent a
corpus of any size exactly, while the number of patterns is bounded by the number of labelers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior accuracy of a labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# Labelers are assumed to be better than random; otherwise the two classes could swap.
_RELIABILITY_RANGE = (0.55, 0.995)


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the prior probability of the positive class."""

    reliabilities: np.ndarray
    prior: float

    @property
    def bias(self) -> float:
        """The prior log-odds, which apply to an example with no votes."""
        return float(np.log(self.prior / (1 - self.prior)))

    @property
    def weights(self) -> np.ndarray:
        """The log-odds contribution of each labeler's vote."""
        return np.log(self.reliabilities / (1 - self.reliabilities))

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of independent votes (1, -1, or 0 to abstain)."""
        return 1 / (1 + np.exp(-self.bias - votes @ self.weights))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, gold_labels: np.ndarray, prior: float = 0.3
) -> LabelModel:
    """Estimate reliabilities by expectation-maximisation. ``gold_labels`` holds each pattern's true label, or NaN.

    Unlabeled patterns with a single vote are excluded: they carry no agreement signal and would only measure the
    labeler against the assumed ``prior``.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) + ~np.isnan(gold_labels) > 1)
    model = LabelModel(np.full(votes.shape[1], _PRIOR_RELIABILITY), prior)
    for _ in range(500):
        soft_labels = np.where(
            np.isnan(gold_labels), model.posteriors(votes), gold_labels
        )
        correct_votes = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        estimates = (correct_votes + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous_model = model
        model = LabelModel(np.clip(estimates, *_RELIABILITY_RANGE), prior)
        if np.abs(model.reliabilities - previous_model.reliabilities).max() < 1e-9:
            break
    return model


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to probabilistic ``targets``, with a unit L2 penalty centred on ``start``.

    Updates use a fixed upper bound on the Hessian (Boehning and Lindsay, 1988), so each one decreases the loss.
    """
    weights = start.astype(float)
    inverse_hessian_bound = np.linalg.inv(
        features.T @ (features * counts[:, None]) / 4 + np.eye(len(start))
    )
    for _ in range(500):
        errors = counts * (1 / (1 + np.exp(-features @ weights)) - targets)
        step = inverse_hessian_bound @ (errors @ features + weights - start)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
