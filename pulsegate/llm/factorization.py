"""A factorization machine (Rendle, 2010) for sparse binary features.

Each feature has a linear weight and a latent vector. Each pair of co-occurring features adds the dot
product of their vectors to the log odds. All pairwise interactions are summed in one pass over a row's features.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from pulsegate.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sigmoid,
)
from pulsegate.policy import SEED

RANK = 4
TRAINING_STEPS = 400
BATCH_SIZE = 2048
WEIGHT_STEP, FACTOR_STEP = 0.15, 0.05
INIT_STDDEV = 0.02


class Prior(NamedTuple):
    """Per-feature regularisation: a prior weight, an L1 penalty on deviation from it, and an L2 penalty on |vector|^2 / 2."""

    weights: np.ndarray
    weight_penalties: np.ndarray
    factor_penalties: np.ndarray


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier with a `bias`, per-feature linear `weights`, and latent `factors` of shape (rank, features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        prior: Prior,
    ) -> Self:
        """Fit the model by minimising the total log loss plus the prior's regularisation penalties.

        The active features of row n are `feature_ids[offsets[n]:offsets[n + 1]]`. Regularisation shrinks
        most features' parameters to zero, which prevents noise from accumulating in long texts.
        """
        rng = np.random.default_rng(SEED)
        sizes = np.diff(offsets)
        num_features = len(prior.weights)
        bias = _AdamParameters(
            np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]), WEIGHT_STEP
        )
        weights = _AdamParameters(prior.weights.copy(), WEIGHT_STEP)
        factors = _AdamParameters(
            rng.normal(0, INIT_STDDEV, (RANK, num_features)), FACTOR_STEP
        )
        for step in range(TRAINING_STEPS if num_features else 0):
            batch = rng.permutation(len(labels))[:BATCH_SIZE]
            active_features, row_indices = feature_ids[
                concat_ranges(offsets[batch], sizes[batch])
            ], offsets_to_segment_ids(sizes_to_offsets(sizes[batch]))
            model = cls(bias.values[0], weights.values, factors.values)
            log_odds, factor_sums = model._forward(
                row_indices, active_features, len(batch)
            )
            errors = (sigmoid(log_odds) - labels[batch]) * len(labels) / len(batch)
            weight_grad, *factor_grad_terms = (
                np.bincount(active_features, term[row_indices], num_features)
                for term in (errors, *factor_sums * errors)
            )
            lr_scale = 1 - step / TRAINING_STEPS
            bias.descend(errors.sum(), lr_scale)
            shrinkage = weights.descend(weight_grad, lr_scale) * prior.weight_penalties
            weights.values -= np.clip(
                weights.values - prior.weights, -shrinkage, shrinkage
            )
            shrinkage = (
                factors.descend(
                    factor_grad_terms - factors.values * weight_grad, lr_scale
                )
                * prior.factor_penalties
            )
            factors.values /= 1 + shrinkage
        return cls(float(bias.values[0]), weights.values, factors.values)

    def probabilities(
        self, row_indices: np.ndarray, feature_ids: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for each row, given a (row index, feature id) pair per active feature."""
        return sigmoid(self._forward(row_indices, feature_ids, num_rows)[0])

    def _forward(
        self, row_indices: np.ndarray, feature_ids: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the sum of its features' latent vectors."""
        # The squared sum of the vectors includes self-interactions, so subtract them from the linear weights.
        adjusted_weights = self.weights - np.square(self.factors).sum(axis=0) / 2
        linear, *factor_sums = (
            np.bincount(row_indices, values[feature_ids], num_rows)
            for values in (adjusted_weights, *self.factors)
        )
        return self.bias + linear + np.square(factor_sums).sum(axis=0) / 2, np.array(
            factor_sums
        )


class _AdamParameters:
    """A parameter array and its Adam optimiser state."""

    def __init__(self, values: np.ndarray, step_size: float):
        self.values, self.step_size = values, step_size
        self.steps, self.mean, self.square = 0, 0.0, 0.0

    def descend(self, gradient: np.ndarray, lr_scale: float) -> np.ndarray:
        """Apply one Adam update and return the per-parameter learning rates, so regularisation can use the same rates."""
        self.steps += 1
        self.mean += (gradient - self.mean) / min(self.steps, 10)
        self.square += (np.square(gradient) - self.square) / min(self.steps, 50)
        learning_rates = self.step_size * lr_scale / (np.sqrt(self.square) + 1e-8)
        self.values -= learning_rates * self.mean
        return learning_rates
