"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log odds are a sum of lookup tables, one per feature and one per selected feature pair. Boosting
cycles through the tables, updating each with a shallow tree fitted to the current residuals. Each tree
splits only on its table's bins, so it can be merged into the table and inference needs only lookups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from pulsegate.llm.arrays import sigmoid

# Bins per feature and leaves per tree, keyed by interaction order (the number of features in a term).
BINS_BY_ORDER = {1: 64, 2: 16}
MAX_LEAVES_BY_ORDER = {1: 3, 2: 4}
BOOSTING_ROUNDS_BY_ORDER = {1: 30, 2: 15}
MAX_INTERACTIONS = 8
LEARNING_RATE = 0.05
LEAF_L2_PENALTY = 1.0

_Region = tuple[slice, ...]


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds over the bins of one or two features."""

    features: tuple[int, ...]
    borders: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            edges.searchsorted(samples[:, feature])
            for feature, edges in zip(self.features, self.borders, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier made up of an intercept and additive lookup-table terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray) -> Self:
        """Boost the main effects, then the pairwise interactions that best explain the residuals.

        If either class is missing, return an intercept-only model that predicts the smoothed base rate.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not 0 < labels.sum() < len(labels):
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)
        features = range(samples.shape[1])
        main_effects = _init_terms(samples, [(feature,) for feature in features])
        _boost(main_effects, samples, labels, log_odds)
        interactions = _select_top_interactions(
            _init_terms(samples, list(combinations(features, 2))),
            samples,
            labels,
            log_odds,
        )
        _boost(interactions, samples, labels, log_odds)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class (label 1) probability for each sample."""
        contributions = (term.table.ravel()[term.cells(samples)] for term in self.terms)
        return sigmoid(sum(contributions, np.full(len(samples), self.intercept)))


def _init_terms(
    samples: np.ndarray, feature_sets: Sequence[tuple[int, ...]]
) -> list[Term]:
    bin_edges = [
        _compute_bin_edges(column, BINS_BY_ORDER[len(feature_sets[0])])
        for column in samples.T
    ]
    return [
        Term(
            features,
            tuple(bin_edges[i] for i in features),
            np.zeros([len(bin_edges[i]) + 1 for i in features]),
        )
        for features in feature_sets
    ]


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next larger value."""
    distinct = np.unique(values)
    lower_indices = np.unique(
        distinct.searchsorted(
            np.sort(values)[np.arange(1, num_bins) * len(values) // num_bins]
        )
    )
    lower_indices = lower_indices[lower_indices + 1 < len(distinct)]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: Sequence[Term], samples: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> None:
    """Run cyclic boosting, updating the term tables and `log_odds` in place."""
    indices_by_term = [term.cells(samples) for term in terms]
    for _ in range(BOOSTING_ROUNDS_BY_ORDER[terms[0].table.ndim]):
        for term, bin_indices in zip(terms, indices_by_term, strict=True):
            step = LEARNING_RATE * _fit_tree(
                _build_histograms(term, bin_indices, labels, sigmoid(log_odds))
            )
            term.table[...] += step
            log_odds += step.ravel()[bin_indices]


def _select_top_interactions(
    candidates: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
) -> list[Term]:
    probs = sigmoid(log_odds)
    return sorted(
        candidates,
        key=lambda term: -_quadrant_gain(
            _build_histograms(term, term.cells(samples), labels, probs)
        ),
    )[:MAX_INTERACTIONS]


def _build_histograms(
    term: Term, bin_indices: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the residuals and log-loss Hessians per bin and stack them along the last axis."""
    sums = [
        np.bincount(bin_indices, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return np.square(sums[..., 0]) / (sums[..., 1] + LEAF_L2_PENALTY)


def _quadrant_gain(sums: np.ndarray) -> float:
    """Return the maximum gain from one split on each of two features."""
    top_left = sums.cumsum(axis=0).cumsum(axis=1)
    top_right = top_left[:, -1:] - top_left
    bottom_left = top_left[-1:] - top_left
    return sum(
        map(
            _leaf_gain,
            (
                top_left,
                top_right,
                bottom_left,
                top_left[-1, -1] - top_left - top_right - bottom_left,
            ),
        )
    ).max()


def _fit_tree(sums: np.ndarray) -> np.ndarray:
    """Grow a shallow tree best-first by gain and return its Newton steps as a lookup table."""
    leaves = [tuple(slice(0, size) for size in sums.shape[:-1])]
    for _ in range(MAX_LEAVES_BY_ORDER[sums.ndim - 1] - 1):
        splits = [
            _find_best_split(sums, region, axis)
            for region in leaves
            for axis in range(len(region))
        ]
        gain, region, children = max(splits, key=lambda split: split[0])
        if gain > 0:
            leaves.remove(region)
            leaves += children
    table = np.zeros(sums.shape[:-1])
    for region in leaves:
        residual, hessian = sums[region].reshape(-1, 2).sum(axis=0)
        table[region] = residual / (hessian + LEAF_L2_PENALTY)
    return table


def _find_best_split(
    sums: np.ndarray, region: _Region, axis: int
) -> tuple[float, _Region, list[_Region]]:
    prefix_sums = (
        sums[region]
        .sum(axis=tuple(dim for dim in range(len(region)) if dim != axis))
        .cumsum(axis=0)
    )
    gains = (
        _leaf_gain(prefix_sums)
        + _leaf_gain(prefix_sums[-1] - prefix_sums)
        - _leaf_gain(prefix_sums[-1])
    )
    split_index = region[axis].start + int(gains.argmax()) + 1
    child_slices = (
        slice(region[axis].start, split_index),
        slice(split_index, region[axis].stop),
    )
    return (
        gains.max(),
        region,
        [
            (*region[:axis], child_slice, *region[axis + 1 :])
            for child_slice in child_slices
        ],
    )
