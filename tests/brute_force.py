"""Brute-force NumPy reference implementations of the metrics and models."""

import numpy as np


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def precision_and_recall(labels, scores, threshold) -> tuple[float, float]:
    labels = np.asarray(labels)
    flagged = np.asarray(scores) >= threshold
    return labels[flagged].mean(), labels[flagged].sum() / labels.sum()


def recall_at_floor(labels, scores, precision_floor) -> float:
    labels = np.asarray(labels)
    flagged = np.asarray(scores) >= np.unique(scores)[:, None]
    true_positives = flagged @ labels
    return true_positives[true_positives / flagged.sum(axis=1) >= precision_floor].max(
        initial=0
    ) / max(labels.sum(), 1)


def fit_logistic_regression(features, labels, sample_weight=1.0) -> np.ndarray:
    """Return the intercept and weights that minimise log loss plus half their squared L2 norm, using IRLS."""
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = np.eye(design.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ weights))
        weighted_design = design.T * (sample_weight * probs * (1 - probs))
        rhs = weighted_design @ (design @ weights) + design.T @ (
            sample_weight * (labels - probs)
        )
        weights = (weights + np.linalg.solve(weighted_design @ design + ridge, rhs)) / 2
    return weights


def logistic_scores(weights, features) -> np.ndarray:
    return 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def boosted_trees(
    bins, num_ordered_columns, labels, params
) -> list[tuple[list, np.ndarray]]:
    """Fit leaf-wise gradient-boosted trees by exhaustive split search; return each tree's splits and leaf values."""
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    trees = []
    candidates = [
        (column, bin_id, column < num_ordered_columns)
        for column, column_bins in enumerate(bins)
        for bin_id in sorted(set(column_bins))
    ]
    left_masks = np.array(
        [
            bins[column] <= bin_id if is_ordered else bins[column] == bin_id
            for column, bin_id, is_ordered in candidates
        ]
    )
    for _ in range(params.rounds):
        probs = 1 / (1 + np.exp(-log_odds))
        # Round so that splits producing the same row partition tie exactly and the first one is chosen.
        row_stats = (
            np.rint(
                np.column_stack(
                    [np.ones(len(probs)), labels - probs, probs * (1 - probs)]
                )
                * 2**20
            )
            / 2**20
        )
        leaf_ids, depths, splits = np.zeros(len(labels), int), [0], []
        while len(depths) < 31:
            gains = np.zeros((len(depths), len(candidates)))
            for leaf in (
                leaf
                for leaf, depth in enumerate(depths)
                if depth < (params.max_depth or np.inf)
            ):
                left_sums, parent_sums = (
                    left_masks & (leaf_ids == leaf)
                ) @ row_stats, row_stats[leaf_ids == leaf].sum(axis=0, keepdims=True)
                left, right, parent = (
                    sums[:, 1] ** 2 / (sums[:, 2] + 1)
                    for sums in (left_sums, parent_sums - left_sums, parent_sums)
                )
                gains[leaf] = (
                    np.minimum(left_sums, parent_sums - left_sums)[:, 0]
                    >= params.min_leaf
                ) * (left + right - parent)
            if gains.max() <= 0:
                break
            leaf, best_split = divmod(int(gains.argmax()), len(candidates))
            leaf_ids[left_masks[best_split] & (leaf_ids == leaf)] = len(depths)
            depths[leaf] += 1
            depths.append(depths[leaf])
            splits.append((leaf, *candidates[best_split]))
        leaf_values = (
            params.learning_rate
            * np.bincount(leaf_ids, row_stats[:, 1])
            / (np.bincount(leaf_ids, row_stats[:, 2]) + 1)
        )
        trees.append((splits, leaf_values))
        log_odds += leaf_values[leaf_ids]
    return trees


def isotonic_risks(labels, scores) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their isotonic regression estimates, computed with the max-min formula."""
    unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
    cum_counts, cum_positives = (
        np.append(0, np.bincount(inverse_indices, weights).cumsum())
        for weights in (None, labels)
    )
    cuts = range(1, len(cum_counts))
    rates = [
        (cum_positives[cut:] - cum_positives[:cut, None])
        / (cum_counts[cut:] - cum_counts[:cut, None])
        for cut in cuts
    ]
    return unique_scores, np.array(
        [interval_rates.min(axis=1).max() for interval_rates in rates]
    )
