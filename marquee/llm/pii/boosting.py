"""Gradient-boosted trees with logistic loss, stored as plain arrays for map-side inference.

Scoring candidates in the task that finds them avoids shuffling every candidate and text.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per row. A value above the threshold goes right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each feature vector."""
        num_trees, num_splits = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return self.leaves[tree, node - num_splits].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit each tree to the ensemble's current residuals, using Newton steps on binned features."""
    bin_edges = np.quantile(
        samples, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
    )
    num_splits = 2**depth - 1
    model = BoostedTrees(
        np.zeros((trees, num_splits), np.int64),
        np.zeros((trees, num_splits)),
        np.zeros((trees, num_splits + 1)),
    )
    log_odds = np.zeros(len(samples))
    for tree in range(trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node = np.zeros(len(samples), np.int64)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, node, width, residuals, hessians
            )
            level = slice(width - 1, 2 * width - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (
                bins[np.arange(len(samples)), feature[node]] > split_bin[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, values, num_splits + 1)
            for values in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        log_odds += model.leaves[tree, node]
    return model


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level, as its feature and last left-side bin."""
    num_features = bins.shape[1]
    flat_indices = (
        (node[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
    ).ravel()

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            flat_indices,
            np.repeat(values, num_features),
            width * num_features * _NUM_BINS,
        )
        return sums.reshape(width, num_features, _NUM_BINS).cumsum(axis=2)

    left_residual = build_cumulative_histogram(residuals)
    left_hessian = build_cumulative_histogram(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_residual**2 / (left_hessian + _L2_PENALTY) + right_residual**2 / (
        right_hessian + _L2_PENALTY
    )
    return np.divmod(gain.reshape(width, -1).argmax(axis=1), _NUM_BINS)
