"""A binary classifier using histogram-based gradient-boosted trees, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. `penalty` is the L2 penalty on leaf values."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 128
    min_leaf_rows: int = 3
    penalty: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class FlatForest:
    """An ensemble of complete binary trees of equal depth. Each array has one row per tree.

    Node n has children 2n + 1 (left) and 2n + 2 (right). A sample goes right if its feature value exceeds the
    threshold. Nodes that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1. Traversal is vectorized over samples and trees at each level."""
        tree_ids = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_internal].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, keeping only those at quantiles if there are too many."""
    unique_values, counts = np.unique(values, return_counts=True)
    edges = (unique_values[:-1] + unique_values[1:]) / 2
    if len(edges) < max_bins:
        return edges
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
    )
    return edges[np.unique(np.minimum(quantile_indices, len(edges) - 1))]


def _compute_split_gains(
    hist_indices: np.ndarray, weights: tuple, num_nodes: int, params: BoostingParams
) -> np.ndarray:
    """Compute the loss reduction from splitting each node above each bin of a single feature."""
    histograms = np.array(
        [
            np.bincount(hist_indices, weight, num_nodes * params.bins)
            for weight in weights
        ]
    )
    left_sums = histograms.reshape(len(weights), num_nodes, params.bins).cumsum(axis=2)
    total_sums = left_sums[:, :, -1:]

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.penalty)

    is_valid = (
        np.minimum(left_sums[2], total_sums[2] - left_sums[2]) >= params.min_leaf_rows
    )
    return np.where(
        is_valid,
        score_leaf(left_sums)
        + score_leaf(total_sums - left_sums)
        - score_leaf(total_sums),
        0,
    )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> FlatForest:
    """Fit trees level by level using Newton boosting on the logistic loss. With no samples, the model predicts 0.5."""
    edges = [_compute_bin_edges(column, params.bins) for column in samples.T]
    binned = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, samples.T)
    ]
    num_internal = 2**params.depth - 1
    forest = FlatForest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal), np.intp),
        thresholds=np.full((params.trees, num_internal), np.inf),
        leaves=np.zeros((params.trees, num_internal + 1)),
    )
    rng = np.random.default_rng(params.seed)
    features_per_tree = max(1, round(params.feature_share * len(edges)))
    margins = np.full(len(samples), forest.prior)
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes, sampled_features = (
            np.zeros(len(samples), np.intp),
            rng.permutation(len(edges))[:features_per_tree],
        )
        for level in range(params.depth):
            level_start = 2**level - 1
            best_gains = np.full(2**level, 1e-9)
            for feature in sampled_features:
                hist_indices = (nodes - level_start) * params.bins + binned[feature]
                gains = _compute_split_gains(
                    hist_indices, (gradients, hessians, None), len(best_gains), params
                )
                improved_nodes = np.flatnonzero(gains.max(axis=1) > best_gains)
                best_gains[improved_nodes] = gains[improved_nodes].max(axis=1)
                features[level_start + improved_nodes] = feature
                thresholds[level_start + improved_nodes] = edges[feature][
                    gains[improved_nodes].argmax(axis=1)
                ]
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[np.arange(len(samples)), features[nodes]]
                    > thresholds[nodes]
                )
            )
        grad_sums, hess_sums = (
            np.bincount(nodes - num_internal, values, num_internal + 1)
            for values in (gradients, hessians)
        )
        leaves[:] = -params.learning_rate * grad_sums / (hess_sums + params.penalty)
        margins += leaves[nodes - num_internal]
    return forest
