"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

_BINS = 64
_L2_REGULARISATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Forest(NamedTuple):
    """Complete binary trees of equal depth, one per row. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature exceeds the threshold, which is infinite at unsplit nodes.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1, traversing all trees for all samples level by level."""
        tree_indices = np.arange(len(self.features))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.bias + self.leaves[tree_indices, nodes - n_internal].sum(axis=1)

    def margin_sql(self, features_col: str) -> str:
        """Return :meth:`margins` as a SQL expression over the array column ``features_col``."""
        n_internal = self.features.shape[1]

        def node_to_sql(tree: int, node: int) -> str:
            if node >= n_internal:
                return f"{self.leaves[tree, node - n_internal]:.17e}"
            left_sql = node_to_sql(tree, 2 * node + 1)
            threshold = self.thresholds[tree, node]
            if np.isinf(threshold):
                return left_sql
            condition = (
                f"{features_col}[{self.features[tree, node]}] > {threshold:.17e}"
            )
            return f"if({condition}, {node_to_sql(tree, 2 * node + 2)}, {left_sql})"

        trees_sql = ", ".join(
            node_to_sql(tree, 0) for tree in range(len(self.features))
        )
        return f"aggregate(array({trees_sql}), {self.bias:.17e}, (total, leaf) -> total + leaf)"


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.15,
    min_samples_leaf: int = 3,
) -> Forest:
    """Fit 0/1 labels by Newton steps on the logistic loss, splitting only at quantile bin edges.

    With no samples, every margin is zero. With a single class, the model always predicts it.
    """
    n_internal = 2**depth - 1
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    thresholds = np.full((trees, n_internal), np.inf)
    forest = Forest(
        bias,
        np.zeros((trees, n_internal), int),
        thresholds,
        np.zeros((trees, n_internal + 1)),
    )
    if not len(samples):
        return forest

    edges = np.array([_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    margins = np.full(len(samples), bias)
    sample_indices = np.arange(len(samples))
    for tree in range(trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for level in range(depth):
            features, bins = _find_best_splits(
                binned, nodes, 2**level, residuals, hessians, min_samples_leaf
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_slice] = features
            forest.thresholds[tree, level_slice] = edges[features, bins]
            nodes = 2 * nodes + (binned[features[nodes], sample_indices] > bins[nodes])
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (residuals, hessians)
        )
        forest.leaves[tree] = (
            learning_rate * residual_sum / (hessian_sum + _L2_REGULARISATION)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges midway between adjacent values. Last and unused edges are infinite."""
    distinct = np.unique(values)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= _BINS:
        quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
        edges = edges[
            np.unique(np.searchsorted(distinct, quantiles).clip(max=len(edges) - 1))
        ]
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    min_samples_leaf: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin. With no gain, all bins go left."""
    histogram_indices = nodes * _BINS + binned

    def build_cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(column, weights, n_nodes * _BINS)
                for column in histogram_indices
            ]
        )
        return histograms.reshape(-1, n_nodes, _BINS).transpose(1, 0, 2).cumsum(axis=2)

    def score_node(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_REGULARISATION)

    left_residual = build_cumulative_histograms(residuals)
    left_hessian = build_cumulative_histograms(hessians)
    left_count = build_cumulative_histograms(None)
    total_residual, total_hessian, total_count = (
        sums[:, :, -1:] for sums in (left_residual, left_hessian, left_count)
    )
    gains = score_node(left_residual, left_hessian) + score_node(
        total_residual - left_residual, total_hessian - left_hessian
    )
    gains -= score_node(total_residual, total_hessian)
    gains = np.where(
        np.minimum(left_count, total_count - left_count) >= min_samples_leaf, gains, 0
    ).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, np.where(gains.max(axis=1) > 1e-6, bins, _BINS - 1)
