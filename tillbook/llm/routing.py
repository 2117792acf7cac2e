"""Learn a partitioning of vector space from a k-nearest-neighbour (k-NN) graph.

The method is from Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020):
split a sample's k-NN graph into balanced partitions, then train a classifier that assigns any
vector to one of them.
"""

import math
from typing import NamedTuple

import numpy as np

from tillbook.llm.batches import is_group_start, index_in_group

_GRAPH_NEIGHBOURS = 15
_MAX_IMBALANCE = 0.1
_REFINEMENT_ITERATIONS = 40
_TRAINING_STEPS = 300
_STEP_ROWS = 1024
_LEARNING_RATE = 0.5
_MOMENTUM = 0.9


class Router(NamedTuple):
    """A softmax classifier that maps a normalized vector to the partition of its neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.weights)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self._logits(vectors), axis=1, kind="stable").astype(
            np.int32
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition."""
        return self._logits(vectors).argmax(axis=1).astype(np.int32)

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return _normalize_vectors(vectors) @ self.weights + self.biases


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Learn up to ``n_partitions`` partitions from non-zero vectors, ignoring duplicates."""
    sample = np.unique(sample, axis=0)
    n_partitions = min(n_partitions, len(sample) // 2)
    if n_partitions < 2:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    rng = np.random.default_rng(0)
    unit_vectors = _normalize_vectors(sample).astype(np.float32)
    graph = build_knn_graph(unit_vectors, min(_GRAPH_NEIGHBOURS, len(sample) - 1))
    labels = partition_graph(graph, unit_vectors, n_partitions, rng)
    return _train_classifier(
        unit_vectors, np.column_stack([labels, labels[graph]]), n_partitions, rng
    )


def build_knn_graph(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indexes of each row's ``k`` nearest other rows by cosine similarity."""
    graph = np.empty((len(unit_vectors), k), np.int64)
    for start in range(0, len(unit_vectors), 256):
        similarities = unit_vectors[start : start + 256] @ unit_vectors.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        graph[start : start + 256] = np.argpartition(similarities, -k, axis=1)[:, -k:]
    return graph


def partition_graph(
    graph: np.ndarray,
    unit_vectors: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign nodes to ``n_partitions`` balanced partitions with a small edge cut.

    Initialize by recursive bisection, then move nodes to the partition that holds most of their
    neighbours, highest gain first, as long as both partitions stay within their size limits.
    """
    n_nodes = len(graph)
    labels = np.empty(n_nodes, np.int64)
    smoothed = (
        unit_vectors
        + sum(unit_vectors[neighbours] for neighbours in graph.T) / graph.shape[1]
    )
    for partition_id, members in enumerate(
        _bisect(smoothed, np.arange(n_nodes), n_partitions)
    ):
        labels[members] = partition_id

    nodes = np.arange(n_nodes)
    src = np.repeat(nodes, graph.shape[1])
    dst = graph.ravel()
    src, dst = np.append(src, dst), np.append(dst, src)
    min_size = int(n_nodes / n_partitions * (1 - _MAX_IMBALANCE))
    max_size = math.ceil(n_nodes / n_partitions * (1 + _MAX_IMBALANCE))
    for _ in range(_REFINEMENT_ITERATIONS):
        edge_counts = np.bincount(
            src * n_partitions + labels[dst], minlength=n_nodes * n_partitions
        ).reshape(n_nodes, -1)
        best_labels = edge_counts.argmax(axis=1)
        gains = edge_counts[nodes, best_labels] - edge_counts[nodes, labels]
        # Only a random half may move per iteration, or neighbours would keep swapping partitions.
        candidates = np.flatnonzero(
            (best_labels != labels) & (rng.random(n_nodes) < 0.5)
        )
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        sizes = np.bincount(labels, minlength=n_partitions)
        candidates = candidates[
            _within_quota(best_labels[candidates], max_size - sizes)
        ]
        candidates = candidates[_within_quota(labels[candidates], sizes - min_size)]
        labels[candidates] = best_labels[candidates]
    return labels


def _bisect(
    points: np.ndarray, members: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Recursively split members into equal partitions along their first principal component."""
    if n_partitions == 1:
        return [members]
    centred = points[members] - points[members].mean(axis=0)
    axis = centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(20):
        axis = centred.T @ (centred @ axis)
        axis /= np.linalg.norm(axis) or 1
    half = n_partitions // 2
    low, high = np.split(
        members[np.argsort(centred @ axis)], [len(members) * half // n_partitions]
    )
    return _bisect(points, low, half) + _bisect(points, high, n_partitions - half)


def _within_quota(labels: np.ndarray, quotas: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first entries of each partition, up to its quota."""
    order = np.argsort(labels, kind="stable")
    mask = np.empty(len(labels), bool)
    mask[order] = index_in_group(is_group_start(labels[order])) < quotas[labels[order]]
    return mask


def _train_classifier(
    unit_vectors: np.ndarray,
    neighbour_labels: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Fit the partition distribution of each vector's neighbourhood using SGD with momentum."""
    targets = np.zeros((len(unit_vectors), n_partitions), np.float32)
    for labels in neighbour_labels.T:
        targets[np.arange(len(labels)), labels] += 1 / neighbour_labels.shape[1]
    mean = unit_vectors.mean(axis=0)
    scale = np.linalg.norm(unit_vectors - mean, 2) / math.sqrt(len(unit_vectors)) or 1
    inputs = np.column_stack(
        [(unit_vectors - mean) / scale, np.ones(len(unit_vectors), np.float32)]
    )
    weights, velocity = np.zeros((2, inputs.shape[1], n_partitions), np.float32)
    for step in range(_TRAINING_STEPS):
        batch_rows = rng.integers(len(inputs), size=_STEP_ROWS)
        logits = inputs[batch_rows] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch_rows]
        )
        velocity = _MOMENTUM * velocity + inputs[batch_rows].T @ errors / _STEP_ROWS
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * velocity
    scaled_weights = weights[:-1].astype(float) / scale
    return Router(scaled_weights, weights[-1] - mean @ scaled_weights)
