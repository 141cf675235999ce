"""Learned partitions of a vector space (Neural LSH; Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions with a small edge cut. A small
classifier is then trained to generalise that partitioning to the whole space.
"""

import numpy as np

from tidebook.llm.training import (
    Weights,
    optimize_with_adam,
    init_layer_weights,
    softmax,
)

_DEGREE = 10
_MAX_IMBALANCE = 0.1
_SMOOTHING_PASSES = 40
_REFINEMENT_PASSES = 20
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH_SIZE = 256


class Router:
    """A one-hidden-layer network that predicts which partitions contain a vector's neighbours."""

    def __init__(self, sample: np.ndarray, num_bisections: int, seed: int):
        rng = np.random.default_rng(seed)
        self.partitions = 1 << num_bisections
        self._centre = np.median(sample, axis=0)
        deviations = np.abs(sample - self._centre)
        self._scale = np.quantile(deviations, 0.9) or deviations.max() or 1.0
        self._weights: Weights = {
            "hidden": init_layer_weights(rng, sample.shape[1], _HIDDEN_UNITS),
            "hidden_bias": np.zeros(_HIDDEN_UNITS, np.float32),
            "output": init_layer_weights(rng, _HIDDEN_UNITS, self.partitions),
            "output_bias": np.zeros(self.partitions, np.float32),
        }
        if num_bisections:
            inputs = self._standardised(sample)
            graph = build_knn_graph(inputs, min(_DEGREE, len(sample) - 1))
            labels = partition_graph(graph, num_bisections, rng)
            self._fit(inputs, np.column_stack([labels, labels[graph]]), rng)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return a logit per vector and partition. Higher values mean more probable partitions."""
        return self._forward(self._standardised(vectors))[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")

    def _standardised(self, vectors: np.ndarray) -> np.ndarray:
        return (
            ((vectors - self._centre) / self._scale).clip(-100, 100).astype(np.float32)
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            inputs @ self._weights["hidden"] + self._weights["hidden_bias"], 0
        )
        return hidden, hidden @ self._weights["output"] + self._weights["output_bias"]

    def _fit(
        self, inputs: np.ndarray, neighbour_labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on soft labels: the partition distribution of each point and its neighbours."""

        def compute_batch_gradients() -> Weights:
            batch_indices = rng.integers(len(inputs), size=_BATCH_SIZE)
            hidden, logits = self._forward(inputs[batch_indices])
            rows = np.repeat(np.arange(len(batch_indices)), neighbour_labels.shape[1])
            targets = (
                _bincount_2d(
                    rows, neighbour_labels[batch_indices].ravel(), *logits.shape
                )
                / neighbour_labels.shape[1]
            )
            grad_logits = (softmax(logits) - targets.astype(np.float32)) / len(
                batch_indices
            )
            grad_hidden = (grad_logits @ self._weights["output"].T) * (hidden > 0)
            return {
                "hidden": inputs[batch_indices].T @ grad_hidden,
                "hidden_bias": grad_hidden.sum(axis=0),
                "output": hidden.T @ grad_logits,
                "output_bias": grad_logits.sum(axis=0),
            }

        optimize_with_adam(
            self._weights, compute_batch_gradients, _TRAINING_STEPS, rate=0.01
        )


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours, excluding itself."""
    half_sq_norms = (points * points).sum(axis=1) / 2
    graph = np.empty((len(points), degree), np.intp)
    for start in range(0, len(points), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        distance_scores = half_sq_norms - points[batch] @ points.T
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        graph[batch] = np.argpartition(distance_scores, degree - 1, axis=1)[:, :degree]
    return graph


def partition_graph(
    graph: np.ndarray, num_bisections: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to one of ``2 ** num_bisections`` partitions, sized within 10% of the mean.

    Each partition is split at the median of its approximate Fiedler vector (spectral bisection).
    Nodes then move to partitions holding more of their neighbours, subject to the balance limit.
    """
    nodes = np.repeat(np.arange(len(graph)), graph.shape[1])
    edges = np.concatenate([[nodes, graph.ravel()], [graph.ravel(), nodes]], axis=1)
    labels = np.zeros(len(graph), np.intp)
    for _ in range(num_bisections):
        fiedler = _approximate_fiedler_vector(
            edges[:, labels[edges[0]] == labels[edges[1]]], labels, rng
        )
        labels = 2 * labels + (
            _rank_within_groups(labels, fiedler) >= np.bincount(labels)[labels] // 2
        )
    for _ in range(_REFINEMENT_PASSES):
        _refine_partitions(edges, labels, 1 << num_bisections, rng)
    return labels


def _approximate_fiedler_vector(
    edges: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Approximate each partition's Fiedler vector by power iteration from a random vector."""
    values = rng.normal(size=len(labels))
    sizes = np.bincount(labels)
    degrees = np.maximum(np.bincount(edges[0], minlength=len(labels)), 1)
    for _ in range(_SMOOTHING_PASSES):
        values = (
            values + 2 * np.bincount(edges[0], values[edges[1]], len(labels)) / degrees
        ) / 3
        values -= np.bincount(labels, values)[labels] / sizes[labels]
    return values


def _refine_partitions(
    edges: np.ndarray, labels: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> None:
    """Run one pass of balanced label propagation, updating ``labels`` in place.

    Only a random half of the nodes may move; otherwise neighbours would swap indefinitely.
    """
    neighbour_counts = _bincount_2d(
        edges[0], labels[edges[1]], len(labels), num_partitions
    )
    gains = (
        neighbour_counts.max(axis=1) - neighbour_counts[np.arange(len(labels)), labels]
    )
    candidates = np.flatnonzero((gains > 0) & (rng.random(len(labels)) < 0.5))
    sources = labels[candidates]
    targets = neighbour_counts[candidates].argmax(axis=1)
    sizes = np.bincount(labels, minlength=num_partitions)
    mean_size = len(labels) / num_partitions
    can_enter = sizes[targets] + _rank_within_groups(
        targets, -gains[candidates]
    ) + 1 <= mean_size * (1 + _MAX_IMBALANCE)
    can_leave = sizes[sources] - _rank_within_groups(
        sources, -gains[candidates]
    ) - 1 >= mean_size * (1 - _MAX_IMBALANCE)
    labels[candidates] = np.where(can_enter & can_leave, targets, sources)


def _rank_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each value within its group."""
    order = np.lexsort((values, groups))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return ranks


def _bincount_2d(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    return np.bincount(rows * width + columns, minlength=height * width).reshape(
        height, width
    )
