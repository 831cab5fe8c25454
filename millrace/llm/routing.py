"""Learned vector space partitioning: partition a k-NN graph, then fit a classifier to the labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from millrace.llm.learning import optimize_with_adam, softmax

_GRAPH_DEGREE = 10
_GRAPH_BLOCK = 256
_SMOOTHING_STEPS = 60
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 500
_TRAINING_BATCH_SIZE = 256


class Router(NamedTuple):
    """A classifier with one hidden layer that maps a vector's direction to partitions."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.hidden)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self._layers(_rms_normalize(vectors))[1], axis=1, kind="stable"
        )

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias


def train_router(vectors: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Partition a sample's k-NN graph and learn the partitions of each vector's neighbours."""
    rng = np.random.default_rng(seed)
    neighbours = build_knn_graph(vectors, min(_GRAPH_DEGREE, len(vectors) - 1))
    labels = partition_graph(neighbours, num_partitions, rng)
    neighbourhood_labels = labels[
        np.column_stack([np.arange(len(vectors)), neighbours])
    ]
    inputs = _rms_normalize(vectors).astype(np.float32)

    def init_layer(fan_in: int, fan_out: int) -> list[np.ndarray]:
        weights = rng.normal(0, fan_in**-0.5, (fan_in, fan_out))
        return [weights.astype(np.float32), np.zeros(fan_out, np.float32)]

    router = Router(
        *init_layer(inputs.shape[1], _HIDDEN_UNITS),
        *init_layer(_HIDDEN_UNITS, num_partitions),
    )

    def compute_gradients() -> Router:
        batch_indices = rng.integers(len(inputs), size=_TRAINING_BATCH_SIZE)
        activations, logits = router._layers(inputs[batch_indices])
        d_logits = softmax(logits, axis=1)
        for targets in neighbourhood_labels[batch_indices].T:
            d_logits[np.arange(len(batch_indices)), targets] -= (
                1 / neighbourhood_labels.shape[1]
            )
        d_preactivations = d_logits @ router.output.T * (activations > 0)
        d_hidden = inputs[batch_indices].T @ d_preactivations
        return Router(
            d_hidden, d_preactivations.sum(0), activations.T @ d_logits, d_logits.sum(0)
        )

    optimize_with_adam(router, compute_gradients, _TRAINING_STEPS, rate=0.01)
    return router


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each vector's top ``degree`` other vectors by inner product."""
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    neighbours = []
    for start in range(0, len(scaled), _GRAPH_BLOCK):
        distances = -scaled[start : start + _GRAPH_BLOCK] @ scaled.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbours.append(np.argpartition(distances, degree, axis=1)[:, :degree].copy())
    return np.concatenate(neighbours)


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into balanced partitions with few cut edges by recursive spectral bisection."""
    labels = np.zeros(len(neighbours), np.intp)
    edges = np.stack([np.indices(neighbours.shape)[0].ravel(), neighbours.ravel()])
    pending = [
        (
            np.arange(len(neighbours)),
            np.concatenate([edges, edges[::-1]], axis=1),
            num_partitions,
        )
    ]
    while pending:
        nodes, edges, num_parts = pending.pop()
        if num_parts == 1 or len(nodes) < 2:
            continue
        lower_parts = num_parts // 2
        rank = np.argsort(
            np.argsort(_approximate_fiedler_vector(edges, len(nodes), rng))
        )
        is_upper = rank >= len(nodes) * lower_parts // num_parts
        labels[nodes[is_upper]] += lower_parts
        for side_mask, side_parts in (
            (~is_upper, lower_parts),
            (is_upper, num_parts - lower_parts),
        ):
            subgraph_edges = edges[:, side_mask[edges].all(0)]
            pending.append(
                (
                    nodes[side_mask],
                    (np.cumsum(side_mask) - 1)[subgraph_edges],
                    side_parts,
                )
            )
    return labels


def _approximate_fiedler_vector(
    edges: np.ndarray, num_nodes: int, rng: np.random.Generator
) -> np.ndarray:
    """Approximate the Fiedler vector by repeatedly averaging random values over neighbours."""
    degrees = np.bincount(edges[0], minlength=num_nodes) + 1
    values = rng.normal(size=num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        values = (values + np.bincount(edges[0], values[edges[1]], num_nodes)) / degrees
        values -= values.mean()
        values /= np.abs(values).max() or 1
    return values


def _rms_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector so that its components have a root mean square of 1."""
    scaled = vectors / np.maximum(
        np.abs(vectors).max(1, keepdims=True), np.finfo(float).tiny
    )
    return scaled / np.maximum(np.sqrt(np.square(scaled).mean(1, keepdims=True)), 1e-9)
