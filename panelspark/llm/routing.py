"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The nearest-neighbour graph of a sample is split into balanced partitions, and a small classifier is
trained to predict which partitions hold a vector's neighbours. Both steps use the bounded sample.
"""

import math
from dataclasses import dataclass

import numpy as np

_MAX_IMBALANCE = 1.1
_REFINEMENT_ROUNDS = 10
_EPOCHS = 60


@dataclass(frozen=True)
class Router:
    """A softmax classifier that routes L2-normalized vectors to partitions."""

    centre: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return logits of shape (vectors, partitions); higher means more probable."""
        return (directions(vectors) - self.centre) @ self.weights + self.biases

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Rank the partitions for each vector from most to least probable."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors without overflow or underflow. Zero vectors stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def partition_graph(
    vectors: np.ndarray, edges: np.ndarray, num_partitions: int, seed: int
) -> np.ndarray:
    """Assign each node to a partition by size-constrained label propagation.

    ``edges`` has a row of sources and a row of targets. Each node moves to the partition that holds
    most of its neighbours and has spare capacity. Cosine similarity to the partition centroids
    determines the initial assignment and breaks ties.
    """
    unit_vectors = directions(vectors)
    capacity = math.ceil(_MAX_IMBALANCE * len(unit_vectors) / num_partitions)
    centroids = unit_vectors[
        np.random.default_rng(seed).choice(
            len(unit_vectors), num_partitions, replace=False
        )
    ]
    labels = _assign_with_capacity(unit_vectors @ centroids.T, capacity)
    undirected_edges = np.hstack([edges, edges[::-1]])
    for _ in range(_REFINEMENT_ROUNDS):
        centroids = np.zeros_like(centroids)
        np.add.at(centroids, labels, unit_vectors)
        labels = _assign_with_capacity(
            _count_neighbour_votes(labels, undirected_edges, num_partitions)
            + unit_vectors @ directions(centroids).T,
            capacity,
        )
    return labels


def fit_router(
    vectors: np.ndarray, edges: np.ndarray, labels: np.ndarray, num_partitions: int
) -> Router:
    """Train with Adam on soft labels: the partition distribution of a node and its neighbours."""
    votes = _count_neighbour_votes(labels, edges, num_partitions)
    unit_vectors = directions(vectors)
    soft_labels = (votes / votes.sum(axis=1, keepdims=True)).astype(np.float32)
    centre = unit_vectors.mean(axis=0)
    scale = max((unit_vectors - centre).std(), 1e-9)
    inputs = np.column_stack(
        [(unit_vectors - centre) / scale, np.ones(len(unit_vectors))]
    ).astype(np.float32)
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], num_partitions), np.float32
    )
    for epoch in range(1, _EPOCHS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels)
            / len(inputs)
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            0.05 * first_moment / (np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-9)
        )
    return Router(centre, weights[:-1] / scale, weights[-1])


def _count_neighbour_votes(
    labels: np.ndarray, edges: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Count the labels of each node and its neighbours in a (nodes, partitions) matrix."""
    nodes = np.arange(len(labels))
    flat_indices = np.concatenate(
        [nodes * num_partitions + labels, edges[0] * num_partitions + labels[edges[1]]]
    )
    return np.bincount(flat_indices, minlength=len(labels) * num_partitions).reshape(
        -1, num_partitions
    )


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign nodes to their best non-full partition, accepting highest affinity first."""
    labels = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        choices = np.where(free_slots > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort([-affinity[unassigned, choices], choices])
        unassigned = unassigned[order]
        choices = choices[order]
        accepted = (
            np.arange(len(choices)) - np.searchsorted(choices, choices)
            < free_slots[choices]
        )
        labels[unassigned[accepted]] = choices[accepted]
        free_slots -= np.bincount(choices[accepted], minlength=len(free_slots))
    return labels
