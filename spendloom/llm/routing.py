"""Learn a partitioning of the vector space from a sample of unit vectors.

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A softmax
classifier then generalises those partitions to the whole space (Dong, Indyk, Razenshteyn and Wagner, "Learning
space partitions for nearest neighbor search", 2020).
"""

import math
from dataclasses import dataclass

import numpy as np

from spendloom.llm.learning import minimise_with_adam

GRAPH_DEGREE = 10
MAX_IMBALANCE = 0.1
REFINEMENT_SWEEPS = 8
TRAINING_STEPS = 100
WEIGHT_DECAY = 1e-5
ROWS_PER_STEP = 256


@dataclass(frozen=True)
class PartitionRouter:
    """A linear classifier of unit vectors: one column of weights per partition, with the biases as the last row."""

    weights: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.weights) - 1

    @property
    def partitions(self) -> int:
        return self.weights.shape[1]

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's top ``count`` partitions in descending order of probability."""
        return np.argsort(
            -(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable"
        )[:, :count]


def fit_router(sample: np.ndarray, num_partitions: int) -> PartitionRouter:
    """Partition the sample's k-NN graph and train a classifier to predict the partitions of a vector's neighbours."""
    num_partitions = min(num_partitions, len(sample))
    if num_partitions < 2:
        return PartitionRouter(np.zeros((sample.shape[1] + 1, 1)))
    sample = sample.astype(np.float32)
    graph = build_knn_graph(sample, min(GRAPH_DEGREE, len(sample) - 1))
    labels = partition_graph(sample, graph, num_partitions)
    targets = np.zeros((len(sample), num_partitions), np.float32)
    np.add.at(
        targets,
        (np.arange(len(sample))[:, None], np.column_stack([labels, labels[graph]])),
        1,
    )
    return _fit_softmax(sample, targets / targets.sum(axis=1, keepdims=True))


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each vector's ``degree`` nearest neighbours, excluding itself."""
    graph = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), ROWS_PER_STEP):
        similarity = vectors[start : start + ROWS_PER_STEP] @ vectors.T
        np.fill_diagonal(similarity[:, start:], -np.inf)
        graph[start : start + ROWS_PER_STEP] = np.argpartition(
            similarity, -degree, axis=1
        )[:, -degree:]
    return graph


def partition_graph(vectors: np.ndarray, graph: np.ndarray, count: int) -> np.ndarray:
    """Assign each node to a partition, keeping partition sizes within ``MAX_IMBALANCE`` of the mean.

    Recursive bisection gives equal-sized initial partitions. Nodes then move to the partition containing most of
    their neighbours, subject to the size limits. Every move reduces the edge cut.
    """
    labels = _bisect(vectors, count)
    sizes = np.bincount(labels, minlength=count)
    min_size = math.floor(sizes.mean() * (1 - MAX_IMBALANCE))
    max_size = math.ceil(sizes.mean() * (1 + MAX_IMBALANCE))
    adjacency = graph.tolist()
    for node, neighbours in enumerate(graph):
        for neighbour in neighbours:
            adjacency[neighbour].append(node)
    for _ in range(REFINEMENT_SWEEPS):
        for node, neighbours in enumerate(adjacency):
            current = labels[node]
            edge_counts = np.bincount(labels[neighbours], minlength=count)
            best = np.where(sizes < max_size, edge_counts, -1).argmax()
            if (
                edge_counts[best] > edge_counts[current]
                and sizes[best] < max_size
                and sizes[current] > min_size
            ):
                labels[node] = best
                sizes[current] -= 1
                sizes[best] += 1
    return labels


def _bisect(vectors: np.ndarray, count: int) -> np.ndarray:
    """Split vectors into equal-sized partitions by recursive bisection along the first principal component."""
    labels = np.zeros(len(vectors), np.int64)
    if count > 1:
        centred = vectors - vectors.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1],
            kind="stable",
        )
        half = count // 2
        low, high = np.split(order, [len(order) * half // count])
        labels[low], labels[high] = _bisect(vectors[low], half), half + _bisect(
            vectors[high], count - half
        )
    return labels


def _fit_softmax(vectors: np.ndarray, targets: np.ndarray) -> PartitionRouter:
    mean = vectors.mean(axis=0)
    scale = max(float(vectors.std(axis=0).mean()), 1e-6)
    inputs = np.pad((vectors - mean) / scale, ((0, 0), (0, 1)), constant_values=1)

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            / len(inputs)
            + WEIGHT_DECAY * weights
        )

    initial_weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    fitted_weights = minimise_with_adam(
        gradient, initial_weights, TRAINING_STEPS, rate=0.1
    ).astype(np.float64)
    coefficients = fitted_weights[:-1] / scale
    return PartitionRouter(
        np.vstack([coefficients, fitted_weights[-1] - mean @ coefficients])
    )
