"""Learned space partitions, following Dong, Indyk, Razenshteyn and Wagner (2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small network is then trained
to predict which partitions contain a vector's neighbours, which extends the partitioning to the whole vector space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.training import Adam, Weights, softmax

_GRAPH_DEGREE = 12
_SMOOTHING_STEPS, _REFINING_STEPS = 40, 10
_HIDDEN_SIZE = 128
_STEPS = 600
_BATCH_ROWS = 256
_RATE = 0.005
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that routes vectors to partitions."""

    centre: np.ndarray
    spread: float
    weights: Weights

    @property
    def parts(self) -> int:
        return len(self.weights["output_bias"])

    def standardised(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.centre) / self.spread, -1e3, 1e3)

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            inputs @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return self.layers(self.standardised(vectors))[1]

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, depth: int, seed: int = 0) -> Router:
    """Fit a router with ``2 ** depth`` partitions. The sample must contain at least that many distinct vectors."""
    rng = np.random.default_rng(seed)
    num_partitions = 1 << depth
    dim = sample.shape[1]
    centre = np.median(sample, axis=0)
    router = Router(
        centre,
        float(np.median(np.linalg.norm(sample - centre, axis=1))) / dim**0.5 or 1.0,
        {
            "hidden": rng.normal(0, dim**-0.5, (dim, _HIDDEN_SIZE)),
            "hidden_bias": np.zeros(_HIDDEN_SIZE),
            "output": np.zeros((_HIDDEN_SIZE, num_partitions)),
            "output_bias": np.zeros(num_partitions),
        },
    )
    if not depth:
        return router

    inputs = router.standardised(sample)
    neighbours = build_knn_graph(inputs.astype(np.float32))
    partition_ids = partition_graph(neighbours, depth, rng)
    target_partitions = np.column_stack([partition_ids, partition_ids[neighbours]])
    optimiser = Adam(router.weights, _RATE)
    for _ in range(_STEPS):
        rows = rng.integers(len(inputs), size=_BATCH_ROWS)
        hidden, logits = router.layers(inputs[rows])
        d_logits = softmax(logits)
        np.subtract.at(
            d_logits,
            (np.arange(len(rows))[:, None], target_partitions[rows]),
            1 / target_partitions.shape[1],
        )
        d_hidden = d_logits @ router.weights["output"].T * (hidden > 0)
        optimiser.step(
            {
                "hidden": inputs[rows].T @ d_hidden,
                "hidden_bias": d_hidden.sum(axis=0),
                "output": hidden.T @ d_logits,
                "output_bias": d_logits.sum(axis=0),
            }
        )
    return router


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each vector's nearest neighbours, excluding the vector itself."""
    degree = min(_GRAPH_DEGREE, len(vectors) - 1)
    half_sq_norms = (vectors * vectors).sum(axis=1) / 2
    neighbours = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        distance_scores = (
            half_sq_norms - vectors[start : start + _ROWS_PER_BATCH] @ vectors.T
        )
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        neighbours[start : start + _ROWS_PER_BATCH] = np.argpartition(
            distance_scores, degree - 1, axis=1
        )[:, :degree]
    return neighbours


def partition_graph(
    neighbours: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Partition the graph by recursive spectral bisection, cutting few edges. Partition sizes differ by at most one.

    Power iteration (averaging random values along edges) approximates each partition's second eigenvector, whose
    median gives the initial cut. Refinement then shifts each node towards the side holding most of its neighbours
    and splits at the median again.
    """
    num_nodes = len(neighbours)
    directed_edges = np.stack(
        [np.repeat(np.arange(num_nodes), neighbours.shape[1]), neighbours.ravel()]
    )
    edges = np.hstack([directed_edges, directed_edges[::-1]])
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(depth):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        degrees = np.bincount(edges[0], minlength=num_nodes) + 1
        sizes = np.bincount(partition_ids)
        values = rng.normal(size=num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            values = (
                values + np.bincount(edges[0], values[edges[1]], num_nodes)
            ) / degrees
            values -= (np.bincount(partition_ids, values) / sizes)[partition_ids]
            values /= (
                np.sqrt(np.bincount(partition_ids, values * values) / sizes)[
                    partition_ids
                ]
                + 1e-30
            )
        for _ in range(_REFINING_STEPS):
            sides = 2.0 * _is_upper_half(values, partition_ids) - 1
            values = values / 2 + np.bincount(edges[0], sides[edges[1]], num_nodes)
        partition_ids = 2 * partition_ids + _is_upper_half(values, partition_ids)
    return partition_ids


def _is_upper_half(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partition_ids)
    ranks = np.empty(len(partition_ids), np.int64)
    ranks[np.lexsort([values, partition_ids])] = concat_ranges(0, sizes)
    return 2 * ranks >= sizes[partition_ids]
