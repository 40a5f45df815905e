"""Learn a partition of a vector space from a sample and its nearest-neighbour graph.

This follows Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020): compute a
balanced graph partition, then train a classifier that extends it to the whole space.
"""

import math
from dataclasses import dataclass

import numpy as np

from wardlight.llm.batches import find_run_starts

_MAX_IMBALANCE = 0.1
_PROPAGATION_ROUNDS = 30
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 800
_BATCH_SIZE = 256
_LEARNING_RATE = 0.005


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that predicts which cells contain a vector's neighbours."""

    centre: np.ndarray
    spread: float
    layers: list[np.ndarray]

    def standardize(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and scale the input vectors, clipping outliers to prevent overflow."""
        return np.clip((vectors - self.centre) / self.spread, -100, 100)

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the per-cell logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def rank_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all cells for each vector by descending probability."""
        return np.argsort(
            -self.forward(self.standardize(vectors))[1], axis=1, kind="stable"
        ).astype(np.int32)


def partition_graph(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, num_cells: int
) -> np.ndarray:
    """Assign each node to a cell, keeping the edge cut small and cell sizes within 10% of the mean.

    Initializes with recursive median splits, then runs label propagation: nodes move to the most
    common cell among their neighbours, highest gain first, subject to the size limits.
    """
    num_nodes = len(vectors)
    rng = np.random.default_rng(0)
    nodes = np.concatenate([sources, targets])
    neighbours = np.concatenate([targets, sources])
    min_size = math.floor(num_nodes / num_cells * (1 - _MAX_IMBALANCE))
    max_size = math.ceil(num_nodes / num_cells * (1 + _MAX_IMBALANCE))
    labels = _partition_by_median(vectors / np.abs(vectors).max(), num_cells)
    for _ in range(_PROPAGATION_ROUNDS):
        votes = _count_votes(nodes, labels[neighbours], num_nodes, num_cells)
        best_cells = votes.argmax(axis=1)
        gains = votes.max(axis=1) - votes[np.arange(num_nodes), labels]
        # Move only a random half per round to keep neighbours from oscillating between cells.
        candidates = np.flatnonzero((gains > 0) & (rng.random(num_nodes) < 0.5))
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        sizes = np.bincount(labels, minlength=num_cells)
        candidates = candidates[
            _cumcount(best_cells[candidates])
            < (max_size - sizes)[best_cells[candidates]]
        ]
        candidates = candidates[
            _cumcount(labels[candidates]) < (sizes - min_size)[labels[candidates]]
        ]
        labels[candidates] = best_cells[candidates]
    return labels


def train_router(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, num_cells: int
) -> Router:
    """Partition the graph, then train the router with Adam to predict the cells of each node and its neighbours."""
    labels = partition_graph(vectors, sources, targets, num_cells)
    rng = np.random.default_rng(0)
    soft_labels = _count_votes(
        sources, labels[targets], len(vectors), num_cells
    ).astype(np.float32)
    soft_labels[np.arange(len(vectors)), labels] += 1
    soft_labels /= soft_labels.sum(axis=1, keepdims=True)
    centre, params = np.median(vectors, axis=0), []
    for fan_in, fan_out in (
        (vectors.shape[1], _HIDDEN_UNITS),
        (_HIDDEN_UNITS, num_cells),
    ):
        params += [
            rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32),
            np.zeros(fan_out, np.float32),
        ]
    router = Router(
        centre,
        float(np.quantile(np.sqrt(((vectors - centre) ** 2).mean(axis=1)), 0.75))
        or 1.0,
        params,
    )
    inputs = router.standardize(vectors).astype(np.float32)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(inputs), size=_BATCH_SIZE)
        hidden, logits = router.forward(inputs[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logits_grad = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels[batch]
        )
        hidden_grad = logits_grad @ params[2].T * (hidden > 0)
        grads = [
            inputs[batch].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
    return router


def _count_votes(
    nodes: np.ndarray, neighbour_labels: np.ndarray, num_nodes: int, num_cells: int
) -> np.ndarray:
    return np.bincount(
        nodes * num_cells + neighbour_labels, minlength=num_nodes * num_cells
    ).reshape(num_nodes, num_cells)


def _cumcount(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.arange(len(keys)) - np.repeat(
        starts, np.diff(starts, append=len(keys))
    )
    return ranks


def _partition_by_median(vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Assign vectors to equal-sized cells by recursively splitting on the first principal component."""
    labels = np.zeros(len(vectors), np.int64)
    if num_cells > 1:
        centred = vectors - vectors.mean(axis=0)
        direction = np.ones(vectors.shape[1])
        for _ in range(10):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1
        low, high = np.split(
            np.argsort(centred @ direction, kind="stable"),
            [len(vectors) * (num_cells // 2) // num_cells],
        )
        labels[low] = _partition_by_median(vectors[low], num_cells // 2)
        labels[high] = num_cells // 2 + _partition_by_median(
            vectors[high], num_cells - num_cells // 2
        )
    return labels
