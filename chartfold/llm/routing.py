"""Learn a vector space partitioning from a sample, based on Neural LSH (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with few cut edges. A small neural network
is then trained to predict which partitions contain a given vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from chartfold.llm.arrays import positions_in_runs

_REFINEMENTS = 40
_HIDDEN_UNITS = 128
_BATCH, _EPOCHS, _LEAST_STEPS = 256, 20, 200
_LEARNING_RATE = 0.01


def partition_graph(
    vectors: np.ndarray,
    edges: np.ndarray,
    num_partitions: int,
    max_imbalance: float = 0.1,
) -> np.ndarray:
    """Assign each node a partition so that few `edges` (node index pairs) cross partitions.

    Starts from a balanced recursive bisection, then repeatedly moves nodes to the partition with
    most of their neighbours, keeping every partition within `max_imbalance` of the mean size.
    """
    rng = np.random.default_rng(0)
    num_nodes = len(vectors)
    labels = _bisect_by_principal_axis(vectors, num_partitions)
    max_size = np.ceil((1 + max_imbalance) * num_nodes / num_partitions)
    min_size = np.floor((1 - max_imbalance) * num_nodes / num_partitions)
    symmetric_edges = np.concatenate([edges, edges[:, ::-1]])
    for _ in range(_REFINEMENTS):
        votes = count_neighbours_by_part(symmetric_edges, labels, num_partitions)
        targets = votes.argmax(axis=1)
        gains = votes.max(axis=1) - votes[np.arange(num_nodes), labels]

        # Move only a random subset; neighbours moved simultaneously would just swap partitions.
        to_move = np.flatnonzero((gains > 0) & (rng.random(num_nodes) < 0.5))
        to_move = to_move[np.argsort(-gains[to_move], kind="stable")]
        sizes = np.bincount(labels, minlength=num_partitions)
        to_move = to_move[
            _rank_within_group(targets[to_move]) < (max_size - sizes)[targets[to_move]]
        ]
        to_move = to_move[
            _rank_within_group(labels[to_move]) < (sizes - min_size)[labels[to_move]]
        ]
        labels[to_move] = targets[to_move]
    return labels


def count_neighbours_by_part(
    edges: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Count each node's outgoing edges into each partition."""
    counts = np.zeros((len(labels), num_partitions), np.float32)
    np.add.at(
        counts.reshape(-1),
        edges[:, 0] * num_partitions + labels[edges[:, 1]],
        np.float32(1),
    )
    return counts


def _rank_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based rank within its group, in input order."""
    order = np.argsort(group_ids, kind="stable")
    ranks = np.empty(len(group_ids), np.int64)
    ranks[order] = positions_in_runs(group_ids[order])
    return ranks


def _bisect_by_principal_axis(vectors: np.ndarray, num_partitions: int) -> np.ndarray:
    """Recursively bisect the vectors by their projection onto the first principal component."""
    labels = np.zeros(len(vectors), np.int64)
    if num_partitions > 1:
        centred = vectors - vectors.mean(axis=0)
        direction = vectors[0]
        for _ in range(10):
            direction = (centred @ direction) @ centred
            direction = direction / (np.linalg.norm(direction) or 1)
        order = np.argsort(centred @ direction, kind="stable")
        half = num_partitions // 2
        low, high = np.split(order, [len(vectors) * half // num_partitions])
        labels[low] = _bisect_by_principal_axis(vectors[low], half)
        labels[high] = half + _bisect_by_principal_axis(
            vectors[high], num_partitions - half
        )
    return labels


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that maps unit vectors to partitions."""

    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray

    @property
    def parts(self) -> int:
        """The number of partitions."""
        return len(self.second_bias)

    def layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass and return the hidden activations and the partition logits."""
        hidden = np.maximum(vectors @ self.first + self.first_bias, 0)
        return hidden, hidden @ self.second + self.second_bias

    def likeliest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's top `k` partitions in descending order of probability."""
        return np.argsort(-self.layers(vectors)[1], axis=1, kind="stable")[:, :k]


def fit_router(vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Train a router with Adam, minimising cross-entropy against the target partition distributions."""
    rng = np.random.default_rng(0)
    vectors = vectors.astype(np.float32)
    weights = [
        rng.standard_normal((vectors.shape[1], _HIDDEN_UNITS), np.float32),
        np.zeros(_HIDDEN_UNITS, np.float32),
        np.zeros((_HIDDEN_UNITS, targets.shape[1]), np.float32),
        np.zeros(targets.shape[1], np.float32),
    ]
    router = Router(*weights)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    num_steps = max(_LEAST_STEPS, _EPOCHS * len(vectors) // _BATCH)
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(vectors), size=_BATCH)
        hidden, logits = router.layers(vectors[batch_indices])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grad = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch_indices]
        ) / _BATCH
        hidden_grad = (logit_grad @ router.second.T) * (hidden > 0)
        grads = (
            vectors[batch_indices].T @ hidden_grad,
            hidden_grad.sum(0),
            hidden.T @ logit_grad,
            logit_grad.sum(0),
        )

        learning_rate = (
            _LEARNING_RATE
            * (1 - step / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return router
