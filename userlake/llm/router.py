"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The k-NN graph of a sample is split into balanced partitions with few edges between them. A small classifier
is trained to predict the partitions of a point's neighbours, which extends the partitioning to the whole
space. Large partitions are subdivided in the same way.
"""

from dataclasses import dataclass, field
from io import BytesIO

import numpy as np

from userlake.llm.adam import minimise
from userlake.llm.arrays import sizes_to_offsets, group_indices_by_key
from userlake.llm.vectors import squared_distances

_GRAPH_DEGREE = 10
_MIN_POINTS_PER_PARTITION = 16
_SMOOTHING_STEPS = 60
_HIDDEN_UNITS = 128
_TRAINING_STEPS, _POINTS_PER_STEP = 800, 256
# Clip standardised coordinates here: larger magnitudes add no information about a point's partition.
_CLIP_LIMIT = 1e3


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that predicts partition probabilities for a vector."""

    centre: np.ndarray
    scale: float
    weights: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, max_partitions: int, seed: int = 0) -> "Router":
        """Fit a router with the largest power-of-two partition count allowed by ``max_partitions`` and sample size."""
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        scale = float(np.median(np.abs(sample - centre).max(axis=1))) or 1.0
        points = _standardise(sample, centre, scale)
        depth = (
            max(
                min(max_partitions, len(points) // _MIN_POINTS_PER_PARTITION), 1
            ).bit_length()
            - 1
        )
        neighbours = build_knn_graph(points)
        partition_ids = partition_graph(neighbours, depth, rng)

        shapes = [
            (points.shape[1], _HIDDEN_UNITS),
            (_HIDDEN_UNITS,),
            (_HIDDEN_UNITS, 1 << depth),
            (1 << depth,),
        ]
        weights = tuple(
            rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
            for shape in shapes
        )

        def compute_batch_gradients() -> tuple[np.ndarray, ...]:
            batch_indices = rng.integers(len(points), size=_POINTS_PER_STEP)
            return _gradients(
                weights, points[batch_indices], partition_ids[neighbours[batch_indices]]
            )

        minimise(weights, compute_batch_gradients, _TRAINING_STEPS, rate=0.01)
        return cls(centre, scale, weights)

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Router":
        """Deserialise a router from the output of :meth:`to_bytes`."""
        centre, scale, *weights = np.load(BytesIO(payload)).values()
        return cls(centre, float(scale), tuple(weights))

    def to_bytes(self) -> bytes:
        """Serialise the router in ``.npz`` format."""
        np.savez(buffer := BytesIO(), self.centre, self.scale, *self.weights)
        return buffer.getvalue()

    @property
    def partitions(self) -> int:
        return len(self.weights[-1])

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._log_odds(vectors).argmax(axis=1)

    def log_probs(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of every partition for each vector."""
        logits = self._log_odds(vectors)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _log_odds(self, vectors: np.ndarray) -> np.ndarray:
        return _forward(
            self.weights,
            _standardise(vectors, self.centre, self.scale).astype(np.float64),
        )[1]


@dataclass(frozen=True)
class RouterTree:
    """A two-level router whose ``branches`` subdivide some root partitions. The leaves are the final partitions."""

    root: Router
    branches: dict[int, Router] = field(default_factory=dict)

    @property
    def partitions(self) -> int:
        return int(self._first_leaves()[-1])

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily choosing the most probable partition at both levels."""
        partition_ids = self.root.home(vectors)
        leaf_ids = self._first_leaves()[partition_ids]
        for partition_id, indices in group_indices_by_key(partition_ids):
            if partition_id in self.branches:
                leaf_ids[indices] += self.branches[partition_id].home(vectors[indices])
        return leaf_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        leaf_offsets = self._first_leaves()
        log_probs = np.repeat(
            self.root.log_probs(vectors), np.diff(leaf_offsets), axis=1
        )
        for partition_id, branch in self.branches.items():
            log_probs[
                :, leaf_offsets[partition_id] : leaf_offsets[partition_id + 1]
            ] += branch.log_probs(vectors)
        return np.argsort(-log_probs, axis=1, kind="stable")

    def _first_leaves(self) -> np.ndarray:
        partition_ids = range(self.root.partitions)
        return sizes_to_offsets(
            [
                self.branches[i].partitions if i in self.branches else 1
                for i in partition_ids
            ]
        )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    k = min(_GRAPH_DEGREE + 1, len(points))
    distance_blocks = (
        squared_distances(points[start : start + 256], points)
        for start in range(0, len(points), 256)
    )
    return np.concatenate(
        [
            np.argpartition(block, k - 1, axis=1)[:, :k].copy()
            for block in distance_blocks
        ]
    )


def partition_graph(
    neighbours: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition by recursive spectral bisection. Partition sizes differ by at most one."""
    nodes = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    src = np.append(nodes, neighbours)
    dst = np.append(neighbours, nodes)
    partition_ids = np.zeros(len(neighbours), np.int64)
    for _ in range(depth):
        same_partition = partition_ids[src] == partition_ids[dst]
        src = src[same_partition]
        dst = dst[same_partition]
        degrees = np.bincount(src, minlength=len(partition_ids)) + 1
        # Power iteration: averaging random values over neighbours isolates the smoothest component, the Fiedler vector.
        fiedler = rng.normal(size=len(partition_ids))
        for _ in range(_SMOOTHING_STEPS):
            fiedler = (
                fiedler + np.bincount(src, fiedler[dst], len(partition_ids))
            ) / degrees
            fiedler -= (
                np.bincount(partition_ids, fiedler) / np.bincount(partition_ids)
            )[partition_ids]
        for partition_id, indices in group_indices_by_key(partition_ids.copy()):
            partition_ids[indices[np.argsort(fiedler[indices])]] = 2 * partition_id + (
                np.arange(len(indices)) >= len(indices) // 2
            )
    return partition_ids


def _standardise(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return np.clip((vectors - centre) / scale, -_CLIP_LIMIT, _CLIP_LIMIT).astype(
        np.float32
    )


def _forward(
    weights: tuple[np.ndarray, ...], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    activations = np.maximum(points @ hidden_weights + hidden_bias, 0)
    return activations, activations @ output_weights + output_bias


def _gradients(
    weights: tuple[np.ndarray, ...], points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the cross-entropy gradients against ``labels``, the partition ids of each point's neighbours."""
    activations, logits = _forward(weights, points)
    grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    grad_logits /= grad_logits.sum(axis=1, keepdims=True)
    for partition_ids in labels.T:
        grad_logits[np.arange(len(points)), partition_ids] -= 1 / labels.shape[1]
    grad_hidden = grad_logits @ weights[2].T * (activations > 0)
    return (
        points.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        activations.T @ grad_logits,
        grad_logits.sum(axis=0),
    )
