"""Vector space partitioning learned from a sample, based on Dong et al., "Learning Space Partitions for Nearest
Neighbor Search" (2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small neural network is then trained
to predict which partitions contain a vector's neighbors, which generalizes the partitioning to the whole space.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.optimizer import AdamW

GRAPH_DEGREE = 10
POINTS_PER_PART = 24
POINTS_PER_MATMUL = 256
SMOOTHING_STEPS, SWAP_STEPS = 40, 12
HIDDEN_UNITS = 128
TRAINING_STEPS = 1000
BATCH_SIZE = 256
RATE = 0.01
WEIGHT_DECAY = 1.5
MAX_STANDARDIZED_VALUE = 100


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that maps vectors to partitions."""

    center: np.ndarray
    scale: float
    layers: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> "Router":
        """Partition the sample's distinct vectors and train a router on the result. More vectors give more partitions."""
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        depth = max((len(sample) // POINTS_PER_PART).bit_length() - 1, 0)
        center = np.median(sample, axis=0)
        shapes = [(sample.shape[1], HIDDEN_UNITS), (HIDDEN_UNITS, 1 << depth)]
        layers = [
            param
            for shape in shapes
            for param in (rng.normal(0, shape[0] ** -0.5, shape), np.zeros(shape[1]))
        ]
        scale = float(np.median(np.abs(sample - center).mean(axis=1))) or 1.0
        router = cls(center, scale, [param.astype(np.float32) for param in layers])
        if depth:
            points = router._standardized(sample)
            graph = build_knn_graph(points, GRAPH_DEGREE)
            parts = balanced_partition(graph, depth, rng)
            router._train(points, np.column_stack([parts, parts[graph]]), rng)
        return router

    @property
    def part_count(self) -> int:
        """The number of partitions."""
        return len(self.layers[-1])

    def part_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._forward(self._standardized(vectors))[1].argmax(axis=1)

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self._forward(self._standardized(vectors))[1], axis=1, kind="stable"
        )

    def _standardized(self, vectors: np.ndarray) -> np.ndarray:
        return (
            ((vectors - self.center) / self.scale)
            .clip(-MAX_STANDARDIZED_VALUE, MAX_STANDARDIZED_VALUE)
            .astype(np.float32)
        )

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(points @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _train(
        self,
        points: np.ndarray,
        neighborhood_parts: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy against soft labels that weight the partitions of a point and its neighbors equally."""
        optimizer = AdamW(self.layers, WEIGHT_DECAY)
        for step in range(TRAINING_STEPS):
            batch = rng.integers(len(points), size=BATCH_SIZE)
            hidden, logits = self._forward(points[batch])
            grad_logits = np.exp(
                np.maximum(logits - logits.max(axis=1, keepdims=True), -30)
            )
            grad_logits /= grad_logits.sum(axis=1, keepdims=True)
            for labels in neighborhood_parts[batch].T:
                grad_logits[np.arange(BATCH_SIZE), labels] -= (
                    1 / neighborhood_parts.shape[1]
                )
            grad_hidden = (grad_logits @ self.layers[2].T) * (hidden > 0)
            gradients = [
                points[batch].T @ grad_hidden,
                grad_hidden.sum(axis=0),
                hidden.T @ grad_logits,
                grad_logits.sum(axis=0),
            ]
            optimizer.step(gradients, RATE * (1 - step / TRAINING_STEPS))


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbors."""
    half_squared_norms = np.square(points).sum(axis=1) / 2
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), POINTS_PER_MATMUL):
        batch = slice(start, start + POINTS_PER_MATMUL)
        distance_scores = half_squared_norms - points[batch] @ points.T
        np.fill_diagonal(distance_scores[:, batch], np.inf)
        graph[batch] = np.argpartition(distance_scores, degree, axis=1)[:, :degree]
    return graph


def balanced_partition(
    graph: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to one of ``2 ** depth`` partitions by recursive bisection. Sizes differ by at most one."""
    node_count = len(graph)
    nodes = np.repeat(np.arange(node_count), graph.shape[1])
    src = np.append(nodes, graph)
    dst = np.append(graph, nodes)
    parts = np.zeros(node_count, np.int64)
    for _ in range(depth):
        is_internal_edge = parts[src] == parts[dst]
        src = src[is_internal_edge]
        dst = dst[is_internal_edge]
        is_upper = (
            2
            * _ranks_within_groups(
                parts, _approximate_fiedler_vector(parts, src, dst, rng)
            )
            >= np.bincount(parts)[parts]
        )
        parts = 2 * parts + is_upper
        for _ in range(SWAP_STEPS):
            parts = _refine_bisection(parts, src, dst, rng)
    return parts


def _approximate_fiedler_vector(
    parts: np.ndarray, src: np.ndarray, dst: np.ndarray, rng: np.random.Generator
):
    """Approximate each partition's second eigenvector by power iteration, giving adjacent nodes similar values."""
    values = rng.normal(size=len(parts))
    degrees = np.bincount(src, None, len(parts))
    sizes = np.bincount(parts)
    for _ in range(SMOOTHING_STEPS):
        values += np.bincount(src, values[dst], len(parts)) / np.maximum(degrees, 1)
        values -= (np.bincount(parts, values) / sizes)[parts]
    return values


def _refine_bisection(
    parts: np.ndarray, src: np.ndarray, dst: np.ndarray, rng: np.random.Generator
):
    """Swap equal numbers of nodes between sibling partitions, picking the highest gains from a random 50% sample."""
    gains = np.bincount(src, np.where(parts[src] == parts[dst], -1, 1), len(parts))
    gains[rng.random(len(parts)) < 0.5] = 0
    candidate_counts = np.bincount(parts, gains > 0)
    return parts ^ (
        _ranks_within_groups(parts, -gains)
        < np.minimum(candidate_counts[parts], candidate_counts[parts ^ 1])
    )


def _ranks_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.lexsort((values, groups))
    sizes = np.bincount(groups)
    return np.argsort(order) - (sizes.cumsum() - sizes)[groups]
