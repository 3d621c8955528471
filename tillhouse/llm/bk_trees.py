"""BK-trees over 64-bit fingerprints, stored in shared arrays and built and searched breadth-first.

Based on Burkhard and Keller, "Some approaches to best-match file searching" (1973).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NUM_DISTANCES = 65
QUERIES_PER_SEARCH = 512


class BkForest(NamedTuple):
    """One BK-tree per key. Each edge is labelled with the Hamming distance between parent and child.

    Nodes are numbered in level order, so the roots come first, aligned with the sorted ``keys``. The edge into each
    non-root node is encoded as ``parent * NUM_DISTANCES + distance``. This keeps ``edges`` sorted, with each node's
    children contiguous and ordered by distance.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> "BkForest":
        """Build the forest in bulk, equivalent to inserting the fingerprints in order into their keys' trees."""
        root_keys, inserted, parents = np.unique(
            keys, return_index=True, return_inverse=True
        )
        nodes = [fingerprints[inserted]]
        edges = [np.empty(0, np.int64)]
        node_count = len(inserted)
        while len(inserted) < len(fingerprints):
            fingerprints = np.delete(fingerprints, inserted)
            parents = np.delete(parents, inserted)
            distances = hamming_distance(fingerprints, nodes[-1][parents])
            candidate_edges = (
                node_count - len(inserted) + parents
            ) * NUM_DISTANCES + distances
            # The first fingerprint for each edge becomes the child node, and the rest go into its subtree.
            level_edges, inserted, parents = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            nodes.append(fingerprints[inserted])
            edges.append(level_edges)
            node_count += len(inserted)
        return cls(root_keys, np.concatenate(nodes), np.concatenate(edges))

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query indices, nodes) for all nodes within ``radius`` of a query in its key's tree."""
        roots = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        queries_with_tree = np.flatnonzero(self.keys[roots] == keys)
        for start in range(0, len(queries_with_tree), QUERIES_PER_SEARCH):
            queries = queries_with_tree[start : start + QUERIES_PER_SEARCH]
            nodes = roots[queries]
            while len(queries):
                distances = hamming_distance(
                    fingerprints[queries], self.fingerprints[nodes]
                )
                is_match = distances <= radius
                yield queries[is_match], nodes[is_match]
                # By the triangle inequality, only edges within the radius of the query's distance can lead to a match.
                first = np.searchsorted(
                    self.edges,
                    nodes * NUM_DISTANCES + np.maximum(distances - radius, 0),
                )
                end = np.searchsorted(
                    self.edges,
                    nodes * NUM_DISTANCES
                    + np.minimum(distances + radius + 1, NUM_DISTANCES),
                )
                child_counts = end - first
                queries = np.repeat(queries, child_counts)
                nodes = (
                    len(self.keys)
                    + np.repeat(end - child_counts.cumsum(), child_counts)
                    + np.arange(len(queries))
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits, element-wise, between two arrays of signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
