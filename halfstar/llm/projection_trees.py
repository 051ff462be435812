"""Random-projection trees over unit vectors, searched best-first with a shared priority queue."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import segment_ids


class Forest(NamedTuple):
    """Complete binary trees, one per array row, storing only split hyperplanes and no vectors.

    Node 1 is a tree's root, and the children of node ``i`` are ``2 * i`` and ``2 * i + 1``. Leaves
    are numbered consecutively across the whole forest, in tree order.
    """

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, n_trees: int, depth: int, seed: int) -> "Forest":
        """Build balanced trees from the points. There must be more points than leaves per tree."""
        rng = np.random.default_rng(seed)
        trees = [
            _build_tree(points.astype(np.float32), depth, rng) for _ in range(n_trees)
        ]
        return cls(*map(np.stack, zip(*trees)))

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id in each tree."""
        n_trees, n_leaves = self.cuts.shape
        nodes = np.ones((n_trees, len(points)), np.int32)
        for node, normals, thresholds in zip(nodes, self.normals, self.cuts):
            for _ in range(n_leaves.bit_length() - 1):
                node += node + (
                    np.einsum("ij,ij->i", points, normals[node]) > thresholds[node]
                )
        return nodes.T + n_leaves * np.arange(-1, n_trees - 1, dtype=np.int32)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, ordered by proximity to a unit query vector.

        The cost of a branch is the sum of the squared distances from the query to the hyperplanes
        that separate it from that branch.
        """
        n_trees, n_leaves = self.cuts.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(self.normals[tree, node].dot(query)) - self.cuts.item(
                    tree, node
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node


SINGLE_LEAF_FOREST = Forest(
    np.zeros((1, 1, 0), np.float32), np.zeros((1, 1), np.float32)
)


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree level by level, splitting each node at the median of a random projection."""
    normals = np.zeros((1 << depth, points.shape[1]), np.float32)
    thresholds = np.zeros(1 << depth, np.float32)
    indices = np.arange(len(points))
    for width in (1 << level for level in range(depth)):
        offsets = np.arange(2 * width + 1) * len(points) // (2 * width)
        # The direction between two of a node's points fits the data better than a purely random one.
        endpoints = points[
            indices[rng.integers(offsets[:-1:2], offsets[2::2], (2, width))]
        ]
        normal = endpoints[0] - endpoints[1] + rng.normal(0, 1e-7, endpoints[0].shape)
        normals[width : 2 * width] = normal / np.linalg.norm(
            normal, axis=1, keepdims=True
        )
        node = segment_ids(offsets[::2])
        projections = np.einsum(
            "ij,ij->i", points.take(indices, 0), normals.take(width + node, 0)
        )
        # Projections lie in [-1, 1], so a single sort orders by node and then by projection.
        order = np.argsort(4.0 * node + projections)
        indices = indices[order]
        projections = projections[order]
        thresholds[width : 2 * width] = (
            projections[offsets[1::2] - 1] + projections[offsets[1::2]]
        ) / 2
    return normals, thresholds
