"""Geometric near-neighbour access trees, or GNATs (Brin, 1995).

Each node has several split points and assigns each of its points to the child of the nearest one,
so the children are separated by hyperplanes. Every split point stores its minimum and maximum
distance to the points of every child. A search looks for the points in an annulus around a centre.
By the triangle inequality, these lie within a known distance range of each split point, so a child
can be pruned if any of its stored ranges does not overlap the corresponding search range.

All points and centres are unit vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Much larger than the rounding error of a distance, so that no child is pruned incorrectly.
DISTANCE_TOLERANCE = 1e-5
CANDIDATES_PER_SPLIT = 3


class Annuli(NamedTuple):
    """Range queries, each matching points between ``inner`` and ``outer`` from its centre."""

    centres: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


class RangeTree(NamedTuple):
    """A GNAT stored as flat arrays in node order, with the root first.

    Node ``k`` has the split points ``splits[first[k]:first[k + 1]]``. ``children`` is parallel to
    ``splits`` and holds a node index, or the bitwise complement ``~leaf`` of a leaf id. For split
    point ``s``, ``low[s, j]`` and ``high[s, j]`` bound its distances to its node's ``j``-th child.
    """

    first: np.ndarray
    splits: np.ndarray
    children: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, degree: int, leaf_size: float) -> "RangeTree":
        """Build an empty tree that partitions the points into leaves of at most ``leaf_size``.

        A leaf exceeds that size only if its points are indistinguishable.
        """
        rng, n_leaves = np.random.default_rng(0), 0
        nodes = [np.arange(len(points))]
        splits = []
        children = []
        for indices in nodes:
            n_splits = min(degree, 1 + int(2 * len(indices) / leaf_size))
            node_splits = _sample_farthest_points(points[indices], n_splits, rng)
            nearest = _distances(points[indices], node_splits).argmin(axis=1)
            splits.append(node_splits)
            for child_indices in (
                indices[nearest == child] for child in range(len(node_splits))
            ):
                if leaf_size < len(child_indices) < len(indices):
                    children.append(len(nodes))
                    nodes.append(child_indices)
                else:
                    children.append(~n_leaves)
                    n_leaves += 1
        offsets = np.cumsum([0, *map(len, splits)])
        empty_bounds = np.full((len(children), degree), np.inf)
        return cls(
            offsets,
            np.concatenate(splits),
            np.array(children),
            empty_bounds,
            -empty_bounds,
        )

    @property
    def n_leaves(self) -> int:
        """The number of leaves, some of which may be empty."""
        return int((self.children < 0).sum())

    def leaves_of(self, points: np.ndarray, insert: bool = False) -> np.ndarray:
        """Return each point's leaf id. With ``insert``, also widen the ranges along its path."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaves[indices] = ~node
                continue
            node_slice = slice(*self.first[node : node + 2])
            distances = _distances(points[indices], self.splits[node_slice])
            nearest = distances.argmin(axis=1)
            for child in np.unique(nearest):
                in_child = nearest == child
                stack.append((self.children[node_slice][child], indices[in_child]))
                if insert:
                    low = self.low[node_slice, child]
                    high = self.high[node_slice, child]
                    np.minimum(low, distances[in_child].min(axis=0), out=low)
                    np.maximum(high, distances[in_child].max(axis=0), out=high)
        return leaves

    def ranges_to(self, leaf: int, points: np.ndarray) -> list[dict]:
        """Compute the distance bounds that cover a leaf's points, along its path to the root.

        Returns one record with ``low`` and ``high`` for each ``split`` and ``child``.
        """
        ranges, node = [], ~leaf
        while node:
            (position,) = np.flatnonzero(self.children == node)
            node = np.searchsorted(self.first, position, side="right") - 1
            split_ids = range(*self.first[node : node + 2])
            for split, distances in zip(
                split_ids, _distances(self.splits[split_ids], points)
            ):
                bounds = {"low": distances.min(), "high": distances.max()}
                ranges.append(
                    {"split": split, "child": position - split_ids.start, **bounds}
                )
        return ranges

    def visits(self, annuli: Annuli) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf that cannot be pruned, with the indices of the queries that must scan it.

        The caller may shrink ``annuli.outer`` between iterations to prune more leaves.
        """
        valid_queries = np.flatnonzero(annuli.inner <= annuli.outer)
        stack = [(0, valid_queries, np.zeros(len(valid_queries)))]
        while stack:
            node, queries, lower_bounds = stack.pop()
            queries = queries[
                lower_bounds <= annuli.outer[queries] + DISTANCE_TOLERANCE
            ]
            if not len(queries):
                continue
            if node < 0:
                yield ~node, queries
                continue
            node_slice = slice(*self.first[node : node + 2])
            distances = _distances(annuli.centres[queries], self.splits[node_slice])[
                :, :, None
            ]
            lower_bounds = np.maximum(
                self.low[node_slice] - distances, distances - self.high[node_slice]
            ).max(axis=1)
            upper_bounds = (distances + self.high[node_slice]).min(axis=1)
            for i, child in enumerate(self.children[node_slice]):
                in_range = (
                    upper_bounds[:, i] >= annuli.inner[queries] - DISTANCE_TOLERANCE
                )
                stack.append((child, queries[in_range], lower_bounds[in_range, i]))


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ others.T), 0))


def _sample_farthest_points(
    points: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``n`` points by greedy farthest-point sampling from a small random subset."""
    candidates = points[rng.integers(len(points), size=CANDIDATES_PER_SPLIT * n)]
    if (candidates == candidates[0]).all():
        candidates[-1] = points[(points @ candidates[0]).argmin()]
    pairwise = _distances(candidates, candidates)
    selected = [0]
    while (
        len(selected) < n
        and (min_distances := pairwise[selected].min(axis=0)).max() > DISTANCE_TOLERANCE
    ):
        selected.append(min_distances.argmax())
    return candidates[selected]
