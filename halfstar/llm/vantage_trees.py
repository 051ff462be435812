"""Exact Hamming-distance self-join of 64-bit fingerprints, using vantage-point trees.

A node partitions its fingerprints by their distance from a vantage point. By the triangle
inequality, two close fingerprints are at nearly the same distance from it. Extending the inner
partition past the boundary by the distance threshold therefore co-locates every close pair, so the
two partitions never need to be compared. The top levels of a tree split the table into such
overlapping shards, and each task builds the rest of the tree over its shard.

A three-bit overlap would replicate a third of the fingerprints at every level. However, by the
pigeonhole principle, two fingerprints that differ in three bits differ in at most one bit in either
their upper or their lower half. So each such band of bits gets its own tree, which measures distance
within the band and needs only a one-bit overlap.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.sampling import uniform

SHARD_SIZE = 1 << 15
LEAF_SIZE = 192
# The top tree levels are fitted on a sample of this many fingerprints per shard, up to MAX_SAMPLE.
SAMPLE_PER_SHARD = 128
MAX_SAMPLE = 1 << 20
N_VANTAGE_TRIALS = 4
TRIAL_POINTS = 1024
# A split is accepted only if at most this fraction of the comparisons remains.
WORTHWHILE = 0.85
PAIRS_AT_ONCE = 1 << 20
ALL_BITS = (1 << 64) - 1


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the maximum distance of a match."""

    mask: int
    reach: int


class Split(NamedTuple):
    """A tree node, or an array of nodes. Its children overlap on ``(radius, radius + reach]``."""

    mask: int
    reach: int
    vantage: int
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the points in the inner and outer partitions."""
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distance <= self.radius + self.reach, distance > self.radius


def find_close_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Return ``[node, other]`` edges with the same connectivity as all pairs within ``max_distance``.

    Each task finds all close pairs in its shard, but emits only one edge from each fingerprint to
    the minimum of its local connected component, so dense clusters produce few rows.

    Args:
        fingerprints_df: A materialized table with a ``fingerprint`` column of distinct long values.
        shard_size: Approximate number of fingerprints per task. Beyond ``max_sample /
            SAMPLE_PER_SHARD`` shards of that size, the shards grow instead.
        max_sample: Maximum sample size for fitting the shards. It does not affect the result.
    """
    points_df = fingerprints_df.select("fingerprint")
    fraction = min(
        SAMPLE_PER_SHARD / shard_size, max_sample / max(points_df.count(), 1)
    )
    sample = (
        points_df.filter(uniform("fingerprint") < fraction).limit(max_sample).toArrow()
    )
    router = _ShardRouter(np.sort(_as_uint64(sample["fingerprint"])), max_distance)

    def build_edges(tile: pa.Table) -> pa.Table:
        points = np.sort(tile["fingerprint"].to_numpy())
        metrics = _build_metrics(max_distance)[tile["tree"][0].as_py()]
        roots = _find_component_roots(
            len(points), find_close_pairs(points.view(np.uint64), metrics)
        )
        is_non_root = roots != np.arange(len(points))
        return pa.table(
            {"node": points[is_non_root], "other": points[roots[is_non_root]]}
        )

    # Hash clusters too dense to split into buckets, and compare each pair of buckets in one tile.
    other_buckets_expr = "explode(if(parts = 1, array(0), array_remove(sequence(0, parts - 1), own))) AS other"
    return (
        points_df.mapInArrow(
            router.route, "fingerprint long, tree int, shard long, parts int"
        )
        .selectExpr("*", "int(pmod(xxhash64(fingerprint), parts)) AS own")
        .selectExpr("*", other_buckets_expr)
        .selectExpr(
            "fingerprint", "tree", "shard", "array_sort(array(own, other)) AS tile"
        )
        .groupBy("shard", "tile")
        .applyInArrow(build_edges, "node long, other long")
    )


def find_close_pairs(
    points: np.ndarray, metrics: list[HammingMetric]
) -> Iterator[np.ndarray]:
    """Yield a superset of the index pairs whose points are within ``reach`` under all metrics.

    Every pair satisfies the last metric. Pairs come in ``(2, n)`` arrays and may be duplicated.
    """
    match_metric = metrics[-1]
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(indices) > LEAF_SIZE and (
            split := _find_best_split(node_points, metrics)
        ):
            stack += [indices[side] for side in split.sides(node_points)]
            continue
        batch_size = max(1, PAIRS_AT_ONCE // max(len(indices), 1))
        for start in range(0, len(indices), batch_size):
            distance = np.bitwise_count(
                node_points[start : start + batch_size, None] ^ node_points[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distance <= match_metric.reach), distance.shape[1]
            )
            yield indices[start + np.stack([left, right])[:, left < right]]


def _build_metrics(max_distance: int) -> list[list[HammingMetric]]:
    """Return the metrics each tree may split on: its own band of bits, then all 64 bits."""
    n_trees = max_distance // 2 + 1
    band_bounds = [1 << (64 * tree // n_trees) for tree in range(n_trees + 1)]
    return [
        [
            HammingMetric(high - low, max_distance // n_trees),
            HammingMetric(ALL_BITS, max_distance),
        ]
        for low, high in zip(band_bounds, band_bounds[1:])
    ]


def _find_best_split(points: np.ndarray, metrics: list[HammingMetric]) -> Split | None:
    """Search a few vantage points and all radii for the split that leaves the fewest comparisons."""
    sample = points[:: math.ceil(len(points) / TRIAL_POINTS)]
    step = math.ceil(len(sample) / N_VANTAGE_TRIALS)
    vantages = sample[step // 2 :: step]
    for mask, max_distance in metrics:
        distance = np.bitwise_count((vantages[:, None] ^ sample) & np.uint64(mask))
        bins = distance + 65 * np.arange(len(vantages))[:, None]
        cum_counts = (
            np.bincount(bins.ravel(), minlength=65 * len(vantages))
            .reshape(-1, 65)
            .cumsum(1)
        )
        cost = (
            cum_counts[:, max_distance:] ** 2
            + (len(sample) - cum_counts[:, : 65 - max_distance]) ** 2
        )
        if cost.min() <= WORTHWHILE * len(sample) ** 2:
            best_idx, radius = np.unravel_index(cost.argmin(), cost.shape)
            return Split(mask, max_distance, int(vantages[best_idx]), int(radius))
    return None


class _ShardRouter:
    """Routes fingerprints to shards using the top levels of the trees.

    The trees are stored as arrays indexed by node, with the roots first. Each leaf is a shard.
    """

    def __init__(self, sample: np.ndarray, max_distance: int) -> None:
        metrics = _build_metrics(max_distance)
        self._n_trees = len(metrics)
        level = [(tree, sample) for tree in range(self._n_trees)]
        splits, nodes, n_nodes = [], [], self._n_trees
        while level:
            next_level = []
            for tree, points in level:
                is_large = len(points) > SAMPLE_PER_SHARD
                split = _find_best_split(points, metrics[tree]) if is_large else None
                splits.append(split or Split(0, 0, 0, 0))
                n_buckets = max(1, len(points) // SAMPLE_PER_SHARD)
                nodes.append((tree, n_buckets, n_nodes if split else 0))
                if split:
                    next_level += [(tree, points[side]) for side in split.sides(points)]
                    n_nodes += 2
            level = next_level
        self._splits = np.array(splits, np.uint64).T
        self._tree, self._parts, self._first_child = np.array(nodes, np.int32).T

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each fingerprint once for every shard that it belongs to."""
        for batch in batches:
            points = np.tile(_as_uint64(batch["fingerprint"]), self._n_trees)
            node = np.repeat(np.arange(self._n_trees), len(batch))
            while len(points):
                is_leaf = self._first_child[node] == 0
                shard = node[is_leaf]
                yield pa.record_batch(
                    {
                        "fingerprint": points[is_leaf].view(np.int64),
                        "tree": self._tree[shard],
                        "shard": shard.astype(np.int64),
                        "parts": self._parts[shard],
                    }
                )
                points, node = points[~is_leaf], node[~is_leaf]
                inner, outer = Split(*self._splits[:, node]).sides(points)
                child = self._first_child[node]
                points = np.concatenate([points[inner], points[outer]])
                node = np.concatenate([child[inner], child[outer] + 1])


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _find_component_roots(
    n_points: int, pair_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the minimum index in each point's connected component, using batched union-find."""
    roots = np.arange(n_points)
    buffer = []
    n_buffered = 0
    for batch in pair_batches:
        if n_buffered > PAIRS_AT_ONCE:
            roots = _union_components(roots, np.hstack(buffer))
            buffer = []
            n_buffered = 0
        buffer.append(batch)
        n_buffered += batch.shape[1]
    return _union_components(roots, np.hstack(buffer))


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while pairs.size:
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
