"""Per-shard maximum inner product search within score windows.

An extra coordinate lifts all vectors onto a sphere without changing their inner products with a
query (Bachrach et al., 2014). On the sphere, a larger product means a smaller distance, so a score
window is an annulus that a ``RangeTree`` can search. The tree is used only for pruning: scores at
its leaves are computed as exact integers.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    list_array_to_matrix,
    concat_ranges,
    list_offsets,
    columns_to_numpy,
    offsets_of,
    segment_ids,
)
from halfstar.llm.range_trees import Annuli, RangeTree

NO_SCORE = -(2**63 - 1)
# Fastest first. Each dtype represents all integers below its limit, so matrix products are exact.
EXACT_INTEGER_LIMITS = {np.float32: 2.0**23, np.float64: 2.0**52, np.int64: np.inf}
SCORES_PER_BATCH = 1 << 20


def lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors with norm at most ``radius`` onto the unit sphere by adding one dimension."""
    scaled = vectors / radius
    residual = 1 - np.einsum("ij,ij->i", scaled, scaled)
    return np.column_stack([scaled, np.sqrt(np.maximum(residual, 0))])


class WindowQueries:
    """Queries ``[query, vec_id, label, vector, lows, highs]``, each with at least one window."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, radius: float) -> None:
        self.queries, self.ids, self.labels = columns_to_numpy(
            rows, "query", "vec_id", "label"
        )
        self.offsets = list_offsets(rows["lows"])
        self.lows, self.highs = (
            pc.list_flatten(rows[name]).to_numpy().copy() for name in ("lows", "highs")
        )
        vectors = list_array_to_matrix(rows["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        self._top_scores = norms * radius
        exact_dtype = next(
            dtype
            for dtype, limit in EXACT_INTEGER_LIMITS.items()
            if self._top_scores.max() < limit
        )
        self.vectors = vectors.astype(exact_dtype)
        centres = np.column_stack([vectors / np.maximum(norms, 1)[:, None], norms == 0])
        query_idx = np.arange(len(rows))
        upper_bounds = np.maximum.reduceat(self.highs, self.offsets[:-1])
        self.annuli = Annuli(
            centres, self._distances(upper_bounds, query_idx, 0), np.zeros(len(rows))
        )
        self._lowest = np.zeros(len(rows), exact_dtype)
        self._highest = upper_bounds.astype(exact_dtype)
        self.shrink(query_idx)

    def of(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window indices of the given queries, and each query's offset into them."""
        sizes = self.offsets[query_idx + 1] - self.offsets[query_idx]
        return concat_ranges(self.offsets[query_idx], sizes), offsets_of(sizes)

    def shrink(self, query_idx: np.ndarray) -> None:
        """Tighten each given query's outer annulus radius to match the minimum of its ``lows``."""
        windows, offsets = self.of(query_idx)
        lower_bounds = np.minimum.reduceat(self.lows[windows], offsets[:-1])
        self._lowest[query_idx] = lower_bounds
        self.annuli.outer[query_idx] = self._distances(lower_bounds, query_idx, 2)

    def spans(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Prefilter one row of scores per query: false only for scores outside all its windows."""
        return (scores >= self._lowest[query_idx, None]) & (
            scores <= self._highest[query_idx, None]
        )

    def _distances(
        self, scores: np.ndarray, query_idx: np.ndarray, default: int
    ) -> np.ndarray:
        """Convert scores to distances. Zero-vector queries always score 0 and get ``default``."""
        max_scores = self._top_scores[query_idx]
        cosines = np.clip(scores / np.maximum(max_scores, 1), -1, 1)
        return np.where(max_scores > 0, np.sqrt(2 - 2 * cosines), default)


class Shard(NamedTuple):
    """Rows sorted by tree leaf: leaf ``k`` holds rows ``offsets[k]:offsets[k + 1]``."""

    tree: RangeTree
    offsets: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def grow(
        cls, rows: pa.Table, radius: float, degree: int, leaf_size: int
    ) -> "Shard":
        """Build a shard from ``[vec_id, label, vector]`` rows."""
        vectors = list_array_to_matrix(rows["vector"])
        points = lift_to_unit_sphere(vectors, radius)
        tree = RangeTree.grow(points, degree, leaf_size)
        leaves = tree.leaves_of(points, insert=True)
        offsets = offsets_of(np.bincount(leaves, minlength=tree.n_leaves))
        order, (ids, labels) = np.argsort(leaves), columns_to_numpy(
            rows, "vec_id", "label"
        )
        min_dtype = np.min_scalar_type(-1 - int(np.abs(vectors).max()))
        return cls(
            tree, offsets, ids[order], labels[order], vectors[order].astype(min_dtype)
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, *self.tree, *self[1:])
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        """Deserialize a shard written by ``to_bytes``."""
        arrays = list(np.load(io.BytesIO(data)).values())
        n_tree_fields = len(RangeTree._fields)
        return cls(RangeTree(*arrays[:n_tree_fields]), *arrays[n_tree_fields:])


class ShardSearch:
    """Finds a shard's top ``k`` rows per window, among rows with the same or a different label."""

    def __init__(
        self, shard: Shard, queries: WindowQueries, k: int, same_label: bool
    ) -> None:
        self._shard = shard
        self._windows = queries
        self._k = k
        self._same_label = same_label
        self._scores = np.full((len(queries.lows), k), NO_SCORE)
        self._ids = np.zeros_like(self._scores)
        self.n_scored = 0

    def run(self) -> pa.Table:
        """Return ``[query, window, vec_id, score]``, with each query's windows numbered from 0."""
        for leaf, query_idx in self._visits():
            leaf_rows = slice(*self._shard.offsets[leaf : leaf + 2])
            n_scores = len(query_idx) * (leaf_rows.stop - leaf_rows.start)
            self.n_scored += n_scores
            n_batches = min(-(-n_scores // SCORES_PER_BATCH), len(query_idx))
            for batch in range(n_batches):
                self._score(leaf_rows, query_idx[batch::n_batches])
        is_hit = self._scores > NO_SCORE
        windows = is_hit.nonzero()[0]
        offsets = self._windows.offsets
        hit_queries = segment_ids(offsets)[windows]
        key_cols = {
            "query": self._windows.queries[hit_queries],
            "window": windows - offsets[hit_queries],
        }
        return pa.table(
            {**key_cols, "vec_id": self._ids[is_hit], "score": self._scores[is_hit]}
        )

    def _visits(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf, query indices)``, home leaves first as the likeliest to narrow windows."""
        tree = self._shard.tree
        annuli = self._windows.annuli
        home_leaves = tree.leaves_of(annuli.centres)
        yield from (
            (leaf, np.flatnonzero(home_leaves == leaf))
            for leaf in np.unique(home_leaves)
        )
        yield from (
            (leaf, idx[home_leaves[idx] != leaf]) for leaf, idx in tree.visits(annuli)
        )

    def _score(self, leaf_rows: slice, query_idx: np.ndarray) -> None:
        """Score a leaf, checking labels, ids and individual windows only after prefiltering."""
        shard, queries = self._shard, self._windows
        products = (
            queries.vectors[query_idx]
            @ shard.vectors[leaf_rows].astype(queries.vectors.dtype).T
        )
        candidates = np.flatnonzero(queries.spans(query_idx, products))
        query_pos, leaf_pos = np.divmod(candidates, products.shape[1])
        candidate_queries = query_idx[query_pos]
        candidate_rows = leaf_rows.start + leaf_pos
        labels_match = queries.labels[candidate_queries] == shard.labels[candidate_rows]
        is_eligible = (labels_match == self._same_label) & (
            queries.ids[candidate_queries] != shard.ids[candidate_rows]
        )

        windows, offsets = queries.of(candidate_queries[is_eligible])
        pairs = np.flatnonzero(is_eligible)[segment_ids(offsets)]
        scores = products.take(candidates[pairs]).astype(np.int64)
        in_window = (scores >= queries.lows[windows]) & (
            scores <= queries.highs[windows]
        )
        if in_window.any():
            self._keep_best(
                windows[in_window],
                scores[in_window],
                shard.ids[candidate_rows[pairs[in_window]]],
            )
            queries.shrink(np.unique(candidate_queries[pairs[in_window]]))

    def _keep_best(
        self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge hits into each window's top-k list, raising its lower bound once it is full."""
        changed = np.unique(windows)
        windows = np.concatenate([np.repeat(changed, self._k), windows])
        scores = np.concatenate([self._scores[changed].ravel(), scores])
        ids = np.concatenate([self._ids[changed].ravel(), ids])
        order = np.lexsort([ids, -scores, windows])
        top_k = order[
            np.searchsorted(windows[order], changed)[:, None] + np.arange(self._k)
        ]
        self._scores[changed], self._ids[changed] = scores[top_k], ids[top_k]
        lows = self._windows.lows
        lows[changed] = np.maximum(lows[changed], scores[top_k[:, -1]])
