"""Rerank candidate vectors within a task by their exact cosine similarity to a query."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import list_array_to_matrix

HITS_SCHEMA = "query_id long, vec_id long, score double"

# Rows with ``vec_id`` and ``embedding`` columns, where all vectors have the same dimension.
ArrowRows = pa.Table | pa.RecordBatch


class Vectors:
    """Non-zero vectors with their ids, and their L2-normalized float32 form as ``units``."""

    def __init__(self, rows: ArrowRows) -> None:
        vectors = list_array_to_matrix(rows["embedding"])
        # Scale by a power of two to avoid overflow and underflow without changing any cosine.
        self._scaled = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self._norms = np.linalg.norm(self._scaled, axis=1)
        self.units = (self._scaled / self._norms[:, None]).astype(np.float32)
        self.ids = rows["vec_id"].to_numpy()

    def nearest(
        self, queries: "Vectors", candidates: Iterable[np.ndarray], k: int
    ) -> pa.Table:
        """Return ``[query_id, vec_id, score, row]`` for each query's top ``k`` candidate rows."""
        # Leave room for the query itself and for duplicate ids, which may take the top ranks.
        shortlist_size = k + 1 + len(self.ids) - len(np.unique(self.ids))
        # The float32 pass prunes only candidates that miss the cutoff by more than rounding error.
        tolerance = 2 * (self.units.shape[1] + 2) * np.finfo(np.float32).eps
        hits = []
        for query_idx, rows in enumerate(candidates):
            if len(rows) > shortlist_size:
                approx_scores = self.units.take(rows, 0) @ queries.units[query_idx]
                rows = rows[
                    approx_scores
                    >= np.partition(approx_scores, -shortlist_size)[-shortlist_size]
                    - tolerance
                ]
            dot_products = np.einsum(
                "ij,j->i", self._scaled[rows], queries._scaled[query_idx]
            )
            ids = self.ids[rows]
            scores = dot_products / (self._norms[rows] * queries._norms[query_idx])
            order = np.lexsort([ids, -scores])
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
            top_k = order[ids[order] != queries.ids[query_idx]][:k]
            hits.append(
                (
                    queries.ids[[query_idx] * len(top_k)],
                    ids[top_k],
                    scores[top_k],
                    rows[top_k],
                )
            )
        return pa.table(
            [*map(np.concatenate, zip(*hits))], ["query_id", "vec_id", "score", "row"]
        )
