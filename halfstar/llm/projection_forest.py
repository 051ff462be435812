"""Approximate nearest-neighbour search by cosine similarity, using a random-projection forest.

The trees are built once on a bounded sample, and every vector is then assigned to one leaf per
tree. A query traverses all trees with a single priority queue and visits the closest leaves, up to
a leaf budget. Spark routes the query only to those leaves, where the vectors are reranked exactly.

The number of leaves needed depends on how the vectors cluster, so the budget is calibrated: a few
probe queries are compared with all vectors to measure how many leaves must be visited to reach
their true neighbours.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    concat_ranges,
    list_array,
    matrix_to_list_array,
    run_offsets,
)
from halfstar.llm.projection_trees import SINGLE_LEAF_FOREST, Forest
from halfstar.llm.reranking import HITS_SCHEMA, ArrowRows, Vectors
from halfstar.llm.sampling import bounded_sample, uniform
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import (
    count_by_key,
    get_shuffle_partitions,
    repartition_if_small,
)
from halfstar.operators.ranking import top_k_per_group
from halfstar.storage.scratch import materialize, eager_shuffle_cleanup

MIN_SAMPLES_PER_LEAF = 4
_VECTORS_SCHEMA = "vec_id long, embedding array<double>"
_CELL_KEYS = ["dimensions", "cell"]


class ForestSettings(NamedTuple):
    """Parameters for building and searching a forest.

    Attributes:
        n_trees: Number of trees. Every vector is shuffled once per tree.
        leaf_size: Target maximum number of vectors per leaf. Leaves are larger only where the
            sample is too small to split them further.
        recall: Fraction of the probe queries' true neighbours that the leaf budget must reach.
        n_probes: Maximum number of queries compared with all vectors to calibrate the leaf budget.
        n_leaves: Explicit leaf budget. If set, calibration is skipped.
        shard_size: Approximate number of vectors per task. A task holds all or part of a *cell*,
            which is a group of adjacent leaves.
        block_size: Approximate number of queries per task.
        max_sample: Maximum number of vectors sampled to build the trees.
        max_sample_bytes: Maximum size of that sample in bytes.
    """

    n_trees: int = 6
    leaf_size: int = 32
    recall: float = 0.96
    n_probes: int = 200
    n_leaves: int | None = None
    shard_size: int = 32_768
    block_size: int = 8192
    max_sample: int = 1 << 18
    max_sample_bytes: int = 128 << 20
    seed: int = 0

    @property
    def leaves_per_cell(self) -> int:
        """The number of adjacent leaves that are searched together."""
        return max(1, self.shard_size // self.leaf_size)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``[query_id, rank, vec_id, score]`` for each query's ``k`` approximate neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    cosine similarity in double precision, with ties broken by the smaller id. A query never matches
    its own id or a vector of a different dimension, and gets fewer than ``k`` rows if there are too
    few candidates. Rows are skipped if the id is null, or the vector is null, empty, zero, or has a
    null or non-finite component. Duplicate ids count once, with their best score. If either input
    is empty, so is the result.
    """
    return ForestIndex(vectors, k, settings).search(queries)


class ForestIndex:
    """A random-projection forest index that can be reused for multiple query DataFrames.

    Each vector dimension has its own forest. A dimension too rare to appear in the sample falls
    back to a single leaf.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int = 5,
        settings: ForestSettings = ForestSettings(),
    ) -> None:
        spark = vectors.sparkSession
        # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can be returned.
        with eager_shuffle_cleanup(spark):
            capped_df = top_k_per_group(
                _filter_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1
            )
            self._points = materialize(capped_df.drop("pos"))
        self._k, self._settings = k, settings
        self._forests = spark.sparkContext.broadcast(
            _build_forests(self._points, settings)
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the nearest neighbours of each query. See ``nearest_neighbours`` for details."""
        k = self._k
        settings = self._settings
        tile_keys = [*_CELL_KEYS, "shard", "block"]
        members = self.members()
        visits = materialize(self.visits(queries))
        member_counts = materialize(count_by_key(members, *_CELL_KEYS))
        visit_counts = count_by_key(visits, *_CELL_KEYS)
        shards = member_counts.selectExpr(
            *_CELL_KEYS, f"ceil(n / {settings.shard_size}) AS n_shards"
        )
        blocks = visit_counts.selectExpr(
            *_CELL_KEYS, f"ceil(n / {settings.block_size}) AS n_blocks"
        )
        cells = materialize(shards.join(blocks, _CELL_KEYS))

        def group_by_tile(
            df: DataFrame, counts: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            """Salt and replicate rows to split cells with many vectors or queries across tasks."""
            return (
                lookup(df, cells, _CELL_KEYS, "inner", counts=counts)
                .withColumn(
                    salt_col,
                    F.expr(f"pmod(xxhash64(vec_id, embedding), n_{salt_col}s)"),
                )
                .withColumn(
                    replica_col, F.expr(f"explode(sequence(0L, n_{replica_col}s - 1))")
                )
                .drop("n_shards", "n_blocks")
                .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
                .groupBy(*tile_keys)
            )

        def rerank(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return pa.table({})
            shard = shard.sort_by("leaf")
            candidates = _rows_in_leaves(
                shard["leaf"].to_numpy(), block["leaves"], settings
            )
            return (
                Vectors(shard)
                .nearest(Vectors(block), candidates, k)
                .drop_columns("row")
            )

        hits = (
            group_by_tile(members, member_counts, "shard", "block")
            .cogroup(group_by_tile(visits, visit_counts, "block", "shard"))
            .applyInArrow(rerank, HITS_SCHEMA)
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        return self._best(hits).selectExpr("query_id", "pos AS rank", "vec_id", "score")

    def members(self) -> DataFrame:
        """Return ``[vec_id, embedding, leaf, dimensions, cell]``, one row per vector and tree."""
        forests = self._forests

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dim, rows in _group_by_dimension(batches):
                leaves = forests.value.get(dim, SINGLE_LEAF_FOREST).leaves_of(
                    Vectors(rows).units
                )
                yield rows.append_column("leaves", matrix_to_list_array(leaves))

        return (
            self._points.mapInArrow(
                assign_leaves, f"{_VECTORS_SCHEMA}, leaves array<int>"
            )
            .selectExpr("vec_id", "embedding", "explode(leaves) AS leaf")
            .withColumn("dimensions", F.array_size("embedding"))
            .withColumn("cell", F.expr(f"leaf DIV {self._settings.leaves_per_cell}"))
        )

    def visits(self, queries: DataFrame) -> DataFrame:
        """Return the leaves to search, with one row per query and cell.

        The columns are ``[vec_id, embedding, cell, leaves, dimensions]``.
        """
        queries = materialize(_filter_valid_vectors(queries))
        forests = self._forests
        leaves_per_cell = self._settings.leaves_per_cell
        n_leaves = self._settings.n_leaves or self._measured_budget(queries)
        chunk_size = max(1, self._settings.shard_size // n_leaves)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                b.slice(i, chunk_size)
                for b in batches
                for i in range(0, len(b), chunk_size)
            )
            for dim, rows in _group_by_dimension(chunks):
                forest = forests.value.get(dim, SINGLE_LEAF_FOREST)
                leaf_iters = map(forest.nearest_leaves, Vectors(rows).units)
                visited = np.sort(
                    [list(islice(leaf_iter, n_leaves)) for leaf_iter in leaf_iters]
                )
                query_indices = np.arange(len(rows)).repeat(visited.shape[1])
                leaves = visited.ravel()
                offsets = run_offsets(query_indices, leaves // leaves_per_cell)
                yield (
                    rows.take(query_indices[offsets[:-1]])
                    .append_column(
                        "cell", pa.array(leaves[offsets[:-1]] // leaves_per_cell)
                    )
                    .append_column(
                        "leaves", list_array(leaves.astype(np.int32), offsets)
                    )
                )

        schema = f"{_VECTORS_SCHEMA}, cell long, leaves array<int>"
        routed_df = repartition_if_small(
            queries, F.xxhash64("vec_id", "embedding")
        ).mapInArrow(route_queries, schema)
        return routed_df.withColumn("dimensions", F.array_size("embedding"))

    def _measured_budget(self, queries: DataFrame) -> int:
        """Return the smallest leaf budget that meets the probe recall and gives k rows per query."""
        settings = self._settings
        probes = _sample_vectors(
            queries, queries.count(), settings.n_probes, settings.max_sample_bytes
        )
        probes = probes.take(
            np.unique(probes["vec_id"].to_numpy(), return_index=True)[1]
        )
        probes_by_dim = {
            dim: Vectors(rows) for dim, rows in _group_by_dimension([probes])
        }
        leaf_counts = []
        for dim, neighbours in _group_by_dimension(
            [self._true_neighbours(probes_by_dim)]
        ):
            forest = self._forests.value.get(dim, SINGLE_LEAF_FOREST)
            dim_probes = probes_by_dim[dim]
            neighbour_leaves = forest.leaves_of(Vectors(neighbours).units)
            for probe_id, unit_vector in zip(dim_probes.ids, dim_probes.units):
                target_leaves = neighbour_leaves[
                    neighbours["query_id"].to_numpy() == probe_id
                ]
                leaf_counts += _count_probes_to_reach(
                    forest.nearest_leaves(unit_vector), target_leaves
                )
        min_leaves = settings.n_trees * math.ceil(
            (self._k + 1) / _min_samples_per_leaf(settings)
        )
        return max(
            min_leaves,
            int(np.quantile(leaf_counts or [0], settings.recall, method="higher")),
        )

    def _true_neighbours(self, probes_by_dim: dict[int, Vectors]) -> pa.Table:
        """Return ``[query_id, vec_id, embedding]`` for the exact neighbours of each probe query.

        Runs one brute-force scan in which each batch yields its local top k.
        """
        k = self._k

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dim, rows in _group_by_dimension(batches):
                if probes := probes_by_dim.get(dim):
                    hits = Vectors(rows).nearest(
                        probes, [np.arange(len(rows))] * len(probes.ids), k
                    )
                    embeddings = rows["embedding"].take(hits["row"])
                    yield from hits.set_column(3, "embedding", embeddings).to_batches()

        hits = self._points.mapInArrow(
            search_batches, f"{HITS_SCHEMA}, embedding array<double>"
        )
        nearest_first = [F.desc("score"), "embedding"]
        deduplicated_df = top_k_per_group(
            hits, ["query_id", "vec_id"], nearest_first, 1
        )
        return (
            self._best(deduplicated_df)
            .select("query_id", "vec_id", "embedding")
            .toArrow()
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        return top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], self._k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.distinct()


def _group_by_dimension(
    batches: Iterable[ArrowRows],
) -> Iterator[tuple[int, ArrowRows]]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in pc.unique(dims):
            yield dim.as_py(), batch.filter(pc.equal(dims, dim))


def _sample_vectors(
    df: DataFrame, n_rows: int, max_rows: int, max_bytes: int
) -> pa.Table:
    sample_rank = uniform("vec_id", "embedding") * n_rows
    return bounded_sample(
        df, sample_rank, max_rows, 8 * F.array_size("embedding"), max_bytes
    )


def _min_samples_per_leaf(settings: ForestSettings) -> int:
    return max(MIN_SAMPLES_PER_LEAF, settings.leaf_size // 2)


def _build_forests(points: DataFrame, settings: ForestSettings) -> dict[int, Forest]:
    """Build one forest per sampled dimension, with tree depth capped by its sample count."""
    n_points, forests = points.count(), {}
    sample = _sample_vectors(
        points, n_points, settings.max_sample, settings.max_sample_bytes
    )
    for dim, rows in _group_by_dimension([sample]):
        unit_vectors = np.unique(Vectors(rows).units, axis=0)
        target_depth = math.ceil(
            math.log2(len(unit_vectors) * n_points / len(sample) / settings.leaf_size)
        )
        depth = max(
            0,
            min(
                target_depth,
                math.floor(math.log2(len(unit_vectors) / MIN_SAMPLES_PER_LEAF)),
            ),
        )
        forests[dim] = Forest.grow(unit_vectors, settings.n_trees, depth, settings.seed)
    return forests


def _count_probes_to_reach(
    leaf_iter: Iterator[int], target_leaves: np.ndarray
) -> list[int]:
    """For each row of ``target_leaves``, count the leaves visited to reach any leaf in that row."""
    pending, steps = [set(row) for row in target_leaves.tolist()], []
    all_targets = set().union(*pending)
    for step, leaf in enumerate(leaf_iter, 1):
        if leaf in all_targets:
            steps += [step for leaves in pending if leaf in leaves]
            pending = [leaves for leaves in pending if leaf not in leaves]
        if not pending:
            break
    return steps


def _rows_in_leaves(
    row_leaves: np.ndarray, visited_leaves: pa.ChunkedArray, settings: ForestSettings
) -> Iterator[np.ndarray]:
    """Yield the row indices for each list of a cell's leaves. Rows must be sorted by leaf."""
    leaves_per_cell = settings.leaves_per_cell
    offsets = np.searchsorted(
        row_leaves % leaves_per_cell, np.arange(leaves_per_cell + 1)
    )
    sizes = np.diff(offsets)
    for leaves in visited_leaves:
        local_leaves = leaves.values.to_numpy() % leaves_per_cell
        yield concat_ranges(offsets[local_leaves], sizes[local_leaves])
