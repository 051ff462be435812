"""An exact, distributed search for the greatest inner products within windows of scores.

The index is one ``RangeTree`` in two layers. Its top is shaped by a bounded sample and travels with
the tasks, while its ranges are aggregated over all rows. Each leaf of the top is a *cell*, whose
rows are stored with a subtree of their own, in several *shards* if there are too many for one task.

A search has two rounds. A query first visits its own cell, and what it finds there narrows its
windows. It is then sent only to those other cells that the top's ranges can't rule out.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import (
    list_array_to_matrix,
    list_array,
    columns_to_numpy,
    offsets_of,
)
from halfstar.llm.range_trees import RangeTree
from halfstar.llm.sampling import bounded_sample, uniform
from halfstar.llm.window_shards import (
    Shard,
    ShardSearch,
    WindowQueries,
    lift_to_unit_sphere,
)
from halfstar.operators.partitioning import count_by_key, get_shuffle_partitions
from halfstar.operators.ranking import top_k_per_group
from halfstar.storage.scratch import materialize

SAMPLES_PER_SHARD = 64
ROUTES_PER_BATCH = 1 << 22

_RANGE_TYPE = pa.struct(
    {
        "split": pa.int64(),
        "child": pa.int64(),
        "low": pa.float64(),
        "high": pa.float64(),
    }
)
_SHARDS_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "part": pa.int64(),
        "shard": pa.binary(),
        "ranges": pa.list_(_RANGE_TYPE),
    }
)
_RESULT_COLUMNS = ("query", "window", "vec_id", "score")


class IndexSettings(NamedTuple):
    """The shape of an index. It changes the cost of a search, never its result.

    A task holds about ``shard_size`` rows and ``block_size`` queries. The top of the tree is shaped
    by a sample of at most ``max_sample_values`` numbers, which also bounds the number of cells.
    """

    degree: int = 8
    leaf_size: int = 256
    shard_size: int = 16_384
    block_size: int = 4096
    max_sample_values: int = 1 << 22


@dataclass(frozen=True)
class WindowIndex:
    """The ``top`` of the tree, each cell's number of shards, and ``[cell, part, shard]``."""

    top: RangeTree
    radius: float
    n_parts: np.ndarray
    shards: DataFrame
    settings: IndexSettings

    @classmethod
    def build(
        cls, rows: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "WindowIndex":
        """Index every row of a stored, non-empty ``[vec_id, label, vector]`` of integers."""
        square = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
        n, length, most = rows.selectExpr(
            "count(*)", "max(size(vector))", f"max({square})"
        ).first()
        radius = math.sqrt(max(most, 1))
        top = _build_routing_tree(rows, n, length, radius, settings)

        @F.arrow_udf("long")
        def cell_of(vectors: pa.Array) -> pa.Array:
            return pa.array(
                top.leaves_of(
                    lift_to_unit_sphere(list_array_to_matrix(vectors), radius)
                )
            )

        def grow(members: pa.Table) -> pa.Table:
            shard = Shard.grow(members, radius, settings.degree, settings.leaf_size)
            ranges = top.ranges_to(
                members["cell"][0].as_py(), lift_to_unit_sphere(shard.vectors, radius)
            )
            places = members.select(["cell", "part"])[:1].to_pydict()
            return pa.table(
                {**places, "shard": [shard.to_bytes()], "ranges": [ranges]},
                _SHARDS_SCHEMA,
            )

        placed = rows.withColumn("cell", cell_of("vector"))
        n_parts = np.ones(top.n_leaves, int)
        cells, sizes = columns_to_numpy(
            count_by_key(placed, "cell").toArrow(), "cell", "n"
        )
        n_parts[cells] = -(-sizes // settings.shard_size)
        placed = _join_cell_values(
            placed, cell=np.arange(top.n_leaves), n_parts=n_parts
        )
        parted = placed.withColumn("part", F.pmod(F.xxhash64(*rows.columns), "n_parts"))
        grown = _repartition_and_group(parted, "cell", "part").applyInArrow(
            grow, from_arrow_schema(_SHARDS_SCHEMA)
        )
        shards = materialize(grown, bulky_rows=True)

        ranges = shards.select(F.inline("ranges")).groupBy("split", "child")
        split, child, low, high = (
            ranges.agg(F.min("low"), F.max("high")).toArrow().columns
        )
        top.low[split, child], top.high[split, child] = low, high
        return cls(top, radius, n_parts, shards.drop("ranges"), settings)

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``[query, window, vec_id, score, pos]``: the best ``k`` rows in each window.

        Args:
            queries: ``[query, vec_id, label, vector, lows, highs]``: a unique number, a row like
                the indexed ones, and the inclusive ends of its windows, which are numbered from 0.
            same_label: Whether to look among the rows with the query's label, or among the others.
                Rows with the query's id are never found, and ties go to the smaller id.
        """
        top, radius = self.top, self.radius

        @F.arrow_udf("long")
        def home_of(rows: pa.Array) -> pa.Array:
            windows = WindowQueries(pa.RecordBatch.from_struct_array(rows), radius)
            return pa.array(top.leaves_of(windows.annuli.centres))

        def best(found: DataFrame) -> DataFrame:
            return top_k_per_group(
                found, ["query", "window"], [F.desc("score"), "vec_id"], k
            )

        homed = materialize(
            queries.withColumn("cells", F.array(home_of(F.struct("*"))))
        )
        at_home = materialize(best(self._visit(homed, k, same_label)))
        full_lists = at_home.where(F.col("pos") == k).groupBy("query")
        floors = full_lists.agg(
            F.expr("map_from_entries(collect_list((window, score))) AS floors")
        )
        raised = F.expr(
            "transform(lows, (low, window) -> coalesce(floors[bigint(window)], low))"
        )
        narrowed = homed.join(floors.hint("merge"), "query", "left").withColumn(
            "lows", raised
        )
        elsewhere = self._visit(
            materialize(self.routed(narrowed.drop("floors"))), k, same_label
        )
        return best(at_home.drop("pos").unionByName(elsewhere))

    def routed(self, queries: DataFrame) -> DataFrame:
        """Replace each query's one cell in ``cells`` by all others that can't be ruled out."""
        top, radius = self.top, self.radius
        at_once = max(ROUTES_PER_BATCH // top.n_leaves, 1)

        @F.arrow_udf("array<long>")
        def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in (
                b.slice(at, at_once)
                for b in batches
                for at in range(0, len(b), at_once)
            ):
                rows = pa.RecordBatch.from_struct_array(rows)
                is_visited = np.zeros((len(rows), top.n_leaves), bool)
                for cell, searches in top.visits(WindowQueries(rows, radius).annuli):
                    is_visited[searches, cell] = True
                is_visited[np.arange(len(rows)), rows["cells"].flatten()] = False
                yield list_array(
                    is_visited.nonzero()[1], offsets_of(is_visited.sum(axis=1))
                )

        return queries.withColumn("cells", route(F.struct(*queries.columns)))

    def _visit(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The best rows of each shard of the queries' ``cells``. Much-visited shards are copied."""
        radius = self.radius
        task = ("cell", "part", "block")

        def search(stored: pa.Table, block: pa.Table) -> pa.Table:
            if not len(stored) or not len(block):
                return pa.schema(
                    dict.fromkeys(_RESULT_COLUMNS, pa.int64())
                ).empty_table()
            shard = Shard.from_bytes(stored["shard"][0].as_py())
            return ShardSearch(shard, WindowQueries(block, radius), k, same_label).run()

        visits = queries.withColumn("cell", F.explode("cells")).drop("cells")
        cells, sizes = columns_to_numpy(
            count_by_key(visits, "cell").toArrow(), "cell", "n"
        )
        plan = {"cell": cells, "n_blocks": -(-sizes // self.settings.block_size)}
        shards = _join_cell_values(self.shards, **plan).withColumn(
            "block", _explode_range("n_blocks")
        )
        blocks = (
            _join_cell_values(visits, **plan, n_parts=self.n_parts[cells])
            .withColumn("block", F.pmod(F.xxhash64("query"), "n_blocks"))
            .withColumn("part", _explode_range("n_parts"))
        )
        pairs = _repartition_and_group(shards, *task).cogroup(
            _repartition_and_group(blocks, *task)
        )
        return pairs.applyInArrow(
            search, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
        )


def _build_routing_tree(
    rows: DataFrame, n: int, length: int, radius: float, shape: IndexSettings
) -> RangeTree:
    room = max(shape.max_sample_values // length, SAMPLES_PER_SHARD)
    n_sampled = min(SAMPLES_PER_SHARD * (1 + n // shape.shard_size), room)
    sample = bounded_sample(rows, uniform(*rows.columns) * n, n_sampled)
    per_cell = max(len(sample) * shape.shard_size / n, shape.degree)
    return RangeTree.grow(
        lift_to_unit_sphere(list_array_to_matrix(sample["vector"]), radius),
        shape.degree,
        per_cell,
    )


def _join_cell_values(rows: DataFrame, **columns: np.ndarray) -> DataFrame:
    """Join a table with at most one row for each cell. The sample bounds their number."""
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(pa.table(columns))), "cell"
    )


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """The partition count is explicit because the input is small next to the work it causes."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )
