"""Aggregations and joins by id over many narrow rows, shuffled as compressed columnar blocks.

A *shard* is the partition of ids handled by one task. Rows are shuffled to it in Parquet blocks,
which are much smaller than the same rows serialized individually. Once sharded, grouping by id
shuffles one partial sum per id rather than one per id and task, and a lookup join shuffles only
the lookup table.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.functions.formulas import sql_name
from halfstar.operators.joins import lookup
from halfstar.operators.packed import (
    decoded,
    serialize_parquet,
    merged,
    iter_partition_slices,
)
from halfstar.operators.partitioning import (
    count_by_key,
    estimate_tasks_for_rows,
    estimate_tasks_for_table,
)
from halfstar.storage.scratch import materialize

# An id is hot if its rows would fill this fraction of a shard.
HOT_KEY_SHARE = 0.25
# The minimum support that ``freqItems`` accepts.
MIN_SUPPORT = 1e-4

_ARROW_SAFE_TYPES = NumericType | BooleanType | StringType | DateType


def can_shard(rows: DataFrame, key: str) -> bool:
    """Return whether ``key`` is an integer and all columns round-trip through Arrow unchanged."""
    column_types = {field.name: field.dataType for field in rows.schema}
    element_types = (
        getattr(data_type, "elementType", data_type)
        for data_type in column_types.values()
    )
    return (
        len(column_types) == len(rows.columns)
        and isinstance(column_types.get(key), IntegralType)
        and all(isinstance(data_type, _ARROW_SAFE_TYPES) for data_type in element_types)
    )


@dataclass(frozen=True)
class Shards:
    """Rows hash-partitioned by id, the first column. ``hot`` and null ids span all shards."""

    pieces: DataFrame
    schema: StructType
    n_shards: int
    hot: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, key: str, n_tasks: int, source: DataFrame) -> "Shards":
        """Shard ``rows`` without caching, so every read reshuffles. See ``sharded`` for arguments."""
        n_shards = max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        support = max(HOT_KEY_SHARE / n_shards, MIN_SUPPORT)
        # ``freqItems`` has no false negatives. Its few false positives are salted too, harmlessly.
        (hot_ids,) = source.select(key).dropna().freqItems([key], support).first()
        rows = _move_key_first(rows, key)
        renamed_df = _with_positional_names(rows)
        # As in ``HotKeys.salt``, the shard assignment is deterministic across task retries.
        salted_shard = F.pmod(
            F.hash(*renamed_df.columns).cast("long") + F.spark_partition_id(), n_shards
        )
        shard = F.when(~_id_is_in(hot_ids), _shard_id(n_shards)).otherwise(
            salted_shard.cast("int")
        )
        return cls(_pieces(renamed_df, shard, n_shards), rows.schema, n_shards, hot_ids)

    def select(self, *columns: str) -> DataFrame:
        """Deserialize the given columns into a DataFrame with one partition per shard."""
        column_indices = [self.schema.names.index(name) for name in columns]

        def deserialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch["rows"]:
                    table = decoded([block.as_py()], column_indices)
                    yield from table.rename_columns(list(columns)).to_batches()

        return self.pieces.mapInArrow(
            deserialize_blocks, StructType([self.schema[i] for i in column_indices])
        )

    def look_up(self, table: DataFrame) -> DataFrame:
        """Left join the sharded rows to ``table`` on the id column."""
        table = _move_key_first(table, self.schema.names[0])
        lookup_fields = (
            StructField(field.name, field.dataType) for field in table.schema[1:]
        )
        schema = StructType([*self.schema, *lookup_fields])
        all_shards = F.sequence(F.lit(0), F.lit(self.n_shards - 1))
        target_shards = F.when(_id_is_in(self.hot), all_shards).otherwise(
            F.array(_shard_id(self.n_shards))
        )
        lookup_blocks = _pieces(
            _with_positional_names(table), F.explode(target_shards), self.n_shards
        )

        def join_shard(left: pa.Table, right: pa.Table) -> pa.Table:
            return _left_join(
                left["rows"].to_pylist(), right["rows"].to_pylist(), schema
            )

        cogrouped = self.pieces.groupBy("shard").cogroup(lookup_blocks.groupBy("shard"))
        return cogrouped.applyInArrow(join_shard, schema)


@contextmanager
def sharded(
    rows: DataFrame, key: str, n_tasks: int, source: DataFrame
) -> Iterator[Shards]:
    """Read ``rows`` once, shard them by an integer ``key`` and cache them until the context exits.

    Args:
        rows: The input. Drop unneeded columns first, since every column is shuffled and cached.
        n_tasks: The number of tasks needed to hold the rows, used as the minimum shard count.
        source: A DataFrame with the same ids that is cheap to scan, used to detect hot ids.
    """
    shards = Shards.of(rows, key, n_tasks, source)
    try:
        # Query plans can rely on the partitioning only after the cache is materialized.
        shards.pieces.persist(StorageLevel.MEMORY_AND_DISK).count()
        yield shards
    finally:
        shards.pieces.unpersist()


def lookup_by_id(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    source: DataFrame,
    *,
    reused: bool = False,
) -> DataFrame:
    """Left join like ``lookup``, using shards if ``rows`` is large and ``table`` can't be broadcast.

    See ``sharded`` for ``rows`` and ``source``.
    """
    n_table_tasks = estimate_tasks_for_table(table)
    if n_table_tasks == 1:
        return rows.join(F.broadcast(table), key, "left")
    if can_shard(rows, key) and can_shard(table, key):
        n_tasks = estimate_tasks_for_rows(rows.sparkSession, source.count())
        if n_tasks > 1:
            joined_df = Shards.of(
                rows, key, max(n_tasks, n_table_tasks), source
            ).look_up(table)
            return materialize(joined_df) if reused else joined_df
    return lookup(rows, table, key, counts=count_by_key(source, key), reused=reused)


def _move_key_first(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(*map(sql_name, dict.fromkeys([key, *rows.columns])))


def _with_positional_names(rows: DataFrame) -> DataFrame:
    """Rename columns to ``id, c1, c2, ...`` to avoid quoting and clashes with helper columns."""
    return rows.toDF("id", *(f"c{i}" for i in range(1, len(rows.columns))))


def _id_is_in(ids: Sequence[int]) -> Column:
    """Return an ``id IN (...)`` predicate, which is null for a null id."""
    return F.expr(f"id IN ({', '.join(map(str, ids))})" if ids else "id != id")


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id").cast("long")), n_shards).cast("int")


def _pieces(rows: DataFrame, shard: Column, n_shards: int) -> DataFrame:
    """Serialize rows into Parquet blocks, returned as ``[shard, rows]`` partitioned by shard.

    Each block is sorted by id for better compression.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches):
            shard_ids = batch["shard"].to_numpy().astype(np.min_scalar_type(n_shards))
            order = np.argsort(batch["id"].fill_null(0).to_numpy())
            order = order[np.argsort(shard_ids[order], kind="stable")]
            sorted_batch = batch.drop_columns("shard").take(order)
            slices = {
                i: s
                for i, s in iter_partition_slices(shard_ids[order], n_shards)
                if s.start < s.stop
            }
            blocks = [serialize_parquet(sorted_batch[s]) for s in slices.values()]
            yield pa.record_batch(
                {"shard": pa.array(list(slices), pa.int32()), "rows": blocks}
            )

    blocks_df = rows.withColumn("shard", shard).mapInArrow(
        serialize_blocks, "shard int, rows binary"
    )
    return blocks_df.repartitionById(n_shards, "shard")


def _left_join(
    left_blocks: list[bytes], right_blocks: list[bytes], schema: StructType
) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    if not left_blocks:
        return arrow_schema.empty_table()
    left = decoded(left_blocks).combine_chunks()
    if not right_blocks:
        null_columns = (
            pa.nulls(len(left), data_type)
            for data_type in arrow_schema.types[left.num_columns :]
        )
        return pa.table([*left.columns, *null_columns], schema=arrow_schema)
    right = decoded(right_blocks).combine_chunks()
    left_keys, right_keys = (
        pa.table(
            {
                "id": side["id"].cast(pa.int64()),
                index_col: np.arange(len(side), dtype=np.int32),
            }
        )
        for side, index_col in ((left, "row"), (right, "match"))
    )
    join_indices = left_keys.join(right_keys, "id", use_threads=False)
    right_values = right.drop_columns("id").take(join_indices["match"])
    return pa.table(
        [*left.take(join_indices["row"]).columns, *right_values.columns],
        schema=arrow_schema,
    )
