"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.partitioning import (
    HotKeys,
    count_by_key,
    get_shuffle_partitions,
    estimate_tasks_for_table,
)
from halfstar.storage.scratch import materialize

TILE_ROWS = 256

# A single key column, or the columns of a composite key.
Keys = str | Sequence[str]


def to_key_list(keys: Keys) -> list[str]:
    """Normalize a single or composite key to a list of column names."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    counts: DataFrame | None = None,
    match_nulls: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key.

    The table is broadcast if its measured size is small enough. Otherwise both sides are shuffled,
    and hot keys are salted across several tasks.

    Args:
        table: Should be materialized or cheap to recompute, because it may be read twice.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        counts: Row counts per key as ``[*on, n]``, if known. Avoids a scan to detect hot keys.
        match_nulls: Whether to compare join keys with null-safe equality.
        reused: Whether the result is read repeatedly. If so, a shuffle join is materialized.
    """
    keys = to_key_list(on)
    n_table_tasks = estimate_tasks_for_table(table)
    if n_table_tasks == 1:
        return _join(rows, F.broadcast(table), keys, how, match_nulls)
    hot_keys = HotKeys.find(
        count_by_key(rows, *keys) if counts is None else counts, keys
    )
    joined = _join_salted(
        hot_keys.salt(rows), table, hot_keys, n_table_tasks, how, match_nulls
    )
    return materialize(joined) if reused else joined


@contextmanager
def repeated_lookups(
    rows: DataFrame,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a ``lookup(rows, table, key)`` for loops that join ``rows`` to a new table each time.

    If the tables are too large to broadcast, the rows are repartitioned once per join key and
    cached, so each iteration shuffles only its lookup table. Tables joined on the same key must be
    similar in size and provide each key's row count in ``n``.
    """
    n_table_tasks: dict[str, int] = {}
    cache: dict[str, tuple[HotKeys, DataFrame]] = {}

    def join_table(table: DataFrame, key: str) -> DataFrame:
        if key not in n_table_tasks:
            n_table_tasks[key] = estimate_tasks_for_table(table)
        if n_table_tasks[key] == 1:
            return rows.join(F.broadcast(table), key, "left")
        if key not in cache:
            hot_keys = HotKeys.find(table, [key])
            n_partitions = get_shuffle_partitions(rows.sparkSession)
            partitioned = hot_keys.salt(rows).repartition(
                n_partitions, *hot_keys.salted_keys
            )
            cache[key] = hot_keys, partitioned.persist(StorageLevel.MEMORY_AND_DISK)
        hot_keys, partitioned = cache[key]
        return _join_salted(
            partitioned, table, hot_keys, n_table_tasks[key], "left", match_nulls=False
        )

    try:
        yield join_table
    finally:
        for _, partitioned in cache.values():
            partitioned.unpersist()


def _join_salted(
    salted: DataFrame,
    table: DataFrame,
    hot_keys: HotKeys,
    n_table_tasks: int,
    how: str,
    match_nulls: bool,
) -> DataFrame:
    """Run a shuffle hash join, or a sort-merge join if table partitions are too large to hash."""
    # Without a hint, Spark would estimate the table's size from its files and might broadcast it.
    fits_in_memory = n_table_tasks <= get_shuffle_partitions(table.sparkSession)
    replicated = hot_keys.copy(table).hint(
        "shuffle_hash" if fits_in_memory else "merge"
    )
    return _join(salted, replicated, hot_keys.salted_keys, how, match_nulls).drop(
        "salt"
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return left.join(right, keys, how)
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def tiled_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Run a many-to-many inner join that splits large key groups across tasks.

    On each side, a key's rows are hashed into chunks of about ``TILE_ROWS`` rows, and each pair of
    left and right chunks is joined independently. Both sides are read twice.
    """
    left_sizes = count_by_key(left, *on).toDF(*on, "n_left")
    right_sizes = count_by_key(right, *on).toDF(*on, "n_right")
    sizes = materialize(left_sizes.join(right_sizes, list(on), "full"))
    tile_keys = [*on, "tile_left", "tile_right"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_chunks, n_other_chunks = (
            F.ceil(F.col(f"n_{name}") / TILE_ROWS) for name in (side, other_side)
        )
        counts = sizes.selectExpr(*on, f"n_{side} AS n").dropna(subset="n")
        # Set the partition count explicitly. The input is small relative to the cost of the join,
        # so adaptive query execution would otherwise coalesce the partitions.
        return (
            lookup(df, sizes.dropna(), on, "inner", counts=counts)
            .withColumn(f"tile_{side}", F.pmod(F.xxhash64(*df.columns), n_chunks))
            .withColumn(
                f"tile_{other_side}",
                F.explode(F.sequence(F.lit(0), n_other_chunks - 1)),
            )
            .drop("n_left", "n_right")
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        )

    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("tile_left", "tile_right")
