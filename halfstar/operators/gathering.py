"""Aggregate rows by key and join the aggregates back to the rows with a single shuffle.

A separate aggregation and join would shuffle the partial aggregates, the final aggregates and the
rows. Here only the rows are shuffled, so a key's aggregates can be much wider than its rows.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import Keys, to_key_list
from halfstar.operators.partitioning import HotKeys, estimate_tasks_for_rows

# Groups rows by the given columns and returns one row per group, with its keys and aggregates.
SummarizeFn = Callable[[DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class KeyPartitionedRows:
    """Rows hash-partitioned by key, with hot keys salted across several partitions."""

    rows: DataFrame
    hot: HotKeys

    def look_up(self, table: DataFrame) -> DataFrame:
        """Left join ``table`` to the rows on the partition key. Only ``table`` is shuffled."""
        replicated = self.hot.copy(table).hint("shuffle_hash")
        return self.rows.join(replicated, self.hot.salted_keys, "left").drop("salt")

    def summary(self, summarize: SummarizeFn) -> DataFrame:
        """Aggregate the rows to one row per key."""
        keys = list(self.hot.keys)
        if not self.hot:
            return summarize(self.rows, keys)
        regular_rows, hot_rows = self.hot.split(self.rows)
        regular_summary = summarize(regular_rows, self.hot.salted_keys).drop("salt")
        return regular_summary.unionByName(summarize(hot_rows, keys))

    def with_summary(self, summarize: SummarizeFn) -> DataFrame:
        """Join each row to its key's aggregates, which are recomputed on every action."""

        def join_local_summary(rows: DataFrame) -> DataFrame:
            aggregates = summarize(rows, self.hot.salted_keys)
            return rows.join(
                aggregates.hint("shuffle_hash"), self.hot.salted_keys, "left"
            )

        if not self.hot:
            return join_local_summary(self.rows)
        keys, (regular_rows, hot_rows) = list(self.hot.keys), self.hot.split(self.rows)
        hot_rows = hot_rows.join(F.broadcast(summarize(hot_rows, keys)), keys, "left")
        return join_local_summary(regular_rows).unionByName(hot_rows).drop("salt")


@contextmanager
def gathered(
    rows: DataFrame, by: Keys, counts: DataFrame, n_rows: int
) -> Iterator[KeyPartitionedRows]:
    """Scan ``rows`` once, repartition them by key and persist them until the context exits.

    Args:
        rows: Input rows. Prune unused columns first, since every column is shuffled and cached.
        counts: Row counts per key as ``[*by, n]``, used to detect hot keys.
        n_rows: Approximate row count. More rows produce more partitions, not larger ones.
    """
    spark = rows.sparkSession
    hot_keys = HotKeys.find(counts, to_key_list(by))
    n_tasks = max(
        estimate_tasks_for_rows(spark, n_rows), spark.sparkContext.defaultParallelism
    )
    partitioned = hot_keys.salt(rows).repartition(n_tasks, *hot_keys.salted_keys)
    try:
        # Query plans can only rely on the partitioning once the cache is materialized.
        partitioned.persist(StorageLevel.MEMORY_AND_DISK).count()
        yield KeyPartitionedRows(partitioned, hot_keys)
    finally:
        partitioned.unpersist()
