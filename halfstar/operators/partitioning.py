"""Partitioning helpers: size estimates, and hot key detection and salting for skewed data."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from halfstar.functions.formulas import sql_name
from halfstar.storage import files, sizes
from halfstar.storage.scratch import eager_shuffle_cleanup

# Session config keys and their defaults: the maximum table size in bytes that one task may hold in
# memory, the minimum row count for a hot key, and the rows that one task can aggregate in memory.
BROADCAST_BYTES_CONF = "spark.halfstar.broadcastBytes"
MIN_HOT_ROWS_CONF = "spark.halfstar.minHotRows"
TASK_ROWS_CONF = "spark.halfstar.taskRows"
_CONF_DEFAULTS = {
    BROADCAST_BYTES_CONF: 64 << 20,
    MIN_HOT_ROWS_CONF: 10_000,
    TASK_ROWS_CONF: 1_000_000,
}

SMALL_INPUT_BYTES = 16 << 20


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_CONF_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum table size, in bytes, that one task may hold in memory."""
    return _get_int_conf(spark, BROADCAST_BYTES_CONF)


def estimate_tasks_for_table(df: DataFrame) -> int:
    """Estimate the tasks needed to hold ``df`` in memory; 1 means it can be broadcast."""
    limit = get_broadcast_limit(df.sparkSession)
    upper_bound = sizes.size_upper_bound(df)
    if upper_bound is not None and upper_bound < limit:
        return 1
    return sizes.measured_bytes(df) // max(limit, 1) + 1


def estimate_tasks_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Estimate the tasks needed to aggregate ``n_rows`` in memory; 1 means the input is small."""
    return max(math.ceil(n_rows / _get_int_conf(spark, TASK_ROWS_CONF)), 1)


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` is too large for one task to aggregate in memory. Triggers a count."""
    return estimate_tasks_for_rows(df.sparkSession, df.count()) > 1


def shuffle_cleanup_if_large(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that deletes shuffle files after each step if ``df`` is large."""
    return eager_shuffle_cleanup(df.sparkSession) if is_large(df) else nullcontext()


def _numeric_columns(df: DataFrame) -> list[str]:
    names = (
        f.name for f in df.schema if isinstance(f.dataType, NumericType | BooleanType)
    )
    return list(map(sql_name, names))


def repartition_if_small(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a small input across all cores before expensive work.

    A large input already has enough partitions and is returned unchanged.
    """
    if not files.input_files_fit_within(df, SMALL_INPUT_BYTES):
        return df
    spark = df.sparkSession
    n_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(n_partitions, key)


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count per key as ``[*keys, n]``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys whose rows would fill a large part of a partition. Falsy if there are none.

    There can be only a few of them per shuffle partition, so they are always safe to broadcast.
    """

    keys: Sequence[str]
    table: DataFrame | None

    @classmethod
    def find(
        cls, counts: DataFrame, keys: Sequence[str], per_task: int = 4
    ) -> "HotKeys":
        """Find the keys in ``[*keys, n]`` that exceed ``1 / per_task`` of an average partition."""
        spark = counts.sparkSession
        n_buckets = per_task * get_shuffle_partitions(spark)
        # Keys below the threshold collapse into one row, which is only needed for the total count.
        is_heavy = F.col("n") >= _get_int_conf(spark, MIN_HOT_ROWS_CONF)
        key_cols = (F.when(is_heavy, F.col(key)).alias(f"hot_{key}") for key in keys)
        grouped_df = counts.groupBy(is_heavy.alias("is_heavy"), *key_cols).agg(
            F.sum("n").alias("n")
        )
        top_keys = grouped_df.orderBy(F.desc("n")).limit(n_buckets + 1).toArrow()

        rows = top_keys.to_pylist()
        bucket_size = sum(row["n"] for row in rows) / n_buckets
        hot_indices = [
            i
            for i, row in enumerate(rows)
            if row["is_heavy"] and row["n"] > bucket_size
        ]
        if not hot_indices:
            return cls(keys, None)
        salt_counts = pa.array(
            [math.ceil(rows[i]["n"] / bucket_size) for i in hot_indices]
        )
        table = (
            top_keys.take(hot_indices)
            .drop_columns(["is_heavy", "n"])
            .append_column("pieces", salt_counts)
        )
        return cls(keys, spark.createDataFrame(table))

    def __bool__(self) -> bool:
        return self.table is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys, in that order."""
        return self._match(df, "left_anti"), self._match(df, "left_semi")

    @property
    def salted_keys(self) -> list[str]:
        """The join keys between the outputs of ``salt`` and ``copy``."""
        return [*self.keys, "salt"] if self else list(self.keys)

    def salt(self, df: DataFrame) -> DataFrame:
        """Add a ``salt`` column that distributes each hot key's rows across its salt buckets.

        Hashing the numeric columns spreads rows within an input partition, and adding the partition
        id spreads identical rows. Both are deterministic across task retries.
        """
        row_hash = F.hash(F.lit(0), *_numeric_columns(df)).cast("long")
        return self._with_salt(
            df, F.pmod(row_hash + F.spark_partition_id(), self._pieces())
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt value."""
        return self._with_salt(df, F.explode(F.sequence(F.lit(0), self._pieces() - 1)))

    @staticmethod
    def _pieces() -> Column:
        return F.coalesce("pieces", F.lit(1))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            self._match(df, "left").select(*df.columns, salt.alias("salt"))
            if self
            else df
        )

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"hot_{key}")) for key in self.keys
        ]
        return df.join(F.broadcast(self.table), join_condition, how)
