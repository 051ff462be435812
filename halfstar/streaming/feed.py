"""Streaming source for rating events, and base classes for the jobs that consume it.

Events can be duplicated, out of order, and up to weeks late. Every event must still be counted
exactly once, so no job uses a watermark. The streaming state holds only event ids, in RocksDB
rather than on the heap. Each micro-batch appends its own rows or aggregates to a ``TableStore``,
so its cost is proportional to its size, and readers aggregate the committed rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.sources.lines import NO_FILE_AGE_LIMIT_OPTIONS
from halfstar.sources.tables import SCHEMAS
from halfstar.storage import files
from halfstar.storage.store import TableStore

MAX_BATCH_BYTES = 8 << 30

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a query temporarily modifies the session config, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


def read_feed(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream rating events from a Parquet file or from a directory that receives new files."""
    parent, basename = files.escape_glob(files.qualify_path(spark, path)).rsplit("/", 1)
    reader = spark.readStream.schema(SCHEMAS["rating_events"])
    # The file stream source accepts a single file only when the path is a glob pattern.
    return reader.options(
        maxBytesPerTrigger=max_batch_bytes, **NO_FILE_AGE_LIMIT_OPTIONS
    ).parquet(f"{parent}/{{{basename}}}")


class FeedJob(ABC):
    """Base class for streaming jobs that update output tables with exactly-once semantics."""

    # Number of a table's per-batch parts that are compacted into one.
    fan_in = 16

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def admit(self, events: DataFrame) -> DataFrame:
        """Prepare the stream for micro-batch processing. By default, deduplicate on event id."""
        return events.dropDuplicates(["event_id"])

    @abstractmethod
    def additions(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to append for a micro-batch, keyed by table name."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read while the query runs."""

    def merge(self, df: DataFrame) -> DataFrame:
        """Compact a table's rows from multiple batches into an equivalent DataFrame."""
        return df.hint("rebalance")

    def tidy(self, store: TableStore) -> None:
        """Compact the tables after a batch to keep reads efficient."""
        for table_name in store.names:
            store.compact(table_name, self.merge, self.fan_in)

    def start(self, events: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        store = TableStore(self.spark, self.output)
        has_checkpoint = files.exists(self.spark, f"{self.output}/_checkpoint")
        if "last_batch" in store.notes and not has_checkpoint:
            raise RuntimeError(
                f"{self.output} has lost its checkpoint; start in a new folder"
            )
        writer = self.admit(events).writeStream.foreachBatch(
            partial(self._apply, store)
        )
        writer = writer.option("checkpointLocation", f"{self.output}/_checkpoint")
        with _QUERY_START_LOCK, _with_default_conf(self.spark, STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all available events, then stop and return the result."""
        self.start(events, availableNow=True).awaitTermination()
        return self.current()

    def table(self, name: str) -> DataFrame:
        """Return a table's committed rows, or an empty DataFrame before the first batch."""
        store = TableStore(self.spark, self.output)
        if name in store:
            return store.read(name)
        empty_events_df = self.spark.createDataFrame([], SCHEMAS["rating_events"])
        return self.additions(self.admit(empty_events_df))[name]

    def _apply(self, store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the state store is updated once, even for a replayed batch.
        batch_df.persist().count()
        try:
            if batch_id > store.notes.get("last_batch", -1):
                store.commit(
                    append=self.additions(batch_df), notes={"last_batch": batch_id}
                )
        finally:
            batch_df.unpersist()
        self.tidy(store)


class RollupJob(FeedJob):
    """Base class for jobs backed by one ``rollup`` table of order-independent aggregates."""

    keys: ClassVar[Sequence[str]]
    measures: ClassVar[Mapping[str, Callable[[str], Column]]]

    @abstractmethod
    def contributions(self, batch_df: DataFrame) -> DataFrame:
        """Return each event's aggregation inputs, with columns ``[*keys, *measures]``."""

    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key. Merging partial results equals merging all rows at once."""
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def additions(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"rollup": self.merge(self.contributions(batch_df))}

    def rollup(self) -> DataFrame:
        """Return one row per key, aggregated over all committed batches."""
        return self.merge(self.table("rollup"))


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set. A query retains the config it started with."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
