"""Columnar serialization for moving rows between DataFrames and tasks that hold them as arrays.

An RDD of ``(partition_id, item)`` that is partitioned by key has each item in the partition with
that id. Such RDDs are co-partitioned, so a union combines matching partitions without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_ROWS = 1 << 14
# Partition this many bytes at a time, so each partition's block is large enough to compress well.
SHUFFLE_BATCH_BYTES = 32 << 20


def hash_partition_ids(ids: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash integer ids to partition ids, mixing the bits so that patterned ids cause no skew."""
    hashed = ids.astype(np.int64).view(np.uint64)
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        hashed = (hashed ^ (hashed >> 33)) * np.uint64(multiplier)
    return ((hashed >> 32) % n_partitions).astype(np.min_scalar_type(n_partitions))


def iter_partition_slices(
    sorted_partition_ids: np.ndarray, n_partitions: int
) -> Iterator[tuple[int, slice]]:
    """Yield each partition id with its slice of the array, which may be empty."""
    offsets = np.searchsorted(
        sorted_partition_ids, np.arange(n_partitions + 1)
    ).tolist()
    return enumerate(map(slice, offsets, offsets[1:]))


def iter_chunk_slices(n_rows: int) -> Iterator[slice]:
    """Yield slices of at most ``CHUNK_ROWS`` rows, small enough to process at once."""
    return (slice(start, start + CHUNK_ROWS) for start in range(0, n_rows, CHUNK_ROWS))


def serialize_table(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize a table to an Arrow IPC stream, compressing each column separately."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(blocks: Iterable[bytes]) -> pa.Table:
    """Deserialize one or more ``serialize_table`` blocks and concatenate them in order."""
    return pa.concat_tables(pa.ipc.open_stream(block).read_all() for block in blocks)


def serialize_parquet(batch: pa.RecordBatch) -> bytes:
    """Serialize to Parquet, which is smaller than Arrow IPC if the first column is a sorted id.

    The ids use delta encoding, and high-cardinality numeric columns use byte stream split encoding.
    All other non-nested columns use dictionary encoding.
    """
    key_field, *value_fields = batch.schema
    dictionary_columns = []
    encodings = {key_field.name: "DELTA_BINARY_PACKED"}
    for field in value_fields:
        is_numeric = pa.types.is_integer(field.type) or pa.types.is_floating(field.type)
        if is_numeric and 2 * len(batch[field.name].unique()) > len(batch):
            encodings[field.name] = "BYTE_STREAM_SPLIT"
        elif not pa.types.is_nested(field.type):
            dictionary_columns.append(field.name)
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_batches([batch]),
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        column_encoding=encodings,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def decoded(
    blocks: Iterable[bytes], column_indices: Sequence[int] | None = None
) -> pa.Table:
    """Read one or more ``serialize_parquet`` blocks, optionally selecting ``column_indices``."""

    def read_block(block: bytes) -> pa.Table:
        parquet_file = pq.ParquetFile(pa.BufferReader(block))
        names = (
            None
            if column_indices is None
            else [parquet_file.schema_arrow.names[i] for i in column_indices]
        )
        return parquet_file.read(names, use_threads=False)

    return pa.concat_tables(map(read_block, blocks))


def deserialize_arrays(blocks: Iterable[bytes]) -> list[np.ndarray]:
    """Deserialize all-numeric ``serialize_table`` blocks into one NumPy array per column."""
    return [column.to_numpy() for column in deserialize_table(blocks).columns]


class Squeezed(NamedTuple):
    """A losslessly compressed numeric array.

    A byte shuffle groups the bytes of all rows by position before compression, since only the
    high-order bytes of numbers tend to be similar.
    """

    shape: tuple[int, ...]
    dtype: np.dtype
    data: bytes

    @classmethod
    def of(cls, array: np.ndarray) -> "Squeezed":
        """Compress an array of any shape."""
        if not array.size:
            return cls(array.shape, array.dtype, b"")
        byte_planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(len(array), -1).T
        )
        data = pa.compress(np.ascontiguousarray(byte_planes), "zstd", asbytes=True)
        return cls(array.shape, array.dtype, data)

    def restored(self) -> np.ndarray:
        """Decompress to a bit-identical copy of the original array."""
        array = np.empty(self.shape, self.dtype)
        if array.size:
            byte_planes = np.frombuffer(
                pa.decompress(self.data, array.nbytes, "zstd"), np.uint8
            )
            array.view(np.uint8).reshape(len(array), -1)[:] = byte_planes.reshape(
                -1, len(array)
            ).T
        return array


def partition_to_blocks(df: DataFrame, n_partitions: int) -> RDD:
    """Hash-partition rows into ``(partition_id, block)`` pairs by their non-null first column."""

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in merged(batches):
            ids = batch[0].to_numpy()
            partition_ids = hash_partition_ids(ids, n_partitions)
            order = np.lexsort([ids, partition_ids])
            slices = iter_partition_slices(partition_ids[order], n_partitions)
            row_indices = {
                partition_id: order[span]
                for partition_id, span in slices
                if span.start < span.stop
            }
            blocks = [
                serialize_table(batch.take(indices)) for indices in row_indices.values()
            ]
            yield pa.record_batch({"home": list(row_indices), "rows": blocks})

    return (
        df.mapInArrow(partition_batches, "home long, rows binary")
        .rdd.map(tuple)
        .partitionBy(n_partitions)
    )


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce record batches into batches of about ``SHUFFLE_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= SHUFFLE_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def arrow_rdd_to_dataframe(
    spark: SparkSession, tables: RDD, schema: StructType
) -> DataFrame:
    """Convert an RDD of Arrow tables to a DataFrame. Column order must match ``schema``."""
    arrow_schema = to_arrow_schema(schema)

    def serialize_chunks(table: pa.Table) -> Iterator[tuple[bytes]]:
        return (
            (serialize_table(table[chunk]),) for chunk in iter_chunk_slices(len(table))
        )

    def deserialize_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["rows"]:
                table = deserialize_table([block.as_py()]).rename_columns(
                    arrow_schema.names
                )
                yield from table.cast(arrow_schema).to_batches()

    return spark.createDataFrame(
        tables.flatMap(serialize_chunks), "rows binary"
    ).mapInArrow(deserialize_chunks, schema)
