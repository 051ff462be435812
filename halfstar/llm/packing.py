"""Pack documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.llm.arrays import list_array, list_offsets, offsets_of, segment_ids
from halfstar.llm.columns import text_blocks, sanitize_text
from halfstar.llm.words import WORD_BLOCK_BYTES

DOCUMENTS_PER_SHARD = 8192
TASK_BYTES = 32 << 20
_LAST_RESORT, _NO_SEQUENCE = 1 << 50, 1 << 60


def split_into_pieces(
    docs: DataFrame,
    encode: Callable[[pa.Array], pa.ListArray],
    capacity: int,
    end_id: int,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of at most ``capacity`` ids.

    Returns ``[doc_id, piece, start, length, ids_crc32, ids]``. Only documents longer than
    ``capacity`` are split, and every piece except the first is full. ``start`` is the piece's token
    offset in the document, and ``ids_crc32`` is the checksum of its ids as little-endian 32-bit
    integers. A null or empty text produces one piece containing only the end id. Rows with a null
    or duplicate ``doc_id`` get no special handling; other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], WORD_BLOCK_BYTES):
                rows = batch[block]
                yield _pieces(rows["doc_id"], encode(rows["text"]), capacity, end_id)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(split_batches, schema)


def _pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = list_offsets(encoded)
    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    n_ids = np.diff(offsets) + 1
    doc_piece_offsets = offsets_of(-(-n_ids // capacity))
    doc_index = segment_ids(doc_piece_offsets)
    piece_index = np.arange(len(doc_index)) - doc_piece_offsets[doc_index]
    length = np.where(piece_index == 0, (n_ids[doc_index] - 1) % capacity + 1, capacity)
    boundaries = offsets_of(length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": boundaries[:-1] - offsets_of(n_ids)[doc_index],
            "length": length,
            "ids_crc32": pa.array(
                map(zlib.crc32, np.split(ids, boundaries[1:-1])), pa.int64()
            ),
            "ids": list_array(ids, boundaries),
        }
    )


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared counts of open sequences per gap size.

    A gap is a sequence's remaining capacity. Keeping all gap sizes about equally available lets most
    later pieces fill one exactly. Full sequences are not counted, and ties go to the tightest fit.
    The published algorithm targets unbounded streams and may open a sequence just to balance the
    counts. The input here is finite, so a sequence is opened only when no open one has room.
    """

    def __init__(self, capacity: int) -> None:
        self.n_sequences = 0
        self._capacity = capacity
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence is removed from or added to a gap size,
        # indexed by gap. A new sequence has a gap equal to the capacity.
        self._leaving = np.append(np.full(capacity, _NO_SEQUENCE), _LAST_RESORT)
        self._arriving = np.append(0, np.ones(capacity, np.int64))

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset."""
        if not 0 < (length or 0) <= self._capacity:
            raise ValueError(
                f"A piece must hold 1 to {self._capacity} ids, not {length}"
            )
        gap = length + int((self._leaving[length:] + self._arriving[:-length]).argmin())
        if gap == self._capacity:
            sequence = self.n_sequences
            self.n_sequences += 1
        else:
            sequence = self._open[gap].pop()
            self._recount(gap)
        if gap > length:
            self._open[gap - length].append(sequence)
            self._recount(gap - length)
        return sequence, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._leaving[gap] = 1 - 2 * count if count else _NO_SEQUENCE
        self._arriving[gap] = 1 + 2 * count


def pack_pieces(
    pieces: DataFrame, capacity: int, n_shards: int, min_tasks: int = 1
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into shards, and each shard is packed independently, longest piece
    first, with ties broken by the input columns in order. ``ids_crc32``, if present, is included in
    the hash to reduce skew from heavily duplicated document ids. Full pieces never share a sequence,
    so they can be spread over ``min_tasks`` or more tasks without wasting capacity. The result does
    not depend on the input partitioning. All columns are shuffled, so drop ``ids`` first if only
    the packing plan is needed.
    """
    n_tasks = max(n_shards, min_tasks)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = SumOfSquaresPacker(capacity)
                sequence, offset = packer.place(length)
                sequence_ids.append(sequence * n_tasks + shard)
                offsets.append(offset)
            assignments = [
                pa.array(sequence_ids, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            yield pa.record_batch(
                [batch["row"], *assignments], ["row", "sequence_id", "offset"]
            )

    checksum_cols = ["ids_crc32"] if "ids_crc32" in pieces.columns else []
    n_buckets = F.when(F.col("length") == capacity, n_tasks).otherwise(n_shards)
    shard = F.pmod(F.hash("doc_id", "piece", *checksum_cols), n_buckets).alias("shard")
    sharded = pieces.select(shard, "length", F.struct("*").alias("row"))
    sharded = sharded.repartitionById(n_tasks, "shard")
    ordered = sharded.sortWithinPartitions("shard", F.desc("length"), "row")
    schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    row = F.col("row").dropFields("sequence_id", "offset").alias("row")
    packed = ordered.mapInArrow(pack_batches, schema).select(
        row, "sequence_id", "offset"
    )
    return packed.select("row.*", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    encode: Callable[[pa.Array], pa.ListArray],
    capacity: int = 1024,
    end_id: int = 2,
    with_ids: bool = True,
) -> DataFrame:
    """Return the rows of ``split_into_pieces`` with a ``sequence_id`` and contiguous ``offset``.

    Each task handles at most about ``DOCUMENTS_PER_SHARD`` documents and ``TASK_BYTES`` of text, so
    larger inputs increase the task count rather than the task size. Empty input returns no rows.
    """
    pieces = split_into_pieces(docs, encode, capacity, end_id)
    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_shards = max(1, math.ceil(n_docs / DOCUMENTS_PER_SHARD))
    min_tasks = math.ceil((n_bytes or 0) / TASK_BYTES)
    return pack_pieces(
        pieces if with_ids else pieces.drop("ids"), capacity, n_shards, min_tasks
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed pieces with ids into training rows of ``[sequence_id, ids, doc_ids, offsets]``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
