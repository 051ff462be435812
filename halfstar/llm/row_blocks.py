"""A table's centred vectors as a tall MLlib ``BlockMatrix``, with scatter and projection products.

Each task packs its own rows into blocks, so indexing them needs no shuffle. The blocks are
materialized, so every product can be recomputed after an executor is lost. A naive ``multiply``
would not scale to such a tall matrix, for three reasons:

* It collects all block indices on the driver, so it is called on one *slab* (a bounded group of
  blocks) at a time.
* It computes each result block in one task, and the scatter matrix is a single block, so that
  product is split along its inner dimension.
* A result with one block column gets only the square root of the number of tasks, so for projection
  the blocks are reshaped into a square grid and multiplied by a block-diagonal matrix that repeats
  the small matrix.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructType

from halfstar.llm.arrays import list_array_to_matrix, list_array, matrix_to_list_array
from halfstar.operators.partitioning import count_by_key
from halfstar.session import run_concurrently
from halfstar.storage.scratch import materialize

BLOCK_VALUES = 1 << 17
# Each multiplication task holds all of its blocks in memory.
BLOCKS_PER_TASK = 16
# Number of input partitions whose blocks make up one slab.
TASKS_PER_SLAB = 128


class RowBlocks:
    """A distributed matrix of a table's vectors, centred on their mean, ``sums / n``.

    Args:
        rows: ``[carried, vector]``: a passthrough value of any type, and an array of doubles with
            the same length as ``sums``.
    """

    def __init__(self, rows: DataFrame, n: int, sums: np.ndarray) -> None:
        width = len(sums)
        height = max(BLOCK_VALUES // width, 1)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slab, task = divmod(TaskContext.get().partitionId(), TASKS_PER_SLAB)
            blocks = (
                b.slice(start, height)
                for b in batches
                for start in range(0, len(b), height)
            )
            for block_idx, block in enumerate(blocks):
                # Integer inputs are rounded only once, however far their mean is from zero.
                centred = (n * list_array_to_matrix(block["vector"]) - sums) / n
                passthrough = list_array(block["carried"], np.array([0, len(block)]))
                values = (
                    [slab],
                    [task],
                    [block_idx],
                    passthrough,
                    _to_matrix_column(centred),
                )
                yield pa.record_batch(dict(zip(schema.names, values)))

        self._carried = rows.schema["carried"].dataType
        schema = StructType.fromDDL("slab long, task long, number long")
        schema = schema.add("carried", ArrayType(self._carried)).add(
            "matrix", MatrixUDT()
        )
        blocks_df = materialize(
            rows.mapInArrow(pack_blocks, schema), "slab", bulky_rows=True
        )

        block_counts = defaultdict(lambda: [0] * TASKS_PER_SLAB)
        for slab, task, n_blocks in count_by_key(blocks_df, "slab", "task").collect():
            block_counts[slab][task] = n_blocks
        self._spark = rows.sparkSession
        self._width = width
        self._slabs = [
            _Slab.numbered(
                blocks_df.where(F.col("slab") == slab),
                block_counts[slab],
                height,
                width,
            )
            for slab in sorted(block_counts)
        ]

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix, ``X.T @ X``."""
        partial_sums = run_concurrently(self._spark, _Slab.scatter, self._slabs)
        return sum(partial_sums, np.zeros((self._width, self._width)))

    def times(self, small: np.ndarray) -> DataFrame:
        """Multiply by the local matrix ``small`` and return the rows as ``[carried, vector]``."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for passthrough, block in zip(batch["carried"], batch["matrix"]):
                    vectors = matrix_to_list_array(_block_to_numpy(block))
                    yield pa.record_batch(
                        {"carried": passthrough.values, "vector": vectors}
                    )

        schema = (
            StructType()
            .add("carried", self._carried)
            .add("vector", ArrayType(DoubleType()))
        )
        products = run_concurrently(
            self._spark, partial(_Slab.times, small=small), self._slabs
        )
        if not products:
            return self._spark.createDataFrame([], schema)
        return reduce(DataFrame.union, products).mapInArrow(unpack_blocks, schema)


@dataclass(frozen=True)
class _Slab:
    """A group of ``[index, carried, matrix]`` blocks, indexed from 0, of up to ``height`` rows each."""

    blocks: DataFrame
    n_blocks: int
    height: int
    width: int

    @classmethod
    def numbered(
        cls, stored: DataFrame, per_task: list[int], height: int, width: int
    ) -> "_Slab":
        task_offsets = F.expr(
            f"array({', '.join(map(str, accumulate(per_task, initial=0)))})"
        )
        index = task_offsets[F.col("task").cast("int")] + F.col("number")
        blocks_df = stored.select(index.alias("index"), "carried", "matrix")
        return cls(blocks_df, sum(per_task), height, width)

    @property
    def n_tasks(self) -> int:
        return math.ceil(self.n_blocks / BLOCKS_PER_TASK)

    def scatter(self) -> np.ndarray:
        matrix = self._folded(1)
        # PySpark's ``multiply`` lacks the argument that splits the inner dimension.
        product = _get_java_matrix(matrix.transpose()).multiply(
            _get_java_matrix(matrix), self.n_tasks
        )
        return BlockMatrix(product, self.width, self.width).toLocalMatrix().toArray()

    def times(self, small: np.ndarray) -> DataFrame:
        def add_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "matrix", _to_matrix_column(small).take([0] * len(batch))
                )

        grid_size = math.isqrt(self.n_blocks)
        ids_df = self.blocks.sparkSession.range(grid_size, numPartitions=self.n_tasks)
        replicas_df = ids_df.mapInArrow(
            add_matrix, StructType([*ids_df.schema]).add("matrix", MatrixUDT())
        )
        diagonal = _to_block_matrix(
            replicas_df, F.col("id"), F.col("id"), small.shape, (grid_size, grid_size)
        )

        product_df = callMLlibFunc(
            "getMatrixBlocks",
            _get_java_matrix(self._folded(grid_size).multiply(diagonal)),
        )
        indexed_df = product_df.selectExpr(
            f"bigint(_1._1) * {grid_size} + _1._2 AS index", "_2 AS matrix"
        )
        passthrough_df = self.blocks.select("index", "carried").hint("merge")
        return passthrough_df.join(indexed_df, "index").select("carried", "matrix")

    def _folded(self, n_columns: int) -> BlockMatrix:
        """Arrange the blocks in row-major order on a grid with ``n_columns`` block columns."""
        row = F.expr(f"index DIV {n_columns}")
        column = F.col("index") % n_columns
        grid = math.ceil(self.n_blocks / n_columns), n_columns
        return _to_block_matrix(
            self.blocks, row, column, (self.height, self.width), grid
        )


def _to_block_matrix(
    blocks_df: DataFrame,
    row: Column,
    column: Column,
    block_shape: tuple[int, int],
    grid: tuple[int, int],
) -> BlockMatrix:
    """Build a ``BlockMatrix`` from the ``matrix`` column, bypassing Python workers."""
    indexed_df = blocks_df.select(
        F.struct(row.alias("row"), column.alias("column")), "matrix"
    )
    matrix_shape = block_shape[0] * grid[0], block_shape[1] * grid[1]
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_df, *block_shape, *matrix_shape),
        *block_shape,
    )


def _get_java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model


def _to_matrix_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array holding one dense, row-major MLlib matrix."""
    arrow_type, (n_rows, n_columns) = to_arrow_type(MatrixUDT.sqlType()), matrix.shape
    fields = {
        "type": [1],
        "numRows": [n_rows],
        "numCols": [n_columns],
        "isTransposed": [True],
    }
    fields["values"] = [matrix.ravel()]
    arrays = [
        pa.array(fields.get(field.name, [None]), field.type) for field in arrow_type
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))


def _block_to_numpy(block: pa.StructScalar) -> np.ndarray:
    shape = block["numRows"].as_py(), block["numCols"].as_py()
    order = "C" if block["isTransposed"].as_py() else "F"
    return block["values"].values.to_numpy().reshape(shape, order=order)
