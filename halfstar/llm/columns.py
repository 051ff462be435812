"""Shared operator helpers for vectorised text UDFs and for joining results back to their input."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.formulas import unique_column_name
from halfstar.llm.arrays import block_slices

BLOCK_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group texts into blocks to bound memory use, without splitting any individual text."""
    return block_slices(pc.binary_length(texts).to_numpy(), block_bytes)


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to blocks of sanitized text in an Arrow UDF, giving one value per text."""

    @F.arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in text_blocks(texts, block_bytes):
                yield kernel(texts[block])

    return apply_kernel(sanitize_text(text))


def document_key() -> Column:
    """Build a join key from the document id and text hash, so ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def attach(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` by left-joining ``lookup_df``, whose columns are a unique key and a value.

    Unmatched rows get null.
    """
    key_col = unique_column_name(df, f"{output_col}_key")
    value_col = unique_column_name(df, f"{output_col}_value")
    joined_df = df.join(
        lookup_df.toDF(key_col, value_col), join_key == F.col(key_col), "left"
    )
    return joined_df.withColumn(output_col, F.col(value_col)).drop(key_col, value_col)
