"""Shared DataFrame and corpus fixtures for the LLM tests."""

import os
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The operators' output and temporary column names, plus two names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row bytes position rank length start end repeats repeats_key fingerprint label score "
    "statistics piece ids shard block dimensions offset sequence_id turn size n salt a.b "
    "query window cell pos pre_token frequency text_hash"
).split() + ["two words"]


@pytest.fixture
def table(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that creates a DataFrame from an arbitrary DDL schema and rows."""

    def make_df(schema: str, rows: list[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return make_df


@pytest.fixture
def documents(table) -> Callable[[list], DataFrame]:
    """Return a factory for document DataFrames, given (id, text) pairs or texts numbered from 0."""

    def make_documents(rows: list) -> DataFrame:
        pairs = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return table("doc_id long, text string", pairs)

    return make_documents


@pytest.fixture
def cluttered() -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds columns whose names may collide with an operator's own."""

    def add_conflicting_columns(df: DataFrame) -> DataFrame:
        names = (name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns)
        return df.select("*", *(F.lit("extra").alias(name) for name in names))

    return add_conflicting_columns


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """Return the shared corpus texts, keyed by document ID."""
    columns = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
