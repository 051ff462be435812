"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage, outlives any executor, and has a size that can be checked before
it is broadcast. Scratch folders are removed when their scope ends, or else with the application.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.functions.formulas import sql_name
from halfstar.storage.files import TemporaryFolder

# Readers and writers buffer a whole row group, and by default only check its size after 100 rows.
_BULKY_ROWS = {
    "parquet.block.size": 8 << 20,
    "parquet.block.row.count.limit": 16,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir("file:" + tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch tables created in this context on exit. Write out results before then."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. On exit, restore its previous value or unset it."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete a query's shuffle files as soon as its output table is written."""
    return temporary_setting(spark, _SHUFFLE_CLEANUP, "true")


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), label)
    _scoped_folders.get([]).append(folder)
    return folder


def _write_and_read(
    rows: DataFrame,
    folder: TemporaryFolder,
    partition_by: str | None = None,
    schema: StructType | None = None,
    bulky_rows: bool = False,
) -> DataFrame:
    writer = rows.write.options(**_BULKY_ROWS if bulky_rows else {})
    writer.parquet(folder.path, mode="append", partitionBy=partition_by)
    materialized_df = rows.sparkSession.read.schema(schema or rows.schema).parquet(
        folder.path
    )
    return (
        materialized_df.select(*map(sql_name, rows.columns))
        if partition_by
        else materialized_df
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder and return its path."""
    return _create_temp_folder(spark, label).path


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    schema: StructType | None = None,
    *,
    bulky_rows: bool = False,
) -> DataFrame:
    """Compute ``rows`` once, write them to Parquet, and return a scan of the result.

    Args:
        partition_by: A low-cardinality column to partition by, enabling partition pruning.
        schema: The schema to read back with, if its types differ but are stored the same way.
        bulky_rows: Whether a single row may take megabytes. If so, small row groups are used to
            limit memory usage.
    """
    folder = _create_temp_folder(rows.sparkSession, "table")
    return _write_and_read(rows, folder, partition_by, schema, bulky_rows)


class IterationCheckpoint:
    """A checkpoint for a table that is rewritten each iteration. Only the latest version is kept."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next version and delete the previous one, which becomes unreadable."""
        previous_folder, self._folder = self._folder, _create_temp_folder(
            rows.sparkSession, "step"
        )
        current_df = _write_and_read(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return current_df
