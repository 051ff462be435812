"""Read and write folders of archive files on executors, using PyArrow for byte-range access.

Archives are represented as ``[archive_name, uri]`` if executors can open them directly, and as
``[archive_name, zip_bytes]`` if they come from a table or a file system that only Hadoop supports.
"""

import hashlib
import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.text import percent_decode
from halfstar.operators.partitioning import get_shuffle_partitions
from halfstar.storage import files
from halfstar.storage.scratch import materialize, scratch_scope

# Maps Hadoop URI schemes to their PyArrow equivalents.
PYARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
LONGEST_FILE_NAME = 255
# Subfolder for the table that maps renamed archives to their original names.
NAMES_FOLDER = "original-names"

_NAMES_SCHEMA = "file_name string, archive_name string"
# Names that allow path traversal, that Hadoop can't parse, or that Spark treats as hidden files.
_UNFIT_NAME = re.compile(r"\A(?:[._]|\Z)|[/:\\\x00-\x1f]|\._COPYING_\Z")


class StorageError(Exception):
    """A storage read failed. This doesn't imply a corrupt archive, so the task must fail."""


class _StorageFile:
    """File wrapper that raises ``StorageError`` to distinguish I/O errors from corrupt archives."""

    def __init__(self, file: BinaryIO) -> None:
        self._read = file.read
        self.seek = file.seek
        self.tell = file.tell
        self.seekable = file.seekable

    def read(self, size: int = -1) -> bytes:
        try:
            return self._read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(str(error)) from error


class ArchiveFileSystem:
    """Per-task access to archive files, caching one file system connection per folder."""

    def __init__(self) -> None:
        self._locate = cache(_locate)

    @contextmanager
    def open(self, archive: str | bytes | None) -> Iterator[BinaryIO]:
        """Open a ``uri`` or ``zip_bytes`` value as a seekable file. Open errors fail the task."""
        if not isinstance(archive, str):
            yield io.BytesIO(archive or b"")
            return
        folder_uri, _, file_name = archive.rpartition("/")
        file_system, folder = self._locate(folder_uri)
        with file_system.open_input_file(f"{folder}/{unquote(file_name)}") as file:
            yield _StorageFile(file)

    @contextmanager
    def create(self, folder_uri: str, file_name: str) -> Iterator[BinaryIO]:
        """Create a file atomically, so task retries never expose a partial write."""
        file_system, folder = self._locate(folder_uri)
        temp_path = f"{folder}/.{uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            yield file
        file_system.move(temp_path, f"{folder}/{file_name}")


def _locate(folder_uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = folder_uri.partition(":")
    return FileSystem.from_uri(
        f"{PYARROW_SCHEMES[scheme]}:{quote(location, safe='/:@%')}"
    )


def _is_pyarrow_supported(spark: SparkSession, folder: str) -> bool:
    return files.qualify_path(spark, folder).partition(":")[0] in PYARROW_SCHEMES


def prepare_output_uri(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its URI for use with ``ArchiveFileSystem.create``."""
    if not _is_pyarrow_supported(spark, folder):
        raise ValueError(
            f"Archives can be written to {list(PYARROW_SCHEMES)}, not to {folder}"
        )
    files.make_folder(spark, folder)
    return quote(files.qualify_path(spark, folder), safe="/:@")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in a folder as an archive, restoring the original names of renamed files.

    File size is unlimited unless PyArrow doesn't support the file system. In that case Spark loads
    each file as a single binary value, which is limited to 2 GB.
    """
    listing = files.list_files(spark, folder).repartition(get_shuffle_partitions(spark))
    archives = listing.withColumn(
        "file_name", percent_decode(F.substring_index("uri", "/", -1))
    )
    source_col = "uri" if _is_pyarrow_supported(spark, folder) else "zip_bytes"
    if source_col == "zip_bytes":
        scan = spark.read.format("binaryFile").load(folder)
        encoded_name = F.col("_metadata.file_name")
        contents = scan.select(percent_decode(encoded_name), "content").toDF(
            "file_name", source_col
        )
        # The binaryFile scan skips empty files, but empty downloads must still be reported.
        empty_files = archives.select("file_name").join(
            contents.select("file_name"), "file_name", "anti"
        )
        archives = contents.unionByName(empty_files, allowMissingColumns=True)

    if not files.exists(spark, f"{folder}/{NAMES_FOLDER}"):
        return archives.select(F.col("file_name").alias("archive_name"), source_col)
    name_mapping = (
        spark.read.schema(_NAMES_SCHEMA).parquet(f"{folder}/{NAMES_FOLDER}").distinct()
    )
    joined = archives.join(name_mapping, "file_name", "left")
    return joined.select(
        F.coalesce("archive_name", "file_name").alias("archive_name"), source_col
    )


@scratch_scope()
def write_archives(archives: DataFrame, folder: str) -> None:
    """Write each ``[archive_name, zip_bytes]`` row to a file in ``folder``, on the executors.

    An archive whose name isn't a valid, non-hidden file name is written under a hash of that name.
    ``list_archives`` restores the original name.
    """
    uri = prepare_output_uri(archives.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive_fs = ArchiveFileSystem()
        for batch in batches:
            file_names = list(map(_file_name, batch["archive_name"].to_pylist()))
            for file_name, zip_bytes in zip(file_names, batch["zip_bytes"]):
                with archive_fs.create(uri, file_name) as file:
                    file.write(zip_bytes.as_py() or b"")
            names = batch["archive_name"]
            yield pa.record_batch(
                {"file": pa.array(file_names, names.type), "archive": names}
            )

    written = archives.select("archive_name", "zip_bytes").mapInArrow(
        write_partition, _NAMES_SCHEMA
    )
    renamed = materialize(written.filter("file_name != archive_name"))
    if not renamed.isEmpty():
        renamed.write.parquet(f"{folder}/{NAMES_FOLDER}", mode="append")


def pack_archives(lines: DataFrame, folder: str, members: Sequence[str] = ()) -> None:
    """Write ``[archive_name, member_name, raw_line]`` rows to a folder as deflated ZIP files.

    Lines are partitioned by archive and streamed to the file, so an archive may be far larger than
    task memory. Every archive contains all of ``members``, even if they are empty. Archive names
    must be plain file names. The output is deterministic: the same lines produce the same bytes.
    """
    spark = lines.sparkSession
    key_cols = ["archive_name", "member_name"]
    uri = prepare_output_uri(spark, folder)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive_fs = ArchiveFileSystem()
        for name, archive_chunks in groupby(
            _join_lines_by_member(batches), itemgetter(0)
        ):
            if _file_name(name) != name:
                raise ValueError(f"{name!r} is not a plain file name")
            with archive_fs.create(uri, name) as file, zipfile.ZipFile(
                file, "w"
            ) as archive:
                for member_name, member_chunks in groupby(
                    archive_chunks, itemgetter(1)
                ):
                    _write_member(
                        archive, member_name, map(itemgetter(2), member_chunks)
                    )
                for member_name in sorted(set(members) - set(archive.namelist())):
                    _write_member(archive, member_name, [])
        return iter(())

    line_bytes = F.concat("raw_line", F.lit("\n")).cast("binary").alias("line")
    partitioned = lines.select(*key_cols, line_bytes).repartition(
        get_shuffle_partitions(spark), "archive_name"
    )
    partitioned.sortWithinPartitions(*key_cols, "line").mapInArrow(
        pack_partition, "archive_name string"
    ).collect()


def _join_lines_by_member(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, str, pa.Buffer]]:
    """Concatenate sorted lines into one buffer per archive, member and batch."""
    for batch in batches:
        by_member = pa.table(batch).group_by(
            ["archive_name", "member_name"], use_threads=False
        )
        grouped = by_member.aggregate([("line", "list")])
        grouped = grouped.sort_by(
            [("archive_name", "ascending"), ("member_name", "ascending")]
        )
        chunks = pc.binary_join(
            grouped["line_list"], pa.scalar(b"", batch["line"].type)
        )
        for name, member_name, chunk in zip(
            grouped["archive_name"], grouped["member_name"], chunks
        ):
            yield name.as_py(), member_name.as_py(), chunk.as_buffer()


def _write_member(
    archive: zipfile.ZipFile, member_name: str, chunks: Iterable[pa.Buffer]
) -> None:
    entry = zipfile.ZipInfo(member_name)
    entry.compress_type = zipfile.ZIP_DEFLATED
    with archive.open(entry, "w", force_zip64=True) as member:
        member.writelines(chunks)


def _file_name(name: str) -> str:
    is_invalid = _UNFIT_NAME.search(name) or len(name.encode()) > LONGEST_FILE_NAME
    if is_invalid or name == NAMES_FOLDER or name.endswith(".renamed"):
        return f"{hashlib.sha256(name.encode()).hexdigest()}.renamed"
    return name
