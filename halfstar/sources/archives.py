"""Read ZIP exports, each containing a ratings file and its own movie catalogue.

Reading has three stages, each with its own unit of parallelism:

1. Per archive: splits are planned from the central directory (``zip_pieces``).
2. Per split: a task streams a member, or a byte range of an uncompressed one, and emits blocks.
3. Per block: the JVM splits the text into lines and parses them.

A single split can't determine its line offset or verify its member's checksum. Each split therefore
emits a summary row with its line count and partial checksum, and window functions over those few
rows resolve both.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import get_shuffle_partitions
from halfstar.sources.archive_folders import ArchiveFileSystem
from halfstar.sources.zip_pieces import (
    ZIP_READ_ERRORS,
    MemberSplit,
    SplitReader,
    plan_splits,
)
from halfstar.storage.scratch import materialize

RANGE_BYTES = 32 << 20
BLOCK_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
ROW_BYTES = 1024

# Each plan row is either a split or the error status of an archive.
_PLAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["archive_name", "uri", "status", "member_name"], pa.string()),
        **dict.fromkeys(MemberSplit._fields[1:], pa.int64()),
    }
)
# Each output row is an error status, a text block from a split, or a split summary.
_READ_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["archive_name", "status", "member_name", "text"], pa.string()),
        **dict.fromkeys(["start", "first_line", "n_lines", "checksum"], pa.int64()),
    }
)
_MEMBER = ("archive_name", "member_name")

RowGenerator = Callable[[Iterable[pa.RecordBatch]], Iterator[dict]]


class MemberPaths(NamedTuple):
    """The paths of the two data files inside an archive."""

    ratings: str = "export/ratings.dat"
    movies: str = "export/movies.dat"


STANDARD_MEMBERS = MemberPaths()


class UnpackResult(NamedTuple):
    """Extracted text ``blocks``, and per-archive ``faults`` as ``[archive_name, status]``.

    The status is ``unreadable``, or ``incomplete`` if a requested member is missing.
    """

    blocks: DataFrame
    faults: DataFrame

    def lines(self, require_all: bool = False) -> DataFrame:
        """Return ``[archive_name, member_name, line_no, raw_line]``, numbered from 1 per member.

        Unreadable archives are excluded entirely, even if only their last bytes are corrupt. With
        ``require_all``, incomplete archives are excluded too.
        """
        faults = (
            self.faults if require_all else self.faults.where("status = 'unreadable'")
        )
        valid_df = lookup(
            self.blocks, faults.select("archive_name"), "archive_name", "left_anti"
        )
        lines = F.posexplode(F.split("text", "\n")).alias("offset", "raw_line")
        return valid_df.select(*_MEMBER, "first_line", lines).selectExpr(
            *_MEMBER, "first_line + offset AS line_no", "raw_line"
        )


def read_splits(
    archives: DataFrame, paths: Collection[str] | None = None, with_text: bool = True
) -> DataFrame:
    """Read the requested members as text blocks, split summaries and archive error statuses.

    An archive passed as ``zip_bytes`` is already loaded in one task, which reads all its splits.
    """

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs = ArchiveFileSystem()
        for name, uri in _iter_pairs(batches):
            with fs.open(uri) as source:
                yield from (
                    {**row, "uri": uri}
                    for row in _plan_archive_splits(name, source, paths)
                )

    def read_planned(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs = ArchiveFileSystem()
        rows = (row for batch in batches for row in batch.to_pylist())
        for uri, plan_rows in groupby(rows, lambda row: row["uri"]):
            with fs.open(uri) as source:
                yield from _read(source, plan_rows, with_text)

    def plan_and_read(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for name, data in _iter_pairs(batches):
            with ArchiveFileSystem().open(data) as source:
                yield from _read(
                    source, _plan_archive_splits(name, source, paths), with_text
                )

    if "uri" not in archives.columns:
        return _map_partitions(
            archives.select("archive_name", "zip_bytes"), plan_and_read, _READ_SCHEMA
        )
    splits = _map_partitions(archives.select("archive_name", "uri"), plan, _PLAN_SCHEMA)
    # Set the partition count explicitly, because the plan is tiny relative to the work it describes.
    repartitioned = splits.repartition(
        get_shuffle_partitions(archives.sparkSession), *_MEMBER, "start"
    )
    return _map_partitions(repartitioned, read_planned, _READ_SCHEMA)


def validate_archives(
    archives: DataFrame, members: MemberPaths = STANDARD_MEMBERS
) -> DataFrame:
    """Return ``[archive_name, status, n_rating_lines, n_movie_lines]`` without ingesting any data.

    ``status`` is ``ok``, ``incomplete`` if a data member is missing, or ``unreadable``.
    """
    status = F.coalesce(F.max("status"), F.lit("ok"))
    counts = (
        F.sum(F.when(F.col("member_name") == path, F.col("n_lines")))
        for path in members
    )
    n_ratings, n_movies = (F.when(status != "unreadable", count) for count in counts)
    summaries = _verify_checksums(read_splits(archives, members, with_text=False))
    return summaries.groupBy("archive_name").agg(
        status.alias("status"),
        n_ratings.alias("n_rating_lines"),
        n_movies.alias("n_movie_lines"),
    )


def unpack_archives(
    archives: DataFrame, paths: Collection[str] | None = None
) -> UnpackResult:
    """Extract the members with the given full paths, or all members, into a scratch table.

    If an archive has duplicate entries for a path, the last one is used.
    """
    split_keys = [*_MEMBER, "start"]
    extracted = materialize(
        read_splits(archives, paths).repartition(*split_keys, "first_line")
    )

    offset_window = Window.partitionBy(*_MEMBER).orderBy("start")
    severity_window = Window.partitionBy("archive_name").orderBy(F.desc("status"))
    split_metadata = materialize(
        _verify_checksums(extracted.where("first_line IS NULL").drop("text"))
        .withColumn(
            "lines_before", F.sum("n_lines").over(offset_window) - F.col("n_lines")
        )
        .withColumn(
            "status", F.when(F.row_number().over(severity_window) == 1, F.col("status"))
        )
        .where("status IS NOT NULL OR lines_before > 0")
        .select(*split_keys, "status", "lines_before")
    )
    line_offsets = split_metadata.where("lines_before > 0").drop("status")
    blocks = lookup(
        extracted.where("first_line IS NOT NULL"), line_offsets, split_keys
    ).selectExpr(
        *_MEMBER, "first_line + coalesce(lines_before, 0) AS first_line", "text"
    )
    return UnpackResult(
        blocks,
        split_metadata.where("status IS NOT NULL").select("archive_name", "status"),
    )


def select_member_lines(lines: DataFrame, path: str) -> DataFrame:
    """Filter extracted lines to one member, returning ``[archive_name, line_no, raw_line]``."""
    return lines.where(F.col("member_name") == path).drop("member_name")


def scan_member(archives: DataFrame, path: str) -> DataFrame:
    """Read one member's lines from every archive that contains it. No other member is read."""
    return select_member_lines(unpack_archives(archives, [path]).lines(), path)


def _verify_checksums(summaries: DataFrame) -> DataFrame:
    """Mark all splits of a member as ``unreadable`` if the member fails its checksum."""
    is_corrupt = F.bit_xor("checksum").over(Window.partitionBy(*_MEMBER)) != 0
    status = F.when(is_corrupt, "unreadable").otherwise(F.col("status"))
    return summaries.repartition("archive_name").withColumn("status", status)


def _plan_archive_splits(
    name: str, source: BinaryIO, paths: Collection[str] | None
) -> list[dict]:
    try:
        splits = plan_splits(source, paths, RANGE_BYTES)
    except ZIP_READ_ERRORS:
        return [{"archive_name": name, "status": "unreadable"}]
    rows = [
        {"archive_name": name, "status": None, **split._asdict()} for split in splits
    ]
    if set(paths or ()) - {split.member_name for split in splits}:
        rows.append({"archive_name": name, "status": "incomplete"})
    return rows


def _read(
    source: BinaryIO, plan_rows: Iterable[dict], with_text: bool
) -> Iterator[dict]:
    for row in plan_rows:
        if row["status"]:
            yield row
            continue
        reader = SplitReader(source, MemberSplit(*map(row.get, MemberSplit._fields)))
        try:
            for first_line, block in reader.blocks(BLOCK_BYTES):
                if with_text:
                    yield {
                        **row,
                        "first_line": first_line,
                        "text": block.decode(errors="replace"),
                    }
            yield {
                **row,
                "n_lines": reader.n_lines,
                "checksum": reader.checksum_share(),
            }
        except ZIP_READ_ERRORS:
            yield {**row, "status": "unreadable"}


def _iter_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from (
            (name.as_py(), value.as_py()) for name, value in zip(*batch.columns)
        )


def _map_partitions(
    table: DataFrame, generate_rows: RowGenerator, schema: pa.Schema
) -> DataFrame:
    """Apply ``generate_rows`` to each partition, emitting Arrow batches of bounded size."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in generate_rows(batches):
            rows.append(row)
            buffered_bytes += ROW_BYTES + len(row.get("text", ""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return table.mapInArrow(generate_batches, from_arrow_schema(schema))
