"""Ingest raw files into typed tables. Invalid lines go to ``quarantine``, so none are dropped."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.ranking import first_per_key
from halfstar.sources.archive_folders import list_archives
from halfstar.sources.archives import (
    STANDARD_MEMBERS,
    MemberPaths,
    select_member_lines,
    unpack_archives,
)
from halfstar.sources.lines import (
    find_invalid_movie_lines,
    find_invalid_rating_lines,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
    stream_lines,
)
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import TableStore

log = logging.getLogger(__name__)


@scratch_scope()
def ingest_archives(
    spark: SparkSession,
    inbox: str,
    output: str,
    members: MemberPaths = STANDARD_MEMBERS,
) -> TableStore:
    """Load a folder of ZIP exports, overwriting ``ratings`` and ``quarantine``.

    Each rating is identified by ``archive_name`` and ``line_no``, and is enriched with the title
    and genres from the movie's first catalogue entry in the same archive.
    """
    store = TableStore(spark, output)
    store.commit(build_archive_tables(list_archives(spark, inbox), members))
    return store


def build_archive_tables(
    archives: DataFrame,
    members: MemberPaths = STANDARD_MEMBERS,
    keep_lines: bool = False,
) -> dict[str, DataFrame]:
    """Parse archives into ``ratings`` and ``quarantine``.

    With ``keep_lines``, both tables include ``raw_line``.
    """
    unpacked = unpack_archives(archives, members)
    lines = unpacked.lines(require_all=True)
    rating_lines, movie_lines = (select_member_lines(lines, path) for path in members)

    join_keys = ["archive_name", "movie_id"]
    valid_movies = parse_movie_lines(movie_lines).filter("movie_id IS NOT NULL")
    catalogues = first_per_key(valid_movies, join_keys, ["line_no"]).select(
        *join_keys, "title", "genres"
    )
    ratings = parse_rating_lines(rating_lines, keep_lines)
    joined = lookup(ratings, materialize(catalogues), join_keys)

    rejected_dfs = [
        find_invalid_rating_lines(rating_lines).withColumn(
            "member", F.lit(members.ratings)
        ),
        find_invalid_movie_lines(movie_lines).withColumn(
            "member", F.lit(members.movies)
        ),
        unpacked.faults.selectExpr("archive_name", "status || ' archive' AS reason"),
    ]
    return {
        "ratings": joined.select(*ratings.columns, "title", "genres"),
        "quarantine": reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), rejected_dfs
        ),
    }


@scratch_scope()
def store_archive_lines(spark: SparkSession, inbox: str, output: str) -> TableStore:
    """Overwrite ``lines`` with the numbered raw lines of every member of a folder's ZIP files.

    Use ``select_member_lines`` to read one member. The table's files are sorted by member, so data
    skipping avoids reading most of the other members.
    """
    lines = unpack_archives(list_archives(spark, inbox)).lines()
    store = TableStore(spark, output)
    store.commit({"lines": lines.sortWithinPartitions("member_name")})
    return store


def filter_unprocessed_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Keep only lines from files that are not yet recorded in the store's ``files`` table."""
    if "files" not in store:
        return lines
    return lookup(lines, store.read("files"), "file_name", "left_anti")


def count_lines_per_file(lines: DataFrame) -> DataFrame:
    """Return the ``[file_name, n_lines]`` rows to append to ``files`` for a batch of lines."""
    return lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))


def build_delivery_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to append to a store for a batch of rating files.

    When they are committed together, a file is loaded if and only if it is recorded in ``files``.
    """
    return {
        "ratings": parse_rating_lines(lines),
        "quarantine": find_invalid_rating_lines(lines),
        "files": count_lines_per_file(lines),
    }


def process_new_files(
    spark: SparkSession,
    inbox: str,
    output: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``process_batch`` with the lines of files that arrived since the last completed run.

    Processing is at-least-once: files from an interrupted run are replayed. Files must be moved
    into the inbox atomically.
    """
    (
        stream_lines(spark, inbox)
        .writeStream.foreachBatch(lambda lines, _: process_batch(lines))
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def load_rating_files(spark: SparkSession, inbox: str, output: str) -> TableStore:
    """Incrementally load new rating files into ``ratings``, ``quarantine`` and ``files``."""
    store = TableStore(spark, output)

    def append_batch(lines: DataFrame) -> None:
        store.commit(
            append=build_delivery_tables(filter_unprocessed_lines(lines, store))
        )

    process_new_files(spark, inbox, output, append_batch)
    if "files" not in store:
        append_batch(read_lines(spark, inbox).limit(0))
    return store


def load_movie_files(spark: SparkSession, inbox: str, output: str) -> TableStore:
    """Overwrite ``movies`` with one row per catalogue line and record the count of invalid ids."""
    store = TableStore(spark, output)
    lines = read_lines(spark, inbox)
    n_without_id = find_invalid_movie_lines(lines).count()
    store.commit(
        {"movies": parse_movie_lines(lines).drop("raw_line")},
        notes={"n_without_id": n_without_id},
    )
    log.info("%d catalogue lines in %s have no valid id", n_without_id, inbox)
    return store
