"""Export stored ratings as ZIP archives in the study's input format."""

import math
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import sum_or_zero
from halfstar.operators.checksums import compute_checksums
from halfstar.operators.cleaning import REQUIRED_COLUMNS
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.plans.ingest import build_archive_tables
from halfstar.sources.archive_folders import list_archives, pack_archives
from halfstar.sources.archives import STANDARD_MEMBERS, MemberPaths
from halfstar.sources.lines import format_movie_lines, format_rating_lines
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import TableStore

# About 150 MB of text, small enough for a single task to compress or decompress.
RATINGS_PER_ARCHIVE = 5_000_000
# A movie that would fill more than this fraction of an archive is salted across several archives.
MOVIE_SHARE = 0.1


@scratch_scope()
def export_archives(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    ratings_per_archive: int = RATINGS_PER_ARCHIVE,
    members: MemberPaths = STANDARD_MEMBERS,
) -> TableStore:
    """Write ratings and their movies as ZIP archives, then read them back to verify completeness.

    ``exported`` contains the ratings as read back, including ``raw_line``. Rows that the format
    can't represent go to ``quarantined_ratings`` and ``quarantined_movies`` with a reason. Each run
    writes a new subfolder, which ``get_archive_folder`` returns only after validation has passed.
    """
    spark = ratings.sparkSession
    subfolder = f"archives/{uuid4().hex[:12]}"
    store = TableStore(spark, output)
    rating_lines = format_rating_lines(ratings)
    movie_lines = format_movie_lines(movies)
    valid_ratings, rejected_ratings = _split_exportable_rows(rating_lines)
    valid_movies, rejected_movies = _split_exportable_rows(movie_lines)

    movie_counts = materialize(count_by_key(valid_ratings, "movie_id"))
    archive_ratings = _with_archive_name(
        valid_ratings, movie_counts, ratings_per_archive
    )
    archive_movie_ids = materialize(
        archive_ratings.select("archive_name", "movie_id").distinct()
    )
    archive_movies = lookup(
        archive_movie_ids,
        valid_movies.select("movie_id", "raw_line"),
        "movie_id",
        "inner",
    )
    member_dfs = (
        lines.select("archive_name", F.lit(path).alias("member_name"), "raw_line")
        for path, lines in zip(members, (archive_ratings, archive_movies))
    )
    pack_archives(
        reduce(DataFrame.union, member_dfs), f"{store.folder}/{subfolder}", members
    )

    archives = list_archives(spark, f"{store.folder}/{subfolder}")
    exported = materialize(
        build_archive_tables(archives, members, keep_lines=True)["ratings"]
    )
    rejected_ratings = materialize(rejected_ratings)
    validate_round_trip(ratings, exported, rejected_ratings)
    store.commit(
        {
            "exported": exported,
            "quarantined_ratings": rejected_ratings,
            "quarantined_movies": lookup(
                rejected_movies, movie_counts, "movie_id", "inner"
            ).drop("n"),
        },
        notes={"export": {"subfolder": subfolder}},
    )
    return store


def get_archive_folder(store: TableStore) -> str:
    """Return the folder that contains only the ZIP files of the store's latest export."""
    return f"{store.folder}/{store.notes['export']['subfolder']}"


def validate_round_trip(
    ratings: DataFrame, exported: DataFrame, left_out: DataFrame
) -> None:
    """Raise unless exported and quarantined rows together match ``ratings``, counting duplicates."""
    tables = (
        df.select(*REQUIRED_COLUMNS, "ts") for df in (ratings, exported, left_out)
    )
    expected, written, quarantined = compute_checksums(*tables)
    if (
        written.n_rows + quarantined.n_rows,
        written.total + quarantined.total,
    ) != expected:
        raise RuntimeError(
            f"The {written.n_rows} rows read back and the {quarantined.n_rows} in quarantine "
            f"are not the {expected.n_rows} ratings"
        )


def _split_exportable_rows(formatted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows with a ``raw_line`` and rejected rows with a ``reason``."""
    is_valid = F.col("reason").isNull()
    return formatted.filter(is_valid).drop("reason"), formatted.filter(~is_valid).drop(
        "raw_line"
    )


def _with_archive_name(
    ratings: DataFrame, movie_counts: DataFrame, ratings_per_archive: int
) -> DataFrame:
    """Hash-partition ratings by movie into balanced archives, so few catalogue lines repeat."""
    n_archives = (
        math.ceil(movie_counts.agg(sum_or_zero("n")).first()[0] / ratings_per_archive)
        or 1
    )
    n_parts = F.ceil(F.col("n") / (MOVIE_SHARE * ratings_per_archive)).alias("n_parts")
    skewed_movies = movie_counts.select("movie_id", n_parts).filter("n_parts > 1")
    salt = F.pmod(F.xxhash64("rating_id"), F.coalesce("n_parts", F.lit(1)))
    archive_index = F.pmod(F.hash("movie_id") + salt, F.lit(n_archives))
    archive_name = F.concat(
        F.lit("ratings-"), archive_index.cast("string"), F.lit(".zip")
    )
    return lookup(ratings, skewed_movies, "movie_id", counts=movie_counts).withColumn(
        "archive_name", archive_name
    )
