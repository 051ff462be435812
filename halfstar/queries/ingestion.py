"""Queries that ingest ratings and movie catalogues from ZIP archives and delimited text files."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions import text
from halfstar.operators.cleaning import REQUIRED_COLUMNS
from halfstar.plans.export import export_archives
from halfstar.plans.ingest import (
    ingest_archives,
    load_movie_files,
    load_rating_files,
    store_archive_lines,
)
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import stage_archive_files, catalogue, stage_text_files
from halfstar.sources.archive_folders import list_archives
from halfstar.sources.archives import STANDARD_MEMBERS, validate_archives, scan_member
from halfstar.sources.lines import parse_movie_lines, parse_rating_lines, read_lines
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import create_scratch_folder


def archive_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag corrupt or incomplete downloaded archives and count the lines in each archive."""
    return validate_archives(read_table(spark, data_dir, "rating_archives"))


def scan_zip_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered raw lines from each archive's ratings file, if present and readable."""
    archives = list_archives(spark, stage_archive_files(spark, data_dir))
    return scan_member(archives, STANDARD_MEMBERS.ratings)


def archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numbered raw lines from every member of every readable archive."""
    staging_dir = stage_archive_files(spark, data_dir)
    return store_archive_lines(
        spark, staging_dir, create_scratch_folder(spark, "lines")
    ).read("lines")


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid ratings from all archives, joining title and genres from the same archive."""
    staging_dir = stage_archive_files(spark, data_dir)
    return ingest_archives(
        spark, staging_dir, create_scratch_folder(spark, "ingest")
    ).read("ratings")


def archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored ratings to ZIP archives and read them back."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = catalogue(spark, data_dir)
    exported = export_archives(
        ratings, movies, create_scratch_folder(spark, "export")
    ).read("exported")
    return exported.select(
        "archive_name", "raw_line", *REQUIRED_COLUMNS, "ts", "title", "genres"
    )


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored rating lines into typed columns, dropping invalid lines."""
    return parse_rating_lines(read_table(spark, data_dir, "rating_lines")).drop(
        "file_name"
    )


SCAN_RATINGS_SQL = f"WITH {sql.VALID_RATING_LINES} SELECT user_id, movie_id, rating, ts FROM good_lines"


def rating_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source rating file exactly once and return the resulting table."""
    staging_dir = stage_text_files(spark, data_dir, "rating_lines")
    return load_rating_files(
        spark, staging_dir, create_scratch_folder(spark, "load")
    ).read("ratings")


RATING_FILES_LOAD_SQL = f"WITH {sql.VALID_RATING_LINES} SELECT * FROM good_lines"


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source catalogue files and return the records with a valid movie ID."""
    lines = read_lines(spark, stage_text_files(spark, data_dir, "movie_lines"))
    return parse_movie_lines(lines).select("movie_id", "title", "genres").dropna()


SCAN_ITEMS_SQL = f"""
WITH {sql.MOVIE_FIELDS}
SELECT movie_id, title, genres FROM movie_fields WHERE movie_id IS NOT NULL"""


def movie_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every line of the source catalogue files as a typed row without losing any text."""
    staging_dir = stage_text_files(spark, data_dir, "movie_lines")
    return load_movie_files(
        spark, staging_dir, create_scratch_folder(spark, "load")
    ).read("movies")


MOVIE_FILES_LOAD_SQL = f"""
WITH {sql.MOVIE_FIELDS} SELECT file_name, movie_id, title, genres FROM movie_fields"""


def cast_item_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored catalogue line into typed columns, keeping the raw line."""
    return parse_movie_lines(read_table(spark, data_dir, "movie_lines")).drop(
        "file_name"
    )


CAST_ITEM_COLUMNS_SQL = f"""
WITH {sql.MOVIE_FIELDS} SELECT raw_line, movie_id, title, genres FROM movie_fields"""


def split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored catalogue line into exactly three string fields."""
    lines = read_table(spark, data_dir, "movie_lines")
    return lines.select(text.split_fixed("raw_line", 3)).toDF(
        "id_text", "title", "genres"
    )


SPLIT_FIXED_SQL = (
    f"WITH {sql.MOVIE_FIELDS} SELECT id_text, title, genres FROM movie_fields"
)


def replace_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored rating lines to TSV for tools that need a single-character delimiter."""
    lines = read_table(spark, data_dir, "rating_lines")
    return lines.select("file_name", text.replace_delimiter("raw_line").alias("line"))


REPLACE_DELIMITER_SQL = """
SELECT file_name, replace(raw_line, '::', chr(9)) AS line FROM rating_lines"""
