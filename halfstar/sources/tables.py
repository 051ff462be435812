"""The rating service's Parquet tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_RATINGS_SCHEMA = "rating_id long, user_id long, movie_id long, rating double, ts long"
_LINES_SCHEMA = "file_name string, raw_line string"

SCHEMAS = {
    "ratings": _RATINGS_SCHEMA,
    "probe_ratings": _RATINGS_SCHEMA,
    "movies": "movie_id long, title string, genres string",
    "rating_events": (
        "event_id long, user_id long, movie_id long, rating double, ts long, logged_at timestamp"
    ),
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "rating_archives": "archive_name string, zip_bytes binary",
    "year_fixes": "fix_id long, movie_id long, release_year int",
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which is either a Parquet file or a folder of Parquet files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
