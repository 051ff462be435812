"""Queries that join ratings to the catalogue, derive year features and audit both tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_datetime, utc_year
from halfstar.functions.titles import first_year, strip_year
from halfstar.operators.audits import audit_ratings, audit_titles
from halfstar.operators.cleaning import clean, with_catalogue
from halfstar.operators.joins import lookup
from halfstar.operators.merges import apply_year_fixes, get_latest_year_fixes
from halfstar.plans.upkeep import store_clean_ratings
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, cleaned_history, history
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import create_scratch_folder

_CLEANED_CTES = f"{sql.HISTORY}, {sql.features_cte('cleaned', 'history')}"


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete ratings with title, genres, release year and movie age at rating time."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = catalogue(spark, data_dir)
    store = store_clean_ratings(ratings, movies, create_scratch_folder(spark, "clean"))
    return store.read("clean_ratings")


CLEAN_RATINGS_SQL = f"""
WITH {_CLEANED_CTES}
SELECT rating_id, user_id, movie_id, rating, {sql.STRIPPED_TITLE} AS title, genres,
       release_year, rate_year, year_diff
FROM cleaned"""


def join_ratings_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all ratings to the catalogue; title and genres are null for unmatched movies."""
    return with_catalogue(
        read_table(spark, data_dir, "ratings"), catalogue(spark, data_dir)
    )


JOIN_RATINGS_ITEMS_SQL = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id)"


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year from each title, without applying corrections."""
    release_year = first_year("title").alias("release_year")
    return catalogue(spark, data_dir).select("movie_id", "title", release_year)


EXTRACT_RELEASE_YEAR_SQL = (
    f"SELECT movie_id, title, {sql.FIRST_TITLE_YEAR} AS release_year FROM movies"
)


def strip_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the year from each title."""
    return catalogue(spark, data_dir).select(
        "movie_id", strip_year("title").alias("title")
    )


STRIP_TITLE_YEAR_SQL = f"SELECT movie_id, {sql.STRIPPED_TITLE} AS title FROM movies"


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored rating's epoch seconds to a UTC timestamp."""
    rated_at = utc_datetime(F.col("ts")).alias("rated_at")
    return read_table(spark, data_dir, "ratings").select("rating_id", "ts", rated_at)


EPOCH_TO_TIMESTAMP_SQL = """
SELECT rating_id, ts, make_timestamp(ts * 1000000) AS rated_at FROM ratings"""


def rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC year of each stored rating."""
    rate_year = utc_year(F.col("ts")).alias("rate_year")
    return read_table(spark, data_dir, "ratings").select("rating_id", rate_year)


RATING_YEAR_SQL = f"SELECT rating_id, {sql.RATE_YEAR} AS rate_year FROM ratings"


def derive_year_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie's age at rating time from the year in its title, without overrides."""
    uncorrected = clean(
        history(spark, data_dir), catalogue(spark, data_dir), overrides={}
    )
    return uncorrected.select("rating_id", "release_year", "rate_year", "year_diff")


DERIVE_YEAR_DIFF_SQL = f"""
WITH {_CLEANED_CTES}
SELECT rating_id, {sql.FIRST_TITLE_YEAR} AS release_year, rate_year,
       rate_year - {sql.FIRST_TITLE_YEAR} AS year_diff
FROM cleaned"""


def drop_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the model input columns; movie age is the only remaining time feature."""
    return cleaned_history(spark, data_dir).drop("title", "release_year", "rate_year")


DROP_TIMESTAMP_SQL = f"""
WITH {_CLEANED_CTES} SELECT rating_id, user_id, movie_id, rating, genres, year_diff FROM cleaned"""


def filter_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of movies whose release year was manually corrected."""
    ratings = history(spark, data_dir)
    latest_fixes = get_latest_year_fixes(read_table(spark, data_dir, "year_fixes"))
    return lookup(ratings, latest_fixes, "movie_id", "left_semi").select(
        ratings.columns
    )


FILTER_ITEM_SQL = f"""
WITH {sql.HISTORY}
SELECT * FROM history
WHERE movie_id IN (SELECT movie_id FROM year_fixes WHERE release_year IS NOT NULL)"""


def override_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release year and movie age per rating, after the default override and manual fixes."""
    fixes = read_table(spark, data_dir, "year_fixes")
    return apply_year_fixes(cleaned_history(spark, data_dir), fixes).select(
        "rating_id", "movie_id", "release_year", "year_diff"
    )


OVERRIDE_RELEASE_YEAR_SQL = f"""
WITH {_CLEANED_CTES}, {sql.LATEST_YEAR_FIXES}
SELECT rating_id, movie_id, coalesce(new_year, release_year) AS release_year,
       rate_year - coalesce(new_year, cleaned.release_year) AS year_diff
FROM cleaned LEFT JOIN latest_fixes USING (movie_id)"""


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ratings that fail each of nine data quality checks."""
    return audit_ratings(
        read_table(spark, data_dir, "ratings"), catalogue(spark, data_dir)
    )


RATINGS_QUALITY_AUDIT_SQL = f"""
WITH {sql.features_cte("joined", "ratings")},
numbered AS (
    SELECT *, movie_id IN (SELECT movie_id FROM movies) AS listed,
           row_number() OVER (PARTITION BY user_id, movie_id, rating, ts) AS row_no,
           row_number() OVER (PARTITION BY user_id, movie_id) AS pair_no
    FROM joined),
failures AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (movie_id IS NULL) AS null_movie,
           count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (ts IS NULL) AS null_ts,
           count(movie_id) FILTER (NOT listed) AS unlisted_movie,
           count(*) FILTER (listed AND release_year IS NULL) AS no_release_year,
           count(*) FILTER (year_diff < 0) AS before_release,
           count(*) FILTER (row_no > 1) AS repeated_row,
           count(user_id) FILTER (pair_no > 1 AND movie_id IS NOT NULL) AS repeated_pair
    FROM numbered)
SELECT check_name, n_failed, n_rows
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE n_rows) INTO NAME check_name VALUE n_failed)"""


def title_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with a missing or ambiguous year, for manual correction."""
    return audit_titles(
        catalogue(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


TITLE_YEAR_AUDIT_SQL = rf"""
SELECT movie_id, title,
       CAST(coalesce(len(regexp_extract_all(title, '\([0-9]{{1,9}}\)')), 0) AS INT) AS n_numbers,
       {sql.FIRST_TITLE_YEAR} AS first_year,
       TRY_CAST(regexp_extract(title, '\(([0-9]{{4}})\)[[:space:]]*$', 1) AS INT) AS trailing_year,
       (SELECT count(*) FROM ratings WHERE ratings.movie_id = movies.movie_id) AS n_ratings
FROM movies WHERE first_year IS NULL OR trailing_year IS NULL OR first_year != trailing_year"""
