"""Prepare stored ratings for training: drop incomplete rows and add genres and movie age."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.formulas import sql_name
from halfstar.functions.titles import (
    first_year,
    override_year,
    single_genres,
    strip_year,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import first_per_key
from halfstar.operators.shards import lookup_by_id
from halfstar.settings import YEAR_OVERRIDES

USER_MOVIE_KEY = ("user_id", "movie_id")
REQUIRED_COLUMNS = (*USER_MOVIE_KEY, "rating")
# Columns that ``with_features`` derives from the catalogue and the rating timestamp.
FEATURE_COLUMNS = ("genres", "release_year", "rate_year", "year_diff")


def drop_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user, movie or rating."""
    return ratings.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )


def incomplete(ratings: DataFrame) -> DataFrame:
    """Return the rows that ``drop_incomplete_ratings`` rejects.

    Adds a ``reason`` naming the first required column that is null.
    """
    reasons = (F.when(F.isnull(name), f"missing {name}") for name in REQUIRED_COLUMNS)
    return ratings.withColumn("reason", F.coalesce(*reasons)).filter(
        "reason IS NOT NULL"
    )


def dated(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null timestamp."""
    return ratings.filter("ts IS NOT NULL")


def latest_first_order() -> list[Column]:
    """Return the sort order for stored ratings: latest first, with null timestamps last."""
    return [F.desc_nulls_last("ts"), F.desc("rating_id")]


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings, keeping the latest for each user and movie."""
    return first_per_key(ratings, USER_MOVIE_KEY, latest_first_order())


def with_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each movie's raw ``title`` and ``genres``, or nulls if it is not in the catalogue."""
    joined = lookup(ratings, movies.select("movie_id", "title", "genres"), "movie_id")
    return joined.select(*ratings.columns, "title", "genres")


def parse_titles(
    rows: DataFrame, year_of: Callable[[str], Column] = first_year
) -> DataFrame:
    """Extract the year from ``title`` into ``release_year`` and strip it from the title.

    Pass ``year_of=trailing_year`` to parse titles with several bracketed numbers without overrides.
    """
    return rows.withColumns(
        {"release_year": year_of("title"), "title": strip_year("title")}
    )


def apply_year_overrides(
    rows: DataFrame, overrides: Mapping[int, int] = YEAR_OVERRIDES
) -> DataFrame:
    """Set ``release_year`` for the movies in ``overrides``, even those not in the catalogue."""
    year = override_year(F.col("movie_id"), F.col("release_year"), overrides)
    return rows.withColumn("release_year", year)


def with_rate_year(rows: DataFrame) -> DataFrame:
    """Replace ``ts`` with its UTC year, ``rate_year``."""
    return rows.withColumn("rate_year", utc_year(F.col("ts"))).drop("ts")


def with_year_diff(rows: DataFrame) -> DataFrame:
    """Set ``year_diff``, the movie's age when rated. It is negative before the release year."""
    return rows.withColumn("year_diff", F.col("rate_year") - F.col("release_year"))


def with_movie_age(
    rows: DataFrame, overrides: Mapping[int, int] = YEAR_OVERRIDES
) -> DataFrame:
    """Replace ``ts`` with ``rate_year`` and ``year_diff``. Requires a ``release_year`` column."""
    return with_year_diff(with_rate_year(apply_year_overrides(rows, overrides)))


def clean(
    ratings: DataFrame, movies: DataFrame, overrides: Mapping[int, int] = YEAR_OVERRIDES
) -> DataFrame:
    """Replace ``ts`` with ``title, genres, release_year, rate_year, year_diff``.

    Titles are parsed before the join, so parsing runs once per movie rather than once per rating.
    """
    movie_cols = ("title", "genres", "release_year")
    joined = lookup(
        ratings, parse_titles(movies).select("movie_id", *movie_cols), "movie_id"
    )
    return with_movie_age(joined.select(*ratings.columns, *movie_cols), overrides)


def extract_movie_features(movies: DataFrame) -> DataFrame:
    """Return ``[movie_id, genres, release_year]``, the catalogue columns that models use."""
    return parse_titles(movies).select("movie_id", "genres", "release_year")


def with_features(
    ratings: DataFrame,
    movies: DataFrame,
    overrides: Mapping[int, int] = YEAR_OVERRIDES,
    *,
    reused: bool = True,
) -> DataFrame:
    """Like ``clean``, without the title. ``reused`` makes repeated reads cheap, as for scoring."""
    # Convert first: a year is much smaller than a timestamp if the ratings are shuffled and stored.
    rows = with_rate_year(ratings)
    joined = lookup_by_id(
        rows, extract_movie_features(movies), "movie_id", ratings, reused=reused
    )
    output_cols = dict.fromkeys(
        ["movie_id", *ratings.drop("ts").columns, *FEATURE_COLUMNS]
    )
    return with_year_diff(apply_year_overrides(joined, overrides)).select(
        *map(sql_name, output_cols)
    )


def extract_genre_lists(movies: DataFrame) -> DataFrame:
    """Return ``[movie_id, genre_list]``, with each movie's genres split into an array."""
    return movies.select("movie_id", single_genres("genres").alias("genre_list"))
