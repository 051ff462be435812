"""Data quality reports. These accept all stored rows, including incomplete ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import sum_or_zero
from halfstar.functions.titles import count_bracketed_numbers, first_year, trailing_year
from halfstar.operators.cleaning import (
    USER_MOVIE_KEY,
    REQUIRED_COLUMNS,
    parse_titles,
    with_movie_age,
)
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.profiles import combine_single_rows

# Row-level checks, as SQL failure conditions on a rating joined to its catalogue entry.
ROW_CHECKS = {
    "null_user": "user_id IS NULL",
    "null_movie": "movie_id IS NULL",
    "null_rating": "rating IS NULL",
    "null_ts": "rate_year IS NULL",
    "unlisted_movie": "movie_id IS NOT NULL AND listed IS NULL",
    "no_release_year": "listed AND release_year IS NULL",
    "before_release": "rate_year < release_year",
}


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``[check_name, n_failed, n_rows]`` for issues that would distort joins and models.

    In addition to ``ROW_CHECKS``, counts duplicate rows and duplicate user-movie pairs, excluding
    the first occurrence of each.
    """
    catalogue = parse_titles(movies).select(
        "movie_id", "release_year", F.lit(True).alias("listed")
    )
    rows = with_movie_age(lookup(ratings, catalogue, "movie_id"))
    row_check_counts = rows.agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in ROW_CHECKS.items()
        ),
    )
    n_duplicates = sum_or_zero(F.col("n") - 1)
    check_counts = combine_single_rows(
        row_check_counts,
        count_by_key(ratings, *REQUIRED_COLUMNS, "ts").agg(
            n_duplicates.alias("repeated_row")
        ),
        count_by_key(ratings.dropna(subset=USER_MOVIE_KEY), *USER_MOVIE_KEY).agg(
            n_duplicates.alias("repeated_pair")
        ),
    )
    check_names = [name for name in check_counts.columns if name != "n_rows"]
    failures = check_counts.unpivot("n_rows", check_names, "check_name", "n_failed")
    return failures.select("check_name", "n_failed", "n_rows")


def audit_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the titles with a missing or ambiguous release year, with their rating counts."""
    flagged_titles = movies.select(
        "movie_id",
        "title",
        count_bracketed_numbers("title").alias("n_numbers"),
        first_year("title").alias("first_year"),
        trailing_year("title").alias("trailing_year"),
    ).filter("coalesce(first_year != trailing_year, true)")
    rating_counts = count_by_key(ratings, "movie_id").withColumnRenamed(
        "n", "n_ratings"
    )
    return flagged_titles.join(rating_counts, "movie_id", "left").fillna(0, "n_ratings")
