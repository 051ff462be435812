"""Rating statistics and distinct user counts by individual genre and year.

A movie can have several genres, but ratings are never exploded by genre. Counts and means are
pre-aggregated by movie. For distinct users, genres are encoded as bitmasks and combined with a
bitwise OR per user and year.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import pooled_mean, sum_or_zero, sum_columns
from halfstar.operators.cleaning import dated, extract_genre_lists, with_rate_year
from halfstar.operators.joins import lookup
from halfstar.operators.profiles import aggregate_rating_totals
from halfstar.storage.scratch import materialize


def build_genre_year_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``[genre, rate_year, n_ratings, n_users, mean_rating]``, with subtotals.

    A null genre or year marks the total over that dimension. A rating counts under each genre of
    its movie, but only once in the totals over all genres. Rows with a null timestamp are excluded.
    """
    rows = with_rate_year(dated(ratings))
    movie_genres = extract_genre_lists(movies).select(
        "movie_id", F.explode("genre_list").alias("genre")
    )
    movie_genres = materialize(movie_genres)
    return (
        _aggregate_rating_totals(rows, movie_genres)
        .unionByName(
            _count_distinct_users(rows, movie_genres), allowMissingColumns=True
        )
        .groupBy("genre", "rate_year")
        .agg(
            sum_or_zero("n").alias("n_ratings"),
            sum_or_zero("n_users").alias("n_users"),
            pooled_mean().alias("mean_rating"),
        )
    )


def _aggregate_rating_totals(rows: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Return ``[genre, rate_year, n, total]``, with a grand total row even for empty input."""
    movie_years = aggregate_rating_totals(rows, "movie_id", "rate_year")
    sums = sum_columns("n", "total")
    by_genre = movie_years.join(movie_genres, "movie_id").groupingSets(
        [["genre", "rate_year"], ["genre"]], "genre", "rate_year"
    )
    return (
        by_genre.agg(*sums)
        .unionByName(
            movie_years.groupBy("rate_year").agg(*sums), allowMissingColumns=True
        )
        .unionByName(movie_years.agg(*sums), allowMissingColumns=True)
    )


def _count_distinct_users(rows: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Return distinct user counts as ``[genre, rate_year, n_users]``.

    A genre's ``number`` is its index in a bitmask of 64-bit words. Index 0 represents all genres.
    """
    bit_index = F.monotonically_increasing_id() + 1
    genres = materialize(
        movie_genres.select("genre").distinct().withColumn("number", bit_index)
    )
    movie_masks = materialize(
        lookup(movie_genres, genres, "genre")
        .selectExpr("movie_id", "explode(array(0L, number)) AS number")
        .groupBy("movie_id", F.expr("number div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
        .groupBy("movie_id")
        .agg(F.expr("collect_list(struct(word, bits)) AS mask"))
    )

    mask_or_default = "coalesce(mask, array(named_struct('word', 0L, 'bits', 1L)))"
    combined_bits = F.bit_or("bits").alias("bits")
    user_year_masks = (
        lookup(rows, movie_masks, "movie_id")
        .selectExpr("user_id", "rate_year", f"inline({mask_or_default})")
        .groupBy("user_id", "word", "rate_year")
        .agg(combined_bits)
    )
    user_masks = user_year_masks.groupBy("user_id", "word").agg(combined_bits)
    return (
        user_year_masks.unionByName(user_masks, allowMissingColumns=True)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("bit_get(bits, bit) = 1")
        .groupBy("rate_year", F.expr("word * 64 + bit AS number"))
        .agg(F.count("*").alias("n_users"))
        .join(genres, "number", "left")
        .drop("number")
    )
