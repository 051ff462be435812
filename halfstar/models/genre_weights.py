"""Estimate each genre's contribution to a rating with a joint ridge regression over all genres."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import sum_columns
from halfstar.models.solver import conjugate_gradient
from halfstar.operators.cleaning import extract_genre_lists
from halfstar.operators.joins import repeated_lookups
from halfstar.operators.profiles import compute_global_mean, aggregate_rating_totals
from halfstar.session import create_small_dataframe
from halfstar.settings import DEFAULT_LAMBDA
from halfstar.storage.scratch import materialize

TOLERANCE = 1e-9
# Number of genres in the initial estimate. The driver collects a matrix of at most this size squared.
N_COMMON_GENRES = 128


def fit_genre_weights(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Fit a weight per genre and return ``[genre, n_ratings, weight, expected_rating]``.

    Ratings are first aggregated by genre combination, which is lossless for this regression. The
    normal equations stay distributed and are solved iteratively, regardless of the number of
    genres. The solver is warm-started from the solution for the most common genres, so it has
    little work to do unless there are additional genres.
    """
    combinations = materialize(
        aggregate_rating_totals(ratings, "movie_id")
        .join(extract_genre_lists(movies), "movie_id", "left")
        .groupBy(F.sort_array("genre_list").alias("genre_list"))
        .agg(*sum_columns("n", "total"))
    )
    mu = F.lit(compute_global_mean(combinations)).cast("double")
    exploded_genres = combinations.selectExpr(
        "genre_list", "n AS size", "total", "explode(genre_list) AS genre"
    )
    system = materialize(
        exploded_genres.groupBy("genre").agg(
            F.count("*").alias("n"),
            F.sum("size").alias("n_ratings"),
            F.sum(F.col("total") - F.col("size") * mu).alias("rhs"),
            (F.sum("size") + lam).alias("scale"),
        )
    )

    def multiply(vectors: DataFrame) -> DataFrame:
        fitted = (
            join_to_genres(vectors.select("genre", "n", "p"), "genre")
            .groupBy("genre_list")
            .agg(F.sum(F.col("size") * F.col("p")).alias("term"))
            .select(F.explode("genre_list").alias("genre"), "term")
        )
        penalty = vectors.select("genre", (lam * F.col("p")).alias("term"))
        return (
            fitted.unionByName(penalty)
            .groupBy("genre")
            .agg(F.sum("term").alias("product"))
        )

    # This bound holds because every eigenvalue of the matrix is at least lam.
    error_bound = F.sqrt(F.sum(F.col("residual") * F.col("residual"))) / lam
    with repeated_lookups(exploded_genres) as join_to_genres:
        initial = system.join(
            F.broadcast(_estimate_initial_weights(system, exploded_genres, lam)),
            "genre",
            "left",
        )
        initial = initial.fillna({"guess": 0.0})
        initial_product = multiply(initial.withColumnRenamed("guess", "p"))
        residual_system = initial.join(initial_product, "genre").withColumn(
            "rhs", F.expr("rhs - product")
        )
        residual_system = materialize(residual_system.drop("product"))
        solution = conjugate_gradient(
            residual_system, "genre", multiply, error_bound, TOLERANCE
        )
    weight = F.col("guess") + F.col("x")
    return solution.select(
        "genre",
        "n_ratings",
        weight.alias("weight"),
        (mu + weight).alias("expected_rating"),
    )


def _estimate_initial_weights(
    system: DataFrame, exploded_genres: DataFrame, lam: float
) -> DataFrame:
    """Return ``[genre, guess]`` for the most common genres, with all other weights fixed at 0."""
    spark = system.sparkSession
    top_rows = (
        system.orderBy(F.desc("n_ratings"), "genre").limit(N_COMMON_GENRES).collect()
    )
    genres = [row.genre for row in top_rows]
    genre_indices = create_small_dataframe(
        spark, list(enumerate(genres)), "place int, genre string"
    )
    cooccurrences = (
        exploded_genres.join(F.broadcast(genre_indices), "genre")
        .groupBy("genre_list", "size")
        .agg(F.collect_list("place").alias("places"))
        .withColumn("one", F.explode("places"))
        .withColumn("other", F.explode("places"))
        .groupBy("one", "other")
        .sum("size")
    )
    matrix = lam * np.eye(len(genres))
    for i, j, n_ratings in cooccurrences.collect():
        matrix[i, j] += n_ratings
    weights = np.linalg.solve(matrix, np.array([row.rhs for row in top_rows])).tolist()
    return create_small_dataframe(
        spark, list(zip(genres, weights)), "genre string, guess double"
    )
