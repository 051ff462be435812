"""Approximate statistics from sketches that are built per task and merged without rescanning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.operators.cleaning import dated
from halfstar.operators.partitioning import get_shuffle_partitions
from halfstar.operators.profiles import count_ratings_per_entity

# 2^14 HyperLogLog registers give a standard error of 0.8%.
LOG2_REGISTERS = 14
ACTIVITY_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def build_yearly_sketches(ratings: DataFrame) -> DataFrame:
    """Return ``[rate_year, n_ratings, users, movies]``; the last two are HyperLogLog sketches."""
    return (
        dated(ratings)
        .groupBy(utc_year(F.col("ts")).alias("rate_year"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", LOG2_REGISTERS).alias("users"),
            F.hll_sketch_agg("movie_id", LOG2_REGISTERS).alias("movies"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct users and movies. A year may have several sketches."""
    cumulative_window = Window.orderBy("rate_year")
    yearly_sketches = sketches.groupBy("rate_year").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.hll_union_agg("users").alias("users"),
        F.hll_union_agg("movies").alias("movies"),
    )
    return yearly_sketches.select(
        "rate_year",
        "n_ratings",
        F.hll_sketch_estimate("users").alias("approx_users"),
        F.hll_sketch_estimate("movies").alias("approx_movies"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(cumulative_window)).alias(
            "users_to_date"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("movies").over(cumulative_window)).alias(
            "movies_to_date"
        ),
    )


def estimate_activity_quantiles(
    ratings: DataFrame,
    probabilities: Sequence[float] = ACTIVITY_QUANTILES,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate quantiles of ratings per user and per movie as ``[kind, p, n_entities, approx_n]``."""
    summaries = (
        count_ratings_per_entity(ratings)
        .groupBy("kind")
        .agg(
            F.count("*").alias("n_entities"),
            F.percentile_approx("n", list(probabilities), round(1 / rank_error)).alias(
                "approx_n"
            ),
        )
        .withColumn("p", F.lit(list(probabilities)))
    )
    quantiles = summaries.select(
        "kind", "n_entities", F.inline(F.arrays_zip("p", "approx_n"))
    )
    return quantiles.select("kind", "p", "n_entities", "approx_n")


def find_heavy_hitter_movies(ratings: DataFrame, support: float = 0.002) -> DataFrame:
    """Return the most frequently rated movies as ``[movie_id, approx_n, n_total]``.

    Includes every movie with at least a ``support`` fraction of the rows, and none with under half
    that. A frequent-items sketch that tracks m movies miscounts by at most 3.5/m of the rows. Here
    that is under a quarter of ``support``, so a threshold at three quarters separates the two cases.
    """
    sketch = F.expr(
        f"approx_top_k(movie_id, {round(2 / support)}, {round(16 / support)})"
    )
    # One task merges all sketches, so their number must not grow with the number of input files.
    return (
        ratings.coalesce(get_shuffle_partitions(ratings.sparkSession))
        .agg(sketch.alias("heaviest"), F.count("*").alias("n_total"))
        .select(F.inline("heaviest").alias("movie_id", "approx_n"), "n_total")
        .filter(F.col("approx_n") >= 0.75 * support * F.col("n_total"))
    )
