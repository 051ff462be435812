"""Analysis of how ratings change with a movie's age.

All analyses start from ratings pre-aggregated by movie and age. A movie has about one such row per
calendar year, regardless of its rating count, so window partitions by movie stay small.
"""

from collections.abc import Mapping
from math import floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.stats import round_for_ranking, pearson_from_sums, sum_columns
from halfstar.operators.cleaning import (
    parse_titles,
    apply_year_overrides,
    with_rate_year,
    with_year_diff,
)
from halfstar.settings import YEAR_OVERRIDES
from halfstar.storage.scratch import materialize

HISTOGRAM_BINS = 250

# Tolerance, in bin widths, for treating a value just past a bin edge as on the edge.
_EDGE_TOLERANCE = 1e-8


def _aggregate_moments(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.sum(F.col("rating") * F.col("rating")).alias("squares"),
    )


def aggregate_by_movie_age(
    ratings: DataFrame, movies: DataFrame, overrides: Mapping[int, int] = YEAR_OVERRIDES
) -> DataFrame:
    """Return ``[movie_id, year_diff, n, total, squares]``, aggregating before the title join."""
    by_year = _aggregate_moments(with_rate_year(ratings), "movie_id", "rate_year")
    joined = by_year.repartition("movie_id").join(
        parse_titles(movies), "movie_id", "left"
    )
    age_totals = with_year_diff(apply_year_overrides(joined, overrides))
    # A movie without a release year has a null age in every year, so its rows merge into one group.
    return age_totals.groupBy("movie_id", "year_diff").agg(
        *sum_columns("n", "total", "squares")
    )


def aggregate_cleaned_by_movie_age(cleaned: DataFrame) -> DataFrame:
    """Like ``aggregate_by_movie_age``, for ratings that already have a ``year_diff``."""
    return _aggregate_moments(cleaned, "movie_id", "year_diff")


def age_correlations(age_totals: DataFrame) -> DataFrame:
    """Return the Pearson correlation of age and rating as ``[movie_id, n, correlation]``.

    The correlation is null if either variable is constant or unknown.
    """
    # Subtract the movie's minimum age so the sums stay exact even for implausible release years.
    x = F.col("year_diff") - F.min("year_diff").over(Window.partitionBy("movie_id"))
    return (
        age_totals.withColumn("x", x.cast("double"))
        .groupBy("movie_id")
        .agg(
            F.expr("sum(n) AS n_ratings"),
            F.expr("sum(n) FILTER (WHERE x IS NOT NULL) AS n"),
            F.expr("sum(n * x) AS sx"),
            F.expr("sum(total) FILTER (WHERE x IS NOT NULL) AS sy"),
            F.expr("sum(n * x * x) AS sxx"),
            F.expr("sum(squares) FILTER (WHERE x IS NOT NULL) AS syy"),
            F.expr("sum(total * x) AS sxy"),
        )
        .select(
            "movie_id",
            F.col("n_ratings").alias("n"),
            pearson_from_sums().alias("correlation"),
        )
    )


def build_correlation_histogram(
    correlations: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return ``[bin_no, lo, hi, n_movies]`` for about ``bins`` bins, including empty ones.

    Bins are closed on the right and centred on multiples of their width, so 0 is never an edge.
    """
    values = materialize(
        correlations.select(round_for_ranking("correlation").alias("x")).dropna()
    )
    min_value, max_value = values.agg(F.min("x"), F.max("x")).first()
    if min_value == max_value:
        width = 0.0
        origin = min_value or 0.0
        bin_no = F.lit(1)
    else:
        width = (max_value - min_value) / (bins - 1)
        origin = width / 2 + width * floor(
            (min_value - width / 2) / width + _EDGE_TOLERANCE
        )
        bin_no = F.greatest(
            F.ceil((F.col("x") - origin) / width - _EDGE_TOLERANCE), F.lit(1)
        )

    bin_counts = values.groupBy(bin_no.cast("int").alias("bin_no")).agg(
        F.count("*").alias("n_movies")
    )
    all_bins = bin_counts.agg(F.max("bin_no").alias("last")).select(
        F.explode(F.sequence(F.lit(1), "last")).alias("bin_no")
    )
    lo = origin + (F.col("bin_no") - 1) * width
    return (
        all_bins.join(bin_counts, "bin_no", "left")
        .select("bin_no", lo.alias("lo"), (lo + width).alias("hi"), "n_movies")
        .fillna(0, "n_movies")
    )


def summarize_ratings_by_age(age_totals: DataFrame) -> DataFrame:
    """Return ``[year_diff, n_ratings, n_movies, mean_rating, std_error, mean_deviation]``.

    ``mean_deviation`` compares each rating with its own movie's mean. This separates the effect of
    age from survivorship bias: only good old movies still get watched.
    """
    movie_window = Window.partitionBy("movie_id")
    movie_mean = F.sum("total").over(movie_window) / F.sum("n").over(movie_window)
    n = F.sum("n").cast("double")
    total = F.sum("total")
    variance = F.try_divide(
        F.greatest(n * F.sum("squares") - total * total, F.lit(0)), n * (n - 1)
    )
    return (
        age_totals.withColumn("deviation", F.col("total") - F.col("n") * movie_mean)
        .groupBy("year_diff")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_movies"),
            (total / n).alias("mean_rating"),
            F.sqrt(variance / n).alias("std_error"),
            (F.sum("deviation") / n).alias("mean_deviation"),
        )
    )
