"""Model error diagnostics. ``predictions`` is always the output of ``BiasModel.predict``."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.stats import round_for_ranking, hashed_uniform, rmse
from halfstar.models.bias import BiasModel
from halfstar.operators.cleaning import USER_MOVIE_KEY
from halfstar.operators.partitioning import count_by_key, get_shuffle_partitions
from halfstar.operators.ranking import top_k_per_group
from halfstar.storage.scratch import materialize

SUPPORT_BANDS = (1, 10, 100, 1000)
N_RESAMPLES = 256


def _residual() -> Column:
    return F.col("rating") - F.col("prediction")


def errors_by_support(predictions: DataFrame) -> DataFrame:
    """Compute error metrics bucketed by user and movie training counts. Band 0 means unseen."""

    def bucketize(count_col: str) -> Column:
        cases = (
            F.when(F.col(count_col) >= threshold, threshold)
            for threshold in reversed(SUPPORT_BANDS)
        )
        return F.coalesce(*cases, F.lit(0))

    band_cols = bucketize("n_user").alias("user_band"), bucketize("n_movie").alias(
        "movie_band"
    )
    return predictions.groupBy(*band_cols).agg(
        F.count("*").alias("n_scored"),
        F.avg(_residual()).alias("mean_error"),
        F.avg(F.abs(_residual())).alias("mae"),
        rmse(_residual()).alias("rmse"),
    )


def worst_predictions(
    predictions: DataFrame, movies: DataFrame, n: int = 100
) -> DataFrame:
    """Return the ``n`` ratings with the largest absolute error, with ``pos`` and ``title``.

    Rows with an unseen level are excluded.
    """
    sort_order = [round_for_ranking(F.abs(_residual())).desc(), "rating_id"]
    top_errors = (
        predictions.filter("NOT is_missing")
        .orderBy(*sort_order)
        .limit(n)
        .withColumn("pos", F.row_number().over(Window.orderBy(*sort_order)))
    )
    top_errors = materialize(top_errors)
    titles = movies.join(
        F.broadcast(top_errors.select("movie_id")), "movie_id", "left_semi"
    )
    return top_errors.join(F.broadcast(titles), "movie_id", "left").select(
        "pos", "rating_id", "user_id", "movie_id", "title", "rating", "prediction"
    )


def calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings, bucketing predictions to the nearest half star.

    Rows with an unseen level are excluded.
    """
    band = F.floor(2 * round_for_ranking("prediction") + 0.5) / 2
    return (
        predictions.filter("NOT is_missing")
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("n_scored"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("rating").alias("mean_rating"),
            rmse(_residual()).alias("rmse"),
        )
    )


def ranking_quality(model: BiasModel, holdout: DataFrame, k: int = 10) -> DataFrame:
    """Compute DCG and NDCG at ``k`` for users with at least two held-out movies.

    Returns ``[user_id, n_movies, dcg, ndcg]``. A movie's gain is the mean of the user's held-out
    ratings for it.
    """
    gains = holdout.groupBy(*USER_MOVIE_KEY).agg(F.avg("rating").alias("gain"))
    scored_df = materialize(
        model.predict(gains, "skip_effect").select(
            *USER_MOVIE_KEY, "gain", "prediction"
        )
    )

    def compute_dcg(output_col: str, order_by: list[Column | str]) -> DataFrame:
        dcg = F.sum(F.col("gain") / F.log2(F.col("pos") + 1))
        return (
            top_k_per_group(scored_df, ["user_id"], order_by, k)
            .groupBy("user_id")
            .agg(dcg.alias(output_col))
        )

    return (
        count_by_key(scored_df, "user_id")
        .filter("n >= 2")
        .join(
            compute_dcg("dcg", [round_for_ranking("prediction").desc(), "movie_id"]),
            "user_id",
        )
        .join(compute_dcg("ideal", [F.desc("gain")]), "user_id")
        .selectExpr("user_id", "n AS n_movies", "dcg", "least(dcg / ideal, 1D) AS ndcg")
    )


def bootstrap_rmse(
    predictions: DataFrame, n_resamples: int = N_RESAMPLES, seed: int = 1
) -> DataFrame:
    """Compute RMSE with a 95% bootstrap confidence interval.

    Returns ``[n_scored, rmse, std_error, ci_low, ci_high]``.

    Uses the Poisson bootstrap: a row's weight in each resample is derived from a hash of its
    ``rating_id``, so each task resamples its own rows and emits only partial sums.
    Resample 0 gives every row a weight of 1 and yields the exact RMSE.
    """
    is_exact = F.col("resample") == 0
    weight = F.when(is_exact, 1).otherwise(_sample_poisson(F.col("uniform")))
    resamples = (
        predictions.select(
            F.xxhash64(F.lit(seed), "rating_id").alias("row_hash"),
            (_residual() * _residual()).alias("squared"),
        )
        .repartition(get_shuffle_partitions(predictions.sparkSession), "row_hash")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .withColumn("uniform", hashed_uniform("row_hash", "resample"))
        .withColumn("weight", weight)
        .groupBy("resample")
        .agg(F.expr("sum(weight) AS n"), F.expr("sum(weight * squared) AS squared"))
        .withColumn("rmse", F.sqrt(F.try_divide("squared", "n")))
    )
    resampled_rmse = F.when(~is_exact, F.col("rmse"))
    return resamples.agg(
        F.coalesce(F.max(F.when(is_exact, F.col("n"))), F.lit(0)).alias("n_scored"),
        F.max(F.when(is_exact, F.col("rmse"))).alias("rmse"),
        F.stddev_samp(resampled_rmse).alias("std_error"),
        F.percentile(resampled_rmse, 0.025).alias("ci_low"),
        F.percentile(resampled_rmse, 0.975).alias("ci_high"),
    )


def _sample_poisson(uniform: Column, max_count: int = 12) -> Column:
    """Convert a uniform value to a Poisson(1) sample by inverse transform sampling.

    Samples are capped at ``max_count``. The probability mass above the default is about 1e-10.
    """
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(max_count))
    cases = (F.when(uniform < threshold, count) for count, threshold in enumerate(cdf))
    return F.coalesce(*cases, F.lit(max_count))
