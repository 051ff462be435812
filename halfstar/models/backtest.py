"""Walk-forward backtesting of the movie and user effects model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.stats import rmse, sum_columns
from halfstar.operators.cleaning import REQUIRED_COLUMNS, dated
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.profiles import aggregate_rating_totals
from halfstar.settings import DEFAULT_LAMBDA
from halfstar.storage.scratch import materialize


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Evaluate each year after the first using a model fitted on all prior years.

    Returns ``[rate_year, n_train, n_scored, n_missing, rmse, rmse_known]``, where ``rmse_known``
    excludes unseen users and movies. All years' models are fitted together by including the scored
    year in each key. User effects are computed only for years in which the user has ratings.
    """
    dated_ratings = dated(ratings).select(
        *REQUIRED_COLUMNS, utc_year(F.col("ts")).alias("rate_year")
    )
    movie_years = materialize(
        aggregate_rating_totals(dated_ratings, "movie_id", "rate_year")
    )
    history = materialize(_history_by_year(movie_years))
    movie_effects = materialize(_movie_effects(movie_years, history, lam))
    user_effects = materialize(_user_effects(dated_ratings, movie_effects, lam))

    scored = lookup(
        dated_ratings, movie_effects, ["movie_id", "rate_year"], counts=movie_years
    )
    join_keys = ["user_id", "rate_year"]
    scored = lookup(
        scored, user_effects, join_keys, counts=count_by_key(dated_ratings, *join_keys)
    )
    prediction = F.col("movie_score") + F.col("b_u")
    metrics = scored.groupBy("rate_year").agg(
        F.count("*").alias("n_scored"),
        F.count_if(prediction.isNull()).alias("n_missing"),
        rmse(F.col("rating") - F.coalesce(prediction, F.lit(0.0))).alias("rmse"),
        rmse(F.col("rating") - prediction).alias("rmse_known"),
    )
    return history.select("rate_year", "n_train").join(metrics, "rate_year")


def _history_by_year(movie_years: DataFrame) -> DataFrame:
    """Return ``[rate_year, n_train, mu]`` over all prior years, with at most one row per year."""
    prior_years = Window.orderBy("rate_year").rowsBetween(Window.unboundedPreceding, -1)
    n_train = F.sum("n").over(prior_years)
    total = F.sum("total").over(prior_years)
    return (
        movie_years.groupBy("rate_year")
        .agg(*sum_columns("n", "total"))
        .select("rate_year", n_train.alias("n_train"), (total / n_train).alias("mu"))
        .filter("n_train IS NOT NULL")
    )


def _explode_later_years(df: DataFrame) -> DataFrame:
    """Explode to one row per later year in ``years``, using that year as the new ``rate_year``."""
    return (
        df.withColumn("later_year", F.explode("years"))
        .filter("later_year > rate_year")
        .drop("years", "rate_year")
        .withColumnRenamed("later_year", "rate_year")
    )


def _movie_effects(movie_years: DataFrame, history: DataFrame, lam: float) -> DataFrame:
    """Return ``[movie_id, rate_year, n, movie_score]``: mu plus the prior years' movie effect."""
    years = [year for (year,) in history.select("rate_year").collect()]
    score = (F.col("total") + lam * F.col("mu")) / (F.col("n") + lam)
    return (
        _explode_later_years(
            movie_years.withColumn("years", F.lit(years).cast("array<int>"))
        )
        .groupBy("movie_id", "rate_year")
        .agg(*sum_columns("n", "total"))
        .join(F.broadcast(history), "rate_year")
        .select("movie_id", "rate_year", "n", score.alias("movie_score"))
    )


def _user_effects(
    ratings: DataFrame, movie_effects: DataFrame, lam: float
) -> DataFrame:
    """Return ``[user_id, rate_year, b_u]`` for each of a user's active years after their first."""
    users = materialize(
        count_by_key(ratings, "user_id", "rate_year")
        .groupBy("user_id")
        .agg(F.sum("n").alias("n"), F.collect_list("rate_year").alias("years"))
    )
    returning_users = users.filter("size(years) > 1").drop("n")
    train = _explode_later_years(
        lookup(ratings, returning_users, "user_id", "inner", counts=users)
    )
    train = lookup(
        train, movie_effects, ["movie_id", "rate_year"], counts=movie_effects
    )
    effect = F.sum(F.col("rating") - F.col("movie_score")) / (F.count("*") + lam)
    return train.groupBy("user_id", "rate_year").agg(effect.alias("b_u"))
