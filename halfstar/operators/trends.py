"""Time-series aggregations of ratings. Rows without a timestamp are excluded.

All windows run over daily, weekly or yearly aggregates, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date, utc_week_start, utc_year
from halfstar.functions.stats import pooled_mean
from halfstar.operators.cleaning import REQUIRED_COLUMNS, dated
from halfstar.operators.profiles import aggregate_rating_totals
from halfstar.operators.ranking import with_prior_totals


def aggregate_by_week(ratings: DataFrame, trailing_weeks: int = 52) -> DataFrame:
    """Return ``[week_start, n_ratings, mean_rating, trailing_mean]`` per week.

    Weeks without ratings still count towards the trailing window.
    """
    with_week = dated(ratings).withColumn("week_start", utc_week_start(F.col("ts")))
    trailing_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(
        -7 * (trailing_weeks - 1), 0
    )
    return aggregate_rating_totals(with_week, "week_start").select(
        "week_start",
        F.col("n").alias("n_ratings"),
        (F.col("total") / F.col("n")).alias("mean_rating"),
        (F.sum("total").over(trailing_window) / F.sum("n").over(trailing_window)).alias(
            "trailing_mean"
        ),
    )


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Aggregate activity by ``cohort_year`` (year of a user's first rating) and ``years_since``."""
    with_year = dated(ratings).withColumn("rate_year", utc_year(F.col("ts")))
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_year"))
    return (
        aggregate_rating_totals(with_year, "user_id", "rate_year")
        .withColumn(
            "cohort_year", F.min("rate_year").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_year",
            (F.col("rate_year") - F.col("cohort_year")).alias("years_since"),
        )
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n").alias("n_ratings"),
            pooled_mean().alias("mean_rating"),
        )
        .withColumn("retained_share", F.col("n_users") / cohort_size)
    )


def detect_burst_days(
    ratings: DataFrame, min_ratings: int = 10, factor: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days when a movie's rating count exceeds ``factor`` times its trailing daily average."""
    with_day = dated(ratings).withColumn("rate_day", utc_date(F.col("ts")))
    prior_window = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("rate_day"))
        .rangeBetween(-prior_days, -1)
    )
    n_prior = F.sum("n").over(prior_window)
    return (
        aggregate_rating_totals(with_day, "movie_id", "rate_day")
        .select(
            "movie_id",
            "rate_day",
            F.col("n").alias("n_ratings"),
            (F.col("total") / F.col("n")).alias("mean_rating"),
            F.coalesce(n_prior, F.lit(0)).alias("n_prior"),
            (F.sum("total").over(prior_window) / n_prior).alias("prior_mean"),
        )
        .filter(F.col("n_ratings") >= min_ratings)
        .filter(F.col("n_ratings") * prior_days > F.col("n_prior") * factor)
    )


def build_point_in_time_features(ratings: DataFrame) -> DataFrame:
    """Compute ``[rating_id, movie_n, movie_mean, user_n, user_mean]`` from earlier ratings.

    Only strictly earlier ratings are used, so no future data leaks into the features.
    """
    features = dated(ratings).select("rating_id", *REQUIRED_COLUMNS, "ts")
    for entity, key in (("movie", "movie_id"), ("user", "user_id")):
        measures = {f"{entity}_n": F.lit(1), f"{entity}_total": F.col("rating")}
        features = with_prior_totals(features, key, "ts", measures).drop(key)
    return features.selectExpr(
        "rating_id",
        "movie_n",
        "try_divide(movie_total, movie_n) AS movie_mean",
        "user_n",
        "try_divide(user_total, user_n) AS user_mean",
    )
