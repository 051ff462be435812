"""Exploratory analysis report: source tables for its figures and the metrics cited in its text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import sum_or_zero
from halfstar.operators.ageing import (
    aggregate_cleaned_by_movie_age,
    age_correlations,
    build_correlation_histogram,
)
from halfstar.operators.cleaning import REQUIRED_COLUMNS, clean, drop_incomplete_ratings
from halfstar.operators.profiles import (
    build_count_histogram,
    summarize_counts,
    filter_low_activity,
    combine_single_rows,
    compute_rating_distribution,
    compute_user_stddevs,
)
from halfstar.operators.splits import split_dev_validation, select_sets
from halfstar.session import run_concurrently
from halfstar.settings import DEFAULT_STUDY_SETTINGS, StudySettings
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import TableStore


@scratch_scope()
def explore_dev_set(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> TableStore:
    """Hold out the validation set and write the report tables for the development set."""
    store = TableStore(ratings.sparkSession, output)
    dev = select_sets(
        split_dev_validation(drop_incomplete_ratings(ratings), settings), "dev"
    )
    cleaned = clean(dev, movies, settings.year_overrides).select(
        *REQUIRED_COLUMNS, "year_diff"
    )
    store.commit(build_report_tables(materialize(cleaned), settings))
    return store


def build_report_tables(
    cleaned: DataFrame, settings: StudySettings = DEFAULT_STUDY_SETTINGS
) -> dict[str, DataFrame]:
    """Return the report tables by name, all derived from three aggregations of the ratings."""
    aggregates = (
        compute_rating_distribution(cleaned),
        compute_user_stddevs(cleaned),
        age_correlations(aggregate_cleaned_by_movie_age(cleaned)),
    )
    rating_counts, user_stats, movie_stats = run_concurrently(
        cleaned.sparkSession, materialize, aggregates
    )
    low_activity_users = filter_low_activity(user_stats, settings.light_user_max)
    low_activity_movies = filter_low_activity(movie_stats, settings.light_movie_max)
    summaries = summarize_counts(user_stats, "user").unionByName(
        summarize_counts(movie_stats, "movie")
    )
    return {
        "rating_distribution": rating_counts,
        "activity_summaries": summaries,
        "user_histogram": build_count_histogram(user_stats, "n_users"),
        "light_user_histogram": build_count_histogram(low_activity_users, "n_users"),
        "movie_histogram": build_count_histogram(movie_stats, "n_movies"),
        "light_movie_histogram": build_count_histogram(low_activity_movies, "n_movies"),
        "light_user_spreads": low_activity_users,
        "age_correlations": movie_stats,
        "age_correlation_histogram": build_correlation_histogram(movie_stats),
        "headline": _build_headline_metrics(
            rating_counts, user_stats, movie_stats, settings
        ),
    }


def _build_headline_metrics(
    rating_counts: DataFrame,
    user_stats: DataFrame,
    movies: DataFrame,
    settings: StudySettings,
) -> DataFrame:
    is_low_activity_user = F.col("n") <= settings.light_user_max
    metrics = combine_single_rows(
        rating_counts.agg(
            sum_or_zero("n").alias("n_ratings"),
            F.min_by("rating", F.struct(-F.col("n"), "rating")).alias("top_rating"),
        ),
        user_stats.agg(
            F.count("*").alias("n_users"),
            F.percentile("n", 0.75).alias("user_q3"),
            F.count_if(is_low_activity_user).alias("n_light_users"),
            F.avg(F.when(is_low_activity_user, F.col("standard_dev"))).alias(
                "mean_light_sd"
            ),
        ),
        movies.agg(
            F.count("*").alias("n_movies"),
            F.percentile("n", 0.75).alias("movie_q3"),
            F.count_if(F.col("n") <= settings.light_movie_max).alias("n_light_movies"),
            F.avg("correlation").alias("mean_correlation"),
        ),
    )
    return metrics.select(
        "n_ratings",
        "n_users",
        "n_movies",
        "top_rating",
        "user_q3",
        "movie_q3",
        "n_light_users",
        "n_light_movies",
        "mean_light_sd",
        "mean_correlation",
    )
