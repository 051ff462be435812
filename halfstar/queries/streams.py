"""Streaming queries that run each feed job until all stored events are processed."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, history
from halfstar.sources.tables import table_path
from halfstar.storage.scratch import create_scratch_folder
from halfstar.streaming.activity import (
    DailyDistribution,
    FeedHealth,
    RatingSessions,
    TrendingMovies,
)
from halfstar.streaming.effects import ErrorMonitor, MovieEffects, UserEffects
from halfstar.streaming.feed import FeedJob, read_feed
from halfstar.streaming.tables import CleanIngest, CurrentRatings

_EVENTS = f"""events AS (
    SELECT DISTINCT *, {sql.RATE_DAY} AS rate_day FROM rating_events WHERE {sql.IS_COMPLETE})"""


def _run_feed_job(
    spark: SparkSession, data_dir: str, job_class: type[FeedJob], *tables: DataFrame
) -> DataFrame:
    job = job_class(spark, create_scratch_folder(spark, "feed"), *tables)
    return job.catch_up(read_feed(spark, table_path(data_dir, "rating_events")))


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's complete events, deduplicated and enriched with genre and year features."""
    return _run_feed_job(spark, data_dir, CleanIngest, catalogue(spark, data_dir))


STREAM_CLEAN_INGEST_SQL = f"""
WITH {_EVENTS}, {sql.features_cte("cleaned", "events")}
SELECT event_id, user_id, movie_id, rating, genres, release_year, rate_year, year_diff
FROM cleaned"""


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current ratings after applying the feed's updates and deletes."""
    return _run_feed_job(spark, data_dir, CurrentRatings, history(spark, data_dir))


STREAM_CURRENT_RATINGS_SQL = f"""
WITH {sql.HISTORY}
SELECT user_id, movie_id, rating, ts, event_id
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM rating_events)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
QUALIFY rating IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating_id DESC)"""


def stream_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's global mean rating and each movie's regularized effect."""
    return _run_feed_job(spark, data_dir, MovieEffects)


STREAM_MOVIE_EFFECTS_SQL = f"""
WITH {_EVENTS}
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, mu,
       sum(rating - mu) / (count(*) + 5) AS effect
FROM events, (SELECT avg(rating) AS mu FROM events) GROUP BY movie_id, mu"""


def stream_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the effects of the feed's users from streamed ratings, using a frozen model."""
    return _run_feed_job(spark, data_dir, UserEffects, history(spark, data_dir))


STREAM_USER_EFFECTS_SQL = f"""
WITH {_EVENTS}, {sql.MOVIE_AND_USER_MODEL}
SELECT user_id, count(rating_id) AS n_stored, count(event_id) AS n_events,
       sum(rating - (SELECT mu FROM means) - coalesce(b_i, 0)) / (count(*) + 5) AS effect
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM events)
LEFT JOIN effects_i USING (movie_id) GROUP BY user_id HAVING n_events > 0"""


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frozen final model's daily RMSE and missing prediction count on the feed."""
    ratings = history(spark, data_dir)
    movies = catalogue(spark, data_dir)
    return _run_feed_job(spark, data_dir, ErrorMonitor, ratings, movies)


STREAM_ERROR_MONITOR_SQL = f"""
WITH {_EVENTS}, {sql.HISTORY}, {sql.features_cte("train", "history")},
{sql.features_cte("holdout", "events")}, {sql.bias_model_ctes(sql.FINAL_CONFIG)}
SELECT rate_day, count(*) AS n_scored, count(*) - count(raw) AS n_missing, {sql.RMSE} AS rmse
FROM scored GROUP BY rate_day"""


def stream_daily_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of rating values in the feed."""
    return _run_feed_job(spark, data_dir, DailyDistribution)


STREAM_DAILY_DISTRIBUTION_SQL = f"""
WITH {_EVENTS}
SELECT rate_day, rating, count(*) AS n, n / sum(n) OVER (PARTITION BY rate_day) AS fraction
FROM events WHERE ts IS NOT NULL GROUP BY rate_day, rating"""


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by rating count in each seven-day sliding window."""
    return _run_feed_job(spark, data_dir, TrendingMovies)


STREAM_TRENDING_MOVIES_SQL = f"""
WITH {_EVENTS},
windows AS (
    SELECT rate_day - CAST(range AS INTEGER) AS window_start, movie_id, count(*) AS n,
           avg(rating) AS mean_rating
    FROM events, range(7) WHERE ts IS NOT NULL GROUP BY window_start, movie_id)
SELECT window_start, CAST(row_number() OVER busiest AS INTEGER) AS pos, movie_id, n, mean_rating
FROM windows WINDOW busiest AS (PARTITION BY window_start ORDER BY n DESC, movie_id)
QUALIFY pos <= 10"""


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events to distinguish bulk rating from rating after each viewing."""
    return _run_feed_job(spark, data_dir, RatingSessions)


STREAM_RATING_SESSIONS_SQL = f"""
WITH {_EVENTS},
gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
    FROM events WHERE ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM gaps)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, incomplete, delete, unknown-movie and late events per log date."""
    return _run_feed_job(spark, data_dir, FeedHealth, catalogue(spark, data_dir))


STREAM_FEED_HEALTH_SQL = """
WITH events AS (
    SELECT *, count(*) AS deliveries, CAST(floor(epoch(logged_at)) AS BIGINT) - ts AS delay
    FROM rating_events GROUP BY ALL)
SELECT CAST(make_timestamp(epoch_us(logged_at)) AS DATE) AS log_day,
       CAST(sum(deliveries) AS BIGINT) AS n_rows, count(*) AS n_events,
       count(*) FILTER (user_id IS NULL OR movie_id IS NULL OR ts IS NULL) AS n_incomplete,
       count(*) - count(rating) AS n_withdrawals,
       count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unlisted,
       count(*) FILTER (delay > 3600) AS n_late, max(delay) AS max_delay
FROM events GROUP BY log_day"""
