"""Queries for rating trends over calendar time and by movie age."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import ageing, trends
from halfstar.operators.cleaning import dated
from halfstar.operators.genre_cube import build_genre_year_cube
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, history


def movie_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-movie correlation between rating and movie age at rating time."""
    age_stats = ageing.aggregate_by_movie_age(
        dated(history(spark, data_dir)), catalogue(spark, data_dir)
    )
    return ageing.age_correlations(age_stats)


MOVIE_AGE_CORRELATION_SQL = f"""
WITH {sql.HISTORY}, {sql.features_cte("cleaned", "history")},
aged AS (SELECT *, year_diff - min(year_diff) OVER (PARTITION BY movie_id) AS age FROM cleaned)
SELECT movie_id, count(*) AS n, {sql.correlation("age", "rating")} AS correlation
FROM aged WHERE ts IS NOT NULL GROUP BY movie_id"""


def item_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rated movie's age correlation, including movies with no timestamped ratings."""
    age_stats = ageing.aggregate_by_movie_age(
        history(spark, data_dir), catalogue(spark, data_dir)
    )
    return ageing.age_correlations(age_stats).drop("n")


ITEM_AGE_CORRELATION_SQL = f"""
WITH {sql.RATING_COUNTS}
SELECT movie_id, correlation
FROM movie_counts LEFT JOIN ({MOVIE_AGE_CORRELATION_SQL}) USING (movie_id)"""


def age_correlation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of per-movie age correlations with about 250 equal-width bins."""
    return ageing.build_correlation_histogram(movie_age_correlation(spark, data_dir))


AGE_CORRELATION_HISTOGRAM_SQL = f"""
WITH points AS (
    SELECT round(correlation, 9) AS x FROM ({MOVIE_AGE_CORRELATION_SQL}) WHERE x IS NOT NULL),
grid AS (
    SELECT (max(x) - min(x)) / 249 AS w,
           if(w = 0, min(x), w / 2 + w * floor((min(x) - w / 2) / w + 1e-8)) AS origin
    FROM points),
binned AS (
    SELECT CAST(if(w = 0, 1, greatest(1, ceil((x - origin) / w - 1e-8))) AS INTEGER) AS bin
    FROM points, grid)
SELECT CAST(k AS INTEGER) AS bin_no, origin + (k - 1) * w AS lo, lo + w AS hi,
       (SELECT count(*) FROM binned WHERE bin = k) AS n_movies
FROM (SELECT unnest(generate_series(1, max(bin))) AS k FROM binned), grid"""


def correlation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ``item_age_correlation``, excluding null correlations."""
    histogram = ageing.build_correlation_histogram(
        item_age_correlation(spark, data_dir)
    )
    return histogram.toDF("bin", "lo", "hi", "n")


CORRELATION_HISTOGRAM_SQL = f"""
SELECT bin_no AS bin, lo, hi, n_movies AS n FROM ({AGE_CORRELATION_HISTOGRAM_SQL})"""


def movie_age_rating_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating by movie age, both raw and centered on each movie's mean."""
    age_stats = ageing.aggregate_by_movie_age(
        history(spark, data_dir), catalogue(spark, data_dir)
    )
    return ageing.summarize_ratings_by_age(age_stats)


MOVIE_AGE_RATING_CURVE_SQL = f"""
WITH {sql.HISTORY}, {sql.features_cte("cleaned", "history")}
SELECT year_diff, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS std_error,
       avg(rating - movie_mean) AS mean_deviation
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM cleaned)
GROUP BY year_diff"""


def genre_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by individual genre and year, with subtotals and a grand total."""
    return build_genre_year_cube(history(spark, data_dir), catalogue(spark, data_dir))


GENRE_YEAR_CUBE_SQL = f"""
WITH {sql.DATED_RATINGS}, {sql.EXPLODED_GENRES}
SELECT genre, rate_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM dated JOIN single_genres USING (movie_id) GROUP BY genre, ROLLUP (rate_year)
UNION ALL
SELECT NULL, rate_year, count(*), count(DISTINCT user_id), avg(rating)
FROM dated GROUP BY ROLLUP (rate_year)"""


def weekly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly rating count and mean, with a trailing 52-week mean."""
    return trends.aggregate_by_week(history(spark, data_dir))


WEEKLY_RATING_TREND_SQL = f"""
WITH {sql.DATED_RATINGS},
weeks AS (
    SELECT CAST(date_trunc('week', rate_day) AS DATE) AS week_start, count(*) AS n_ratings,
           avg(rating) AS mean_rating
    FROM dated GROUP BY week_start)
SELECT *, (SELECT avg(rating) FROM dated
           WHERE rate_day BETWEEN week_start - 51 * 7 AND week_start + 6) AS trailing_mean
FROM weeks"""


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and mean rating over time for each yearly cohort of new users."""
    return trends.compute_cohort_retention(history(spark, data_dir))


USER_COHORT_RETENTION_SQL = f"""
WITH {sql.DATED_RATINGS},
starts AS (SELECT user_id, min(rate_year) AS cohort_year FROM dated GROUP BY user_id),
cohorts AS (SELECT cohort_year, count(*) AS size FROM starts GROUP BY cohort_year)
SELECT cohort_year, rate_year - cohort_year AS years_since, count(DISTINCT user_id) AS n_users,
       count(*) AS n_ratings, avg(rating) AS mean_rating, n_users / max(size) AS retained_share
FROM dated JOIN starts USING (user_id) JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, years_since"""


def rating_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rating count, which may indicate a rating campaign."""
    return trends.detect_burst_days(history(spark, data_dir))


RATING_BURST_DAYS_SQL = f"""
WITH {sql.DATED_RATINGS},
busy AS (
    SELECT movie_id, rate_day, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM dated GROUP BY movie_id, rate_day HAVING n_ratings >= 10)
SELECT busy.*, count(rating) AS n_prior, avg(rating) AS prior_mean
FROM busy LEFT JOIN dated
  ON dated.movie_id = busy.movie_id AND busy.rate_day - dated.rate_day BETWEEN 1 AND 30
GROUP BY busy.movie_id, busy.rate_day, n_ratings, mean_rating HAVING 6 * n_ratings > n_prior"""


def point_in_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time movie and user features for each rating from earlier ratings only."""
    return trends.build_point_in_time_features(history(spark, data_dir))


POINT_IN_TIME_PROFILES_SQL = f"""
WITH {sql.DATED_RATINGS}
SELECT rating_id, count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_mean,
       count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean
FROM dated
WINDOW m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
