"""Data profiling queries for the stored ratings: table size, user activity and movie popularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import profiles
from halfstar.operators.partitioning import count_by_key
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, cleaned_history, history
from halfstar.settings import LIGHT_MOVIE_MAX_RATINGS, LIGHT_USER_MAX_RATINGS
from halfstar.sources.tables import read_table


def _column_summaries_sql(table: str, key: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, CAST(min({name}) AS DOUBLE) AS min,
       quantile_cont({name}, 0.25) AS q1, quantile_cont({name}, 0.5) AS median, avg({name}) AS mean,
       quantile_cont({name}, 0.75) AS q3, CAST(max({name}) AS DOUBLE) AS max FROM {table}"""
        for name in (key, "n")
    )


def ratings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row, user and movie counts, mean rating and user-movie matrix density."""
    return profiles.summarize_ratings(read_table(spark, data_dir, "ratings"))


RATINGS_OVERVIEW_SQL = f"""
WITH {sql.HISTORY}
SELECT (SELECT count(*) FROM ratings) - count(*) AS n_skipped, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, avg(rating) AS mu,
       n_pairs / nullif(n_users * n_movies, 0) AS density
FROM history"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the cleaned ratings."""
    return profiles.get_table_shape(cleaned_history(spark, data_dir))


TABLE_SHAPE_SQL = (
    f"WITH {sql.HISTORY} SELECT count(*) AS n_rows, 9 AS n_cols FROM history"
)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three complete ratings in load order."""
    return profiles.preview_rows(history(spark, data_dir))


HEAD_ROWS_SQL = f"WITH {sql.HISTORY} SELECT * FROM history ORDER BY rating_id LIMIT 3"


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users and rated movies."""
    return profiles.count_distinct_ids(history(spark, data_dir))


DISTINCT_COUNTS_SQL = f"""
WITH {sql.HISTORY}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM history"""


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean rating, the baseline for every model."""
    return history(spark, data_dir).agg(F.avg("rating").alias("mu"))


GLOBAL_MEAN_SQL = f"WITH {sql.HISTORY} SELECT avg(rating) AS mu FROM history"


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each rating value."""
    return profiles.compute_rating_distribution(history(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""
WITH {sql.HISTORY}
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM history) AS fraction
FROM history GROUP BY rating"""


def activity_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, quartiles, mean and max of rating counts per user and per movie."""
    user_summary = profiles.summarize_counts(ratings_per_user(spark, data_dir), "user")
    return user_summary.unionByName(
        profiles.summarize_counts(ratings_per_item(spark, data_dir), "movie")
    )


_SUMMARY_STATS_SQL = """count(*) AS n_entities, min(n) AS min_n, quantile_cont(n, 0.25) AS q1,
quantile_cont(n, 0.5) AS median_n, avg(n) AS mean_n, quantile_cont(n, 0.75) AS q3,
max(n) AS max_n"""
ACTIVITY_SUMMARIES_SQL = f"""
WITH {sql.RATING_COUNTS}
SELECT 'user' AS kind, {_SUMMARY_STATS_SQL} FROM user_counts
UNION ALL SELECT 'movie', {_SUMMARY_STATS_SQL} FROM movie_counts"""


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per user."""
    return count_by_key(history(spark, data_dir), "user_id")


RATINGS_PER_USER_SQL = f"WITH {sql.RATING_COUNTS} SELECT user_id, n FROM user_counts"


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, distinct movie count, mean and standard deviation."""
    return profiles.user_profiles(history(spark, data_dir))


USER_RATING_PROFILE_SQL = f"""
WITH {sql.HISTORY}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) AS standard_dev
FROM history GROUP BY user_id"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each column of the ratings-per-user table."""
    return profiles.summarize_columns(ratings_per_user(spark, data_dir))


USER_ACTIVITY_SUMMARY_SQL = (
    f"WITH {sql.RATING_COUNTS} {_column_summaries_sql('user_counts', 'user_id')}"
)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per user, flagging the low-activity bins."""
    histogram = profiles.build_count_histogram(
        ratings_per_user(spark, data_dir), "n_users"
    )
    return histogram.withColumn("is_light", F.col("n") <= LIGHT_USER_MAX_RATINGS)


USER_ACTIVITY_HISTOGRAM_SQL = f"""
WITH {sql.RATING_COUNTS} SELECT n, count(*) AS n_users, n <= 141 AS is_light FROM user_counts GROUP BY n"""


def filter_light_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose rating count is at or below this dataset's third quartile."""
    return profiles.filter_low_activity(ratings_per_user(spark, data_dir))


FILTER_LIGHT_USERS_SQL = f"""
WITH {sql.RATING_COUNTS}
SELECT user_id, n FROM user_counts WHERE n <= (SELECT quantile_cont(n, 0.75) FROM user_counts)"""


def user_activity_histogram_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per user for users at or below the third quartile."""
    return profiles.build_count_histogram(
        filter_light_users(spark, data_dir), "n_users"
    )


USER_ACTIVITY_HISTOGRAM_CAPPED_SQL = f"""
SELECT n, count(*) AS n_users FROM ({FILTER_LIGHT_USERS_SQL}) GROUP BY n"""


def join_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and standard deviation in a single aggregation."""
    return profiles.compute_user_stddevs(history(spark, data_dir))


JOIN_USER_STATS_SQL = f"WITH {sql.RATING_COUNTS} SELECT * FROM user_counts"


def user_rating_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each user's ratings (null for a single rating)."""
    return join_user_stats(spark, data_dir).drop("n")


USER_RATING_STDDEV_SQL = (
    f"WITH {sql.RATING_COUNTS} SELECT user_id, standard_dev FROM user_counts"
)


def user_spread_vs_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each low-activity user's rating count and standard deviation for a scatter plot."""
    return profiles.filter_low_activity(
        join_user_stats(spark, data_dir), LIGHT_USER_MAX_RATINGS
    )


USER_SPREAD_VS_ACTIVITY_SQL = (
    f"WITH {sql.RATING_COUNTS} SELECT * FROM user_counts WHERE n <= 141"
)


def light_user_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean and max standard deviation by rating count for low-activity users."""
    return profiles.summarize_stddev_by_activity(join_user_stats(spark, data_dir))


LIGHT_USER_SPREAD_SQL = f"""
WITH {sql.RATING_COUNTS}
SELECT n, count(*) AS n_users, min(standard_dev) AS min_sd, avg(standard_dev) AS mean_sd,
       max(standard_dev) AS max_sd
FROM user_counts WHERE n <= 141 GROUP BY n"""


def ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per rated movie."""
    return count_by_key(history(spark, data_dir), "movie_id")


RATINGS_PER_ITEM_SQL = f"WITH {sql.RATING_COUNTS} SELECT * FROM movie_counts"


def movie_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's title, rating count, distinct user count, mean and median."""
    titles = catalogue(spark, data_dir).select("movie_id", "title")
    return titles.join(
        profiles.movie_profiles(history(spark, data_dir)), "movie_id", "right"
    )


MOVIE_RATING_PROFILE_SQL = f"""
WITH {sql.HISTORY}
SELECT movie_id, title, count(*) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, median(rating) AS median_rating
FROM history LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""


def item_popularity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each column of the ratings-per-movie table."""
    return profiles.summarize_columns(ratings_per_item(spark, data_dir))


ITEM_POPULARITY_SUMMARY_SQL = (
    f"WITH {sql.RATING_COUNTS} {_column_summaries_sql('movie_counts', 'movie_id')}"
)


def item_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per movie."""
    return profiles.build_count_histogram(ratings_per_item(spark, data_dir), "n_movies")


ITEM_POPULARITY_HISTOGRAM_SQL = f"""
WITH {sql.RATING_COUNTS} SELECT n, count(*) AS n_movies FROM movie_counts GROUP BY n"""


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per movie, flagging the long-tail bins."""
    histogram = item_popularity_histogram(spark, data_dir)
    return histogram.withColumn("is_light", F.col("n") <= LIGHT_MOVIE_MAX_RATINGS)


MOVIE_POPULARITY_HISTOGRAM_SQL = f"""
SELECT *, n <= 565 AS is_light FROM ({ITEM_POPULARITY_HISTOGRAM_SQL})"""


def filter_light_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose rating count is at or below this dataset's third quartile."""
    return profiles.filter_low_activity(ratings_per_item(spark, data_dir))


FILTER_LIGHT_ITEMS_SQL = f"""
WITH {sql.RATING_COUNTS}
SELECT * FROM movie_counts WHERE n <= (SELECT quantile_cont(n, 0.75) FROM movie_counts)"""


def item_popularity_histogram_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ratings per movie for movies at or below the third quartile."""
    return profiles.build_count_histogram(
        filter_light_items(spark, data_dir), "n_movies"
    )


ITEM_POPULARITY_HISTOGRAM_CAPPED_SQL = f"""
SELECT n, count(*) AS n_movies FROM ({FILTER_LIGHT_ITEMS_SQL}) GROUP BY n"""


def popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of ratings and the mean rating by movie popularity decile."""
    return profiles.summarize_popularity_by_decile(history(spark, data_dir))


POPULARITY_DECILES_SQL = f"""
WITH {sql.RATING_COUNTS},
placed AS (
    SELECT movie_id,
           10 * (row_number() OVER (ORDER BY n DESC, movie_id) - 1) // count(*) OVER () + 1 AS tenth
    FROM movie_counts)
SELECT CAST(tenth AS INTEGER) AS decile, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n_ratings, avg(rating) AS mean_rating,
       sum(count(*)) OVER (ORDER BY tenth) / sum(count(*)) OVER () AS cumulative_share
FROM history JOIN placed USING (movie_id) GROUP BY tenth"""
