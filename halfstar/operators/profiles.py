"""User, movie and rating statistics for the exploration report.

``counts`` is a table with one row per user or movie and its number of ratings in ``n``. N ratings
give at most sqrt(2N) distinct counts, so exact percentiles of ``n`` need little memory.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.stats import pooled_mean, sum_or_zero
from halfstar.operators.cleaning import USER_MOVIE_KEY
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.ranking import with_global_position
from halfstar.session import run_concurrently
from halfstar.settings import LIGHT_USER_MAX_RATINGS
from halfstar.storage.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def get_table_shape(rows: DataFrame) -> DataFrame:
    """Return the row and column counts as ``[n_rows, n_cols]``."""
    return rows.agg(
        F.count("*").alias("n_rows"), F.lit(len(rows.columns)).alias("n_cols")
    )


def preview_rows(rows: DataFrame, key: str = "rating_id", n: int = 3) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``."""
    return rows.orderBy(key).limit(n)


def aggregate_rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return the rating count and sum per key as ``[*keys, n, total]``.

    Half-star ratings sum exactly, so totals can be re-aggregated without rounding error.
    """
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )


def compute_global_mean(totals: DataFrame) -> float | None:
    """Return the mean rating from ``aggregate_rating_totals`` output, or None if it is empty."""
    return totals.agg(pooled_mean()).first()[0]


def count_distinct_ids(ratings: DataFrame) -> DataFrame:
    """Return exact distinct counts as ``[n_users, n_movies]``."""
    return combine_single_rows(
        ratings.agg(F.count_distinct("user_id").alias("n_users")),
        ratings.agg(F.count_distinct("movie_id").alias("n_movies")),
    )


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Summarize the size and sparsity of ``ratings`` in one row. Incomplete rows are allowed."""
    # Aggregate by user-movie pair in one scan, then roll up by user and by movie in one pass.
    pair_totals = ratings.groupBy(*USER_MOVIE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("n"),
        F.sum("rating").alias("total"),
    )
    is_valid = "user_id IS NOT NULL AND movie_id IS NOT NULL AND n > 0"
    entity_totals = pair_totals.groupingSets(
        [[key] for key in USER_MOVIE_KEY], *USER_MOVIE_KEY
    ).agg(
        (F.grouping("movie_id") == 1).alias("is_user"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(f"count_if({is_valid}) AS n_pairs"),
        *(
            F.expr(f"sum(if({is_valid}, {name}, 0)) AS {name}")
            for name in ("n", "total")
        ),
    )
    sum_exprs = {
        name: f"coalesce(sum(if(is_user, {name}, 0)), 0)"
        for name in entity_totals.columns
    }
    return entity_totals.selectExpr(
        f"{sum_exprs['n_rows']} - {sum_exprs['n']} AS n_skipped",
        f"{sum_exprs['n']} AS n_ratings",
        "count_if(is_user AND n_pairs > 0) AS n_users",
        "count_if(NOT is_user AND n_pairs > 0) AS n_movies",
        f"{sum_exprs['n_pairs']} AS n_pairs",
        f"try_divide({sum_exprs['total']}, {sum_exprs['n']}) AS mu",
    ).withColumn("density", F.expr("try_divide(n_pairs, double(n_users) * n_movies)"))


def combine_single_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames that have at most one row each into a single row."""
    union_df = first
    for other in others:
        union_df = union_df.unionByName(other, allowMissingColumns=True)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the frequency of each of the ten rating values as ``[rating, n, fraction]``."""
    global_window = Window.partitionBy()
    counts = count_by_key(ratings, "rating")
    return counts.withColumn("fraction", F.col("n") / F.sum("n").over(global_window))


def compute_user_stddevs(ratings: DataFrame) -> DataFrame:
    """Return ``[user_id, n, standard_dev]``. The sample stddev is null for a single rating."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n"), F.stddev_samp("rating").alias("standard_dev")
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Return ``[user_id, n, n_movies, mean_rating, standard_dev]``.

    Pre-aggregates by user-movie pair so that the ratings are scanned only once.
    """
    pair_totals = ratings.groupBy(*USER_MOVIE_KEY).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(rating) AS total"),
        F.expr("sum(rating * rating) AS squares"),
    )
    # Half-star ratings and their squares sum exactly, so equal ratings give a variance of exactly 0.
    variance_numerator = "greatest(sum(n) * sum(squares) - sum(total) * sum(total), 0)"
    return pair_totals.groupBy("user_id").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_movies"),
        pooled_mean().alias("mean_rating"),
        F.expr(
            f"sqrt(try_divide({variance_numerator} / sum(n), sum(n) - 1)) AS standard_dev"
        ),
    )


def movie_profiles(ratings: DataFrame) -> DataFrame:
    """Return ``[movie_id, n, n_users, mean_rating, median_rating]``.

    The median is exact. It is computed from one count per rating value, so memory use per movie
    does not grow with the number of ratings.
    """
    rating_stats = (
        aggregate_rating_totals(ratings, "movie_id", "rating")
        .groupBy("movie_id")
        .agg(
            F.sum("n").alias("n"),
            pooled_mean().alias("mean_rating"),
            F.percentile("rating", 0.5, F.col("n")).alias("median_rating"),
        )
    )
    user_counts = count_by_key(
        ratings.select(*USER_MOVIE_KEY).distinct(), "movie_id"
    ).toDF("movie_id", "n_users")
    return rating_stats.join(user_counts, "movie_id").select(
        "movie_id", "n", "n_users", "mean_rating", "median_rating"
    )


def count_ratings_per_entity(ratings: DataFrame) -> DataFrame:
    """Return the rating count of every user and every movie as ``[kind, n]``."""
    user_counts = count_by_key(ratings, "user_id").selectExpr("'user' AS kind", "n")
    return user_counts.unionByName(
        count_by_key(ratings, "movie_id").selectExpr("'movie' AS kind", "n")
    )


def summarize_counts(counts: DataFrame, kind: str) -> DataFrame:
    """Return ``[kind, n_entities, min_n, q1, median_n, mean_n, q3, max_n]``. Quartiles are exact."""
    quartiles = F.percentile("n", list(QUARTILES.values()))
    return counts.agg(
        F.lit(kind).alias("kind"),
        F.count("*").alias("n_entities"),
        F.min("n").alias("min_n"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median_n"),
        F.avg("n").alias("mean_n"),
        quartiles[2].alias("q3"),
        F.max("n").alias("max_n"),
    )


def summarize_columns(rows: DataFrame) -> DataFrame:
    """Return ``[column_name, min, q1, median, mean, q3, max]`` of each column's non-null values.

    The quartiles are exact at any cardinality, because they are read from positions in a
    distributed sort.
    """
    materialized_df = materialize(rows)
    summaries = run_concurrently(
        rows.sparkSession, partial(_summarize_column, materialized_df), rows.columns
    )
    return reduce(DataFrame.unionByName, summaries)


def _summarize_column(rows: DataFrame, column: str) -> DataFrame:
    values = rows.select(F.col(column).cast("double").alias("value")).dropna()
    value_counts = with_global_position(
        count_by_key(values, "value"), ["value"], weight="n"
    )
    n_values = value_counts.agg(sum_or_zero("n")).first()[0]

    def value_at(position: int) -> Column:
        in_range = (F.col("position") - F.col("n") < position) & (
            position <= F.col("position")
        )
        return F.max(F.when(in_range, F.col("value")))

    def quantile(name: str) -> Column:
        lower_rank, fraction = divmod(1 + QUARTILES[name] * (n_values - 1), 1)
        low = value_at(int(lower_rank))
        high = value_at(min(int(lower_rank) + 1, n_values))
        return (low + (high - low) * fraction).alias(name)

    return value_counts.agg(
        F.lit(column).alias("column_name"),
        F.min("value").alias("min"),
        quantile("q1"),
        quantile("median"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        quantile("q3"),
        F.max("value").alias("max"),
    )


def filter_low_activity(
    counts: DataFrame, max_ratings: float | None = None
) -> DataFrame:
    """Keep rows with ``n <= max_ratings``, which defaults to the third quartile of ``n``."""
    if max_ratings is None:
        counts = materialize(counts)
        max_ratings = counts.agg(F.percentile("n", QUARTILES["q3"])).first()[0]
    return counts.filter(F.col("n") <= F.lit(max_ratings))


def build_count_histogram(counts: DataFrame, output_col: str) -> DataFrame:
    """Return the number of users or movies per rating count as ``[n, <output_col>]``."""
    return counts.groupBy("n").agg(F.count("*").alias(output_col))


def summarize_stddev_by_activity(
    user_stddevs: DataFrame, max_ratings: int = LIGHT_USER_MAX_RATINGS
) -> DataFrame:
    """Return ``[n, n_users, min_sd, mean_sd, max_sd]`` for users with up to ``max_ratings`` ratings.

    ``user_stddevs`` is the output of ``compute_user_stddevs``.
    """
    return (
        filter_low_activity(user_stddevs, max_ratings)
        .groupBy("n")
        .agg(
            F.count("*").alias("n_users"),
            F.min("standard_dev").alias("min_sd"),
            F.avg("standard_dev").alias("mean_sd"),
            F.max("standard_dev").alias("max_sd"),
        )
    )


def summarize_popularity_by_decile(ratings: DataFrame) -> DataFrame:
    """Return ``[decile, n_movies, n_ratings, mean_rating, cumulative_share]``.

    Decile 1 contains the most-rated movies.
    """
    ranked = with_global_position(
        aggregate_rating_totals(ratings, "movie_id"), [F.desc("n"), "movie_id"]
    )
    decile = F.expr(f"int(10 * (position - 1) div {max(ranked.count(), 1)} + 1)")
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        pooled_mean().alias("mean_rating"),
    )
    running_total = F.sum("n_ratings").over(Window.orderBy("decile"))
    grand_total = F.sum("n_ratings").over(Window.partitionBy())
    return deciles.withColumn("cumulative_share", running_total / grand_total)
