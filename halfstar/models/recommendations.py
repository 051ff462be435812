"""Rankings and recommendations derived from the movie and user effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.stats import round_for_ranking
from halfstar.functions.titles import single_genres
from halfstar.models.bias import MOVIE_EFFECT, USER_EFFECT, BiasModel
from halfstar.operators.cleaning import (
    USER_MOVIE_KEY,
    REQUIRED_COLUMNS,
    extract_genre_lists,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k_per_group, with_global_position
from halfstar.settings import DEFAULT_LAMBDA


def recommend_top_per_genre(
    model: BiasModel, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Select the top ``k`` movies per genre, ranked by mu plus the movie effect.

    Returns ``[genre, pos, movie_id, title, n, score]``.
    """
    scored = (
        model.tables[MOVIE_EFFECT]
        .join(movies, "movie_id")
        .withColumn("score", F.col("effect") + F.lit(model.mu))
        .withColumn("merit", round_for_ranking("score"))
        .withColumn("genre", F.explode(single_genres("genres")))
    )
    top_movies = top_k_per_group(scored, ["genre"], [F.desc("merit"), "movie_id"], k)
    return top_movies.select("genre", "pos", "movie_id", "title", "n", "score")


def compute_genre_affinities(
    model: BiasModel, ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return the regularized mean residuals as ``[user_id, genre, n_ratings, affinity]``."""
    residuals = model.predict(
        ratings.select(*REQUIRED_COLUMNS), "skip_effect"
    ).selectExpr(*USER_MOVIE_KEY, "rating - prediction AS residual")
    return (
        lookup(
            residuals,
            extract_genre_lists(movies),
            "movie_id",
            "inner",
            counts=model.tables[MOVIE_EFFECT],
        )
        .withColumn("genre", F.explode("genre_list"))
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("n_ratings"),
            (F.sum("residual") / (F.count("*") + lam)).alias("affinity"),
        )
    )


def recommend_top_unrated(
    model: BiasModel, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` unrated movies as ``[user_id, pos, movie_id, prediction]``.

    ``model`` must be the movie-and-user model fitted on ``ratings``. It ranks movies in the same
    order for every user.
    """
    movies = model.tables[MOVIE_EFFECT].withColumn("merit", round_for_ranking("effect"))
    ranking = with_global_position(movies, [F.desc("merit"), "movie_id"])
    ranking = ranking.selectExpr("position", "movie_id", "effect AS b_i")
    users = model.tables[USER_EFFECT].withColumnRenamed("effect", "b_u")
    prediction = F.lit(model.mu) + F.col("b_i") + F.col("b_u")
    return select_top_unrated(ratings, users, ranking, k).select(
        "user_id", "pos", "movie_id", prediction.alias("prediction")
    )


def select_top_unrated(
    ratings: DataFrame,
    users: DataFrame,
    ranking: DataFrame,
    k: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each user's first ``k`` unrated movies from a ranking, numbered by ``pos``.

    Avoids cross joining users with the ranking by deriving recommendations from the gaps between
    each user's rated positions. A recommended position never exceeds the user's rating count plus k.

    Args:
        users: ``user_id``, the user's rating count ``n``, and any pass-through columns.
        ranking: ``position`` (consecutive from 1), ``movie_id``, and any pass-through columns.
        by: Columns in both DataFrames that identify which of several rankings applies to a user.
    """
    n_users, max_ratings = users.agg(F.count("*"), F.max("n")).first()
    candidates = ranking.filter(F.col("position") <= (max_ratings or 0) + k)
    candidate_ids = candidates.select("movie_id").distinct()
    rated = lookup(
        ratings.select(*USER_MOVIE_KEY), candidate_ids, "movie_id", "left_semi"
    )
    rated = lookup(rated, users, "user_id", counts=users)
    rated_positions = lookup(
        rated,
        candidates.select(*by, "movie_id", "position"),
        [*by, "movie_id"],
        "inner",
    )
    rated_positions = rated_positions.filter(F.col("position") < F.col("n") + k).drop(
        "movie_id"
    )

    # Nearly all recommendations come from the top of a ranking, so those positions are hot keys.
    hot_key_counts = candidates.filter(F.col("position") <= 2 * k).withColumn(
        "n", F.lit(n_users)
    )
    return lookup(
        _first_available_positions(users, rated_positions, k),
        candidates,
        [*by, "position"],
        "inner",
        counts=hot_key_counts,
    )


def _first_available_positions(
    users: DataFrame, rated_positions: DataFrame, k: int
) -> DataFrame:
    """Expand ``users`` to one row for each of their first ``k`` unrated positions, with ``pos``."""
    # A gap opens at position 1 and after each rated position, and closes at a rated position.
    # A gap that opens and closes at the same position is empty and is dropped.
    rated_markers = rated_positions.withColumn(
        "opens", F.explode(F.lit([False, True]))
    ).withColumn("position", F.expr("position + int(opens)"))
    markers = users.selectExpr("*", "1L AS position", "true AS opens").unionByName(
        rated_markers
    )
    boundaries = (
        markers.groupBy(*users.columns, "position")
        .agg(F.every("opens").alias("opens"), F.every(~F.col("opens")).alias("closes"))
        .filter("opens OR closes")
    )
    user_window = Window.partitionBy("user_id").orderBy("position")
    gap_length = F.lead("position").over(user_window) - F.col("position")
    gaps = (
        top_k_per_group(boundaries, ["user_id"], ["position"], 2 * k)
        .withColumn("size", F.least(gap_length, F.lit(k)))
        .filter("opens")
        .withColumn("before", F.sum("size").over(user_window) - F.col("size"))
    )
    unrated_positions = gaps.selectExpr(
        "*", "explode(sequence(0, size - 1)) AS step"
    ).selectExpr(
        *users.columns, "position + step AS position", "int(before + step + 1) AS pos"
    )
    return unrated_positions.filter(F.col("pos") <= k)
