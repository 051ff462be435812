"""Personalized recommendations from implicit feedback: who rated what, ignoring rating values.

Users are modelled as a mixture of a few latent *tastes*, each of which favours different movies.
The mixture is fitted by expectation-maximization, and each user gets the movie ranking of their
most likely taste. Scoring therefore avoids a cross join of users and movies.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.formulas import sql_array, sql_double
from halfstar.functions.stats import round_for_ranking
from halfstar.models.recommendations import select_top_unrated
from halfstar.operators.cleaning import USER_MOVIE_KEY
from halfstar.operators.joins import repeated_lookups
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.ranking import with_global_position
from halfstar.operators.user_blocks import Step, blocks_for, user_blocks, vector_table
from halfstar.storage.scratch import IterationCheckpoint, materialize


def recommend_by_taste(
    ratings: DataFrame,
    k: int = 10,
    n_tastes: int = 8,
    n_passes: int = 5,
    smoothing: float = 4.0,
    seed: int = 1,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies as ``[user_id, pos, movie_id, score]``.

    Movies are ranked by how likely the user is to rate them next: ``score`` is the movie's number
    of raters times its lift within the user's taste. ``smoothing`` is a pseudo-count of raters that
    shrinks the lift towards 1 when data is sparse.
    """
    rated = materialize(ratings.select(*USER_MOVIE_KEY).distinct())
    init_expr = f"pmod(xxhash64({seed}, user_id), {n_tastes})"
    # Without smoothing a lift can be 0. Only the SQL path handles that: ln(0) is null, which sum skips.
    if smoothing > 0 and (n_blocks := blocks_for(rated)):
        user_tastes, movies = _fit_mixture_in_blocks(
            rated, n_blocks, n_tastes, n_passes, smoothing, init_expr
        )
    else:
        user_tastes, movies = _fit_mixture(
            rated, n_tastes, n_passes, smoothing, init_expr
        )

    scores = movies.select(
        "movie_id", "n", F.posexplode("log_lift").alias("taste", "log_lift")
    )
    score = round_for_ranking(F.col("n") * F.exp("log_lift"))
    scores = scores.select("taste", "movie_id", score.alias("score"))
    # Every taste ranks every movie, so one global sort and an offset give the per-taste positions.
    rankings = with_global_position(
        scores, ["taste", F.desc("score"), "movie_id"]
    ).withColumn(
        "position", F.col("position") - F.col("taste").cast("long") * movies.count()
    )
    return select_top_unrated(rated, user_tastes, rankings, k, by=["taste"]).select(
        "user_id", "pos", "movie_id", "score"
    )


def _fit_mixture(
    rated: DataFrame, n_tastes: int, n_passes: int, smoothing: float, init_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Fit the mixture and return ``[user_id, n, taste]`` and ``[movie_id, n, log_lift]``.

    ``log_lift`` has one value per taste. ``init_expr`` is the SQL expression for a user's initial
    taste.
    """
    tastes = range(n_tastes)

    def sum_vectors_by_key(rows: DataFrame, column: str, key: str) -> DataFrame:
        sums = sql_array(f"sum({column}[{taste}])" for taste in tastes)
        return rows.groupBy(key).agg(F.count("*").alias("n"), F.expr(f"{sums} AS sums"))

    initial_posterior = sql_array(f"double({init_expr} = {taste})" for taste in tastes)
    odds = sql_array(f"exp(sums[{taste}] - array_max(sums))" for taste in tastes)
    total_odds = " + ".join(f"odds[{taste}]" for taste in tastes)
    posterior = sql_array(f"odds[{taste}] / ({total_odds})" for taste in tastes)

    user_checkpoint = IterationCheckpoint()
    movie_checkpoint = IterationCheckpoint()
    users = user_checkpoint.advance(
        count_by_key(rated, "user_id").withColumn("belief", F.expr(initial_posterior))
    )
    with repeated_lookups(rated) as join_rated:
        for _ in range(n_passes):
            rater_counts = movie_checkpoint.advance(
                sum_vectors_by_key(join_rated(users, "user_id"), "belief", "movie_id")
            )
            movies = _with_log_lift(rater_counts, n_tastes, smoothing)
            users = user_checkpoint.advance(
                sum_vectors_by_key(
                    join_rated(movies, "movie_id"), "log_lift", "user_id"
                )
                .withColumn("odds", F.expr(odds))
                .selectExpr("user_id", "n", f"{posterior} AS belief")
            )
    return _with_most_likely_taste(users, "belief"), movies


def _fit_mixture_in_blocks(
    rated: DataFrame,
    n_blocks: int,
    n_tastes: int,
    n_passes: int,
    smoothing: float,
    init_expr: str,
) -> tuple[DataFrame, DataFrame]:
    """Like ``_fit_mixture``, for large inputs. User posteriors are never shuffled or stored."""

    def compute_log_lift(
        sums: np.ndarray, n: np.ndarray, shares: np.ndarray
    ) -> np.ndarray:
        return np.log((sums + smoothing) / (n * shares + smoothing))

    def compute_posterior(sums: np.ndarray, *_) -> np.ndarray:
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def identity(vectors: np.ndarray, _) -> np.ndarray:
        return vectors

    init_step = Step(
        lambda _, tastes: np.eye(n_tastes)[:, tastes.astype(int)],
        lambda sums, n, _: sums / n,
    )
    with user_blocks(rated, init_expr, n_blocks) as blocks:
        users = blocks.fit_users(None, init_step)
        for _ in range(n_passes):
            movies = blocks.fit_movies(users, Step(identity, compute_log_lift))
            users = blocks.fit_users(movies, Step(identity, compute_posterior))
        user_tastes = _with_most_likely_taste(
            vector_table(users, rated, "user_id"), "vector"
        )
        movie_lifts = vector_table(movies, rated, "movie_id").withColumnRenamed(
            "vector", "log_lift"
        )
        return materialize(user_tastes), materialize(movie_lifts)


def _with_most_likely_taste(users: DataFrame, posterior_col: str) -> DataFrame:
    argmax_expr = (
        f"int(array_position({posterior_col}, array_max({posterior_col})) - 1) AS taste"
    )
    return users.selectExpr("user_id", "n", argmax_expr)


def _with_log_lift(
    rater_counts: DataFrame, n_tastes: int, smoothing: float
) -> DataFrame:
    """Compute each movie's smoothed log ratio of observed to expected raters for each taste."""
    shares = rater_counts.selectExpr(
        *(f"sum(sums[{t}]) / sum(n)" for t in range(n_tastes))
    ).first()
    prior = sql_double(smoothing)
    log_lift = sql_array(
        f"ln((sums[{taste}] + {prior}) / (n * {sql_double(share)} + {prior}))"
        for taste, share in enumerate(shares)
    )
    return rater_counts.selectExpr("movie_id", "n", f"{log_lift} AS log_lift")
