"""Iteratively fitted models whose movie and user terms depend on each other."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import pooled_mean, sum_or_zero
from halfstar.models.solver import conjugate_gradient
from halfstar.operators.cleaning import USER_MOVIE_KEY, REQUIRED_COLUMNS
from halfstar.operators.gathering import gathered
from halfstar.operators.joins import repeated_lookups
from halfstar.operators.profiles import aggregate_rating_totals
from halfstar.settings import DEFAULT_LAMBDA
from halfstar.storage.scratch import IterationCheckpoint, materialize


def fit_joint_effects(
    ratings: DataFrame, lam: float = DEFAULT_LAMBDA, tolerance: float = 5e-4
) -> DataFrame:
    """Jointly fit movie and user effects by ridge regression.

    Returns ``[kind, entity_id, n, effect, adjusted_mean]``. User effects have a closed form given
    the movie effects, so they are eliminated and only the movie equations are solved. Every effect
    is guaranteed to be within ``tolerance`` of the optimum.
    """
    if lam <= 0:
        raise ValueError("lam must be positive, or the effects are not unique")
    n = F.col("n")
    users = materialize(aggregate_rating_totals(ratings, "user_id"))
    mean, n_rows = users.agg(pooled_mean(), sum_or_zero("n")).first()
    mu = F.lit(mean).cast("double")
    user_checkpoint = IterationCheckpoint()
    base_user_effect = (F.col("total") - n * mu) / (n + lam)

    with (
        gathered(
            ratings.select(*REQUIRED_COLUMNS), "user_id", users, n_rows
        ) as by_user,
        repeated_lookups(by_user.rows.select(*USER_MOVIE_KEY)) as join_to_pairs,
    ):

        def compute_adjustments(vectors: DataFrame, column: str) -> DataFrame:
            joined = join_to_pairs(vectors.select("movie_id", "n", column), "movie_id")
            return user_checkpoint.advance(
                _compute_user_adjustments(joined, column, lam)
            )

        # ``margin`` is the row's diagonal dominance: its diagonal entry minus the summed
        # magnitudes of its off-diagonal entries.
        movie_system = materialize(
            by_user.look_up(users)
            .groupBy("movie_id")
            .agg(
                F.count("*").alias("n"),
                F.sum(F.col("rating") - mu - base_user_effect).alias("rhs"),
                (lam + F.sum(1 - 1 / (n + lam))).alias("scale"),
                (lam + F.sum(lam / (n + lam))).alias("margin"),
            )
        )
        solution = _solve_movie_effects(
            movie_system,
            lambda p: by_user.look_up(compute_adjustments(p, "p")),
            lam,
            tolerance,
        )
        user_effects = users.drop("n").join(
            compute_adjustments(solution, "x"), "user_id"
        )
    user_effects = user_effects.withColumn(
        "effect", base_user_effect - F.col("absorbed")
    )
    return (
        solution.selectExpr(
            "'movie' AS kind", "movie_id AS entity_id", "n", "x AS effect"
        )
        .unionByName(
            user_effects.selectExpr(
                "'user' AS kind", "user_id AS entity_id", "n", "effect"
            )
        )
        .withColumn("adjusted_mean", mu + F.col("effect"))
    )


def _compute_user_adjustments(df: DataFrame, column: str, lam: float) -> DataFrame:
    """Return ``[user_id, n, absorbed]``: how much the movie effects reduce each user's effect."""
    n = F.count("*")
    return df.groupBy("user_id").agg(
        n.alias("n"), (F.sum(column) / (n + lam)).alias("absorbed")
    )


def _solve_movie_effects(
    movie_system: DataFrame,
    join_adjustments: Callable[[DataFrame], DataFrame],
    lam: float,
    tolerance: float,
) -> DataFrame:
    """Solve the reduced system for the movie effects.

    ``join_adjustments`` returns the ratings joined with their user's adjustment (``absorbed``) for
    the movie effects ``p``.
    """

    def multiply(vectors: DataFrame) -> DataFrame:
        movie_terms = vectors.select(
            "movie_id", ((F.col("n") + lam) * F.col("p")).alias("term")
        )
        user_terms = join_adjustments(vectors).selectExpr(
            "movie_id", "-absorbed AS term"
        )
        return (
            movie_terms.unionByName(user_terms)
            .groupBy("movie_id")
            .agg(F.sum("term").alias("product"))
        )

    # This bound holds because the matrix has a non-negative inverse that maps the margins to ones.
    error_bound = F.max(F.abs("residual") / F.col("margin"))
    return conjugate_gradient(
        movie_system, "movie_id", multiply, error_bound, tolerance
    )


def score_by_reliability(
    ratings: DataFrame, n_passes: int = 5, prior: float = 5.0
) -> DataFrame:
    """Score movies with a weighted mean that down-weights unreliable raters.

    Returns ``[movie_id, n_ratings, mean_rating, score]``. Each pass weights users by the inverse of
    their mean squared deviation from the current scores, smoothed with ``prior`` pseudo-ratings of
    deviation 1, and then recomputes the scores.
    """
    df = ratings.select(*REQUIRED_COLUMNS)
    user_checkpoint = IterationCheckpoint()
    movie_checkpoint = IterationCheckpoint()

    def compute_weighted_means(weighted: DataFrame) -> DataFrame:
        return weighted.groupBy("movie_id").agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("mean_rating"),
            # The clamp only corrects floating-point error.
            F.expr(
                "least(greatest(sum(weight * rating) / sum(weight), min(rating)), max(rating))"
            ).alias("score"),
        )

    deviation = F.col("rating") - F.col("score")
    weight = (F.count("*") + prior) / (F.sum(deviation * deviation) + prior)
    movies = movie_checkpoint.advance(
        compute_weighted_means(df.withColumn("weight", F.lit(1.0)))
    )
    with repeated_lookups(df) as join_to_ratings:
        for _ in range(n_passes):
            by_user = join_to_ratings(movies, "movie_id").groupBy("user_id")
            users = user_checkpoint.advance(
                by_user.agg(F.count("*").alias("n"), weight.alias("weight"))
            )
            movies = movie_checkpoint.advance(
                compute_weighted_means(join_to_ratings(users, "user_id"))
            )
    return movies.withColumnRenamed("n", "n_ratings")
