"""Backtest global movie rankings against the movie that each user rated next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import round_for_ranking
from halfstar.models.bias import MOVIE_EFFECT, regularized_recipe
from halfstar.models.fitting import fit
from halfstar.operators.cleaning import USER_MOVIE_KEY, REQUIRED_COLUMNS
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.ranking import with_global_position
from halfstar.settings import DEFAULT_LAMBDA
from halfstar.storage.scratch import materialize

RANKING_METHODS = ("effect", "popularity")


def rank_held_out_movies(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Rank each held-out movie among its user's candidates, by movie effect and by popularity.

    Returns ``[user_id, movie_id, rating, n_candidates, effect_rank, popularity_rank]`` per test row.

    ``train`` and ``test`` come from ``split_leave_last_out``. A user's candidates are all movies in
    ``train`` that they have not rated there. Movies missing from ``train`` get a null rank.
    Candidates are never enumerated: the rank is the movie's global rank minus the number of
    higher-ranked movies that the user has already rated.
    """
    movie_effects = fit(train, regularized_recipe(lam, [MOVIE_EFFECT])).tables[
        MOVIE_EFFECT
    ]
    chart = movie_effects.select(
        "movie_id", "n", round_for_ranking("effect").alias("merit")
    )
    for method, sort_col in zip(RANKING_METHODS, ("merit", "n")):
        ranked_df = with_global_position(chart, [F.desc(sort_col), "movie_id"])
        chart = ranked_df.withColumnRenamed("position", method)
    global_ranks = chart.select("movie_id", *RANKING_METHODS)

    test_ranks = materialize(
        lookup(test.select(*REQUIRED_COLUMNS), global_ranks, "movie_id")
    )
    target_ranks = test_ranks.selectExpr(
        "user_id", *(f"{method} AS hidden_{method}" for method in RANKING_METHODS)
    )
    train_ranks = lookup(
        train.select(*USER_MOVIE_KEY), global_ranks, "movie_id", counts=chart
    )
    rank_offsets = (
        F.expr(f"count_if({method} < hidden_{method}) AS ahead_{method}")
        for method in RANKING_METHODS
    )
    user_stats = (
        lookup(
            train_ranks,
            target_ranks,
            "user_id",
            "inner",
            counts=count_by_key(train, "user_id"),
        )
        .groupBy("user_id")
        .agg((chart.count() - F.count("*")).alias("n_candidates"), *rank_offsets)
    )
    rank_exprs = (
        f"{method} - ahead_{method} AS {method}_rank" for method in RANKING_METHODS
    )
    return test_ranks.join(user_stats, "user_id").selectExpr(
        *REQUIRED_COLUMNS, "n_candidates", *rank_exprs
    )


def hit_rates(ranks: DataFrame, k: int = 10) -> DataFrame:
    """Compute the hit rate at ``k`` as ``[n_tested, effect_hit_rate, popularity_hit_rate]``."""
    rate_exprs = (
        f"avg(if({method}_rank <= {k}, 1, 0)) AS {method}_hit_rate"
        for method in RANKING_METHODS
    )
    return ranks.selectExpr("count(*) AS n_tested", *rate_exprs)
