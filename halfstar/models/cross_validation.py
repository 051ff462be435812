"""K-fold cross-validation of the final model, with all folds and lambdas sharing four passes.

Three passes aggregate by movie, by user, and by age and genres, and the fourth scores. A rating is
exploded into its training folds only after its joins, just before aggregation, so no shuffle
carries duplicates of it. Each effect is stored as a ``[key, n, by_fold]`` table, where ``by_fold``
maps a fold to the effect value for each lambda. A level that is missing from a fold's training
data has no entry for that fold.

The user effects table is several times the size of the ratings, so it is never materialized or
shuffled. Instead, the ratings are partitioned by user and each task computes the effects for its
own users on demand.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.formulas import sql_array, sql_double
from halfstar.models.bias import (
    AGE_EFFECT,
    GENRES_EFFECT,
    MOVIE_EFFECT,
    USER_EFFECT,
    Effect,
    Recipe,
    final_recipe,
)
from halfstar.operators.cleaning import (
    REQUIRED_COLUMNS,
    extract_movie_features,
    apply_year_overrides,
    with_rate_year,
    with_year_diff,
)
from halfstar.operators.gathering import gathered
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.settings import LAMBDA_GRID
from halfstar.storage.scratch import materialize

N_FOLDS = 5


def cross_validate(
    ratings: DataFrame,
    movies: DataFrame,
    grid: Sequence[float] = LAMBDA_GRID,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return ``[lam, mean_rmse, min_rmse, max_rmse]`` across folds for each lambda in ``grid``.

    Rows are assigned to folds by ``rating_id`` modulo ``n_folds``. Each fold is scored by models
    fitted on all the other folds. Empty folds are ignored.
    """
    recipes = [final_recipe(lam) for lam in grid]
    ratings_with_fold = ratings.selectExpr(
        *REQUIRED_COLUMNS, "ts", f"int(pmod(rating_id, {n_folds})) AS own_fold"
    )
    by_movie = _training_totals(ratings_with_fold, n_folds).join(
        extract_movie_features(movies), MOVIE_EFFECT.key, "left"
    )
    by_movie = materialize(by_movie)
    mean_exprs = (
        f"try_divide(sum(total_{fold}), sum(n_{fold}))" for fold in range(n_folds)
    )
    n_rows, *fold_means = by_movie.selectExpr(
        "coalesce(sum(n), 0)", *mean_exprs
    ).first()
    df = lookup(
        with_rate_year(ratings_with_fold),
        by_movie.drop("n"),
        MOVIE_EFFECT.key,
        counts=by_movie,
    )
    df = with_year_diff(apply_year_overrides(df)).drop(
        MOVIE_EFFECT.key, "release_year", "rate_year"
    )
    training_folds = f"array_remove({sql_array(map(str, range(n_folds)))}, own_fold)"

    def explode_folds(df: DataFrame, folds_expr: str) -> DataFrame:
        """Emit each row once per fold, with that fold's training mean and movie count and total."""
        n, total = (
            _select_by_fold(f"{name}_{f}" for f in range(n_folds))
            for name in ("n", "total")
        )
        mu = _select_by_fold(map(sql_double, fold_means))
        return df.selectExpr("*", f"explode({folds_expr}) AS fold").selectExpr(
            "*", f"{mu} AS mu", f"nullif({n}, 0) AS n", f"{total} AS total"
        )

    def build_residuals(*effects: Effect) -> list[str]:
        return [
            " - ".join(
                [
                    "rating - mu",
                    recipe[MOVIE_EFFECT].sql("total - n * mu"),
                    *_effect_terms(effects, index),
                ]
            )
            for index, recipe in enumerate(recipes)
        ]

    def compute_user_effects(df: DataFrame, keys: list[str]) -> DataFrame:
        residual_sums = _sum_by(
            explode_folds(df, training_folds), keys, build_residuals()
        )
        return _effects_by_fold(residual_sums, keys, USER_EFFECT, recipes).selectExpr(
            *keys, f"by_fold AS {USER_EFFECT.column}"
        )

    with gathered(
        df, USER_EFFECT.key, count_by_key(ratings, USER_EFFECT.key), n_rows
    ) as by_user:
        df = by_user.with_summary(compute_user_effects)
        by_age, by_genres = _marginal_sums(
            explode_folds(df, training_folds), build_residuals(USER_EFFECT)
        )
        tables = {AGE_EFFECT: _fit_effect(by_age, AGE_EFFECT, recipes)}
        age_genre_counts = materialize(
            count_by_key(by_user.rows, AGE_EFFECT.key, GENRES_EFFECT.key, "own_fold")
        )
        age_genre_counts = _join_effect(
            age_genre_counts, AGE_EFFECT, tables
        ).selectExpr("*", f"explode({training_folds}) AS fold")
        tables[GENRES_EFFECT] = _fit_effect(
            _subtract_age_effects(by_genres, age_genre_counts, len(recipes)),
            GENRES_EFFECT,
            recipes,
        )

        # Keep only the user effects for each row's own fold, in case the genres join shuffles.
        fold_user_effects = F.expr(f"map(fold, {USER_EFFECT.column}[fold])")
        holdout_df = explode_folds(df, "array(own_fold)").withColumn(
            USER_EFFECT.column, fold_user_effects
        )
        holdout_df = _join_effect(
            _join_effect(holdout_df, GENRES_EFFECT, tables), AGE_EFFECT, tables
        )
        # If any level is unseen the prediction falls back to 0, so the error equals the rating.
        squared_errors = [
            f"pow(coalesce({error}, rating), 2)"
            for error in build_residuals(USER_EFFECT, AGE_EFFECT, GENRES_EFFECT)
        ]
        return _build_rmse_curve(
            materialize(_sum_by(holdout_df, [], squared_errors)), grid
        )


def _training_totals(ratings_with_fold: DataFrame, n_folds: int) -> DataFrame:
    """Compute each movie's rating count and sum over each fold's training data.

    Returns ``[movie_id, n, n_<fold>, total_<fold>]``, where ``n`` is the count across all folds.
    """
    folds = range(n_folds)
    return ratings_with_fold.groupBy(MOVIE_EFFECT.key).agg(
        F.count("*").alias("n"),
        *(F.expr(f"count_if(own_fold != {fold}) AS n_{fold}") for fold in folds),
        *(
            F.expr(f"sum(if(own_fold != {fold}, rating, 0)) AS total_{fold}")
            for fold in folds
        ),
    )


def _select_by_fold(values: Iterable[str]) -> str:
    when_clauses = " ".join(
        f"WHEN {fold} THEN {value}" for fold, value in enumerate(values)
    )
    return f"CASE fold {when_clauses} END"


def _effect_terms(effects: Sequence[Effect], recipe_index: int) -> list[str]:
    return [f"{effect.column}[fold][{recipe_index}]" for effect in effects]


def _sum_by(
    df: DataFrame, keys: list[str], exprs: list[str], weight: str = "1"
) -> DataFrame:
    sums = sql_array(f"sum({expr})" for expr in exprs)
    return df.groupBy(*keys, "fold").agg(
        F.expr(f"sum({weight}) AS n"), F.expr(f"{sums} AS sums")
    )


def _marginal_sums(df: DataFrame, exprs: list[str]) -> tuple[DataFrame, DataFrame]:
    """Compute ``_sum_by`` for age and for genres in a single pass, using grouping sets.

    Grouping by both keys together would produce far more rows.
    """
    residual_cols = [f"rest_{index}" for index in range(len(exprs))]
    keys = [AGE_EFFECT.key, GENRES_EFFECT.key, "fold"]
    sums = sql_array(f"sum({name})" for name in residual_cols)
    marginals = materialize(
        df.select(
            *keys,
            *(F.expr(expr).alias(name) for expr, name in zip(exprs, residual_cols)),
        )
        .groupingSets([[AGE_EFFECT.key, "fold"], [GENRES_EFFECT.key, "fold"]], *keys)
        .agg(
            F.grouping(AGE_EFFECT.key).alias("side"),
            F.count("*").alias("n"),
            F.expr(f"{sums} AS sums"),
        )
    )
    return marginals.filter("side = 0"), marginals.filter("side = 1")


def _subtract_age_effects(
    by_genres: DataFrame, age_genre_counts: DataFrame, n_recipes: int
) -> DataFrame:
    """Subtract the age effects, weighted by row count ``n``, from the residual sums by genres."""
    adjustments = sql_array(
        f"-n * {_effect_terms([AGE_EFFECT], index)[0]}" for index in range(n_recipes)
    )
    partial_sums = age_genre_counts.selectExpr(
        GENRES_EFFECT.key, "fold", f"{adjustments} AS sums", "0L AS n"
    )
    partial_sums = partial_sums.unionByName(by_genres.select(partial_sums.columns))
    return _sum_by(
        partial_sums,
        [GENRES_EFFECT.key],
        [f"sums[{index}]" for index in range(n_recipes)],
        "n",
    )


def _fit_effect(
    residual_sums: DataFrame, effect: Effect, recipes: Sequence[Recipe]
) -> DataFrame:
    return materialize(_effects_by_fold(residual_sums, [effect.key], effect, recipes))


def _effects_by_fold(
    residual_sums: DataFrame, keys: list[str], effect: Effect, recipes: Sequence[Recipe]
) -> DataFrame:
    effect_values = sql_array(
        recipe[effect].sql(f"sums[{index}]") for index, recipe in enumerate(recipes)
    )
    return (
        residual_sums.selectExpr(*keys, "n", f"struct(fold, {effect_values}) AS entry")
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("map_from_entries(collect_list(entry)) AS by_fold"),
        )
    )


def _join_effect(
    df: DataFrame, effect: Effect, tables: dict[Effect, DataFrame]
) -> DataFrame:
    table = tables[effect]
    lookup_df = table.selectExpr(effect.key, f"by_fold AS {effect.column}")
    return lookup(df, lookup_df, effect.key, counts=table, match_nulls=True)


def _build_rmse_curve(fold_errors: DataFrame, grid: Sequence[float]) -> DataFrame:
    points = []
    for index, lam in enumerate(grid):
        rmse = F.sqrt(F.col("sums")[index] / F.col("n"))
        rmse_stats = F.avg(rmse).alias("mean_rmse"), F.min(rmse).alias("min_rmse")
        points.append(
            F.struct(
                F.lit(float(lam)).alias("lam"),
                *rmse_stats,
                F.max(rmse).alias("max_rmse"),
            )
        )
    return fold_errors.agg(F.array(*points).alias("points")).select(F.inline("points"))
