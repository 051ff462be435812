"""Grid search over the regularization strength.

A tuning curve has only one row per grid point, so unpartitioned windows over it are safe.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.stats import round_for_ranking
from halfstar.models.bias import (
    MOVIE_EFFECT,
    USER_EFFECT,
    ModelFamily,
    Shrinkage,
    final_recipe,
)
from halfstar.models.evaluation import evaluate_predictors
from halfstar.models.fitting import fit_family
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.profiles import build_count_histogram
from halfstar.settings import LAMBDA_GRID, YEAR_OVERRIDES

PER_EFFECT_GRID = (0.0, 2.5, 5.0, 7.5, 10.0)


def fit_grid(
    train: DataFrame,
    grid: Sequence[float] = LAMBDA_GRID,
    movies: DataFrame | None = None,
    overrides: Mapping[int, int] = YEAR_OVERRIDES,
) -> ModelFamily:
    """Fit the final model for each lambda in the grid. Uncleaned ratings require ``movies``."""
    return fit_family(train, [final_recipe(lam) for lam in grid], movies, overrides)


def tuning_curve(
    family: ModelFamily, holdout: DataFrame, grid: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Return ``[lam, rmse]`` on the holdout. ``family`` must have a final model for each lambda."""
    predictors = [
        ({"lam": float(lam)}, family.predictor(final_recipe(lam))) for lam in grid
    ]
    return evaluate_predictors(family.attach(holdout), predictors).select("lam", "rmse")


def mark_best(curve: DataFrame, param_cols: Sequence[str] = ("lam",)) -> DataFrame:
    """Add ``is_best``, true for the lowest RMSE. Ties go to the smallest parameter values."""
    rmse_window = Window.orderBy(
        round_for_ranking("rmse").asc_nulls_last(), *param_cols
    )
    return curve.withColumn("is_best", F.row_number().over(rmse_window) == 1)


def select_best_point(curve: DataFrame) -> DataFrame:
    """Return the single row of a tuning curve that ``mark_best`` flags."""
    return mark_best(curve).filter("is_best").drop("is_best")


def with_qq_points(curve: DataFrame) -> DataFrame:
    """Add ``pos`` and ``sorted_rmse``, pairing the k-th smallest RMSE and k-th smallest ``lam``.

    These are the points of a quantile-quantile plot of the curve's two axes.
    """
    lam_window = Window.orderBy("lam")
    full_window = lam_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sorted_rmses = F.array_sort(F.collect_list("rmse").over(full_window))
    ranked = curve.withColumn("pos", F.row_number().over(lam_window))
    return ranked.withColumn(
        "sorted_rmse", F.try_element_at(sorted_rmses, F.col("pos"))
    )


def tune_per_effect_lambdas(
    train: DataFrame, holdout: DataFrame, grid: Sequence[float] = PER_EFFECT_GRID
) -> DataFrame:
    """Return ``[movie_lam, user_lam, rmse, is_best]`` for the movie-and-user model."""
    model_specs = {
        (movie_lam, user_lam): {
            MOVIE_EFFECT: Shrinkage(movie_lam),
            USER_EFFECT: Shrinkage(user_lam),
        }
        for movie_lam, user_lam in product(map(float, grid), repeat=2)
    }
    family = fit_family(train, list(model_specs.values()))
    predictors = [
        ({"movie_lam": movie_lam, "user_lam": user_lam}, family.predictor(spec))
        for (movie_lam, user_lam), spec in model_specs.items()
    ]
    curve = evaluate_predictors(family.attach(holdout), predictors).select(
        "movie_lam", "user_lam", "rmse"
    )
    return mark_best(curve, ("movie_lam", "user_lam"))


def compute_effective_parameters(
    train: DataFrame, key: str = "movie_id", grid: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Return an effect's degrees of freedom per lambda as ``[lam, n_levels, effective_levels]``.

    A level with n ratings has its mean residual scaled by ``n / (n + lam)``. The sum of these
    weights shows whether a grid spans a useful range, without fitting a model.
    """
    weighted_levels = F.col("n_levels") * F.col("n") / (F.col("n") + F.col("lam"))
    return (
        build_count_histogram(count_by_key(train, key), "n_levels")
        .withColumn("lam", F.explode(F.lit([float(lam) for lam in grid])))
        .groupBy("lam")
        .agg(
            F.sum("n_levels").alias("n_levels"),
            F.sum(weighted_levels).alias("effective_levels"),
        )
    )
