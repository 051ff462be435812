"""Holdout evaluation of bias models. All models in a comparison are scored in a single pass."""

from collections.abc import Iterable, Mapping
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import round_for_ranking, rmse
from halfstar.models.bias import (
    EFFECTS,
    BiasModel,
    Fallback,
    Predictor,
    final_recipe,
    unregularized_recipe,
    regularized_recipe,
    with_effect_keys,
)
from halfstar.models.fitting import fit_family
from halfstar.operators.cleaning import with_features
from halfstar.settings import DEFAULT_LAMBDA
from halfstar.storage.scratch import materialize

Labels = Mapping[str, int | float | str]

MODEL_NAMES = (
    "movie",
    "movie + user",
    "movie + user + age",
    "movie + user + age + genres",
    "regularized movie + user + age + genres",
)
# A gain must exceed this many standard errors (a one-sided test at the 2.5% significance level).
SIGNIFICANCE_Z_SCORE = 1.96


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Aggregate the output of ``BiasModel.predict`` into ``[n_scored, n_missing, rmse]``."""
    return predictions.agg(
        F.count("*").alias("n_scored"),
        F.count_if("is_missing").alias("n_missing"),
        rmse(F.col("rating") - F.col("prediction")).alias("rmse"),
    )


def evaluate_predictors(
    df: DataFrame, labeled_predictors: Iterable[tuple[Labels, Predictor]]
) -> DataFrame:
    """Score each predictor on ``df``, which must already have the effects attached.

    Returns one ``[*labels, n_scored, n_missing, rmse]`` row per predictor, even if ``df`` is empty.
    """
    metrics = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in labels.items()),
            F.expr("count(*) AS n_scored"),
            F.expr(f"count(*) - count({predictor.raw}) AS n_missing"),
            F.expr(
                f"sqrt(try_divide(sum({_squared_error_sql(predictor)}), count(*))) AS rmse"
            ),
        )
        for labels, predictor in labeled_predictors
    ]
    return df.agg(F.array(*metrics).alias("scores")).select(F.inline("scores"))


def _squared_error_sql(predictor: Predictor) -> str:
    error = f"(rating - ({predictor.filled}))"
    return f"{error} * {error}"


def build_nested_predictors(
    model: BiasModel, fallback: Fallback = "zero"
) -> list[tuple[Labels, Predictor]]:
    """Build an ``evaluate_predictors`` entry, labeled ``n_effects``, for each prefix of effects.

    Later effects never change earlier ones, so the smaller models are nested in the full model.
    """
    prefix_lengths = range(1, len(model.tables) + 1)
    return [({"n_effects": n}, model.predictor(fallback, n)) for n in prefix_lengths]


def evaluate_nested_models(
    model: BiasModel, holdout: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Return ``[n_effects, n_scored, n_missing, rmse]`` as each effect is added to the model.

    See ``BiasModel.attach`` for ``source``.
    """
    return evaluate_predictors(
        model.attach(holdout, source), build_nested_predictors(model)
    )


def leaderboard(
    baseline_model: BiasModel,
    final_model: BiasModel,
    test: DataFrame,
    validation: DataFrame,
) -> DataFrame:
    """Build the study's results table, ``[model_no, scored_on, n_scored, n_missing, rmse]``.

    The models nested in ``baseline_model`` are scored on ``test``. Only ``final_model`` is scored
    on ``validation``.
    """
    test_metrics = evaluate_nested_models(baseline_model, test).selectExpr(
        "n_effects AS model_no", "'test' AS scored_on", "n_scored", "n_missing", "rmse"
    )
    labels = {"model_no": len(baseline_model.tables) + 1, "scored_on": "validation"}
    return test_metrics.unionByName(
        evaluate_predictors(
            final_model.attach(validation), [(labels, final_model.predictor())]
        )
    )


def label_leaderboard(leaderboard_df: DataFrame) -> DataFrame:
    """Add model names to a ``leaderboard``, returning ``[model_no, method, scored_on, rmse]``."""
    method = F.element_at(F.lit(list(MODEL_NAMES)), F.col("model_no")).alias("method")
    return leaderboard_df.select("model_no", method, "scored_on", "rmse")


def compare_models_paired(
    serving: BiasModel, candidate: BiasModel, holdout: DataFrame
) -> DataFrame:
    """Compare two models with a paired z-test on the same holdout rows.

    Returns one row with both models' error metrics and whether the candidate is ``promoted``.
    A row's gain is its squared error under ``serving`` minus that under ``candidate``. Pairing the
    errors removes the rating noise shared by both models from the gain's standard error.
    """
    serving_df = serving.predict(holdout).selectExpr(
        *holdout.columns,
        "rating - prediction AS serving_error",
        "is_missing AS serving_missed",
    )
    serving_error = F.col("serving_error")
    candidate_error = F.col("rating") - F.col("prediction")
    gain = serving_error * serving_error - candidate_error * candidate_error
    summary = candidate.predict(materialize(serving_df)).agg(
        F.count("*").alias("n_scored"),
        F.count_if("serving_missed").alias("serving_missing"),
        F.count_if("is_missing").alias("candidate_missing"),
        rmse(serving_error).alias("serving_rmse"),
        rmse(candidate_error).alias("candidate_rmse"),
        F.avg(gain).alias("mean_gain"),
        F.try_divide(F.stddev_samp(gain), F.sqrt(F.count("*"))).alias("std_error"),
    )
    gain_lower_bound = round_for_ranking(
        F.col("mean_gain") - SIGNIFICANCE_Z_SCORE * F.col("std_error")
    )
    return summary.withColumn(
        "promoted", F.coalesce(gain_lower_bound > 0, F.lit(False))
    )


def compare_shrinkage_and_fallback(
    train: DataFrame, holdout: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Compare standard and damped shrinkage under each fallback strategy for unseen levels.

    Returns ``[shrinkage, fallback, rmse]``.
    """
    recipes = {"standard": regularized_recipe(lam), "damped": final_recipe(lam)}
    family = fit_family(train, list(recipes.values()), movies)
    holdout_with_effects = family.attach(with_features(holdout, movies))
    labeled_predictors = [
        (
            {"shrinkage": shrinkage, "fallback": fallback},
            family.predictor(recipe, fallback),
        )
        for shrinkage, recipe in recipes.items()
        for fallback in get_args(Fallback)
    ]
    return evaluate_predictors(holdout_with_effects, labeled_predictors).select(
        "shrinkage", "fallback", "rmse"
    )


def ablate_effects(
    train: DataFrame, holdout: DataFrame, movies: DataFrame
) -> DataFrame:
    """Refit and score the unregularized model with each effect left out in turn.

    Returns ``[left_out, n_scored, rmse]``. Only rows whose four levels were all seen in training
    are scored, so every model is evaluated on the same rows.
    """
    recipes = {"none": unregularized_recipe()}
    for left_out in EFFECTS:
        recipes[left_out.kind] = unregularized_recipe(
            effect for effect in EFFECTS if effect != left_out
        )
    family = fit_family(train, list(recipes.values()), movies)
    holdout_with_effects = family.attach(
        with_effect_keys(holdout, movies, EFFECTS, "rating"), holdout
    )
    matched_df = holdout_with_effects.dropna(
        subset=[effect.column for effect in EFFECTS]
    )
    labeled_predictors = [
        ({"left_out": name}, family.predictor(recipe))
        for name, recipe in recipes.items()
    ]
    return evaluate_predictors(matched_df, labeled_predictors).drop("n_missing")
