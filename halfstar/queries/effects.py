"""Queries for bias model effects, fitted on all stored ratings, and probe set predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import (
    AGE_EFFECT,
    EFFECTS,
    GENRES_EFFECT,
    MOVIE_EFFECT,
    USER_EFFECT,
    Effect,
    Recipe,
    final_recipe,
    unregularized_recipe,
    regularized_recipe,
)
from halfstar.plans.challengers import select_model, try_effects
from halfstar.plans.study import score_with_saved_model, train_final_model
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import (
    catalogue,
    fit_bias_model_on_history,
    history,
    probe,
    select_probe_levels,
)
from halfstar.storage.scratch import create_scratch_folder

# Fit the catalogue attributes first, so that the movie effect captures only the residual not
# explained by genres and release year.
CATALOGUE_FIRST_EFFECTS = (
    Effect.on("genres", few_levels=True),
    Effect.on("release_year", kind="release", few_levels=True),
    Effect.on("user_id", kind="user"),
    Effect.on("movie_id", kind="movie"),
    Effect.on("release_year", "rate_year", kind="years"),
)


def _fit_effect_table(
    spark: SparkSession, data_dir: str, recipe: Recipe, effect: Effect
) -> DataFrame:
    """Return one effect's table, fitting only that effect and those that precede it."""
    partial_recipe = {e: recipe[e] for e in EFFECTS[: EFFECTS.index(effect) + 1]}
    effect_table = fit_bias_model_on_history(
        spark, data_dir, partial_recipe, wanted=[effect]
    ).tables[effect]
    return effect_table.select(effect.key, F.col("effect").alias(effect.column))


def plain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four unregularized effects, with one row per level."""
    return fit_bias_model_on_history(spark, data_dir, unregularized_recipe()).listing()


PLAIN_EFFECTS_SQL = f"WITH {sql.UNREGULARIZED_MODEL} SELECT * FROM listing"


def regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four effects of the final model, with one row per level."""
    return fit_bias_model_on_history(spark, data_dir, final_recipe()).listing()


REGULARIZED_EFFECTS_SQL = f"WITH {sql.FINAL_MODEL} SELECT * FROM listing"


def item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's bias: its mean rating minus the global mean."""
    return _fit_effect_table(spark, data_dir, unregularized_recipe(), MOVIE_EFFECT)


ITEM_EFFECT_SQL = f"WITH {sql.UNREGULARIZED_MODEL} SELECT movie_id, b_i FROM effects_i"


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's bias: their mean residual after the movie effect."""
    return _fit_effect_table(spark, data_dir, unregularized_recipe(), USER_EFFECT)


USER_EFFECT_SQL = f"WITH {sql.UNREGULARIZED_MODEL} SELECT user_id, b_u FROM effects_u"


def age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean residual per movie age, after the movie and user effects."""
    return _fit_effect_table(spark, data_dir, unregularized_recipe(), AGE_EFFECT)


AGE_EFFECT_SQL = f"WITH {sql.UNREGULARIZED_MODEL} SELECT year_diff, b_v FROM effects_v"


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean residual per full genres string, after the movie, user and age effects."""
    return _fit_effect_table(spark, data_dir, unregularized_recipe(), GENRES_EFFECT)


GENRE_EFFECT_SQL = f"WITH {sql.UNREGULARIZED_MODEL} SELECT genres, b_w FROM effects_w"


def reg_item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's movie effects, shrunk towards zero for movies with few ratings."""
    return _fit_effect_table(spark, data_dir, final_recipe(), MOVIE_EFFECT)


REG_ITEM_EFFECT_SQL = f"WITH {sql.FINAL_MODEL} SELECT movie_id, b_i FROM effects_i"


def reg_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's user effects, shrunk towards zero for users with few ratings."""
    return _fit_effect_table(spark, data_dir, final_recipe(), USER_EFFECT)


REG_USER_EFFECT_SQL = f"WITH {sql.FINAL_MODEL} SELECT user_id, b_u FROM effects_u"


def reg_age_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's damped age effects."""
    return _fit_effect_table(spark, data_dir, final_recipe(), AGE_EFFECT)


REG_AGE_EFFECT_SQL = f"WITH {sql.FINAL_MODEL} SELECT year_diff, b_v FROM effects_v"


def reg_genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's damped genre effects."""
    return _fit_effect_table(spark, data_dir, final_recipe(), GENRES_EFFECT)


REG_GENRE_EFFECT_SQL = f"WITH {sql.FINAL_MODEL} SELECT genres, b_w FROM effects_w"


def join_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four unregularized effects to each probe rating; null for unseen levels."""
    model = fit_bias_model_on_history(spark, data_dir, unregularized_recipe())
    joined = model.attach(
        select_probe_levels(spark, data_dir, "rating_id"), probe(spark, data_dir)
    )
    return joined.select("rating_id", *(effect.column for effect in EFFECTS))


JOIN_EFFECTS_SQL = (
    f"WITH {sql.UNREGULARIZED_MODEL} SELECT rating_id, b_i, b_u, b_v, b_w FROM scored"
)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each probe rating with the unregularized model; null if any level is unseen."""
    model = fit_bias_model_on_history(spark, data_dir, unregularized_recipe())
    probe_features = select_probe_levels(spark, data_dir, "rating_id", "rating")
    joined = model.attach(probe_features, probe(spark, data_dir))
    return joined.selectExpr(
        "rating_id", "rating", f"{model.predictor().raw} AS prediction"
    )


PREDICT_RATINGS_SQL = f"""
WITH {sql.UNREGULARIZED_MODEL} SELECT rating_id, rating, raw AS prediction FROM scored"""


def fill_missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unregularized predictions, filled with 0 and flagged where a level is unseen."""
    model = fit_bias_model_on_history(spark, data_dir, unregularized_recipe())
    probe_features = select_probe_levels(spark, data_dir, "rating_id", "rating")
    predictions = model.predict(probe_features, source=probe(spark, data_dir))
    return predictions.select("rating_id", "rating", "prediction", "is_missing")


FILL_MISSING_PREDICTIONS_SQL = f"""
WITH {sql.UNREGULARIZED_MODEL}
SELECT rating_id, rating, prediction, raw IS NULL AS is_missing FROM scored"""


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the final model, then return its probe set effects and predictions."""
    movies = catalogue(spark, data_dir)
    output = create_scratch_folder(spark, "model")
    train_final_model(history(spark, data_dir), movies, output)
    return score_with_saved_model(probe(spark, data_dir), movies, output).read("scores")


SAVED_MODEL_SCORING_SQL = f"""
WITH {sql.FINAL_MODEL} SELECT rating_id, b_i, b_u, b_v, b_w, prediction FROM scored"""


def custom_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probe set with a saved model of genres, release year, user, movie and year pair."""
    tables = (
        history(spark, data_dir),
        probe(spark, data_dir),
        catalogue(spark, data_dir),
    )
    recipe = regularized_recipe(effects=CATALOGUE_FIRST_EFFECTS)
    return try_effects(*tables, create_scratch_folder(spark, "model"), recipe).read(
        "scores"
    )


def _next_effect_cte(effect: str, partition_keys: str, previous_effect: str) -> str:
    window_clause = f"FILTER (is_train) OVER (PARTITION BY {partition_keys})"
    return f"""after_{effect} AS (
    SELECT * REPLACE (explained + {effect} AS explained)
    FROM (SELECT *, sum(rating - explained) {window_clause} / (count(*) {window_clause} + 5) AS {effect}
          FROM after_{previous_effect}))"""


CUSTOM_EFFECTS_MODEL_SQL = f"""
WITH {sql.HISTORY_AND_PROBE},
after_mu AS (
    SELECT *, (SELECT avg(rating) FROM train) AS explained
    FROM (SELECT *, true AS is_train FROM train UNION ALL SELECT *, false FROM holdout)),
{_next_effect_cte("b_genres", "genres", "mu")},
{_next_effect_cte("b_release", "release_year", "b_genres")},
{_next_effect_cte("b_user", "user_id", "b_release")},
{_next_effect_cte("b_movie", "movie_id", "b_user")},
{_next_effect_cte("b_years", "release_year, rate_year", "b_movie")}
SELECT rating_id, b_genres, b_release, b_user, b_movie, b_years,
       coalesce(explained, 0) AS prediction
FROM after_b_years WHERE NOT is_train"""


def effect_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward selection trials over eight effects, with validation RMSE for those chosen."""
    tables = history(spark, data_dir), catalogue(spark, data_dir)
    store = select_model(*tables, create_scratch_folder(spark, "model"))
    validation_scores = store.read("gains").selectExpr(
        "n_effects AS step", "added AS kind", "rmse AS validation_rmse"
    )
    return store.read("trials").join(validation_scores, ["step", "kind"], "left")


def _selection_step_sql(step: int) -> str:
    """Build the CTEs for one forward selection step.

    They fit and score every candidate whose bit is not set in ``taken``, for each ``lam``.
    """
    return f"""open_{step} AS MATERIALIZED (
    SELECT * FROM rows_{step - 1} JOIN levels USING (rating_id) WHERE taken & (1 << place) = 0),
effects_{step} AS MATERIALIZED (
    SELECT place, level, lam, total / (n + lam) AS effect
    FROM lams, (SELECT place, level, sum(residual) AS total, count(*) AS n
                FROM open_{step} WHERE set_name = 'train' GROUP BY ALL)),
errors_{step} AS (
    SELECT place, lam, set_name, residual, residual - coalesce(effect, 0) AS error
    FROM (FROM open_{step}, lams WHERE set_name != 'train')
    LEFT JOIN effects_{step} USING (place, level, lam)),
tuned_{step} AS (
    SELECT place, lam, sqrt(avg(error * error) FILTER (set_name = 'test')) AS rmse,
           sqrt(avg(residual * residual) FILTER (set_name = 'test')) AS earlier_rmse,
           sqrt(avg(error * error) FILTER (set_name = 'validation')) AS validation_rmse
    FROM errors_{step} GROUP BY place, lam HAVING rmse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY round(rmse, 9), lam) = 1),
trials_{step} AS MATERIALIZED (
    SELECT *, {step} AS step, rmse < earlier_rmse - 1e-4
           AND row_number() OVER (ORDER BY round(rmse, 9), place) = 1 AS is_chosen
    FROM tuned_{step}),
rows_{step} AS (
    SELECT rating_id, set_name, taken | (1 << place) AS taken,
           residual - coalesce(effect, 0) AS residual
    FROM open_{step} JOIN trials_{step} USING (place)
    LEFT JOIN effects_{step} USING (place, level, lam) WHERE is_chosen)"""


EFFECT_SELECTION_SQL = f"""
WITH {sql.STUDY_SETS}, {sql.features_cte("sets", "study_sets")},
lams AS (SELECT CAST(unnest([0, 1, 2, 5, 10, 20, 50, 100, 1000]) AS DOUBLE) AS lam),
levels AS MATERIALIZED (
    SELECT rating_id, set_name = 'train' AS is_train, unnest(range(8)) AS place,
           unnest([hash(movie_id), hash(user_id), hash(year_diff), hash(genres), hash(rate_year),
                   hash(user_id, genres), hash(user_id, rate_year), hash(movie_id, rate_year)])
               AS level
    FROM sets),
kinds AS (
    SELECT place, count(DISTINCT level) AS n_levels,
           ['movie', 'user', 'year_diff', 'genres', 'rate_year',
            'user_genres', 'user_year', 'movie_year'][place + 1] AS kind
    FROM levels WHERE is_train GROUP BY place),
rows_0 AS (
    SELECT rating_id, set_name, 0 AS taken,
           rating - avg(rating) FILTER (set_name = 'train') OVER () AS residual
    FROM sets),
{", ".join(map(_selection_step_sql, range(1, 9)))}
SELECT step, kind, n_levels, lam, rmse, is_chosen,
       if(is_chosen, validation_rmse, NULL) AS validation_rmse
FROM ({" UNION ALL ".join(f"FROM trials_{step}" for step in range(1, 9))})
JOIN kinds USING (place)"""
