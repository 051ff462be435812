"""End-to-end study queries: splitting, exploration, model comparison, tuning and validation."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import final_recipe
from halfstar.models.evaluation import summarize_predictions
from halfstar.models.fitting import fit
from halfstar.operators.cleaning import with_features
from halfstar.operators.splits import select_sets, study_sets
from halfstar.plans.challengers import calibrate_final_model
from halfstar.plans.report import explore_dev_set
from halfstar.plans.study import compare_models, run_study, tune_final_model
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import stage_archive_files, catalogue, history
from halfstar.storage.scratch import materialize, create_scratch_folder

_SPLIT_CTES = f"""{sql.STUDY_SETS}, {sql.features_cte("sets", "study_sets")},
train AS (SELECT * FROM sets WHERE set_name = 'train'),
holdout AS (SELECT * FROM sets WHERE set_name != 'train')"""


def archive_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study on the ZIP exports and return five models' holdout RMSE and tuned lambda."""
    input_dir = stage_archive_files(spark, data_dir)
    return run_study(spark, input_dir, create_scratch_folder(spark, "study")).read(
        "leaderboard"
    )


def archive_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study on the ZIP exports and return the final model's validation predictions."""
    input_dir = stage_archive_files(spark, data_dir)
    return run_study(spark, input_dir, create_scratch_folder(spark, "study")).read(
        "predictions"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four nested bias models on test and the regularized final model on validation."""
    ratings = history(spark, data_dir)
    movies = catalogue(spark, data_dir)
    return compare_models(ratings, movies, create_scratch_folder(spark, "study")).read(
        "leaderboard"
    )


MODEL_LEADERBOARD_SQL = f"""
WITH {_SPLIT_CTES}, {sql.bias_model_ctes(f"{sql.UNREGULARIZED_CONFIG} UNION ALL {sql.FINAL_CONFIG}")},
{sql.nested_scores_cte("scored WHERE recipe = 'plain' AND set_name = 'test'")}
SELECT n_effects AS model_no, 'test' AS scored_on, n_scored, n_missing, rmse FROM nested
UNION ALL
SELECT 5, 'validation', count(*), count(*) - count(raw), {sql.RMSE}
FROM scored WHERE recipe = 'final' AND set_name = 'validation'"""


def tuned_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation predictions using the lambda with the lowest test RMSE."""
    ratings = history(spark, data_dir)
    movies = catalogue(spark, data_dir)
    return tune_final_model(
        ratings, movies, create_scratch_folder(spark, "study")
    ).read("predictions")


TUNED_FINAL_MODEL_SQL = f"""
WITH {_SPLIT_CTES}, {sql.bias_model_ctes(sql.FINAL_CONFIG_GRID)},
best AS (
    SELECT recipe FROM scored WHERE set_name = 'test'
    GROUP BY recipe ORDER BY round({sql.RMSE}, 9), recipe LIMIT 1)
SELECT rating_id, rating, recipe AS lam, prediction, raw IS NULL AS is_missing
FROM scored JOIN best USING (recipe) WHERE set_name = 'validation'"""


def final_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on train and return its validation RMSE, the acceptance metric."""
    movies = catalogue(spark, data_dir)
    splits = materialize(study_sets(history(spark, data_dir)), partition_by="set_name")
    model = fit(select_sets(splits, "train"), final_recipe(), movies)
    predictions = model.predict(
        with_features(select_sets(splits, "validation"), movies)
    )
    return summarize_predictions(predictions).select("rmse")


FINAL_VALIDATION_RMSE_SQL = f"""
WITH {_SPLIT_CTES}, {sql.bias_model_ctes(sql.FINAL_CONFIG)}
SELECT {sql.RMSE} AS rmse FROM scored WHERE set_name = 'validation'"""


def calibrated_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation predictions with prediction intervals calibrated for 90% coverage."""
    ratings = history(spark, data_dir)
    movies = catalogue(spark, data_dir)
    return calibrate_final_model(
        ratings, movies, create_scratch_folder(spark, "model")
    ).read("intervals")


CALIBRATED_PREDICTION_INTERVALS_SQL = f"""
WITH {_SPLIT_CTES}, {sql.bias_model_ctes(sql.FINAL_CONFIG)},
banded AS (
    SELECT *, list_max([b FOR b IN [0, 1, 10, 100, 1000] IF b <= coalesce(n_user, 0)]) AS user_band
    FROM scored),
widths AS (
    SELECT user_band,
           list_sort(list(abs(rating - prediction)))[(9 * (count(*) + 1) + 9) // 10] AS width
    FROM banded WHERE set_name = 'test' AND raw IS NOT NULL GROUP BY user_band),
ranges AS (
    SELECT rating_id, rating, user_band, prediction, if(raw IS NULL, NULL, width) AS half_width,
           if(half_width IS NULL, 0.5, least(greatest(prediction - half_width, 0.5), 5)) AS lo,
           if(half_width IS NULL, 5, least(greatest(prediction + half_width, 0.5), 5)) AS hi
    FROM banded LEFT JOIN widths USING (user_band) WHERE set_name = 'validation')
SELECT *, rating BETWEEN round(lo, 9) AND round(hi, 9) AS covered FROM ranges"""


def dev_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary statistics from the development set's exploration report."""
    ratings = history(spark, data_dir)
    movies = catalogue(spark, data_dir)
    return explore_dev_set(
        ratings, movies, create_scratch_folder(spark, "report")
    ).read("headline")


DEV_EXPLORATION_REPORT_SQL = f"""
WITH {sql.OUTER_SPLIT}, {sql.features_cte("cleaned", "dev")},
u AS (SELECT count(*) AS n, stddev_samp(rating) AS sd FROM cleaned GROUP BY user_id),
m AS (SELECT count(*) AS n, {sql.correlation("year_diff", "rating")} AS r
      FROM cleaned GROUP BY movie_id)
SELECT (SELECT count(*) FROM dev) AS n_ratings,
       (SELECT count(*) FROM u) AS n_users,
       (SELECT count(*) FROM m) AS n_movies,
       (SELECT rating FROM dev GROUP BY 1 ORDER BY count(*) DESC, rating LIMIT 1) AS top_rating,
       (SELECT quantile_cont(n, 0.75) FROM u) AS user_q3,
       (SELECT quantile_cont(n, 0.75) FROM m) AS movie_q3,
       (SELECT count(*) FROM u WHERE n <= 141) AS n_light_users,
       (SELECT count(*) FROM m WHERE n <= 565) AS n_light_movies,
       (SELECT avg(sd) FROM u WHERE n <= 141) AS mean_light_sd,
       (SELECT avg(r) FROM m) AS mean_correlation"""
