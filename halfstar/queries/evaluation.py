"""Evaluation, tuning and diagnostic queries for bias models fitted on the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import diagnostics, evaluation, tuning
from halfstar.models.backtest import backtest_by_year
from halfstar.models.bias import MOVIE_EFFECT, unregularized_recipe, regularized_recipe
from halfstar.models.cross_validation import cross_validate
from halfstar.models.fitting import fit_movie_and_user
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import (
    catalogue,
    probe_with_features,
    fit_bias_model_on_history,
    history,
    probe,
    select_probe_levels,
)

_CURVE_CTES = f"""{sql.HISTORY_AND_PROBE}, {sql.bias_model_ctes(sql.FINAL_CONFIG_GRID)},
curve AS (
    SELECT recipe AS lam, {sql.RMSE} AS rmse,
           CAST(row_number() OVER (ORDER BY lam) AS INTEGER) AS pos,
           row_number() OVER (ORDER BY round(rmse, 9), lam) = 1 AS is_best
    FROM recipes LEFT JOIN scored USING (recipe) GROUP BY recipe),
ascending AS (SELECT rmse AS sorted_rmse, row_number() OVER (ORDER BY rmse) AS pos FROM curve)"""


def _compute_tuning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    model_family = tuning.fit_grid(
        history(spark, data_dir), movies=catalogue(spark, data_dir)
    )
    return tuning.tuning_curve(model_family, probe_with_features(spark, data_dir))


def _movie_and_user_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_movie_and_user(history(spark, data_dir)).predict(probe(spark, data_dir))


def _plain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_bias_model_on_history(spark, data_dir, unregularized_recipe())
    return model.predict(
        select_probe_levels(spark, data_dir, "rating"), source=probe(spark, data_dir)
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probe set RMSE of the unregularized four-effect model."""
    predictions = _plain_predictions(spark, data_dir)
    return evaluation.summarize_predictions(predictions).select("rmse")


RMSE_SQL = f"WITH {sql.UNREGULARIZED_MODEL} SELECT {sql.RMSE} AS rmse FROM scored"


def count_missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the probe ratings with an effect level that was not seen in training."""
    predictions = _plain_predictions(spark, data_dir)
    return evaluation.summarize_predictions(predictions).select("n_missing")


COUNT_MISSING_PREDICTIONS_SQL = f"""
WITH {sql.UNREGULARIZED_MODEL} SELECT count(*) - count(raw) AS n_missing FROM scored"""


def nested_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probe RMSE as the movie, user, movie age and genre effects are added in order."""
    model = fit_bias_model_on_history(spark, data_dir, unregularized_recipe())
    probe_levels = select_probe_levels(spark, data_dir, "rating")
    return evaluation.evaluate_nested_models(
        model, probe_levels, probe(spark, data_dir)
    )


NESTED_MODEL_RMSE_SQL = f"""
WITH {sql.UNREGULARIZED_MODEL}, {sql.nested_scores_cte("scored")} SELECT * FROM nested"""


def lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 candidate lambdas, each with its effective number of movie parameters."""
    return tuning.compute_effective_parameters(history(spark, data_dir))


LAMBDA_GRID_SQL = f"""
WITH {sql.RATING_COUNTS}
SELECT lam, count(*) AS n_levels, sum(n / (n + lam)) AS effective_levels
FROM movie_counts, {sql.LAMBDA_VALUES} GROUP BY lam"""


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's probe RMSE at 21 regularization strengths and flag the best."""
    return tuning.with_qq_points(
        tuning.mark_best(_compute_tuning_curve(spark, data_dir))
    ).drop("pos")


LAMBDA_SWEEP_SQL = f"""
WITH {_CURVE_CTES} SELECT lam, rmse, is_best, sorted_rmse FROM curve JOIN ascending USING (pos)"""


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lambda with the lowest probe RMSE."""
    return tuning.select_best_point(_compute_tuning_curve(spark, data_dir))


BEST_LAMBDA_SQL = f"WITH {_CURVE_CTES} SELECT lam, rmse FROM curve WHERE is_best"


def lambda_rmse_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for a Q-Q plot of lambda against RMSE."""
    qq_points = tuning.with_qq_points(_compute_tuning_curve(spark, data_dir))
    return qq_points.selectExpr("pos", "lam", "sorted_rmse AS rmse")


LAMBDA_RMSE_QQ_SQL = f"""
WITH {_CURVE_CTES} SELECT curve.pos, lam, sorted_rmse AS rmse FROM curve JOIN ascending USING (pos)"""


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's RMSE per lambda by 5-fold cross-validation on stored ratings."""
    return cross_validate(history(spark, data_dir), catalogue(spark, data_dir))


_FOLD_EXPR = "(rating_id % 5 + 5) % 5"
_FOLD_GRID = f"""SELECT {{'lam': lam, 'fold': range}}, lam, lam, lam, lam, true
FROM {sql.LAMBDA_VALUES}, range(5)"""
CROSS_VALIDATED_LAMBDA_SQL = f"""
WITH {sql.HISTORY}, {sql.features_cte("train", "history")}, holdout AS (SELECT * FROM train),
{sql.bias_model_ctes(_FOLD_GRID, f"{_FOLD_EXPR} != recipe.fold", f"{_FOLD_EXPR} = recipe.fold")},
folds AS (
    SELECT recipe, {sql.RMSE} AS rmse FROM recipes LEFT JOIN scored USING (recipe) GROUP BY recipe)
SELECT recipe.lam AS lam, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse, max(rmse) AS max_rmse
FROM folds GROUP BY 1"""


def per_effect_lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probe RMSE over a grid of separate lambdas for the movie and user effects."""
    return tuning.tune_per_effect_lambdas(
        history(spark, data_dir), probe(spark, data_dir)
    )


_PAIR_GRID = """SELECT [m / 2, u / 2], m / 2, u / 2, NULL, NULL, false
FROM range(0, 21, 5) a(m), range(0, 21, 5) b(u)"""
PER_EFFECT_LAMBDA_GRID_SQL = f"""
WITH {sql.HISTORY_AND_PROBE}, {sql.bias_model_ctes(_PAIR_GRID)}
SELECT recipe[1] AS movie_lam, recipe[2] AS user_lam, {sql.RMSE} AS rmse,
       row_number() OVER (ORDER BY round(rmse, 9), recipe) = 1 AS is_best
FROM recipes LEFT JOIN scored USING (recipe) GROUP BY recipe"""


def shrinkage_and_fallback_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the probe RMSE of standard and damped shrinkage under each unseen-level fallback."""
    train = history(spark, data_dir)
    holdout = probe(spark, data_dir)
    return evaluation.compare_shrinkage_and_fallback(
        train, holdout, catalogue(spark, data_dir)
    )


_SHRINKAGE_GRID = "VALUES ('standard', 5, 5, 5, 5, false), ('damped', 5, 5, 5, 5, true)"
SHRINKAGE_AND_FALLBACK_COMPARISON_SQL = f"""
WITH {sql.HISTORY_AND_PROBE}, {sql.bias_model_ctes(_SHRINKAGE_GRID)},
filled AS (
    SELECT recipe, fallback, rating,
           CASE fallback WHEN 'zero' THEN coalesce(raw, 0) WHEN 'mean' THEN coalesce(raw, mu)
                ELSE mu + list_sum([0, b_i, b_u, b_v, b_w]) END AS prediction
    FROM recipes LEFT JOIN scored USING (recipe),
         (VALUES ('zero'), ('mean'), ('skip_effect')) f(fallback))
SELECT recipe AS shrinkage, fallback, {sql.RMSE} AS rmse FROM filled GROUP BY recipe, fallback"""


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unregularized model's probe RMSE, refitting with each effect left out in turn."""
    train = history(spark, data_dir)
    holdout = probe(spark, data_dir)
    return evaluation.ablate_effects(train, holdout, catalogue(spark, data_dir))


_ABLATION_GRID = """VALUES ('none', 0, 0, 0, 0, false), ('movie', NULL, 0, 0, 0, false),
('user', 0, NULL, 0, 0, false), ('year_diff', 0, 0, NULL, 0, false),
('genres', 0, 0, 0, NULL, false)"""
EFFECT_ABLATION_SQL = f"""
WITH {sql.HISTORY_AND_PROBE}, {sql.bias_model_ctes(_ABLATION_GRID)},
all_seen AS (SELECT * FROM scored WHERE b_i + b_u + b_v + b_w IS NOT NULL)
SELECT recipe AS left_out, count(rating) AS n_scored, {sql.RMSE} AS rmse
FROM recipes LEFT JOIN all_seen USING (recipe) GROUP BY recipe"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the movie-and-user model on each year, training on all earlier years."""
    return backtest_by_year(history(spark, data_dir))


_BACKTEST_GRID = """SELECT DISTINCT rate_year, 5, 5, NULL, NULL, false FROM train
WHERE rate_year > (SELECT min(rate_year) FROM train)"""
YEARLY_BACKTEST_SQL = f"""
WITH {sql.HISTORY}, {sql.features_cte("train", "history")}, holdout AS (SELECT * FROM train),
{sql.bias_model_ctes(_BACKTEST_GRID, "rate_year < recipe", "rate_year = recipe")}
SELECT recipe AS rate_year, (SELECT count(*) FROM train WHERE train.rate_year < recipe) AS n_train,
       count(*) AS n_scored, count(*) - count(raw) AS n_missing, {sql.RMSE} AS rmse,
       sqrt(avg(pow(rating - raw, 2))) AS rmse_known
FROM scored GROUP BY recipe"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probe error, bucketed by the user's and the movie's training rating counts."""
    return diagnostics.errors_by_support(_movie_and_user_predictions(spark, data_dir))


ERROR_BY_SUPPORT_SQL = f"""
WITH {sql.MOVIE_AND_USER_MODEL}
SELECT list_max([b FOR b IN [0, 1, 10, 100, 1000] IF b <= coalesce(n_user, 0)]) AS user_band,
       list_max([b FOR b IN [0, 1, 10, 100, 1000] IF b <= coalesce(n_movie, 0)]) AS movie_band,
       count(*) AS n_scored, avg(rating - prediction) AS mean_error,
       avg(abs(rating - prediction)) AS mae, {sql.RMSE} AS rmse
FROM scored GROUP BY user_band, movie_band"""


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 probe ratings by absolute error under the movie-and-user model."""
    predictions = _movie_and_user_predictions(spark, data_dir)
    return diagnostics.worst_predictions(predictions, catalogue(spark, data_dir))


LARGEST_ERRORS_SQL = f"""
WITH {sql.MOVIE_AND_USER_MODEL}
SELECT CAST(row_number() OVER (ORDER BY round(abs(rating - raw), 9) DESC, rating_id) AS INT) AS pos,
       rating_id, user_id, movie_id, title, rating, prediction
FROM scored WHERE raw IS NOT NULL QUALIFY pos <= 100"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual ratings in half-star prediction buckets."""
    return diagnostics.calibration(_movie_and_user_predictions(spark, data_dir))


PREDICTION_CALIBRATION_SQL = f"""
WITH {sql.MOVIE_AND_USER_MODEL}
SELECT floor(2 * round(raw, 9) + 0.5) / 2 AS band, count(*) AS n_scored,
       avg(raw) AS mean_prediction, avg(rating) AS mean_rating, {sql.RMSE} AS rmse
FROM scored WHERE raw IS NOT NULL GROUP BY band"""


def user_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 for each user's probe movies, ranked by regularized movie score."""
    model = fit_bias_model_on_history(
        spark, data_dir, regularized_recipe(effects=[MOVIE_EFFECT])
    )
    return diagnostics.ranking_quality(model, probe(spark, data_dir))


USER_RANKING_QUALITY_SQL = f"""
WITH {sql.MOVIE_AND_USER_MODEL},
ranked AS (
    SELECT user_id, avg(rating) AS gain, round(max(mu + coalesce(b_i, 0)), 9) AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pos,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal_pos
    FROM scored GROUP BY user_id, movie_id)
SELECT user_id, count(*) AS n_movies, sum(gain / log2(pos + 1)) FILTER (pos <= 10) AS dcg,
       dcg / sum(gain / log2(ideal_pos + 1)) FILTER (ideal_pos <= 10) AS ndcg
FROM ranked GROUP BY user_id HAVING count(*) >= 2"""


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie-and-user model's probe RMSE with a 95% bootstrap confidence interval.

    The interval helps distinguish real improvements from sampling noise.
    """
    return diagnostics.bootstrap_rmse(_movie_and_user_predictions(spark, data_dir))
