"""Maintenance queries that apply new data and corrections to stored tables and the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.cleaning import USER_MOVIE_KEY
from halfstar.operators.joins import lookup
from halfstar.plans.promotion import promote_if_better
from halfstar.plans.refresh import load_current_effects, refresh_model, start_model
from halfstar.plans.upkeep import (
    backfill_release_years,
    merge_current_ratings,
    merge_duplicate_movies,
    store_clean_ratings,
    store_rating_periods,
    upsert_catalogue,
)
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, history
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import create_scratch_folder


def release_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill manual release year corrections and return the cleaned ratings that changed."""
    output_dir = create_scratch_folder(spark, "clean")
    store_clean_ratings(
        read_table(spark, data_dir, "ratings"), catalogue(spark, data_dir), output_dir
    )
    year_fixes = read_table(spark, data_dir, "year_fixes")
    return backfill_release_years(year_fixes, output_dir).read("year_changes")


RELEASE_YEAR_BACKFILL_SQL = f"""
WITH {sql.HISTORY}, {sql.features_cte("cleaned", "history")}, {sql.LATEST_YEAR_FIXES}
SELECT rating_id, movie_id, release_year AS old_year, new_year, rate_year - new_year AS year_diff
FROM cleaned JOIN latest_fixes USING (movie_id) WHERE new_year IS DISTINCT FROM release_year"""


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming files into the catalogue and return it with each movie's merge outcome."""
    movies = catalogue(spark, data_dir)
    lines = read_table(spark, data_dir, "movie_lines")
    store = upsert_catalogue(movies, lines, create_scratch_folder(spark, "catalogue"))
    outcomes = store.read("changes").select("movie_id", "outcome")
    merged = lookup(store.read("catalogue").drop("raw_line"), outcomes, "movie_id")
    return merged.fillna("unchanged", "outcome")


CATALOGUE_UPSERT_SQL = f"""
WITH {sql.MOVIE_FIELDS},
winners AS (
    SELECT * FROM movie_fields WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, raw_line DESC) = 1)
SELECT movie_id, coalesce(w.title, m.title) AS title, coalesce(w.genres, m.genres) AS genres,
       file_name,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN w.movie_id IS NULL OR (w.title = m.title AND w.genres = m.genres) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM movies m FULL JOIN winners w USING (movie_id)"""


def current_ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming files and return the latest rating for each user and movie."""
    ratings = history(spark, data_dir)
    lines = read_table(spark, data_dir, "rating_lines")
    store = merge_current_ratings(
        ratings, lines, create_scratch_folder(spark, "current")
    )
    outcomes = store.read("changes").select(*USER_MOVIE_KEY, "outcome")
    return lookup(store.read("current_ratings"), outcomes, USER_MOVIE_KEY).fillna(
        "kept", "outcome"
    )


CURRENT_RATINGS_MERGE_SQL = f"""
WITH {sql.LATEST_RATINGS}, {sql.VALID_RATING_LINES},
winners AS (
    SELECT * FROM good_lines QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC, file_name DESC, rating DESC) = 1),
merged AS (
    SELECT user_id, movie_id, l, w,
           CASE WHEN l.user_id IS NULL THEN 'inserted'
                WHEN w.ts > coalesce(l.ts, -1) THEN 'updated' ELSE 'kept' END AS outcome
    FROM latest l FULL JOIN winners w USING (user_id, movie_id))
SELECT user_id, movie_id, if(outcome = 'kept', l.rating, w.rating) AS rating,
       if(outcome = 'kept', l.ts, w.ts) AS ts, outcome
FROM merged"""


def incremental_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved movie and user effects after two incremental refreshes.

    The result equals a full refit. The first refresh processes the backlog. The second receives
    all files, as a scheduled run would, and must process only the latest one.
    """
    output_dir = create_scratch_folder(spark, "model")
    lines = read_table(spark, data_dir, "rating_lines")
    latest_file = lines.agg(F.max("file_name")).first()[0]
    start_model(history(spark, data_dir), output_dir)
    refresh_model(lines.filter(F.col("file_name") != F.lit(latest_file)), output_dir)
    return load_current_effects(refresh_model(lines, output_dir))


INCREMENTAL_MODEL_REFRESH_SQL = f"""
WITH {sql.HISTORY}, {sql.VALID_RATING_LINES},
everything AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM good_lines),
{sql.features_cte("train", "everything")}, holdout AS (SELECT * FROM train),
{sql.bias_model_ctes(sql.MOVIE_AND_USER_CONFIG)}
SELECT 'movie' AS kind, movie_id AS entity_id, n, b_i AS effect, mu FROM effects_i
UNION ALL
SELECT 'user', user_id, n, b_u, mu FROM effects_u"""


def duplicate_movie_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movies and return each movie ID's canonical ID and merged rating statistics."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = catalogue(spark, data_dir)
    return merge_duplicate_movies(
        ratings, movies, create_scratch_folder(spark, "merged")
    ).read("report")


DUPLICATE_MOVIE_MERGE_SQL = f"""
WITH {sql.HISTORY},
keyed AS (
    SELECT movie_id, CASE WHEN {sql.FIRST_TITLE_YEAR} IS NULL THEN movie_id::VARCHAR ELSE translate(
        regexp_replace(title, '[[:space:]]', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS name
    FROM movies),
merged AS (
    SELECT name, min(movie_id) AS kept_id, count(DISTINCT movie_id) AS n_ids,
           count(rating) AS merged_ratings, count(DISTINCT user_id) AS merged_users,
           avg(rating) AS merged_mean
    FROM keyed LEFT JOIN history USING (movie_id) GROUP BY name)
SELECT movie_id, kept_id, n_ids,
       (SELECT count(*) FROM history WHERE history.movie_id = keyed.movie_id) AS n_ratings,
       merged_ratings, merged_users, merged_mean
FROM keyed JOIN merged USING (name)"""


def rating_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's validity periods (SCD Type 2), accounting for updates and deletes."""
    ratings = history(spark, data_dir)
    events = read_table(spark, data_dir, "rating_events")
    return store_rating_periods(
        ratings, events, create_scratch_folder(spark, "periods")
    ).read("periods")


RATING_REVISION_HISTORY_SQL = f"""
WITH {sql.HISTORY},
entries AS (
    SELECT * FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM rating_events)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, ts ORDER BY event_id DESC NULLS LAST, rating_id DESC) = 1),
changes AS (
    SELECT * FROM entries
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY ts))
SELECT user_id, movie_id, rating, ts AS valid_from, lead(ts) OVER pair AS valid_to,
       count(rating) OVER pair AS version_no
FROM changes WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY ts)
QUALIFY rating IS NOT NULL"""


def model_promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if refitting with new ratings significantly improves on the serving model.

    Both models are evaluated on the probe set.
    """
    table_names = "ratings", "rating_lines", "probe_ratings", "movies"
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return promote_if_better(*tables, create_scratch_folder(spark, "models")).read(
        "comparison"
    )


MODEL_PROMOTION_GATE_SQL = f"""
WITH {sql.HISTORY}, {sql.PROBE}, {sql.VALID_RATING_LINES},
everything AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM good_lines),
{sql.features_cte("train", "everything")}, {sql.features_cte("holdout", "probe")},
{sql.bias_model_ctes(
    "SELECT unnest(['serving', 'candidate']), 5, 5, 5, 5, true",
    train_if="recipe = 'candidate' OR file_name IS NULL",
)},
errors AS (SELECT recipe, rating_id, raw, pow(rating - prediction, 2) AS square FROM scored)
SELECT count(*) AS n_scored, count(*) - count(s.raw) AS serving_missing,
       count(*) - count(c.raw) AS candidate_missing,
       sqrt(avg(s.square)) AS serving_rmse, sqrt(avg(c.square)) AS candidate_rmse,
       avg(s.square - c.square) AS mean_gain,
       stddev_samp(s.square - c.square) / sqrt(count(*)) AS std_error,
       coalesce(round(mean_gain - 1.96 * std_error, 9) > 0, false) AS promoted
FROM errors s JOIN errors c USING (rating_id)
WHERE s.recipe = 'serving' AND c.recipe = 'candidate'"""
