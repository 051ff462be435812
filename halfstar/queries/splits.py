"""Queries for holdout splits and their intermediate steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import splits
from halfstar.operators.cleaning import USER_MOVIE_KEY, REQUIRED_COLUMNS
from halfstar.operators.leakage import audit_leakage
from halfstar.operators.strata import find_strata
from halfstar.plans.holdouts import (
    store_class_split,
    store_dev_validation,
    write_stratified_split,
    store_study_sets,
)
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue, history, probe
from halfstar.settings import VALIDATION_SEED
from halfstar.storage.scratch import create_scratch_folder

_RATING_COLUMNS = ("rating_id", *REQUIRED_COLUMNS)


def _sample_validation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.mark_stratified_holdout(history(spark, data_dir), VALIDATION_SEED)


def _filter_known_candidates(
    spark: SparkSession, data_dir: str, *join_keys: str
) -> DataFrame:
    ratings = history(spark, data_dir).select(*_RATING_COLUMNS)
    flagged = splits.mark_stratified_holdout(ratings, VALIDATION_SEED, reused=True)
    unsampled, candidates = splits.split_by_holdout_flag(flagged)
    return splits.filter_known_keys(candidates, unsampled, *join_keys).select(
        *_RATING_COLUMNS
    )


def dev_validation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating dev or validation, ensuring dev covers every validation user and movie."""
    ratings = history(spark, data_dir)
    movies = catalogue(spark, data_dir)
    split_ratings = store_dev_validation(
        ratings, movies, create_scratch_folder(spark, "sets")
    ).read("sets")
    return split_ratings.select(
        *_RATING_COLUMNS, "ts", "title", "genres", "set_name", "moved_back"
    )


DEV_VALIDATION_SETS_SQL = f"""
WITH {sql.OUTER_SPLIT}
SELECT rating_id, user_id, movie_id, rating, ts, title, genres, set_name,
       is_holdout AND set_name = 'dev' AS moved_back
FROM outer_split LEFT JOIN movies USING (movie_id)"""


def train_test_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating train, test or validation."""
    ratings = history(spark, data_dir).select(*_RATING_COLUMNS)
    return store_study_sets(ratings, create_scratch_folder(spark, "sets")).read("sets")


TRAIN_TEST_VALIDATION_SPLIT_SQL = (
    f"WITH {sql.STUDY_SETS} SELECT * EXCLUDE ts FROM study_sets"
)


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to its quartile stratum."""
    ratings = history(spark, data_dir)
    stratum = find_strata(ratings).number()
    return ratings.select("rating_id", "rating", stratum.alias("stratum"))


RATING_STRATA_SQL = (
    f"WITH {sql.OUTER_SPLIT} SELECT rating_id, rating, stratum FROM first_draw"
)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% holdout, with an exact sample size per stratum."""
    return _sample_validation_candidates(spark, data_dir).select(
        "rating_id", "rating", "stratum", "is_holdout"
    )


STRATIFIED_HOLDOUT_SQL = f"""
WITH {sql.OUTER_SPLIT} SELECT rating_id, rating, stratum, is_holdout FROM first_draw"""


def numeric_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% holdout, with an exact sample size per timestamp quartile."""
    store = write_stratified_split(
        history(spark, data_dir), create_scratch_folder(spark, "sets"), "ts"
    )
    return store.read("sets").select(
        "rating_id", "ts", "stratum", "stratum_top", "is_holdout"
    )


NUMERIC_TARGET_SPLIT_SQL = f"""
WITH {sql.HISTORY},
cuts AS (
    SELECT list_sort(list_distinct(quantile_cont(ts, [0, 0.25, 0.5, 0.75, 1]))) AS breaks
    FROM history),
strata AS (
    SELECT rating_id, ts, breaks,
           CAST(if(ts IS NULL, NULL, greatest(1, len([b FOR b IN breaks IF b < ts]))) AS INT)
               AS stratum
    FROM history, cuts)
SELECT rating_id, ts, stratum, coalesce(breaks[stratum + 1], breaks[stratum]) AS stratum_top,
       ts IS NOT NULL AND row_number() OVER (PARTITION BY stratum ORDER BY md5('1:' || rating_id))
           <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS is_holdout
FROM strata"""


def per_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% holdout per user, rounded up, never taking a user's only rating."""
    store = store_class_split(
        history(spark, data_dir), create_scratch_folder(spark, "sets"), keep=1
    )
    return store.read("sets").select(*_RATING_COLUMNS, "is_holdout")


PER_USER_HOLDOUT_SQL = f"""
WITH {sql.HISTORY}
SELECT rating_id, user_id, movie_id, rating,
       row_number() OVER (PARTITION BY user_id ORDER BY md5('1:' || rating_id))
           <= least((n + 9) // 10, n - 1) AS is_holdout
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM history)"""


def partition_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label sampled validation candidates and the remaining ratings, before coverage repair."""
    split_label = F.when(F.col("is_holdout"), "candidate").otherwise("rest")
    return _sample_validation_candidates(spark, data_dir).select(
        *_RATING_COLUMNS, split_label.alias("split")
    )


PARTITION_BY_FLAG_SQL = f"""
WITH {sql.OUTER_SPLIT}
SELECT rating_id, user_id, movie_id, rating, if(is_holdout, 'candidate', 'rest') AS split
FROM first_draw"""


def semi_join_known_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation candidates whose movie also appears in the unsampled ratings."""
    return _filter_known_candidates(spark, data_dir, "movie_id")


SEMI_JOIN_KNOWN_ITEMS_SQL = f"""
WITH {sql.OUTER_SPLIT}
SELECT rating_id, user_id, movie_id, rating FROM first_draw
WHERE is_holdout AND movie_id IN (SELECT movie_id FROM undrawn)"""


def semi_join_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation set: candidates whose movie and user both have an unsampled rating."""
    return _filter_known_candidates(spark, data_dir, "movie_id", "user_id")


SEMI_JOIN_KNOWN_USERS_SQL = f"""
WITH {sql.OUTER_SPLIT}
SELECT rating_id, user_id, movie_id, rating FROM outer_split WHERE set_name = 'validation'"""


def anti_join_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start candidates, whose user or movie has no unsampled rating."""
    return (
        splits.split_dev_validation(history(spark, data_dir))
        .filter("moved_back")
        .select(*_RATING_COLUMNS)
    )


ANTI_JOIN_REMOVED_SQL = f"""
WITH {sql.OUTER_SPLIT}
SELECT rating_id, user_id, movie_id, rating
FROM outer_split WHERE is_holdout AND set_name = 'dev'"""


def union_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev set: the unsampled ratings plus the reassigned cold-start candidates."""
    return splits.select_sets(
        splits.split_dev_validation(history(spark, data_dir)), "dev"
    ).select(*_RATING_COLUMNS)


UNION_REMOVED_SQL = f"WITH {sql.OUTER_SPLIT} SELECT * EXCLUDE ts FROM dev"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating in the dev set train or test."""
    split_ratings = splits.study_sets(history(spark, data_dir).select(*_RATING_COLUMNS))
    return split_ratings.filter("set_name != 'validation'")


TRAIN_TEST_SPLIT_SQL = f"""
WITH {sql.STUDY_SETS} SELECT * EXCLUDE ts FROM study_sets WHERE set_name != 'validation'"""


def holdout_coverage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label probe ratings with a known user and movie as validation, and all other rows as dev."""
    ratings = history(spark, data_dir).select(
        F.lit("ratings").alias("origin"), "rating_id", *USER_MOVIE_KEY
    )
    probe_ratings = probe(spark, data_dir).select(
        F.lit("probe_ratings").alias("origin"), "rating_id", *USER_MOVIE_KEY
    )
    return splits.repair_supplied_holdout(ratings, probe_ratings)


HOLDOUT_COVERAGE_REPAIR_SQL = f"""
WITH {sql.HISTORY}, {sql.PROBE}
SELECT origin, rating_id, user_id, movie_id,
       user_id NOT IN (SELECT user_id FROM history) AS new_user,
       movie_id NOT IN (SELECT movie_id FROM history) AS new_movie,
       if(origin = 'probe_ratings' AND user_id IN (SELECT user_id FROM history)
          AND movie_id IN (SELECT movie_id FROM history), 'validation', 'dev') AS set_name
FROM (SELECT 'ratings' AS origin, * FROM history UNION ALL SELECT 'probe_ratings', * FROM probe)"""


def leave_last_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings, holding out each user's most recently rated movie for testing."""
    return splits.split_leave_last_out(history(spark, data_dir)).drop("ts")


LEAVE_LAST_OUT_SPLIT_SQL = f"""
WITH {sql.LATEST_RATINGS}
SELECT rating_id, user_id, movie_id, rating,
       if(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, rating_id DESC) = 1
          AND count(*) OVER (PARTITION BY user_id) > 1, 'test', 'train') AS set_name
FROM latest"""


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the train, test and validation splits for data leakage and unseen users or movies."""
    return audit_leakage(splits.study_sets(history(spark, data_dir)))


def _holdout_count_sql(condition: str, exists_operator: str = "EXISTS") -> str:
    return f"""(SELECT count(*) FROM study_sets h WHERE h.set_name = held_set AND {exists_operator} (
        SELECT 1 FROM study_sets o WHERE o.set_name = other_set AND {condition}))"""


_SAME_USER = "o.user_id = h.user_id"
_SAME_MOVIE = "o.movie_id = h.movie_id"
_SAME_RATING_AND_TIMESTAMP = "o.rating = h.rating AND o.ts IS NOT DISTINCT FROM h.ts"
SPLIT_LEAKAGE_AUDIT_SQL = f"""
WITH {sql.STUDY_SETS},
shares AS (
    SELECT set_name, halves, avg(if(2 * rating <= halves, 1, 0)) AS share
    FROM study_sets, range(1, 11) scale(halves) GROUP BY ALL)
SELECT held_set, other_set, (SELECT count(*) FROM study_sets WHERE set_name = held_set) AS n_rows,
       {_holdout_count_sql(f"{_SAME_USER} AND {_SAME_MOVIE}")} AS n_same_pair,
       {_holdout_count_sql(f"{_SAME_USER} AND {_SAME_MOVIE} AND {_SAME_RATING_AND_TIMESTAMP}")} AS n_same_row,
       {_holdout_count_sql(f"{_SAME_USER} AND o.ts > h.ts")} AS n_look_ahead,
       {_holdout_count_sql(_SAME_USER, "NOT EXISTS")} AS n_new_user,
       {_holdout_count_sql(_SAME_MOVIE, "NOT EXISTS")} AS n_new_movie,
       (SELECT max(abs(h.share - o.share)) FROM shares h JOIN shares o USING (halves)
        WHERE h.set_name = held_set AND o.set_name = other_set) AS rating_gap
FROM (VALUES ('validation', 'train'), ('validation', 'test'), ('test', 'train'))
    comparisons(held_set, other_set)"""
