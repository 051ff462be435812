"""Idempotent merges of incoming batches and corrections into stored tables.

A merge resolves only the keys present in the batch. All other stored rows pass through unchanged,
without a shuffle as long as the batch is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.cleaning import USER_MOVIE_KEY, with_year_diff
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import first_per_key
from halfstar.storage.scratch import materialize


def select_affected_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in ``changes``, a materialized table with unique keys."""
    return lookup(target, changes.select(*keys), keys, "left_semi").select(
        target.columns
    )


def upsert_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing rows with matching keys and adding the rest."""
    unchanged = lookup(target, changes.select(*keys), keys, "left_anti")
    return changes.select(target.columns).unionByName(unchanged)


def compute_movie_changes(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert as ``[movie_id, title, genres, file_name, raw_line, outcome]``.

    Each id takes its record from the latest file, with ties broken by the greatest raw line.
    ``target`` holds each record's source line, or null, so an older file that arrives late cannot
    overwrite it. ``outcome`` is ``inserted``, ``updated``, or ``unchanged`` if the title and genres
    already match.
    """
    latest_first = [F.desc("file_name"), F.desc("raw_line")]
    latest = materialize(
        first_per_key(
            incoming.filter("movie_id IS NOT NULL"), ["movie_id"], latest_first
        )
    )
    existing = select_affected_rows(target, latest, ["movie_id"]).select(
        "movie_id", F.struct("*").alias("old")
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.expr("title = old.title AND genres = old.genres"), "unchanged")
        .otherwise("updated")
    )
    return (
        latest.join(existing, "movie_id", "left")
        .filter(
            "old.file_name IS NULL OR (old.file_name, old.raw_line) < (file_name, raw_line)"
        )
        .select(*target.columns, outcome.alias("outcome"))
    )


def compute_rating_changes(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the parsed ratings to upsert as ``[user_id, movie_id, rating, ts, outcome]``.

    ``target`` has one row per user-movie pair, which is replaced only by a newer rating.
    ``outcome`` is ``inserted`` or ``updated``.
    """
    latest_first = [F.desc("ts"), F.desc("file_name"), F.desc("rating")]
    latest = materialize(
        first_per_key(incoming, USER_MOVIE_KEY, latest_first).select(target.columns)
    )
    existing = select_affected_rows(target, latest, USER_MOVIE_KEY).select(
        *USER_MOVIE_KEY, F.struct("ts").alias("old")
    )
    return (
        latest.join(existing, list(USER_MOVIE_KEY), "left")
        .filter("old.ts IS NULL OR old.ts < ts")
        .selectExpr(
            *target.columns, "if(old IS NULL, 'inserted', 'updated') AS outcome"
        )
    )


def get_latest_year_fixes(fixes: DataFrame) -> DataFrame:
    """Return each movie's latest valid manual correction as ``[movie_id, new_year]``."""
    valid_fixes = fixes.dropna(subset=["movie_id", "release_year"])
    return valid_fixes.groupBy("movie_id").agg(
        F.max_by("release_year", "fix_id").alias("new_year")
    )


def apply_year_fixes(cleaned: DataFrame, fixes: DataFrame) -> DataFrame:
    """Correct ``release_year`` and ``year_diff`` in the cleaned ratings, and add ``old_year``."""
    corrected = lookup(cleaned, get_latest_year_fixes(fixes), "movie_id").withColumns(
        {
            "old_year": F.col("release_year"),
            "release_year": F.coalesce("new_year", "release_year"),
        }
    )
    return with_year_diff(corrected).select(*cleaned.columns, "old_year")
