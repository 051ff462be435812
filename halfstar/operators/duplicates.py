"""Deduplicate movies listed under several ids, each of which would otherwise get its own effect."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import pooled_mean
from halfstar.functions.titles import BRACKETED_NUMBER
from halfstar.operators.cleaning import USER_MOVIE_KEY, drop_incomplete_ratings
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.profiles import aggregate_rating_totals
from halfstar.storage.scratch import materialize


def group_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Return ``[movie_id, kept_id, n_ids]`` for every movie in the catalogue.

    ``kept_id`` is the canonical (smallest) id in the movie's duplicate group, and ``n_ids`` is the
    group size. Title matching ignores ASCII whitespace and ASCII case. Titles without a year are
    never matched, since they could be remakes.
    """
    normalized_title = F.translate(
        "title", string.ascii_uppercase + string.whitespace, string.ascii_lowercase
    )
    match_keys = movies.select(
        "movie_id",
        F.when(F.col("title").rlike(BRACKETED_NUMBER), normalized_title).alias("key"),
    )
    duplicate_groups = (
        match_keys.dropna()
        .groupBy("key")
        .agg(F.min("movie_id").alias("kept_id"), F.count("*").alias("n_ids"))
        .filter("n_ids > 1")
    )
    return lookup(match_keys, materialize(duplicate_groups), "key").selectExpr(
        "movie_id",
        "coalesce(kept_id, movie_id) AS kept_id",
        "coalesce(n_ids, 1) AS n_ids",
    )


def with_canonical_movie_ids(ratings: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each ``movie_id`` with its canonical id. Ids not in the catalogue are unchanged."""
    id_mapping = groups.filter("kept_id != movie_id").select("movie_id", "kept_id")
    remapped = lookup(ratings, id_mapping, "movie_id").withColumn(
        "movie_id", F.coalesce("kept_id", "movie_id")
    )
    return remapped.select(ratings.columns)


def build_merge_report(
    groups: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Add each id's pre-merge ``n_ratings`` and its group's post-merge statistics to ``groups``."""
    original_counts = count_by_key(drop_incomplete_ratings(before), "movie_id").toDF(
        "movie_id", "n_ratings"
    )
    merged_stats = (
        aggregate_rating_totals(drop_incomplete_ratings(after), *USER_MOVIE_KEY)
        .groupBy(F.col("movie_id").alias("kept_id"))
        .agg(
            F.sum("n").alias("merged_ratings"),
            F.count("*").alias("merged_users"),
            pooled_mean().alias("merged_mean"),
        )
    )
    count_cols = ["n_ratings", "merged_ratings", "merged_users"]
    report = lookup(groups, materialize(merged_stats), "kept_id").join(
        original_counts, "movie_id", "left"
    )
    return report.select(*groups.columns, *count_cols, "merged_mean").fillna(
        0, count_cols
    )
