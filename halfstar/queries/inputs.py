"""Shared input loaders and staging helpers for the queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import EFFECTS, BiasModel, Effect, Recipe, with_effect_keys
from halfstar.models.fitting import fit
from halfstar.operators.cleaning import clean, drop_incomplete_ratings, with_features
from halfstar.sources.archive_folders import write_archives
from halfstar.sources.lines import write_lines
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import create_scratch_folder


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ratings, dropping rows with nulls in required columns."""
    return drop_incomplete_ratings(read_table(spark, data_dir, "ratings"))


def probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings held out for evaluation, dropping rows with nulls in required columns."""
    return drop_incomplete_ratings(read_table(spark, data_dir, "probe_ratings"))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue."""
    return read_table(spark, data_dir, "movies")


def fit_bias_model_on_history(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe,
    wanted: Collection[Effect] | None = None,
) -> BiasModel:
    """Fit a bias model on ``history``. See ``fit_family`` for the ``wanted`` parameter."""
    return fit(
        history(spark, data_dir), recipe, catalogue(spark, data_dir), wanted=wanted
    )


def probe_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``probe`` with the genre and movie age features needed for scoring."""
    return with_features(probe(spark, data_dir), catalogue(spark, data_dir))


def select_probe_levels(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Select ``columns`` and the four effect keys for ``probe``, for a single scoring pass."""
    return with_effect_keys(
        probe(spark, data_dir), catalogue(spark, data_dir), EFFECTS, *columns
    )


def cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``history`` enriched with title, genres and movie age."""
    return clean(history(spark, data_dir), catalogue(spark, data_dir))


def stage_archive_files(spark: SparkSession, data_dir: str) -> str:
    """Write the stored archives as their original ZIP files to a new folder; return its path."""
    staging_dir = create_scratch_folder(spark, "inbox")
    write_archives(read_table(spark, data_dir, "rating_archives"), staging_dir)
    return staging_dir


def stage_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write the lines in ``table`` as their source text files to a new folder; return its path."""
    staging_dir = create_scratch_folder(spark, "inbox")
    write_lines(read_table(spark, data_dir, table), staging_dir)
    return staging_dir
