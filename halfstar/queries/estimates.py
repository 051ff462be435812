"""Approximate queries based on sketches, for cases where exact counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import sketches
from halfstar.plans.upkeep import add_yearly_sketches
from halfstar.queries.inputs import history
from halfstar.storage.scratch import create_scratch_folder


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct users and movies from stored yearly sketches."""
    store = add_yearly_sketches(
        history(spark, data_dir), create_scratch_folder(spark, "sketches")
    )
    return sketches.estimate_distinct_counts(store.read("sketches"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating counts per user and per movie, for choosing thresholds."""
    return sketches.estimate_activity_quantiles(history(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter movies (about 0.2% of all ratings or more) with estimated counts."""
    return sketches.find_heavy_hitter_movies(history(spark, data_dir))
