"""Write dataset splits. ``sets`` is partitioned by ``set_name``, so each set can be read alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.class_draws import ClassDraw
from halfstar.operators.cleaning import drop_incomplete_ratings, with_catalogue
from halfstar.operators.joins import Keys
from halfstar.operators.profiles import preview_rows
from halfstar.operators.splits import (
    RowKey,
    split_dev_validation,
    select_sets,
    mark_stratified_holdout,
    study_sets,
)
from halfstar.operators.strata import N_STRATA, find_strata
from halfstar.session import run_concurrently
from halfstar.settings import (
    HOLDOUT_FRACTION,
    DEFAULT_STUDY_SETTINGS,
    VALIDATION_SEED,
    StudySettings,
)
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.store import TableStore


@scratch_scope()
def store_dev_validation(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> TableStore:
    """Write dev and validation to ``sets``, validate them, and add ``set_sizes`` and ``preview``."""
    store = TableStore(ratings.sparkSession, output)
    complete_ratings = drop_incomplete_ratings(ratings)
    labelled = with_catalogue(split_dev_validation(complete_ratings, settings), movies)
    store.commit({"sets": labelled}, partition_by="set_name")
    sets = store.read("sets")
    validate_split(complete_ratings, sets)
    store.commit(
        {
            "set_sizes": set_sizes(sets),
            "preview": preview_rows(select_sets(sets, "dev")),
        }
    )
    return store


@scratch_scope()
def store_study_sets(
    ratings: DataFrame, output: str, settings: StudySettings = DEFAULT_STUDY_SETTINGS
) -> TableStore:
    """Write train, test and validation to ``sets``, and their sizes to ``set_sizes``."""
    store = TableStore(ratings.sparkSession, output)
    labelled = study_sets(drop_incomplete_ratings(ratings), settings)
    store.commit({"sets": labelled}, partition_by="set_name")
    store.commit({"set_sizes": set_sizes(store.read("sets"))})
    return store


def write_stratified_split(
    rows: DataFrame,
    output: str,
    target: str = "rating",
    share: float = HOLDOUT_FRACTION,
    seed: int = VALIDATION_SEED,
    key: RowKey = "rating_id",
    n_strata: int = N_STRATA,
) -> TableStore:
    """Split any table into ``holdout`` and ``rest``, stratified by a numeric target.

    ``sets`` contains every row with its ``stratum``, ``stratum_top`` and ``is_holdout``; rows with
    a missing target stay in ``rest``. ``strata`` reports each stratum's bounds, size and quota.
    """
    spark = rows.sparkSession
    strata = find_strata(rows, target, n_strata)
    flagged = mark_stratified_holdout(rows, seed, share, key, by=strata)
    store = TableStore(spark, output)
    store.commit(
        {
            "sets": flagged.withColumns(
                {"stratum_top": strata.top(), "set_name": _split_label()}
            ),
            "strata": strata.report(spark, share),
        },
        notes={"split": {"target": target, "share": share, "seed": seed}},
        partition_by="set_name",
    )
    return store


@scratch_scope()
def store_class_split(
    rows: DataFrame,
    output: str,
    classes: Keys = "user_id",
    share: float = HOLDOUT_FRACTION,
    seed: int = VALIDATION_SEED,
    key: RowKey = "rating_id",
    keep: int = 0,
) -> TableStore:
    """Split any table into ``holdout`` and ``rest``, stratified by class.

    ``sets`` contains every row with ``is_holdout``, and ``strata`` reports each class's size and
    quota. At least ``keep`` rows per class stay in ``rest``, or all of them if the class has fewer.
    """
    sampler = ClassDraw.find(rows, classes, seed, share, key, keep)
    store = TableStore(rows.sparkSession, output)
    store.commit(
        {
            "sets": sampler.label(rows).withColumn("set_name", _split_label()),
            "strata": sampler.report(),
        },
        notes={
            "split": {
                "classes": sampler.classes,
                "share": share,
                "seed": seed,
                "keep": keep,
            }
        },
        partition_by="set_name",
    )
    return store


def _split_label() -> Column:
    return F.when(F.col("is_holdout"), "holdout").otherwise("rest")


def set_sizes(sets: DataFrame) -> DataFrame:
    """Return ``[set_name, n_rows, n_cols]`` with one row per set."""
    n_cols = F.lit(len(sets.drop("set_name").columns))
    return sets.groupBy("set_name").agg(
        F.count("*").alias("n_rows"), n_cols.alias("n_cols")
    )


def validate_split(rows: DataFrame, sets: DataFrame, key: str = "rating_id") -> None:
    """Raise unless ``sets`` contains each input row exactly once.

    Comparing row counts and key checksums takes one narrow scan per table and avoids a join.
    """
    checksum_aggs = F.count("*"), F.bit_xor(F.xxhash64(key))
    expected, actual = run_concurrently(
        rows.sparkSession,
        lambda df: tuple(df.agg(*checksum_aggs).first()),
        (rows, sets),
    )
    if expected != actual:
        raise RuntimeError(
            f"The sets' {actual[0]} rows are not the input's {expected[0]} rows"
        )
