"""The modelling study: split, fit on train, compare and tune on test, and score validation last.

Study jobs commit after each stage, so a rerun on the same output folder skips completed stages.
They raise an error if the folder was initialized with different inputs or settings.
"""

import json
from functools import cache, partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import (
    BiasModel,
    Fallback,
    ModelFamily,
    final_recipe,
    unregularized_recipe,
)
from halfstar.models.evaluation import (
    leaderboard,
    label_leaderboard,
    summarize_predictions,
)
from halfstar.models.fitting import fit, fit_family
from halfstar.models.tuning import select_best_point, fit_grid, tuning_curve
from halfstar.operators.cleaning import (
    REQUIRED_COLUMNS,
    clean,
    drop_incomplete_ratings,
    parse_titles,
    with_movie_age,
)
from halfstar.operators.profiles import movie_profiles, user_profiles
from halfstar.operators.splits import select_sets, study_sets
from halfstar.plans.holdouts import set_sizes
from halfstar.plans.ingest import ingest_archives
from halfstar.plans.report import build_report_tables
from halfstar.session import run_concurrently
from halfstar.settings import DEFAULT_STUDY_SETTINGS, StudySettings
from halfstar.sources.archives import STANDARD_MEMBERS, MemberPaths
from halfstar.storage import files
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import TableStore

_PLACE = ("archive_name", "line_no")


@scratch_scope()
def run_study(
    spark: SparkSession,
    inbox: str,
    output: str,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
    members: MemberPaths = STANDARD_MEMBERS,
    with_report: bool = False,
) -> TableStore:
    """Run the study end to end, from a folder of ZIP exports to the ``leaderboard``.

    Also writes ``ratings``, ``quarantine``, the cleaned ``sets``, the development set's
    ``user_profiles`` and ``movie_profiles``, the ``tuning_curve`` and the final model. The final
    model uses ``settings.lam``; the leaderboard reports the tuned value separately as ``best_lam``.
    For submission, it writes the validation ``predictions``, ``set_sizes``, a ``preview`` of the
    development set and the labelled ``results``. ``with_report`` adds the exploratory report.
    """
    inputs = [files.folder_fingerprint(spark, inbox), members]
    store = _open_study_store(spark, output, "study", settings, inputs)
    if "ratings" not in store:
        store = ingest_archives(spark, inbox, output, members)

    def build_splits() -> DataFrame:
        split_key = F.concat_ws(":", *_PLACE)
        labelled = study_sets(store.read("ratings"), settings, key=split_key)
        return with_movie_age(parse_titles(labelled), settings.year_overrides)

    sets = store.once("sets", build_splits, partition_by="set_name")

    def write_profiles() -> None:
        dev = select_sets(sets, "train", "test")
        if "user_profiles" not in store:
            tables = {
                "user_profiles": user_profiles(dev),
                "movie_profiles": movie_profiles(dev),
            }
            preview = dev.orderBy(*_PLACE).limit(3)
            store.commit(
                {**tables, "set_sizes": _set_sizes_with_dev(sets), "preview": preview}
            )
        if with_report and "headline" not in store:
            store.commit(build_report_tables(dev, settings))

    run_concurrently(
        spark, call, [write_profiles, partial(_tune_and_compare, sets, store, settings)]
    )
    return store


@scratch_scope()
def compare_models(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> TableStore:
    """Split the ratings into ``sets`` and write the ``leaderboard`` of the five models."""
    store, sets = _materialize_splits(ratings, movies, output, "compare", settings)

    def evaluate_models() -> DataFrame:
        recipes = [unregularized_recipe(), final_recipe(settings.lam)]
        overrides = settings.year_overrides
        family, holdout = run_concurrently(
            ratings.sparkSession,
            call,
            [
                partial(
                    fit_family, select_sets(sets, "train"), recipes, movies, overrides
                ),
                partial(_build_holdout_features, sets, movies, settings),
            ],
        )
        return _build_leaderboard(family, holdout, settings)

    store.once("leaderboard", evaluate_models)
    return store


@scratch_scope()
def tune_final_model(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> TableStore:
    """Tune ``lam`` on the test set, save the resulting final model and score the validation set.

    Also writes ``sets``, ``tuning_curve``, ``predictions`` and their ``accuracy``.
    """
    store, sets = _materialize_splits(ratings, movies, output, "tune", settings)
    grid = settings.lam_grid
    overrides = settings.year_overrides
    get_family = cache(
        lambda: fit_grid(select_sets(sets, "train"), grid, movies, overrides)
    )
    get_holdout = cache(lambda: _build_holdout_features(sets, movies, settings))
    curve = store.once(
        "tuning_curve",
        lambda: tuning_curve(get_family(), select_sets(get_holdout(), "test"), grid),
    )
    best_lam = select_best_point(curve).first().lam
    model = BiasModel.load_or_fit(
        store, lambda: get_family().member(final_recipe(best_lam))
    )

    def score_validation() -> DataFrame:
        scored = model.predict(select_sets(get_holdout(), "validation"))
        lam_col = F.lit(best_lam).alias("lam")
        return scored.select("rating_id", "rating", lam_col, "prediction", "is_missing")

    predictions = store.once("predictions", score_validation)
    store.once("accuracy", lambda: summarize_predictions(predictions))
    return store


@scratch_scope()
def train_final_model(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> TableStore:
    """Fit the final model on all given ratings and save it, overwriting any existing model."""
    store = TableStore(ratings.sparkSession, output)
    fit(
        drop_incomplete_ratings(ratings),
        final_recipe(settings.lam),
        movies,
        settings.year_overrides,
    ).save(store)
    return store


def score_with_saved_model(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
    fallback: Fallback = "zero",
) -> TableStore:
    """Score ratings with the model saved in ``output`` and overwrite the ``scores`` table."""
    store = TableStore(ratings.sparkSession, output)
    model = BiasModel.load(store)
    scored = model.predict(
        clean(drop_incomplete_ratings(ratings), movies, settings.year_overrides),
        fallback,
    )
    effect_columns = [effect.column for effect in model.tables]
    store.commit({"scores": scored.select("rating_id", *effect_columns, "prediction")})
    return store


def _open_study_store(
    spark: SparkSession, output: str, job: str, settings: StudySettings, inputs: list
) -> TableStore:
    """Open the study's store, checking that existing tables match the job, settings and inputs.

    Otherwise, tables from an unrelated run could be mistaken for completed stages.
    """
    store = TableStore(spark, output)
    metadata = {"study": {"job": job, **vars(settings)}, "inputs": inputs}
    expected_metadata = json.loads(json.dumps(metadata, default=dict))
    if not store.names:
        store.commit(notes=expected_metadata)
    elif store.notes.get("study") != expected_metadata["study"]:
        raise ValueError(
            f"{output} holds the tables of another job, or of other settings"
        )
    elif store.notes.get("inputs") != expected_metadata["inputs"]:
        raise ValueError(f"{output} holds a study of other input; use a new folder")
    return store


def _materialize_splits(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    job: str,
    settings: StudySettings,
) -> tuple[TableStore, DataFrame]:
    inputs = [files.input_fingerprint(df) for df in (ratings, movies)]
    store = _open_study_store(ratings.sparkSession, output, job, settings, inputs)
    return store, store.once(
        "sets",
        lambda: study_sets(drop_incomplete_ratings(ratings), settings),
        "set_name",
    )


def _build_holdout_features(
    sets: DataFrame, movies: DataFrame, settings: StudySettings
) -> DataFrame:
    """Add features to the test and validation sets. Training features are derived while fitting."""
    features = clean(
        sets.filter("set_name != 'train'"), movies, settings.year_overrides
    )
    return materialize(features.drop("title"), partition_by="set_name")


def _set_sizes_with_dev(sets: DataFrame) -> DataFrame:
    set_names_expr = (
        "if(set_name = 'validation', array(set_name), array(set_name, 'dev'))"
    )
    return set_sizes(sets.withColumn("set_name", F.explode(F.expr(set_names_expr))))


def _tune_and_compare(
    sets: DataFrame, store: TableStore, settings: StudySettings
) -> None:
    """Run the modelling stages of ``run_study``. All pending stages share one cached fit."""

    @cache
    def get_family() -> ModelFamily:
        final_recipes = map(final_recipe, sorted({settings.lam, *settings.lam_grid}))
        return fit_family(
            select_sets(sets, "train"), [unregularized_recipe(), *final_recipes]
        )

    curve = store.once(
        "tuning_curve",
        lambda: tuning_curve(
            get_family(), select_sets(sets, "test"), settings.lam_grid
        ),
    )
    model = BiasModel.load_or_fit(
        store, lambda: get_family().member(final_recipe(settings.lam))
    )

    def score_validation() -> DataFrame:
        scored = model.predict(select_sets(sets, "validation"))
        return scored.select(
            *_PLACE, *REQUIRED_COLUMNS, "title", "year_diff", "is_missing", "prediction"
        )

    def evaluate_models() -> DataFrame:
        best_lam = F.when(
            F.col("scored_on") == "validation", select_best_point(curve).first().lam
        )
        return _build_leaderboard(get_family(), sets, settings).withColumn(
            "best_lam", best_lam
        )

    leaderboard_df = store.once("leaderboard", evaluate_models)
    store.once("results", lambda: label_leaderboard(leaderboard_df))
    store.once("predictions", score_validation)


def _build_leaderboard(
    family: ModelFamily, sets: DataFrame, settings: StudySettings
) -> DataFrame:
    unregularized = family.member(unregularized_recipe())
    final = family.member(final_recipe(settings.lam))
    return leaderboard(
        unregularized, final, select_sets(sets, "test"), select_sets(sets, "validation")
    )
