"""Evaluation jobs that a model must pass before it is published."""

from pyspark.sql import DataFrame

from halfstar.models.bias import BiasModel, final_recipe, get_effect_keys
from halfstar.models.chart_backtest import rank_held_out_movies, hit_rates
from halfstar.models.evaluation import compare_models_paired
from halfstar.models.fitting import fit
from halfstar.operators.checksums import compute_checksums
from halfstar.operators.cleaning import (
    REQUIRED_COLUMNS,
    drop_incomplete_ratings,
    with_features,
)
from halfstar.operators.splits import split_leave_last_out, select_sets
from halfstar.settings import DEFAULT_STUDY_SETTINGS, StudySettings
from halfstar.sources.lines import parse_rating_lines
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import Contents, TableStore


@scratch_scope()
def promote_if_better(
    ratings: DataFrame,
    lines: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    output: str,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
) -> TableStore:
    """Retrain the final model with new rating lines, and promote it if it is clearly better.

    The published ``model`` is the one that ``score_with_saved_model`` uses; if the folder has none,
    a baseline is fitted on ``ratings``. Both models are saved, as ``serving`` and ``candidate``, and
    ``comparison`` contains their errors on ``holdout`` and the promotion decision. Everything is
    written in one commit, with a fingerprint of the inputs in the published model's metadata. The
    job is idempotent: rerunning it with the same data and settings is a no-op.
    """
    store = TableStore(ratings.sparkSession, output)
    recipe = final_recipe(settings.lam)
    overrides = settings.year_overrides
    input_checksums = map(tuple, compute_checksums(ratings, lines, holdout, movies))
    run_fingerprint = repr(
        [*input_checksums, float(settings.lam), sorted(overrides.items())]
    )
    if store.notes.get("model", {}).get("contest") == run_fingerprint:
        return store

    history = drop_incomplete_ratings(ratings).select(*REQUIRED_COLUMNS, "ts")
    combined_ratings = history.unionByName(
        materialize(parse_rating_lines(lines).select(history.columns))
    )
    is_first_run = "model" not in store.notes
    serving = (
        fit(history, recipe, movies, overrides)
        if is_first_run
        else BiasModel.load(store)
    )
    candidate = fit(combined_ratings, recipe, movies, overrides)
    eval_df = with_features(
        drop_incomplete_ratings(holdout).select(history.columns), movies, overrides
    )
    eval_df = eval_df.select(*get_effect_keys(recipe), "rating")
    comparison = materialize(compare_models_paired(serving, candidate, eval_df))
    selected_model = candidate if comparison.first().promoted else serving

    models = {"serving": serving, "candidate": candidate, "model": selected_model}
    tables, metadata = Contents.joined(
        model.contents(name) for name, model in models.items()
    )
    metadata["model"]["contest"] = run_fingerprint
    store.commit({**tables, "comparison": comparison}, notes=metadata)
    return store


@scratch_scope()
def backtest_recommendations(ratings: DataFrame, output: str) -> TableStore:
    """Hold out each user's latest movie; write its ``ranks`` in two charts and the ``hit_rates``."""
    store = TableStore(ratings.sparkSession, output)
    sets = materialize(
        split_leave_last_out(drop_incomplete_ratings(ratings)), partition_by="set_name"
    )
    ranks = materialize(
        rank_held_out_movies(select_sets(sets, "train"), select_sets(sets, "test"))
    )
    store.commit({"ranks": ranks, "hit_rates": hit_rates(ranks)})
    return store
