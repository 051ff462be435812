"""Tests that batch jobs write the expected output, are idempotent, and resume after a failure."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from pathlib import Path

import pytest
from halfstar.models.bias import MOVIE_EFFECT, BiasModel
from halfstar.operators.cleaning import USER_MOVIE_KEY
from halfstar.operators.merges import (
    compute_rating_changes,
    upsert_rows,
    select_affected_rows,
)
from halfstar.operators.revisions import build_validity_periods, get_ratings_as_of
from halfstar.operators.splits import select_sets
from halfstar.plans import study, upkeep
from halfstar.plans.holdouts import (
    validate_split,
    store_dev_validation,
    store_study_sets,
)
from halfstar.plans.ingest import load_movie_files, load_rating_files
from halfstar.plans.promotion import promote_if_better
from halfstar.plans.refresh import load_current_effects, refresh_model, start_model
from halfstar.queries.study import TUNED_FINAL_MODEL_SQL
from halfstar.queries.upkeep import INCREMENTAL_MODEL_REFRESH_SQL
from halfstar.settings import StudySettings
from halfstar.sources.lines import (
    find_invalid_rating_lines,
    parse_rating_lines,
    read_lines,
    write_lines,
)
from halfstar.sources.tables import SCHEMAS, read_table
from halfstar.storage import files
from halfstar.storage.scratch import materialize
from halfstar.storage.store import TableStore
from tests import brute_force
from tests.awkward import to_arrow_table
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    to_tuples,
)


@pytest.fixture
def data(spark, data_dirs):
    return {name: read_table(spark, data_dirs["awkward"], name) for name in SCHEMAS}


@contextmanager
def stopped_before_committing(name: str, folder: Path) -> Iterator[None]:
    """Make a job fail after it writes the named table to the folder, but before it commits."""
    original_publish = files.publish_text

    def publish_or_fail(spark, path, text):
        if path.startswith(str(folder)) and f'"{name}"' in text:
            raise RuntimeError("made-up stop")
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(files, "publish_text", publish_or_fail)
        yield


def paths_by_table(store: TableStore) -> set[tuple]:
    return {(name, *store.paths(name)) for name in store.names}


def test_lines_write_read_round_trip(spark, data, tmp_path):
    write_lines(data["movie_lines"], str(tmp_path))
    assert_rows_equal(read_lines(spark, str(tmp_path)), to_tuples(data["movie_lines"]))


def test_reads_plain_files_and_part_files_from_same_directory(spark, table, tmp_path):
    write_lines(table(SCHEMAS["rating_lines"], [("parts.dat", "a")]), str(tmp_path))
    (tmp_path / "plain %41.dat").write_text("b\n")
    assert_rows_equal(
        read_lines(spark, str(tmp_path)), [("parts.dat", "a"), ("plain %41.dat", "b")]
    )


def test_round_trip_preserves_byte_order_mark_on_any_line(spark, table, tmp_path):
    rows = [(f"f{n % 3}", "﻿" * (n % 4) + str(n % 50)) for n in range(200)]
    rows.append(("own", "﻿"))
    write_lines(table(SCHEMAS["rating_lines"], rows), str(tmp_path))
    assert_rows_equal(read_lines(spark, str(tmp_path)), rows)


def test_loads_files_with_same_name_from_different_subdirectories(
    spark, table, tmp_path
):
    input_dir = tmp_path / "in box"
    output = str(tmp_path / "output")
    for week in ("w 1", "w2/late"):
        (input_dir / week).mkdir(parents=True)
        (input_dir / week / "r.dat").write_text("1::2::3::4\n")
        load_rating_files(spark, str(input_dir), output)
    write_lines(
        table(SCHEMAS["rating_lines"], [("r.dat", "1::2::3::4")]), str(input_dir / "w3")
    )
    loaded = load_rating_files(spark, f"{input_dir}/", output).read("ratings")
    assert_rows_equal(
        loaded, [(f"{week}/r.dat", 1, 2, 3.0, 4) for week in ("w 1", "w2/late", "w3")]
    )


def test_every_rating_line_is_parsed_or_rejected_with_reason(data):
    lines = data["rating_lines"].select("raw_line")
    parsed = [
        (line, brute_force.parse_rating_line(line)) for (line,) in to_tuples(lines)
    ]
    assert_rows_equal(
        parse_rating_lines(lines), [fields for _, fields in parsed if fields]
    )
    invalid_lines = find_invalid_rating_lines(lines).dropna().drop("reason")
    assert_rows_equal(invalid_lines, [(line,) for line, fields in parsed if not fields])


def test_rating_files_load_exactly_once_across_failures_and_reruns(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    # The ratings and the malformed line are synthetic test data.
    (input_dir / "week 1.dat").write_bytes(b"1::2::3::4\r\n1::2::3::4\r\n1::2::NA::4")
    load_rating_files(spark, str(input_dir), output)
    (input_dir / "week 2.dat").write_text("5::6::0.5::7\n")
    with stopped_before_committing("ratings", tmp_path):
        load_rating_files(spark, str(input_dir), output)
    load_rating_files(spark, str(input_dir), output)
    store = load_rating_files(spark, str(input_dir), output)

    expected = [("week 1.dat", 1, 2, 3.0, 4)] * 2 + [("week 2.dat", 5, 6, 0.5, 7)]
    assert_rows_equal(store.read("ratings"), expected)
    assert_rows_equal(
        store.read("quarantine"), [("week 1.dat", "1::2::NA::4", "bad rating")]
    )
    assert_rows_equal(store.read("files"), [("week 1.dat", 3), ("week 2.dat", 1)])


def test_load_movie_files_counts_lines_without_id(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "m.dat").write_text("1::Été (1999)::Spy\n\nx::y\n", encoding="utf-8")
    store = load_movie_files(spark, str(input_dir), str(tmp_path / "output"))
    expected = [(1, "Été (1999)", "Spy"), (None, "", ""), (None, "y", "")]
    assert_rows_equal(store.read("movies"), [("m.dat", *row) for row in expected])
    assert store.notes["n_without_id"] == 2


def test_cleaning_accounts_for_all_rows_and_backfill_is_idempotent(data, tmp_path):
    output = str(tmp_path)
    for _ in range(2):
        store = upkeep.store_clean_ratings(data["ratings"], data["movies"], output)
    before = store.read("clean_ratings")
    assert before.count() + store.read("quarantine").count() == data["ratings"].count()

    first_run = upkeep.backfill_release_years(data["year_fixes"], output)
    after = first_run.read("clean_ratings")
    year_cols = ("release_year", "year_diff")
    assert_rows_equal(after.drop(*year_cols), to_tuples(before.drop(*year_cols)))
    changes = first_run.read("year_changes").select(
        "rating_id", "new_year", "year_diff"
    )
    assert_rows_equal(
        after.exceptAll(before).select("rating_id", *year_cols), to_tuples(changes)
    )

    second_run = upkeep.backfill_release_years(data["year_fixes"], output)
    assert second_run.read("year_changes").isEmpty()
    assert second_run.paths("clean_ratings") == first_run.paths("clean_ratings")


@pytest.mark.parametrize(
    ("merge", "start", "lines", "name"),
    [
        (upkeep.upsert_catalogue, "movies", "movie_lines", "catalogue"),
        (upkeep.merge_current_ratings, "ratings", "rating_lines", "current_ratings"),
    ],
)
def test_merges_are_atomic_and_idempotent(
    spark, data, tmp_path, merge, start, lines, name
):
    def read_stored_rows() -> list[tuple]:
        return to_tuples(TableStore(spark, str(tmp_path)).read(name))

    merge(data[start], data[lines].limit(0), str(tmp_path))
    initial_rows = read_stored_rows()
    with stopped_before_committing(name, tmp_path):
        merge(data[start], data[lines], str(tmp_path))
    assert read_stored_rows() == initial_rows

    merged = merge(data[start], data[lines], str(tmp_path))
    assert read_stored_rows() != initial_rows
    assert paths_by_table(
        merge(data[start], data[lines], str(tmp_path))
    ) == paths_by_table(merged)

    # The same lines under file names that sort earlier form a new batch, but merging it is a no-op.
    late_lines = data[lines].selectExpr("'!' || file_name AS file_name", "raw_line")
    rerun = merge(data[start], late_lines.filter("file_name != '!'"), str(tmp_path))
    assert rerun.read("changes").isEmpty() and rerun.paths(name) == merged.paths(name)


def test_late_arriving_file_preserves_newer_rows_and_quarantine(table, tmp_path):
    movies = table(SCHEMAS["movies"], [(1, "First", "Spy")])
    # Both the valid and the malformed lines are synthetic test data.
    lines_by_file = {
        "w2": ["1::First::Spy", "bad 2"],
        "w1": ["1::Older::Spy", "2::New::", "bad 1"],
    }
    for name in ("w2", "w1", "w2"):
        lines = table(
            SCHEMAS["movie_lines"], [(name, line) for line in lines_by_file[name]]
        )
        store = upkeep.upsert_catalogue(movies, lines, str(tmp_path))
    assert_rows_equal(
        store.read("catalogue").drop("raw_line"),
        [(1, "First", "Spy", "w2"), (2, "New", "", "w1")],
    )
    assert_rows_equal(
        store.read("quarantine").drop("reason"), [("w2", "bad 2"), ("w1", "bad 1")]
    )


def test_small_batch_does_not_shuffle_existing_ratings(data):
    existing = data["ratings"].drop("rating_id")
    changes = compute_rating_changes(existing, parse_rating_lines(data["rating_lines"]))
    updates = materialize(changes)
    for df in (
        select_affected_rows(existing, updates, USER_MOVIE_KEY),
        upsert_rows(existing, updates, USER_MOVIE_KEY),
    ):
        assert "hashpartitioning" not in get_physical_plan(df)


def test_refresh_processes_each_file_exactly_once(data, data_dirs, tmp_path):
    output = str(tmp_path)
    lines = data["rating_lines"]
    start_model(data["ratings"], output)
    refresh_model(lines.filter("file_name = 'week_2.dat'"), output)
    with stopped_before_committing("files", tmp_path):
        refresh_model(lines, output)
    start_model(data["ratings"], output)
    refreshed = refresh_model(lines, output)
    rerun = refresh_model(lines, output)
    assert paths_by_table(rerun) == paths_by_table(refreshed)
    effects = load_current_effects(rerun).toArrow()
    assert_matches_sql(effects, INCREMENTAL_MODEL_REFRESH_SQL, data_dirs["awkward"])


def test_single_row_merge_rewrites_one_bucket(data, table, tmp_path):
    lines = table(SCHEMAS["rating_lines"], [("f", "1::1::0.5::9999999999")])
    before, after = (
        upkeep.merge_current_ratings(
            data["ratings"].filter("ts < 9e9"), batch, str(tmp_path)
        )
        for batch in (lines.limit(0), lines)
    )
    old_paths, new_paths = (
        set(store.paths("current_ratings")) for store in (before, after)
    )
    assert (len(old_paths), len(new_paths - old_paths), len(old_paths - new_paths)) == (
        16,
        1,
        1,
    )
    expected = {row[:2]: row for row in to_tuples(before.read("current_ratings"))}
    expected[1, 1] = 1, 1, 0.5, 9_999_999_999
    assert_rows_equal(after.read("current_ratings"), expected.values())


def test_incremental_backfill_rewrites_one_bucket(data, table, tmp_path):
    upkeep.store_clean_ratings(data["ratings"], data["movies"], str(tmp_path))
    before, after = (
        upkeep.backfill_release_years(
            table(SCHEMAS["year_fixes"], fixes), str(tmp_path)
        )
        for fixes in ([(1, 1, 1950)], [(1, 1, 1950), (2, 2, 1960)])
    )
    assert (
        len(set(after.paths("clean_ratings")) - set(before.paths("clean_ratings"))) == 1
    )
    old_df = before.read("clean_ratings")
    new_df = after.read("clean_ratings")
    assert_rows_equal(
        new_df.filter("movie_id != 2"), to_tuples(old_df.filter("movie_id != 2"))
    )
    assert_rows_equal(
        new_df.filter("movie_id = 2").select("release_year").distinct(), [(1960,)]
    )


def test_refresh_scans_only_affected_movie_bucket(data, table, tmp_path, patch_here):
    start_model(data["ratings"], str(tmp_path))
    scans, original_scan = [], TableStore._scan

    def scan_spy(store, name, paths):
        scans.append((name, len(paths)))
        return original_scan(store, name, paths)

    patch_here(TableStore, "_scan", scan_spy)
    refresh_model(table(SCHEMAS["rating_lines"], [("f", "1::2::3::4")]), str(tmp_path))
    assert [n_paths for name, n_paths in scans if name == "rated"] == [1]


def test_dev_and_validation_partitions_can_be_read_independently(spark, data, tmp_path):
    store = store_dev_validation(data["ratings"], data["movies"], str(tmp_path))
    (folder,) = store.paths("sets")
    splits = {
        name: spark.read.parquet(f"{folder}/set_name={name}")
        for name in ("dev", "validation")
    }
    sizes = [(name, df.count(), len(df.columns)) for name, df in splits.items()]
    assert_rows_equal(store.read("set_sizes"), sizes)
    assert_rows_equal(store.read("preview"), sorted(to_tuples(splits["dev"]))[:3])


def test_validate_split_detects_replaced_row(table):
    with pytest.raises(RuntimeError, match="not the input's"):
        validate_split(
            table("id long", [(1,), (2,)]), table("id long", [(1,), (1,)]), key="id"
        )


def test_tuning_resumes_without_rerunning_completed_stages(
    spark, data, data_dirs, tmp_path
):
    output = str(tmp_path)
    with stopped_before_committing("predictions", tmp_path):
        study.tune_final_model(data["ratings"], data["movies"], output)
    partial_store = TableStore(spark, output)
    assert {"sets", "tuning_curve", "model_user"} <= set(partial_store.names)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(study, "fit_grid", pytest.fail)
        store = study.tune_final_model(data["ratings"], data["movies"], output)

    assert paths_by_table(partial_store) < paths_by_table(store)
    predictions = store.read("predictions")
    assert_matches_sql(
        predictions.toArrow(), TUNED_FINAL_MODEL_SQL, data_dirs["awkward"]
    )
    assert store.read("accuracy").first().n_scored == predictions.count()
    model = BiasModel.load(store)
    assert model.recipe[MOVIE_EFFECT].lam == predictions.first().lam
    n_fitted = model.tables[MOVIE_EFFECT].groupBy().sum("n").first()[0]
    assert n_fitted == select_sets(store.read("sets"), "train").count()
    with pytest.raises(ValueError, match="other settings"):
        study.tune_final_model(
            data["ratings"], data["movies"], output, StudySettings(test_seed=2)
        )
    with pytest.raises(ValueError, match="other input"):
        study.tune_final_model(data["probe_ratings"], data["movies"], output)


def test_stores_train_test_validation_split_sizes(data, data_dirs, tmp_path):
    splits = brute_force.study_sets(
        brute_force.read_complete_rows(data_dirs["awkward"])
    )
    expected = [
        (name, len(rows), 5)
        for name, rows in zip(("train", "test", "validation"), splits)
    ]
    assert_rows_equal(
        store_study_sets(data["ratings"], str(tmp_path)).read("set_sizes"), expected
    )


def test_movie_deduplication_remaps_ratings_and_is_idempotent(table, tmp_path):
    titles = [
        "Ferry, The (1998)",
        "FERRY,\tthe(1998) ",
        "Ferry",
        "Ferry",
        "É (1)",
        "é (1)",
        None,
    ]
    movies = table(
        SCHEMAS["movies"], [(m, title, None) for m, title in enumerate(titles)]
    )
    rows = [
        (1, 7, 0, 2.0, 0),
        (2, 7, 1, 4.0, 0),
        (3, 7, 99, 1.0, 0),
        (4, None, 1, None, None),
    ]
    store = upkeep.merge_duplicate_movies(
        table(SCHEMAS["ratings"], rows), movies, str(tmp_path)
    )
    assert_rows_equal(
        store.read("ratings").select("rating_id", "movie_id"),
        [(1, 0), (2, 0), (3, 99), (4, 0)],
    )
    assert_rows_equal(store.read("movies"), to_tuples(movies.filter("movie_id != 1")))
    assert_rows_equal(
        store.read("report").filter("n_ids > 1"),
        [(m, 0, 2, 1, 2, 1, 3.0) for m in (0, 1)],
    )
    rerun = upkeep.merge_duplicate_movies(
        store.read("ratings"), store.read("movies"), str(tmp_path)
    )
    assert rerun.read("report").filter("kept_id != movie_id").isEmpty()


@pytest.mark.parametrize("is_hot", [False, True])
def test_validity_periods_support_point_in_time_lookups(spark, cramped_spark, is_hot):
    rng = random.Random(0)
    session = cramped_spark if is_hot else spark
    rating_by_ts = {
        rng.randrange(1, 3 << 20): rng.choice([None, 3.0, 3.0, 4.0]) for _ in range(80)
    }
    events = [
        (n, 1, 1, rating, ts, None)
        for n, (ts, rating) in enumerate(rating_by_ts.items())
    ]
    tables = {
        "ratings": [(999, 1, 1, 0.5, min(rating_by_ts))],
        "rating_events": events * 2,
    }
    inputs = (
        session.createDataFrame(to_arrow_table(SCHEMAS[name], rows))
        for name, rows in tables.items()
    )
    periods = materialize(build_validity_periods(*inputs))

    changes = [
        next(group)
        for _, group in groupby(
            sorted(rating_by_ts.items()), key=lambda entry: entry[1]
        )
    ]
    expected_periods = [
        (rating, ts, end)
        for (ts, rating), (end, _) in pairwise([*changes, (None, None)])
        if rating
    ]
    assert_rows_equal(
        periods,
        [
            (1, 1, *period, version)
            for version, period in enumerate(expected_periods, 1)
        ],
    )
    for ts, rating in changes[:3] + changes[-1:]:
        assert_rows_equal(
            get_ratings_as_of(periods, ts), [(1, 1, rating)] if rating else []
        )


@pytest.mark.parametrize("delivered_user", [2, 3])
def test_promotes_candidate_model_only_if_clearly_better(
    table, tmp_path, delivered_user
):
    def run_promotion() -> TableStore:
        return promote_if_better(
            table(SCHEMAS["ratings"], [(1, 1, 1, 3.0, 0)]),
            table(SCHEMAS["rating_lines"], [("f", f"{delivered_user}::1::4::0")]),
            table(SCHEMAS["ratings"], [(n, 2, 1, 4.0, 0) for n in range(5)]),
            table(SCHEMAS["movies"], []),
            str(tmp_path),
        )

    store, rerun = run_promotion(), run_promotion()
    is_better = delivered_user == 2
    assert store.read("comparison").first().promoted == is_better
    means = [
        BiasModel.load(store, name).mu for name in ("serving", "candidate", "model")
    ]
    assert means == [3.0, 3.5, 3.5 if is_better else 3.0]
    assert paths_by_table(rerun) == paths_by_table(store)
