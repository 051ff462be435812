"""Test that sampling is exact and deterministic, and validation keys always appear in the dev set."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from halfstar.operators import splits
from halfstar.operators.splits import (
    repair_coverage,
    select_sets,
    mark_stratified_holdout,
)
from halfstar.operators.strata import find_strata
from halfstar.plans.holdouts import write_stratified_split
from halfstar.queries.inputs import history
from tests import brute_force
from tests.awkward import to_arrow_table
from tests.comparison import assert_rows_equal, get_physical_plan, to_tuples

RATING_SCHEMA = "rating_id long, rating double"


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(halves=st.lists(st.integers(1, 10), max_size=40), seed=st.integers(0, 200))
@example(halves=[1] * 9 + [10], seed=1)
@example(halves=[1, 10], seed=1)
def test_stratified_sample_matches_sort_based_reference(spark, halves, seed):
    ratings = to_arrow_table(
        RATING_SCHEMA,
        [(row_id, half_stars / 2) for row_id, half_stars in enumerate(halves)],
    )
    holdout_df = mark_stratified_holdout(spark.createDataFrame(ratings), seed).filter(
        "is_holdout"
    )
    expected = brute_force.draw(ratings.to_pylist(), seed)[1]
    assert_rows_equal(
        holdout_df.select("rating_id"), [(row["rating_id"],) for row in expected]
    )


def test_sample_is_unaffected_by_partitioning_or_cutoff_outside_band(
    spark, data_dirs, monkeypatch
):
    ratings = history(spark, data_dirs["small"])
    expected = to_tuples(mark_stratified_holdout(ratings, seed=3))
    monkeypatch.setattr(splits, "BAND_SIGMAS", 0.1)
    assert_rows_equal(
        mark_stratified_holdout(ratings.repartition(5, "user_id"), seed=3), expected
    )


@pytest.mark.parametrize(("share", "n_drawn"), [(0.07, 7), (0.001, 1), (1, 100)])
def test_sample_size_has_no_floating_point_error(table, share, n_drawn):
    ratings = table(RATING_SCHEMA, [(row_id, 3.0) for row_id in range(100)])
    assert (
        mark_stratified_holdout(ratings, 1, share).filter("is_holdout").count()
        == n_drawn
    )


def test_holdout_labelling_does_not_shuffle(spark, data_dirs):
    assert "Exchange" not in get_physical_plan(
        mark_stratified_holdout(history(spark, data_dirs["small"]), seed=1)
    )


def test_rows_reassigned_to_dev_do_not_count_towards_key_coverage(table):
    labelled_df = table(
        "user_id long, movie_id long, is_holdout boolean",
        [
            (1, 1, False),
            (2, 2, False),
            (1, 2, True),
            (3, 1, True),
            (3, 2, True),
            (1, 9, True),
        ],
    )
    assert_rows_equal(
        repair_coverage(labelled_df),
        [
            (1, 1, "dev", False),
            (2, 2, "dev", False),
            (1, 2, "validation", False),
            (3, 1, "dev", True),
            (3, 2, "dev", True),
            (1, 9, "dev", True),
        ],
    )


def stratified_sample_by_sorting(
    targets: np.ndarray, seed: int, percent: int, n_strata: int = 4
) -> tuple:
    """Return each row's stratum and holdout flag, computed by sorting. Row keys are zero-based."""
    boundaries = np.unique(np.quantile(targets, np.linspace(0, 1, n_strata + 1)))
    strata = np.maximum(1, np.searchsorted(boundaries, targets))
    keys = (f"{seed}:{row}".encode() for row in range(len(targets)))
    hash_order = np.argsort(np.array([hashlib.md5(key).digest() for key in keys]))
    is_holdout = np.zeros(len(targets), bool)
    for stratum in np.unique(strata):
        stratum_indices = hash_order[strata[hash_order] == stratum]
        is_holdout[stratum_indices[: -(-len(stratum_indices) * percent // 100)]] = True
    return strata, is_holdout


@pytest.mark.parametrize(
    ("n_rows", "target", "n_strata"),
    [
        (1_000_000, "exp(xxhash64(id) / 1e18) - 3", 4),
        (20_001, "if(id % 3 = 0, 9000, id)", 8),
    ],
    ids=["a million different", "a third alike"],
)
def test_strata_and_sample_match_reference_for_any_numeric_target(
    spark, n_rows, target, n_strata
):
    df = spark.range(n_rows).selectExpr("id", f"{target} AS y")
    strata = find_strata(df, "y", n_strata)
    actual = (
        mark_stratified_holdout(df, 7, 0.07, "id", by=strata).toArrow().sort_by("id")
    )
    expected_strata, expected_holdout = stratified_sample_by_sorting(
        actual["y"].to_numpy(), 7, 7, n_strata
    )
    assert np.array_equal(actual["stratum"].to_numpy(), expected_strata)
    assert np.array_equal(actual["is_holdout"].to_numpy(), expected_holdout)
    assert strata.sizes == dict(zip(*np.unique(expected_strata, return_counts=True)))


@pytest.mark.parametrize(
    ("targets", "expected"),
    [
        ([1, 2, 4, 10], [(1, 1.75), (2, 3.0), (3, 5.5), (4, 10.0)]),
        ([1, 10], [(1, 3.25), (4, 10.0)]),
        ([1, 1, 1, 2, 3], [(1, 2.0)] * 4 + [(2, 3.0)]),
        ([5, 5, None], [(1, 5.0), (1, 5.0), (None, None)]),
        ([None], [(None, None)]),
        ([2**62 + n for n in range(4)], [(n, 2.0**62) for n in (1, 2, 3, 4)]),
    ],
)
def test_strata_match_hand_computed_values(table, targets, expected):
    df = table("y long", [(y,) for y in targets])
    strata = find_strata(df, "y")
    actual = df.select("y", strata.number(), strata.top())
    assert_rows_equal(actual, [(y, *stratum) for y, stratum in zip(targets, expected)])


def test_split_is_written_as_two_partitions_with_strata_report(spark, table, tmp_path):
    targets = [0.5, 0.5, 0.5, 1.5, 2.5, None, math.nan, math.inf]
    df = table("id long, y double", list(enumerate(targets))).toDF("id", "watch time")
    store = write_stratified_split(
        df, str(tmp_path), "watch time", 0.6, seed=2, key="id"
    )
    assert_rows_equal(store.read("strata"), [(1, 0.5, 1.5, 4, 3), (2, 1.5, 2.5, 1, 1)])
    (sets_path,) = store.paths("sets")
    holdout_df, rest_df = (
        spark.read.parquet(f"{sets_path}/set_name={n}") for n in ("holdout", "rest")
    )
    assert_rows_equal(
        holdout_df.select("stratum", "is_holdout"), [(1, True)] * 3 + [(2, True)]
    )
    assert_rows_equal(
        rest_df.select("stratum", "is_holdout"), [(1, False)] + [(None, False)] * 3
    )


def test_train_test_split_recomputes_strata_for_any_target(spark, data_dirs):
    sets_df = splits.study_sets(history(spark, data_dirs["small"]), by="ts")
    resplit_df = splits.split_train_test(select_sets(sets_df, "train", "test"), by="ts")
    assert_rows_equal(
        select_sets(sets_df, "test"), to_tuples(select_sets(resplit_df, "test"))
    )


def test_rejects_strata_computed_from_different_data(table):
    strata = find_strata(table(RATING_SCHEMA, [(row_id, 3.0) for row_id in range(50)]))
    with pytest.raises(ValueError, match="too few rows"):
        mark_stratified_holdout(table(RATING_SCHEMA, [(1, 3.0)]), seed=1, by=strata)


@pytest.mark.parametrize("reused", [False, True])
def test_preserves_input_columns_that_collide_with_internal_names(table, reused):
    df = table(
        f"{RATING_SCHEMA}, Digest string, is_near int",
        [(n, 3.0, f"d{n}", n) for n in range(20)],
    )
    baseline_rows = to_tuples(
        mark_stratified_holdout(df.select("rating_id", "rating"), seed=1)
    )
    expected = [
        (n, rating, f"d{n}", n, *labels) for n, rating, *labels in baseline_rows
    ]
    assert_rows_equal(mark_stratified_holdout(df, seed=1, reused=reused), expected)
