"""Tests that sketch and bootstrap estimates stay within their error bounds."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from halfstar.operators.sketches import (
    estimate_distinct_counts,
    find_heavy_hitter_movies,
)
from halfstar.plans.upkeep import add_yearly_sketches
from halfstar.sources.tables import SCHEMAS
from tests.comparison import assert_rows_equal


def test_sketch_updates_are_idempotent_and_order_independent(table, tmp_path):
    earlier_batch = [(-(2**63), 1, 1, 3.0, 0), (63, 2, 1, 3.0, 0)]
    later_batch = [(62, 2, 5, 3.0, 0), (2**63 - 1, 3, 1, 3.0, 10**8)]
    for batch in (
        later_batch,
        later_batch,
        [],
        earlier_batch[:1],
        earlier_batch + later_batch,
    ):
        store = add_yearly_sketches(table(SCHEMAS["ratings"], batch), str(tmp_path))
    expected = [(1970, 3, 2, 2, 2, 2), (1973, 1, 1, 1, 3, 2)]
    assert_rows_equal(estimate_distinct_counts(store.read("sketches")), expected)


def assert_movie_heavy_hitters(actual: list[dict], movie_ids: list[int]) -> None:
    counts = Counter(movie_ids)
    n_total = len(movie_ids)
    heavy_hitters = {movie for movie, n in counts.items() if n >= 0.002 * n_total}
    assert heavy_hitters <= {row["movie_id"] for row in actual}
    for row in actual:
        assert row["n_total"] == n_total
        assert counts[row["movie_id"]] >= 0.001 * n_total
        assert abs(row["approx_n"] - counts[row["movie_id"]]) <= 0.001 * n_total


def test_finds_heavy_hitters_when_sketch_capacity_is_exceeded(table):
    movie_ids = [
        *range(1000, 61_000),
        *(n for n in range(20, 300, 2) for _ in range(n)),
    ]
    random.Random(1).shuffle(movie_ids)
    ratings = table("movie_id long", [(movie,) for movie in movie_ids]).repartition(2)
    assert_movie_heavy_hitters(
        find_heavy_hitter_movies(ratings).toArrow().to_pylist(), movie_ids
    )
