"""Tests that the taste mixture model fits large inputs on user blocks and matches the join-based fit."""

import pytest

from halfstar.models import tastes
from halfstar.operators.partitioning import TASK_ROWS_CONF
from tests.comparison import assert_rows_equal, to_tuples


def test_block_based_recommendations_match_join_based(spark, patch_here):
    def compute_recommendations(session):
        id_exprs = (
            "xxhash64(id % 150) AS user_id",
            "pmod(xxhash64(id), 20 + id % 2 * 40) AS movie_id",
        )
        ratings_df = session.range(0, 2000, 1, 2).selectExpr(*id_exprs)
        return tastes.recommend_by_taste(ratings_df, k=3, n_tastes=3, n_passes=2)

    expected = to_tuples(compute_recommendations(spark))
    session = spark.newSession()
    session.conf.set(TASK_ROWS_CONF, "100")
    patch_here(
        tastes, "repeated_lookups", lambda df: pytest.fail("The ratings were joined")
    )
    assert len(expected) == 150 * 3
    assert_rows_equal(compute_recommendations(session), expected)
