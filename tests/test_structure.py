"""Tests for connected components, k-core computation and Jaccard user similarity."""

import random
from itertools import combinations

import pytest

from halfstar.operators.graph import connected_components, compute_k_core
from halfstar.operators.user_similarity import find_similar_users
from halfstar.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparison import assert_rows_equal

EDGE_SCHEMA = "user_id long, movie_id long"


@pytest.mark.parametrize(
    "links",
    [
        [(1, 1), (2, 1), (3, 2)],
        [(user_id, user_id + offset) for user_id in range(150) for offset in (0, 1)]
        + [(900, 900)],
    ],
    ids=["stars", "long chain"],
)
def test_connected_components_on_star_and_chain_graphs(table, links):
    assert_rows_equal(
        connected_components(table(EDGE_SCHEMA, links)),
        brute_force.components(set(links)),
    )


def test_k_core_iteratively_prunes_dangling_chain(table):
    core_edges = [(0, 0), (0, 1), (1, 0), (1, 1)]
    chain_edges = [
        (user_id, user_id - offset) for user_id in range(2, 6) for offset in (0, 1)
    ]
    rows = [
        (row_id, *edge, 3.0, 0) for row_id, edge in enumerate(core_edges + chain_edges)
    ]
    ratings_df = table(SCHEMAS["ratings"], rows)
    assert_rows_equal(
        compute_k_core(ratings_df, min_ratings=2).select("user_id", "movie_id"),
        core_edges,
    )


@pytest.mark.parametrize("min_jaccard", [0.3, 0.8])
def test_prefix_filter_finds_all_similar_user_pairs(table, min_jaccard):
    rng = random.Random(3)
    base_samples = [rng.sample(range(90), size) for size in (3, 6, 12, 30, 70)]
    user_movies = {
        user: {movie for movie in rng.choice(base_samples) if rng.random() < 0.85}
        | {rng.randrange(3)}
        for user in range(80)
    }
    expected = [
        (a, b, len(user_movies[a] & user_movies[b]), jaccard)
        for a, b in combinations(
            [user for user in user_movies if len(user_movies[user]) >= 2], 2
        )
        if (
            jaccard := len(user_movies[a] & user_movies[b])
            / len(user_movies[a] | user_movies[b])
        )
        >= min_jaccard
    ]
    edges_df = table(
        EDGE_SCHEMA,
        [(user, movie) for user in user_movies for movie in user_movies[user]],
    )
    assert_rows_equal(find_similar_users(edges_df, min_jaccard, min_movies=2), expected)
