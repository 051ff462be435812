"""Validate exact models against a linear algebra solution and other models by holdout accuracy."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from halfstar.models import segments
from halfstar.models.genre_weights import fit_genre_weights
from halfstar.models.joint import fit_joint_effects
from halfstar.models.segments import segment_users
from halfstar.models.supervised import predict_from_catalogue
from halfstar.operators import nearest
from halfstar.operators.nearest import find_nearest_neighbours
from halfstar.queries.inputs import catalogue, history
from halfstar.sources.tables import SCHEMAS
from tests import brute_force
from tests.awkward import write_tables
from tests.brute_force import read_complete_rows, root_mean_square
from tests.comparison import assert_rows_equal, to_tuples


def fit_reference_ridge(rows: list[dict], get_features) -> tuple[float, dict]:
    """Return the mean rating and each feature's count and ridge weight, with an L2 penalty of 5."""
    index = {
        feature: i
        for i, feature in enumerate({f for row in rows for f in get_features(row)})
    }
    design = np.zeros((len(rows), len(index)))
    for i, row in enumerate(rows):
        design[i, [index[feature] for feature in get_features(row)]] = 1
    ratings = np.array([row["rating"] for row in rows])
    mu = float(ratings.mean()) if rows else 0.0
    weights = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(index)), design.T @ (ratings - mu)
    )
    return mu, {
        feature: (int(design[:, i].sum()), float(weights[i]))
        for feature, i in index.items()
    }


def assert_joint_optimum(
    actual: list[dict], rows: list[dict], tolerance: float
) -> None:
    mu, expected = fit_reference_ridge(
        rows, lambda row: [("user", row["user_id"]), ("movie", row["movie_id"])]
    )
    assert len(actual) == len(expected)
    for row in actual:
        n, effect = expected[row["kind"], row["entity_id"]]
        assert (row["n"], row["effect"]) == (n, pytest.approx(effect, abs=tolerance))
        assert row["adjusted_mean"] == pytest.approx(mu + row["effect"])


def test_joint_fit_converges_where_alternating_updates_are_slow(table):
    rows = [(0, 0, 5.0)] * 4000 + [(1, 1, 1.0), (1, 2, 2.0)] * 1500 + [(0, 1, 3.0)]
    ratings = table("user_id long, movie_id long, rating double", rows)
    fitted = fit_joint_effects(ratings, tolerance=1e-6).toArrow().to_pylist()
    assert_joint_optimum(fitted, ratings.toArrow().to_pylist(), 1e-6)


def compute_exact_genre_weights(data_dir: str) -> list[tuple]:
    genres = brute_force.genres_by_movie(data_dir)
    mu, solution = fit_reference_ridge(
        read_complete_rows(data_dir), lambda row: genres[row["movie_id"]]
    )
    return [(genre, n, weight, mu + weight) for genre, (n, weight) in solution.items()]


@pytest.fixture
def many_genres(tmp_path) -> str:
    """Write a synthetic dataset with 300 genres, where each user rates within one of 12 genre groups."""
    rng = random.Random(1)
    movies = [
        (m, "Movie (2000)", f"g{m % 300}|g{(m + m // 300 * 12) % 300}")
        for m in range(600)
    ]
    pairs = [
        (u, u % 12 + 12 * rng.randrange(50)) for u in range(1000) for _ in range(25)
    ]
    ratings = [
        (n, user, movie, 1.0 + movie % 5, 0) for n, (user, movie) in enumerate(pairs)
    ]
    return write_tables(tmp_path, {"movies": movies, "ratings": ratings})


def test_genre_weights_are_exact_for_hundreds_of_genres(spark, many_genres):
    weights = fit_genre_weights(
        history(spark, many_genres), catalogue(spark, many_genres)
    )
    assert_rows_equal(weights, compute_exact_genre_weights(many_genres))


def test_genre_features_do_not_collide(table):
    genres = ["action", "cartoon", *(f"g{n}" for n in range(600))]
    movies = table(
        SCHEMAS["movies"], [(m, None, genre) for m, genre in enumerate(genres)]
    )
    movie_ratings = [(m, 1.0 + 3 * (m % 2)) for m in range(len(genres))]
    ratings = table(
        SCHEMAS["ratings"], [(m, 1, m, rating, 0) for m, rating in movie_ratings]
    )
    assert_rows_equal(
        predict_from_catalogue(ratings, movies).select("movie_id", "prediction"),
        movie_ratings,
        0.05,
    )


def check_and_get_rmse_ratio(result, data_dir: str) -> float:
    """Validate a challenger model's rows and baseline, and return its RMSE relative to the baseline's."""
    model = brute_force.fit(
        read_complete_rows(data_dir), brute_force.EFFECT_KEYS[:2], lam=5
    )
    probe = {
        row["rating_id"]: row for row in read_complete_rows(data_dir, "probe_ratings")
    }
    baselines = [
        (key, sum(term or 0 for term in model(row))) for key, row in probe.items()
    ]
    assert_rows_equal(result.select(["rating_id", "baseline"]), baselines)
    rows = result.to_pylist()
    assert all(0.5 <= row["prediction"] <= 5 for row in rows)
    challenger_rmse, baseline_rmse = (
        root_mean_square(
            row[column] - probe[row["rating_id"]]["rating"] for row in rows
        )
        for column in ("prediction", "baseline")
    )
    return challenger_rmse / baseline_rmse


def test_segmentation_uses_one_dimension_per_genre_for_hundreds_of_genres(
    spark, many_genres
):
    segments_df = segment_users(
        history(spark, many_genres), catalogue(spark, many_genres)
    )
    assert_clusters_compact_and_converged(segments_df.toArrow(), many_genres)


@pytest.mark.parametrize("n_profiles", [2, 5])
def test_empty_clusters_are_reseeded_while_profiles_differ(
    table, monkeypatch, n_profiles
):
    monkeypatch.setattr(segments, "KMeans", lambda k, **kwargs: KMeans(k=2, **kwargs))
    movies = table(SCHEMAS["movies"], [(m, None, f"g{m}") for m in range(n_profiles)])
    ratings = table(
        SCHEMAS["ratings"], [(u, u, u % n_profiles, 3.0, 0) for u in range(20)]
    )
    assignments = {
        (r.user_id % n_profiles, r.cluster_no)
        for r in segment_users(ratings, movies, 4).collect()
    }
    assert len(assignments) == n_profiles and len(
        set(dict(assignments).values())
    ) == min(n_profiles, 4)


def assert_clusters_compact_and_converged(result, data_dir: str) -> None:
    genres = brute_force.genres_by_movie(data_dir)
    all_genres = sorted(set().union(*genres.values()))
    rows_with_genres = [
        row for row in read_complete_rows(data_dir) if genres[row["movie_id"]]
    ]
    user_movies = brute_force.movies_by_user(rows_with_genres)
    assert_rows_equal(
        result.select(["user_id", "n_movies"]),
        [(u, len(movies)) for u, movies in user_movies.items()],
    )

    profiles = np.array(
        [
            [
                np.mean([genre in genres[movie] for movie in user_movies[user]])
                for genre in all_genres
            ]
            for user in result["user_id"].to_pylist()
        ]
    )
    labels = result["cluster_no"].to_numpy() - 1
    assert set(labels) == set(range(8))
    assert len(np.unique(np.c_[profiles, labels], axis=0)) == len(
        np.unique(profiles, axis=0)
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(8)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert result["sq_distance"].to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def assert_neighbours_match_brute_force(points: DataFrame, actual: DataFrame) -> None:
    """Assert that neighbours match brute force, except for borderline rounding at nine decimals."""
    ids, vectors = map(np.array, zip(*sorted(to_tuples(points))))
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    cosines = (unit_vectors @ unit_vectors.T).round(9)
    np.fill_diagonal(cosines, -2)
    expected_indices = np.argsort(-cosines, axis=1, kind="stable")[:, :10]
    _, _, neighbours, similarities = map(np.array, zip(*sorted(to_tuples(actual))))
    assert similarities == pytest.approx(
        np.take_along_axis(cosines, expected_indices, 1).ravel(), abs=2e-9
    )
    assert np.mean(neighbours == ids[expected_indices].ravel()) > 0.9999


def test_neighbours_are_exact_for_clustered_collinear_and_zero_vectors(
    table, monkeypatch
):
    monkeypatch.setattr(nearest, "FAN_OUT", 8)
    vectors = np.random.default_rng(5).normal(size=(4000, 4))
    vectors[:1000] = 1 + vectors[:1000] / 100
    vectors[1000:2000] = np.arange(1, 1001)[:, None] * vectors[2000]
    vectors[2001:2020] = 0
    points = table("id long, vector array<double>", list(enumerate(vectors.tolist())))
    assert_neighbours_match_brute_force(
        points, find_nearest_neighbours(points, dimensions=4, block_size=40)
    )
