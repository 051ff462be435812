"""Test that MinHash LSH has high recall and that buckets stay small as the number of lists grows."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.min_hashing import SMALL_BUCKET_SIZE, Search, assign_lsh_buckets
from halfstar.operators.user_similarity import find_similar_users
from halfstar.queries.structure import MAX_FALSE_NEGATIVE_RATE
from halfstar.storage.scratch import materialize
from tests.comparison import to_tuples

LSH_SEARCH = Search.reaching(Fraction(1, 2), MAX_FALSE_NEGATIVE_RATE)
N_MOVIES = 400


def generate_skewed_movie_lists(n_lists: int, size: int) -> np.ndarray:
    """Sample movie lists from a fixed catalogue, with the lowest IDs appearing in nearly every list."""
    sort_keys = np.random.default_rng(0).exponential(size=(n_lists, N_MOVIES))
    return np.argsort(sort_keys * np.arange(1, N_MOVIES + 1))[:, :size]


def rated(spark: SparkSession, movie_lists: np.ndarray) -> DataFrame:
    user_ids = np.arange(len(movie_lists)).repeat(movie_lists.shape[1])
    user_movie_pairs = pa.table({"user_id": user_ids, "movie_id": movie_lists.ravel()})
    return materialize(spark.createDataFrame(user_movie_pairs))


def compute_bucket_sizes(spark: SparkSession, movie_lists: np.ndarray) -> np.ndarray:
    entries = rated(spark, movie_lists).selectExpr(
        "*", "user_id list_id", f"{movie_lists.shape[1]} size"
    )
    return (
        assign_lsh_buckets(entries, LSH_SEARCH)
        .groupBy("bucket")
        .count()
        .toArrow()["count"]
        .to_numpy()
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_bucket_splitting_preserves_recall_at_similarity_threshold(request, session):
    samples = np.random.default_rng(1).permuted(
        generate_skewed_movie_lists(600, 28), axis=1
    )
    movie_lists = np.concatenate([samples[:, :21], samples[:, 7:], samples[:5, :21]])
    user_movie_matrix = np.zeros((len(movie_lists), N_MOVIES))
    np.put_along_axis(user_movie_matrix, movie_lists, 1, axis=1)
    overlap = np.triu(user_movie_matrix @ user_movie_matrix.T, 1)
    expected = {(a, b, overlap[a, b]) for a, b in np.argwhere(overlap >= 14).tolist()}

    ratings = rated(request.getfixturevalue(session), movie_lists)
    pairs = to_tuples(find_similar_users(ratings, miss_rate=MAX_FALSE_NEGATIVE_RATE))
    actual = {pair[:3] for pair in pairs}
    assert len(actual) == len(pairs) >= 0.98 * len(expected)
    assert {(n, 1200 + n, 21) for n in range(5)} <= actual <= expected


def test_candidate_pairs_grow_subquadratically(spark):
    sizes_1k, sizes_10k = (
        compute_bucket_sizes(spark, generate_skewed_movie_lists(n, 20))
        for n in (1000, 10_000)
    )
    assert np.quantile(sizes_10k, 0.999) <= SMALL_BUCKET_SIZE
    assert sizes_10k @ (sizes_10k - 1) < 40 * (sizes_1k @ (sizes_1k - 1))


def test_buckets_of_near_duplicates_are_not_split_unnecessarily(spark):
    movie_lists = np.column_stack(
        [np.tile(np.arange(30), (500, 1)), 100 + np.arange(500)]
    )
    assert compute_bucket_sizes(spark, movie_lists).sum() <= LSH_SEARCH.n_roots * len(
        movie_lists
    )


def test_lower_false_negative_rate_or_threshold_widens_search():
    low_miss_rate = Search.reaching(Fraction(1, 2), 1e-4)
    low_threshold = Search.reaching(Fraction(1, 5), 0.005)
    assert (
        low_miss_rate.n_roots > LSH_SEARCH.n_roots
        and low_miss_rate.least_agreement < LSH_SEARCH.least_agreement
    )
    assert (
        low_threshold.n_roots > LSH_SEARCH.n_roots
        and low_threshold.fan_out > LSH_SEARCH.fan_out
    )


@pytest.mark.parametrize(
    ("threshold", "miss_rate"), [("1/2", -0.1), ("1/2", 1), ("1/100", 0.01)]
)
def test_rejects_infeasible_false_negative_rate(threshold, miss_rate):
    with pytest.raises(ValueError, match="No search"):
        Search.reaching(Fraction(threshold), miss_rate)
