"""Tests for approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm.arrays import matrix_to_list_array
from halfstar.llm.projection_forest import (
    ForestIndex,
    ForestSettings,
    nearest_neighbours,
)
from halfstar.llm.projection_trees import Forest
from halfstar.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(
    hits: list, ids: list[int], vectors: np.ndarray, query_ids: list[int]
) -> float:
    """Return recall@5, after asserting that each hit's score is its cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    row_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
    for hit in hits:
        assert hit.score == pytest.approx(
            unit_vectors[row_by_id[hit.query_id]] @ unit_vectors[row_by_id[hit.vec_id]],
            abs=1e-12,
        )
    expected = {
        (q, ids[row])
        for q in query_ids
        for row in np.argsort(-unit_vectors @ unit_vectors[row_by_id[q]])[1:6]
    }
    return len(expected & {(hit.query_id, hit.vec_id) for hit in hits}) / len(expected)


def measure_search(
    spark, path, vectors: np.ndarray, settings: ForestSettings
) -> tuple[float, ...]:
    """Return recall and the mean fractions of vectors scored and cells visited over 500 queries."""
    ids = list(range(len(vectors)))
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": matrix_to_list_array(vectors)}),
        path,
        4096,
    )
    vectors_df = spark.read.parquet(str(path))
    index = ForestIndex(vectors_df, 5, settings)
    queries_df = vectors_df.where("vec_id < 500")
    members = index.members().drop("embedding").toPandas()
    visits = index.visits(queries_df).drop("embedding").toPandas()
    assert len(members) == settings.n_trees * len(vectors)
    candidate_counts = [
        members.vec_id[
            members.leaf.isin(np.concatenate(query_visits.leaves.tolist()))
        ].nunique()
        for _, query_visits in visits.groupby("vec_id")
    ]
    return (
        recall(index.search(queries_df).collect(), ids, vectors, ids[:500]),
        np.mean(candidate_counts) / len(vectors),
        len(visits) / 500 / members.cell.nunique(),
    )


def test_nearest_leaves_yields_all_leaves_in_cost_order():
    points = np.random.default_rng(0).normal(size=(320, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = Forest.grow(points, n_trees=3, depth=5, seed=0)
    assert np.bincount(forest.leaves_of(points).ravel()).tolist() == [10] * 96

    def compute_leaf_cost(leaf: int) -> float:
        tree = leaf // 32
        node = 32 + leaf % 32
        total = 0.0
        while node > 1:
            node, side = divmod(node, 2)
            margin = forest.normals[tree, node] @ points[0] - forest.cuts[tree, node]
            total += margin**2 * (side != (margin > 0))
        return total

    assert list(forest.nearest_leaves(points[0])) == sorted(
        range(96), key=compute_leaf_cost
    )


def test_unclustered_vectors_meet_recall_target(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(ForestSettings().shard_size, 64))
    recall_at_5, scored_fraction, _ = measure_search(
        spark, tmp_path / "vectors", vectors, ForestSettings()
    )
    assert recall_at_5 >= 0.92 and scored_fraction < 0.6


def test_searched_fraction_decreases_as_clustered_table_grows(spark, tmp_path):
    def measure_clustered_search(n_clusters: int) -> tuple[float, float, float]:
        rng = np.random.default_rng(0)
        centres = rng.permutation(rng.normal(size=(n_clusters, 32)).repeat(20, axis=0))
        settings = ForestSettings(shard_size=128, max_sample=10_000)
        return measure_search(
            spark, tmp_path / str(n_clusters), rng.normal(centres, 0.2), settings
        )

    small, large = np.array(
        [measure_clustered_search(100), measure_clustered_search(1600)]
    )
    assert min(small[0], large[0]) >= 0.92
    assert all(large[1:] < small[1:] / 3) and all(large[1:] < 0.03)


def test_merges_results_across_shards_and_query_blocks(table):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (4000, 16)
    )
    vectors_df = table(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    settings = ForestSettings(
        n_trees=6, leaf_size=16, n_leaves=12, shard_size=1000, block_size=80
    )
    hits = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 5, settings
    ).collect()
    assert len(hits) == 1000
    assert recall(hits, list(range(4000)), vectors, list(range(0, 4000, 20))) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(table):
    other_vectors = np.random.default_rng(0).normal(size=(500, 3)).tolist()
    vectors_df = table(
        VECTOR_SCHEMA, list(enumerate([[0.3, 0.1, 0.7]] * 2000 + other_vectors))[::-1]
    )
    settings = ForestSettings(n_trees=2, leaf_size=8, n_leaves=4, shard_size=700)
    hits = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IN (2, 1999)"), 5, settings
    ).collect()
    assert [hit.vec_id for hit in sorted(hits)] == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


@pytest.mark.parametrize("shard_size", [50, 10_000])
def test_deduplicates_neighbours_by_id(table, shard_size):
    duplicate_id_rows = [(n % 2, [1.0, n / 10_000]) for n in range(200)] * 3
    vectors_df = table(
        VECTOR_SCHEMA, duplicate_id_rows + [(n, [1.0, float(n)]) for n in range(2, 10)]
    )
    query_df = table(VECTOR_SCHEMA, [(0, [1.0, 0.0])])
    hits = nearest_neighbours(
        vectors_df, query_df, 5, ForestSettings(shard_size=shard_size)
    ).collect()
    assert [hit.vec_id for hit in sorted(hits)] == [1, 2, 3, 4, 5]


def test_ranks_scores_exactly_beyond_float32_precision(table):
    vectors = 1 + np.random.default_rng(0).normal(0, 1e-7, (300, 8))
    query = np.arange(1.0, 9.0)
    vectors_df = table(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    hits = nearest_neighbours(
        vectors_df, table(VECTOR_SCHEMA, [(-1, query.tolist())])
    ).collect()
    expected_ids = np.argsort(-vectors @ query / np.linalg.norm(vectors, axis=1))[:5]
    assert [hit.vec_id for hit in sorted(hits)] == expected_ids.tolist()


def test_ignores_invalid_vectors(table, cluttered):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = cluttered(
        table(
            VECTOR_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        )
    )
    hits = sorted(nearest_neighbours(vectors_df, vectors_df).collect())
    assert [hit[:3] for hit in hits] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [hit.score for hit in hits[:2]] == pytest.approx([math.sqrt(0.5), -1])


def test_empty_input_or_self_match_returns_no_rows(table):
    single_row_df = table(VECTOR_SCHEMA, [(1, [1.0])])
    empty_df = table(VECTOR_SCHEMA, [])
    assert all(
        nearest_neighbours(*inputs).isEmpty()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )


def test_nearest_embeddings_query_meets_recall_target(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    ids = embeddings["vec_id"]
    hits = nearest_embeddings(spark, corpus_dir).collect()
    assert (
        recall(
            hits,
            ids,
            np.array(embeddings["embedding"]),
            [n for n in ids if n % 50 == 0],
        )
        >= 0.9
    )
