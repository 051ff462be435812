"""Test that hard negative mining matches brute force and prunes most rows on clustered data."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm.hard_negatives import MiningConfig, mine_hard_negatives
from halfstar.llm.range_trees import Annuli, RangeTree
from halfstar.llm.window_search import IndexSettings, WindowIndex
from halfstar.llm.window_shards import Shard, ShardSearch, WindowQueries
from tests.comparison import assert_rows_equal

LABELLED_SCHEMA = "vec_id long, embedding array<double>, label string"
TINY_SHARD_SETTINGS = IndexSettings(degree=4, leaf_size=8, shard_size=60, block_size=20)


def brute_force_triplets(
    rows: list[tuple], anchors: list[tuple], scale: int = 256
) -> list[tuple]:
    def quantize(records: list[tuple]) -> set[tuple]:
        return {
            (vec_id, tuple(math.floor(scale * x) for x in vector), label)
            for vec_id, vector, label in records
        }

    triplets, candidates = [], quantize(rows)
    for anchor_id, query, anchor_label in quantize(anchors):
        scored = [
            (sum(map(int.__mul__, query, vector)), vec_id, label)
            for vec_id, vector, label in candidates
        ]
        ranked = sorted(
            (-score, vec_id, label == anchor_label)
            for score, vec_id, label in scored
            if vec_id != anchor_id
        )
        for positive_score, positive_id in [
            (-key, vec_id) for key, vec_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (-key, vec_id) for key, vec_id, same_label in ranked if not same_label
            ]
            in_window = [
                (score, vec_id)
                for score, vec_id in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            for rank, (score, negative_id) in enumerate(in_window[:10], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return triplets


def make_clustered_vectors(
    n_rows: int, n_clusters: int, n_dims: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    points = rng.normal(size=(n_clusters, n_dims))[
        rng.integers(n_clusters, size=n_rows)
    ]
    points += rng.normal(0, 0.05, points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("length", [2, 3, 16])
def test_leaves_with_points_in_annulus_are_never_pruned(length):
    points = make_clustered_vectors(3000, 200, length)
    rng = np.random.default_rng(1)
    tree = RangeTree.grow(points[:500], degree=5, leaf_size=4)
    leaves = tree.leaves_of(points, insert=True)
    inner_radii = rng.uniform(0, 2, 100)
    annuli = Annuli(points[:100], inner_radii, inner_radii + rng.uniform(0, 0.05, 100))

    leaf_visited = np.zeros((100, tree.n_leaves), bool)
    for leaf, query_indices in tree.visits(annuli):
        leaf_visited[query_indices, leaf] = True
    distances = np.linalg.norm(points[:100, None] - points, axis=2)
    point_visited = leaf_visited[:, leaves]
    too_near = distances < inner_radii[:, None]
    too_far = distances > annuli.outer[:, None]
    assert point_visited[~too_near & ~too_far].all()
    assert (
        length > 3
        or max(point_visited[too_near].mean(), point_visited[too_far].mean()) < 0.5
    )


def test_scored_fraction_decreases_as_clustered_shard_grows():
    def scored_fraction(n_rows: int) -> float:
        vectors = list(
            np.floor(256 * make_clustered_vectors(n_rows, n_rows // 100, 6)).astype(
                np.int32
            )
        )
        rows = pa.table(
            {"vec_id": range(n_rows), "label": [0] * n_rows, "vector": vectors}
        )
        shard = Shard.from_bytes(
            Shard.grow(rows, 260, degree=8, leaf_size=32).to_bytes()
        )
        bounds = {
            "query": range(50),
            "lows": [[-(10**6)]] * 50,
            "highs": [[10**6]] * 50,
        }
        search = ShardSearch(
            shard, WindowQueries(pa.table(rows[:50].to_pydict() | bounds), 260), 5, True
        )
        assert len(search.run()) == 250
        return search.n_scored / (50 * n_rows)

    assert scored_fraction(16_000) < scored_fraction(1000) / 4 < 0.1


def test_mining_clustered_data_matches_brute_force_and_visits_few_cells(
    table, monkeypatch
):
    visited_fractions = []
    original_routed = WindowIndex.routed

    def routed_spy(index, queries):
        routed_df = original_routed(index, queries)
        visited_fractions.append(
            routed_df.agg(F.avg(F.size("cells"))).first()[0] / index.top.n_leaves
        )
        return routed_df

    monkeypatch.setattr(WindowIndex, "routed", routed_spy)
    rows = [
        (i, point, str(i % 3))
        for i, point in enumerate(make_clustered_vectors(3000, 60, 3).tolist())
    ]
    vectors_df = table(LABELLED_SCHEMA, rows)
    anchors_df = table(LABELLED_SCHEMA, rows[::100])
    triplets_df = mine_hard_negatives(
        vectors_df, anchors_df, settings=TINY_SHARD_SETTINGS
    )
    assert_rows_equal(triplets_df, brute_force_triplets(rows, rows[::100]))
    assert visited_fractions[0] < 0.25 and visited_fractions[1] < 0.6


def test_handles_ties_duplicates_invalid_rows_and_conflicting_columns(table, cluttered):
    rng = np.random.default_rng(2)
    # Low-cardinality values produce many ties, and a third of the rows share the same vector.
    points = (
        rng.integers(-2, 4, (400, 3)).astype(float).tolist() + [[1.0, 1.0, 0.0]] * 200
    )
    rows = [(i - 300, point, "ab"[i % 2]) for i, point in enumerate(points)]
    rows += [
        rows[0],
        (rows[1][0], [3.0] * 3, "a"),
        (900, [0.0] * 3, "a"),
        (901, [1.0] * 3, ""),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None, 1.0, 1.0],
        [math.nan] * 3,
        [math.inf] * 3,
        [1e300] * 3,
    ]
    invalid_rows = [(950, vector, "a") for vector in invalid_vectors]
    invalid_rows += [(None, [3.0] * 3, "a"), (951, [3.0] * 3, None)]
    anchors = rows[::9] + rows[-4:]
    triplets_df = mine_hard_negatives(
        *(
            cluttered(table(LABELLED_SCHEMA, valid_rows + invalid_rows))
            for valid_rows in (rows, anchors)
        ),
        MiningConfig(scale=1),
        TINY_SHARD_SETTINGS._replace(shard_size=20, max_sample_values=0),
    )
    assert_rows_equal(triplets_df, brute_force_triplets(rows, anchors, scale=1))


# The squares of these values fall on either side of the float32 and float64 exact-integer limits.
@pytest.mark.parametrize("big", [2891, 2**12 + 1, 2**26 - 3, 2**30 + 1])
def test_scores_are_exact_around_float_precision_limits(big):
    ids = [1, 2, 3]
    rows = pa.table(
        {"vec_id": ids, "label": [0] * 3, "vector": [[big, vec_id] for vec_id in ids]}
    )
    bounds = {"query": [0], "lows": [[0]], "highs": [[big * big + 2]]}
    queries = WindowQueries(pa.table(rows[:1].to_pydict() | bounds), big + 1)
    actual = ShardSearch(Shard.grow(rows, big + 1, 2, 1), queries, 5, True).run()
    assert_rows_equal(actual, [(0, 0, 2, big * big + 2)])


def test_empty_vectors_or_anchors_return_no_rows(table):
    nonempty_df = table(LABELLED_SCHEMA, [(1, [1.0], "a"), (2, [1.0], "a")])
    empty_df = table(LABELLED_SCHEMA, [])
    no_vectors_df = mine_hard_negatives(empty_df, nonempty_df)
    no_anchors_df = mine_hard_negatives(nonempty_df, empty_df)
    assert no_vectors_df.dtypes == no_anchors_df.dtypes
    assert no_vectors_df.collect() == no_anchors_df.collect() == []
