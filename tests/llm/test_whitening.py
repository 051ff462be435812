"""Tests that block-matrix whitening matches NumPy regardless of how rows are partitioned."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import row_blocks
from halfstar.llm.arrays import list_array_to_matrix
from halfstar.llm.whitening import fit_whitening, identity_error, whiten
from tests.comparison import assert_rows_equal

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def test_matches_numpy_with_many_blocks_and_large_mean(table, monkeypatch):
    monkeypatch.setattr(row_blocks, "BLOCK_VALUES", 6 * 7)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_TASK", 10)
    monkeypatch.setattr(row_blocks, "TASKS_PER_SLAB", 2)
    rng = np.random.default_rng(0)
    distinct_points = 1e7 + rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    points = np.vstack([distinct_points, np.tile(distinct_points[0], (200, 1))])
    vectors_df = table(EMBEDDING_SCHEMA, list(enumerate(points.tolist()))).repartition(
        3, "vec_id"
    )

    model = fit_whitening(vectors_df, n_components=4)
    variances, axes = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    assert model.moments.n == 400
    assert model.explained == pytest.approx(
        variances[:1:-1] / variances.sum(), rel=1e-9
    )
    assert np.abs(model.axes.T @ axes[:, :1:-1]) == pytest.approx(np.eye(4), abs=1e-9)

    whitened_df = whiten(vectors_df, model)
    actual = list_array_to_matrix(whitened_df.toArrow().sort_by("vec_id")["embedding"])
    assert actual == pytest.approx(
        (points - distinct_points.mean(axis=0)) @ model.matrix, abs=1e-6
    )
    assert identity_error(whitened_df.filter("vec_id < 400")) < 1e-8


def test_projection_is_evenly_partitioned(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "BLOCK_VALUES", 2)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_TASK", 4)
    vectors_df = spark.range(0, 64, 1, 2).selectExpr(
        "id AS carried", "array(double(id), 1D) AS vector"
    )
    blocks = row_blocks.RowBlocks(vectors_df, 1, np.zeros(2))
    products = []
    original_multiply = row_blocks.BlockMatrix.multiply

    def multiply_spy(left, right):
        products.append(original_multiply(left, right))
        return products[-1]

    monkeypatch.setattr(row_blocks.BlockMatrix, "multiply", multiply_spy)
    assert_rows_equal(
        blocks.times(np.array([[2.0], [3.0]])), [(n, [2.0 * n + 3]) for n in range(64)]
    )
    assert products[0].blocks.glom().map(len).collect() == [4] * 16


def test_handles_invalid_rows_tied_eigenvalues_and_column_name_collisions(
    table, cluttered
):
    # The four points have equal variance in the first two dimensions and none in the third.
    square_points = [
        [1.0, 0.0, 5.0],
        [-1.0, 0.0, 5.0],
        [0.0, 1.0, 5.0],
        [0.0, -1.0, 5.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None, 0.0, 0.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    rows = [
        *enumerate(square_points + invalid_vectors),
        (0, square_points[0]),
        (None, square_points[1]),
    ]
    vectors_df = cluttered(table(EMBEDDING_SCHEMA, rows)).withColumns(
        {"vector": F.lit(1), "carried": F.lit(2)}
    )

    model = fit_whitening(vectors_df)
    assert model.explained == pytest.approx([0.5, 0.5])
    whitened = whiten(vectors_df, model).toArrow()
    assert whitened.column_names == vectors_df.columns
    expected = [(vec_id, "extra", 1) for vec_id in (0, 0, 1, 2, 3, None)]
    assert_rows_equal(whitened.select(["vec_id", "a.b", "vector"]), expected)
    assert np.linalg.norm(
        list_array_to_matrix(whitened["embedding"]), axis=1
    ) == pytest.approx([2**0.5] * 6)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.1, 0.7]), (2, [0.1, 0.7])]])
def test_zero_variance_yields_no_components(table, rows):
    model = fit_whitening(table(EMBEDDING_SCHEMA, rows))
    assert not len(model.explained)
    assert_rows_equal(
        whiten(table(EMBEDDING_SCHEMA, rows), model),
        [(n, []) for n, vector in rows if vector],
    )


def test_empty_input_returns_no_rows_with_fitted_model(table):
    model = fit_whitening(table(EMBEDDING_SCHEMA, [(1, [0.0]), (2, [4.0])]))
    assert model.matrix.tolist() == [[0.5]]
    assert whiten(table(EMBEDDING_SCHEMA, []), model).collect() == []
