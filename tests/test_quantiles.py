"""Test that order statistics are exact for all numeric types, using few passes and small collects."""

import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators import quantiles
from halfstar.operators.quantiles import (
    exact_quantiles,
    build_histogram,
    kth_smallest_by,
    narrowed,
)

CLOSE_DOUBLES = [1.0 + step * 2.0**-52 for step in range(5)] + [1.04, 1.0 + 2.0**-20]
CLOSE_DECIMALS = [
    Decimal(f"-10000000000000000000.00000000000000000{n}") for n in range(5)
]


@pytest.fixture
def collected(patch_here) -> list[int]:
    """Record the number of histogram bins that each pass collects to the driver."""
    sizes = []
    original_count_bands = quantiles._count_bands

    def count_bands_spy(values, band):
        result = original_count_bands(values, band)
        sizes.append(sum(map(len, result.values())))
        return result

    patch_here(quantiles, "_count_bands", count_bands_spy)
    return sizes


def get_values_by_rank(spark, values: pa.Array) -> list:
    df = spark.createDataFrame(pa.table({"x": values}))
    histogram = build_histogram(df, "x")
    ranks = range(1, histogram.n + 1)
    return list(map(narrowed(df, "x", histogram, ranks).value_at, ranks))


@pytest.mark.parametrize(
    "values",
    [
        pa.array(
            [2**63 - 1, 2**63 - 2, 2**63 - 2**57, -(2**63), 1 - 2**63, 0, -1, 1, 1]
        ),
        pa.array([*CLOSE_DOUBLES, *(-x for x in CLOSE_DOUBLES), 0.0, -0.0]),
        pa.array(
            [5e-324, 1e-323, 1e-320, 1.001e-320, 1.79e308, 1.78e308, -1.79e308, 1e-300]
        ),
        pa.array([0.1, 0.10000001, 0.101, -3.0], pa.float32()),
        pa.array([127, 126, -128, -127], pa.int8()),
        pa.array(
            [*CLOSE_DECIMALS, Decimal("1e-18"), Decimal(0)], pa.decimal128(38, 18)
        ),
    ],
    ids=lambda values: str(values.type),
)
def test_distinguishes_adjacent_and_extreme_values(spark, collected, values):
    assert get_values_by_rank(spark, values) == sorted(values.to_pylist())
    assert len(collected) <= 6


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats() | st.floats(100, 101), max_size=12))
def test_ignores_null_nan_and_infinite_values(spark, values):
    finite = [value for value in values if value is not None and math.isfinite(value)]
    assert get_values_by_rank(spark, pa.array(values, pa.float64())) == sorted(finite)


def test_quantiles_of_large_skewed_input_are_exact_in_few_passes(spark, collected):
    skewed_expr = "if(id % 3 = 0, 0.5, pow(xxhash64(id) / 1e18, 9)) AS x"
    df = spark.range(1_500_000).selectExpr(skewed_expr)
    probabilities = [0, 0.001, 0.25, 0.5, 0.9, 1]
    expected = np.quantile(df.toArrow()["x"].to_numpy(), probabilities)
    assert exact_quantiles(df, "x", probabilities) == pytest.approx(expected, rel=1e-14)
    assert (
        len(collected) <= 4
        and max(collected) <= 2 * len(probabilities) * quantiles.FAN_OUT
    )


def test_coarse_rating_scale_needs_one_pass(spark, collected):
    ratings = spark.range(1000).selectExpr("(1 + id % 10) / 2 AS rating")
    assert exact_quantiles(ratings, "rating", [0.25, 0.5]) == [1.5, 2.75]
    assert collected == [10]


def test_all_groups_are_computed_in_the_same_passes(table, collected):
    groups = {"a": range(1000, 1020), None: range(-1010, -1000), "few": [7]}
    df = table(
        "name string, x long", [(name, x) for name in groups for x in groups[name]]
    )
    actual = kth_smallest_by(df, "x", "name", lambda n: n // 2 + 2)
    assert actual == {"a": 1011, None: -1004, "few": None}
    assert len(collected) == 2


def test_all_null_column_returns_none_and_string_column_is_rejected(table):
    assert exact_quantiles(table("x long", [(None,)]), "x", [0.5]) == [None]
    with pytest.raises(TypeError, match="not a number"):
        build_histogram(table("x string", [("1",)]), "x")


def test_raises_if_input_changes_between_passes(table):
    histogram = build_histogram(table("x long", [(1000,), (1001,)]), "x")
    with pytest.raises(RuntimeError, match="changed"):
        narrowed(table("x long", [(5,)]), "x", histogram, [1])
