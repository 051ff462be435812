"""Tests for the ``is_finite`` vector predicate."""

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from halfstar.llm.vectors import is_finite
from halfstar.storage.scratch import materialize

EDGE_CASE_COMPONENTS = [None, math.nan, math.inf, -math.inf, -0.0, 3e38, -3e38]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_is_finite_matches_python_for_all_edge_case_combinations(table, kind):
    vectors = [
        None,
        *(
            list(components)
            for n in range(4)
            for components in product(EDGE_CASE_COMPONENTS, repeat=n)
        ),
    ]
    vectors_df = materialize(
        table(f"n long, vector array<{kind}>", list(enumerate(vectors)))
    )
    assert {
        row.n for row in vectors_df.filter(is_finite(F.col("vector"))).collect()
    } == {
        n
        for n, vector in enumerate(vectors)
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
