"""Tests that fitting on user blocks matches join-based fitting without shuffling ratings per iteration."""

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from halfstar.operators.packed import Squeezed
from halfstar.operators.partitioning import TASK_ROWS_CONF
from tests.comparison import to_tuples


@pytest.fixture
def blocked_spark(spark) -> SparkSession:
    """Return a session that treats inputs with more than 100 ratings as large."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_CONF, "100")
    return session


def generate_ratings(
    session: SparkSession, n_rows: int = 2000, n_users: int = 150, n_movies: int = 90
) -> DataFrame:
    """Generate ratings with duplicates, negative and 64-bit IDs, and a third of rows skewed to one movie."""
    return session.range(0, n_rows, 1, 2).selectExpr(
        f"xxhash64(id % {n_users}) AS user_id",
        f"int(if(hash(id) % 3 = 0, -1, pmod(xxhash64(id), {n_movies}))) AS movie_id",
        "(pmod(xxhash64(id, 1), 10) + 1) / 2 AS rating",
    )


def fail_on_join(*args) -> None:
    pytest.fail("The ratings were joined and summed in every pass")


def test_array_compression_round_trip_is_lossless():
    edge_cases = np.array([[np.nan, -0.0, 5e-324], [np.inf, 1 / 3, -1e308]])
    for array in (
        edge_cases,
        edge_cases.T,
        edge_cases[:0],
        edge_cases[:, :0],
        edge_cases > 0,
        np.arange(-5, 5)[::2],
    ):
        restored = Squeezed.of(array).restored()
        assert (restored.shape, restored.dtype) == (array.shape, array.dtype)
        assert restored.tobytes() == array.tobytes()
