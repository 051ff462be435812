"""Test physical plan properties that only matter at scale and could otherwise regress unnoticed."""

import re

import pytest

from halfstar.operators.cleaning import get_latest_ratings
from halfstar.queries import get_all_queries
from halfstar.queries.inputs import history
from tests.comparison import get_physical_plan


@pytest.fixture
def plan(spark, data_dirs):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(
        get_all_queries()[name](session, data_dirs["small"])
    )


def test_deduplication_applies_window_group_limit_before_shuffle(spark, data_dirs):
    latest_df = get_latest_ratings(history(spark, data_dirs["small"]))
    _, before_shuffle = get_physical_plan(latest_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
