"""Test that semi joins are exact and that the large side is pre-filtered before the shuffle."""

import pytest

from halfstar.operators import membership
from halfstar.operators.membership import AbsentKeys, BloomFilter, anti_join, semi_join
from halfstar.operators.partitioning import BROADCAST_BYTES_CONF
from halfstar.operators.splits import filter_known_keys, repair_supplied_holdout
from tests.awkward import to_arrow_table
from tests.comparison import assert_rows_equal, get_physical_plan


def session_with_byte_limit(spark, n_bytes: int):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, str(n_bytes))
    return session


@pytest.mark.parametrize(("limit", "most_passing"), [(1 << 20, 0.01), (20_000, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, limit, most_passing
):
    session = session_with_byte_limit(spark, limit)
    bloom = BloomFilter.of(session.range(10_000), 10_000)
    assert 8 * bloom.n_words <= limit / 4
    assert session.range(10_000).filter(bloom.might_hold("id")).count() == 10_000
    assert (
        session.range(-100_000, 0).filter(bloom.might_hold("id")).count()
        < most_passing * 100_000
    )


def test_bloom_filter_is_skipped_if_it_would_be_saturated(spark):
    assert (
        BloomFilter.of(session_with_byte_limit(spark, 4000).range(10_000), 10_000)
        is None
    )


# The limits give a well-sized Bloom filter, one with a high false positive rate, and no filter.
@pytest.mark.parametrize("limit", [1 << 20, 64, 0])
def test_joins_are_exact_for_composite_and_null_keys_of_different_types(spark, limit):
    session = session_with_byte_limit(spark, limit)
    rows = [
        (a, b, n) for n, a in enumerate([None, *range(15), 3]) for b in (None, "", "x")
    ]
    known_keys = [
        (a, b) for a in [None, *range(0, 300, 3), 2**40] for b in (None, "x", "y")
    ] * 2
    left = session.createDataFrame(to_arrow_table("a int, b string, n long", rows))
    right = session.createDataFrame(to_arrow_table("a long, b string", known_keys))
    assert_rows_equal(
        semi_join(left, right, ["a", "b"]),
        [row for row in rows if row[:2] in known_keys],
    )
    assert_rows_equal(
        anti_join(left, right, ["a", "b"]),
        [row for row in rows if row[:2] not in known_keys],
    )


def test_keys_are_filtered_before_shuffle_and_only_absent_keys_are_materialized(
    spark, patch_here
):
    plans = []
    original_materialize = membership.materialize
    patch_here(
        membership,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    df = spark.range(-2, 50).selectExpr("id AS key")
    absent_keys = AbsentKeys.find(
        df, spark.range(123_456).selectExpr("id AS key"), "key"
    )
    assert_rows_equal(absent_keys.table, [(-2, 1), (-1, 1)])
    _, before_shuffle = plans[-1].split("Exchange")
    assert before_shuffle.index("xxhash64") < before_shuffle.index("123456")
    assert "hashpartitioning" not in get_physical_plan(absent_keys.known_rows(df))


def test_filtering_on_movie_id_does_not_evaluate_user_id(spark):
    failing_expr = "bigint(raise_error('a user was read')) AS user_id"
    candidates_df = spark.range(3, 7).selectExpr("id AS movie_id", failing_expr)
    known_df = spark.range(5).selectExpr("id AS movie_id", failing_expr)
    assert_rows_equal(
        filter_known_keys(candidates_df, known_df, "movie_id").select("movie_id"),
        [(3,), (4,)],
    )


def test_joins_handle_empty_input_on_either_side(spark):
    assert semi_join(spark.range(0), spark.range(3), "id").isEmpty()
    assert anti_join(spark.range(3), spark.range(0), "id").count() == 3


def test_holdout_repair_supports_arbitrary_keys(table):
    schema = "user_id long, genres string, year int"
    dev = table(schema, [(1, "Spy", 1990), (2, None, 1991)])
    holdout = table(
        schema, [(2, "Spy", 1990), (1, None, 1991), (1, "Spy", 1991), (3, "Spy", 1990)]
    )
    keys_by_flag = {"new_user": "user_id", "new_kind": ["genres", "year"]}
    assert_rows_equal(
        repair_supplied_holdout(dev, holdout, keys_by_flag),
        [
            (1, "Spy", 1990, False, False, "dev"),
            (2, None, 1991, False, False, "dev"),
            (2, "Spy", 1990, False, False, "validation"),
            (1, None, 1991, False, False, "validation"),
            (1, "Spy", 1991, False, True, "dev"),
            (3, "Spy", 1990, True, False, "dev"),
        ],
    )
