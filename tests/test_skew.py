"""Test that joins, ranks and running totals are exact and distribute hot keys across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators import joins
from halfstar.operators.joins import lookup, repeated_lookups, tiled_join
from halfstar.operators.partitioning import (
    BROADCAST_BYTES_CONF,
    MIN_HOT_ROWS_CONF,
    estimate_tasks_for_table,
)
from halfstar.operators.ranking import with_global_position, with_prior_totals
from halfstar.operators.user_similarity import find_similar_users
from halfstar.storage import files
from halfstar.storage.scratch import materialize
from tests.awkward import to_arrow_table
from tests.comparison import assert_rows_equal, get_physical_plan, to_tuples


@pytest.fixture
def unmerged_spark(cramped_spark):
    """Return a session without broadcast joins or AQE partition coalescing, so skew is measurable."""
    session = cramped_spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set(MIN_HOT_ROWS_CONF, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def create_skewed_df(spark, hot_key: str = "7", n_rows: int = 3200) -> DataFrame:
    return spark.range(n_rows, numPartitions=32).selectExpr(
        "id", f"if(id % 3 > 0, {hot_key}, id % 500) AS key"
    )


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cramped_spark, how):
    df = create_skewed_df(cramped_spark)
    lookup_df = cramped_spark.range(300).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        lookup(df, lookup_df, "key", how), to_tuples(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", ["7", "9999", "NULL"])
def test_lookup_distributes_matched_and_unmatched_hot_keys(unmerged_spark, hot_key):
    df = create_skewed_df(unmerged_spark, hot_key)
    lookup_df = unmerged_spark.range(300).toDF("key")
    assert largest_partition_fraction(df.join(lookup_df, "key", "left")) > 0.6
    assert largest_partition_fraction(lookup(df, lookup_df, "key")) < 0.15


def test_lookup_distributes_hot_key_from_single_input_partition(unmerged_spark):
    df = create_skewed_df(unmerged_spark).coalesce(1)
    lookup_df = unmerged_spark.range(300).toDF("key")
    assert largest_partition_fraction(lookup(df, lookup_df, "key")) < 0.15


def test_small_file_with_large_strings_is_not_broadcast(spark):
    titles = materialize(
        spark.range(0, 10**5, 1, 1).selectExpr("id", "repeat('x', 10000) AS title")
    )
    assert files.input_files_fit_within(titles, 1 << 20)
    assert estimate_tasks_for_table(titles) > 10


def test_lookup_broadcasts_only_tables_verified_to_fit(spark, cramped_spark):
    def is_shuffled(session, lookup_df: DataFrame) -> bool:
        return "hashpartitioning" in get_physical_plan(
            lookup(create_skewed_df(session), lookup_df, "key")
        )

    assert not is_shuffled(spark, materialize(spark.range(300).toDF("key")))
    assert is_shuffled(spark, spark.range(10**7).toDF("key"))
    compressible_df = spark.range(10**6).selectExpr(
        "id AS key", "repeat('x', 100) AS compressible"
    )
    assert estimate_tasks_for_table(materialize(compressible_df)) == 2
    assert is_shuffled(cramped_spark, materialize(cramped_spark.range(300).toDF("key")))


def test_repeated_lookups_shuffle_once_and_unpersist_on_exit(unmerged_spark):
    df = create_skewed_df(unmerged_spark)
    counts = materialize(df.groupBy("key").agg(F.count("*").alias("n")))
    with repeated_lookups(df) as join_with:
        for step in range(2):
            lookup_df = counts.withColumn("step", F.lit(step))
            joined = join_with(lookup_df, "key")
            assert_rows_equal(joined, to_tuples(df.join(lookup_df, "key")))
            assert largest_partition_fraction(joined) < 0.15
            plan_above_scan, cache_scan, _ = get_physical_plan(joined).partition(
                "InMemoryTableScan"
            )
            assert cache_scan and "Exchange" not in plan_above_scan
    assert "InMemoryTableScan" not in get_physical_plan(joined.select("*"))


def test_tiled_join_matches_plain_join_and_balances_partitions(
    unmerged_spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    left = create_skewed_df(unmerged_spark, n_rows=240)
    right = create_skewed_df(unmerged_spark, n_rows=180).withColumnRenamed(
        "id", "other"
    )
    joined = tiled_join(left, right, "key")
    assert_rows_equal(joined, to_tuples(left.join(right, "key")))
    assert largest_partition_fraction(joined) < 0.15


def test_user_pairs_with_identical_lists_are_balanced_across_partitions(
    unmerged_spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    identical_lists_df = unmerged_spark.range(200 * 20).selectExpr(
        "id div 20 AS user_id", "id % 20 AS movie_id"
    )
    pairs = find_similar_users(identical_lists_df)
    assert pairs.count() == 200 * 199 // 2
    assert largest_partition_fraction(pairs) < 0.15


def test_global_position_accumulates_across_range_partitions(unmerged_spark):
    df = unmerged_spark.range(500).selectExpr(
        "id * 7919 % 500 AS value", "id % 4 + 1 AS weight"
    )
    sorted_rows = sorted(to_tuples(df), reverse=True)
    positions = accumulate(weight for _, weight in sorted_rows)
    expected = [(*row, position) for row, position in zip(sorted_rows, positions)]
    assert_rows_equal(
        with_global_position(df, [F.desc("value")], weight="weight"), expected
    )


def test_prior_totals_exclude_ties_and_carry_across_time_buckets(cramped_spark):
    rng = random.Random(2)
    timestamps = [-1, 0, 1, 2**17 - 1, 2**17, 2**17 + 1, 10**10]
    rows = [
        (max(0, rng.randrange(-20, 30)), rng.choice(timestamps), n) for n in range(400)
    ]
    expected = [
        (key, ts, value, sum(v for k, t, v in rows if k == key and t < ts))
        for key, ts, value in rows
    ]
    events = cramped_spark.createDataFrame(
        to_arrow_table("key long, ts long, value long", rows)
    )
    assert_rows_equal(
        with_prior_totals(events, "key", "ts", {"before": F.col("value")}), expected
    )
