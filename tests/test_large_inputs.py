"""Tests that large-input query plans return the same rows while limiting shuffle and scratch I/O."""

import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from halfstar.operators.gathering import gathered
from halfstar.operators.partitioning import (
    BROADCAST_BYTES_CONF,
    MIN_HOT_ROWS_CONF,
    TASK_ROWS_CONF,
    count_by_key,
)
from halfstar.queries import get_all_queries
from halfstar.queries.inputs import history
from halfstar.storage import scratch
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    get_reference_sql,
    to_tuples,
)


@pytest.fixture
def tight_spark(spark) -> SparkSession:
    """Return a session that treats the small dataset as large and its users as too big to broadcast."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_CONF, "1000")
    session.conf.set(BROADCAST_BYTES_CONF, "8000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def stored(patch_here) -> list[tuple[list[str], int]]:
    """Record the columns and row count of each scratch table written during the test."""
    tables = []
    original_write = scratch._write_and_read

    def write_spy(*args) -> DataFrame:
        df = original_write(*args)
        tables.append((df.columns, df.count()))
        return df

    patch_here(scratch, "_write_and_read", write_spy)
    return tables


def assert_query_matches_sql(name: str, session: SparkSession, data_dir: str) -> None:
    query = get_all_queries()[name]
    assert_matches_sql(
        query(session, data_dir).toArrow(), get_reference_sql(query), data_dir
    )


@pytest.mark.parametrize("key", ["id % 500", "if(id % 3 > 0, 7, id % 500)"])
def test_gathered_balances_partitions_and_joins_aggregates_without_reshuffle(
    tight_spark, key
):
    def sum_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("id").alias("total"))

    tight_spark.conf.set(MIN_HOT_ROWS_CONF, "10")
    tight_spark.conf.set(TASK_ROWS_CONF, "100")
    df = tight_spark.range(3200).selectExpr("id", f"{key} AS key")
    with gathered(df, "key", count_by_key(df, "key"), 3200) as partitioned:
        assert_rows_equal(
            partitioned.summary(sum_by_key), to_tuples(sum_by_key(df, ["key"]))
        )
        joined = partitioned.with_summary(sum_by_key).select("key", "id", "total")
        assert_rows_equal(joined, to_tuples(df.join(sum_by_key(df, ["key"]), "key")))
        partition_by_id = dict(
            to_tuples(partitioned.rows.select("id", F.spark_partition_id()))
        )
        partition_sizes = to_tuples(
            partitioned.rows.groupBy(F.spark_partition_id()).count()
        )
        assert max(size for _, size in partition_sizes) < 0.25 * 3200
        joined_partitions = joined.select("id", "key", F.spark_partition_id())
        assert all(
            partition_by_id[row_id] == partition
            for row_id, key, partition in to_tuples(joined_partitions)
            if key != 7
        )
    assert "InMemoryTableScan" not in get_physical_plan(joined.select("*"))
