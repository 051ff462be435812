"""Test that file size alone never triggers a broadcast, and small tables are sized without a job."""

import pytest
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import (
    BROADCAST_BYTES_CONF,
    estimate_tasks_for_table,
)
from halfstar.storage import files, sizes
from halfstar.storage.scratch import materialize
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def stored(spark):
    columns = (
        "id",
        "repeat('x', 10) AS `a b`",
        "array(1D, 2D) AS numbers",
        "map(id, 'y') AS nested",
    )
    return materialize(spark.range(100).selectExpr(*columns))


def test_large_table_in_highly_compressed_files_is_not_broadcast(spark, tmp_path):
    pairs = spark.range(0, 20_000_000, 1, 4).selectExpr("id AS key", "id + 1 AS value")
    write_options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
    }
    pairs.write.options(**write_options).parquet(
        str(tmp_path / "pairs"), compression="zstd"
    )
    lookup_df = spark.read.parquet(str(tmp_path / "pairs"))
    assert files.input_files_fit_within(lookup_df, 1 << 20)
    assert sizes.measured_bytes(lookup_df) == 480_000_000
    assert "hashpartitioning" in get_physical_plan(
        lookup(spark.range(10).toDF("key"), lookup_df, "key")
    )


def test_parquet_footer_estimate_matches_measured_size(stored):
    df = stored.drop("nested")
    assert (
        sizes.size_upper_bound(df) == sizes.measured_bytes(df) == 100 * (32 + 10 + 32)
    )


def test_filtered_projection_of_scratch_table_is_sized_without_spark_job(
    stored, patch_here
):
    patch_here(sizes, "measured_bytes", pytest.fail)
    projected_df = stored.filter("id < 50").selectExpr(
        "`a b` AS renamed", "numbers[0] * id AS number"
    )
    assert sizes.size_upper_bound(projected_df) == 100 * (24 + 10)
    assert estimate_tasks_for_table(projected_df) == 1


def test_upper_bound_is_none_when_row_count_or_value_size_may_grow(stored):
    unbounded_dfs = [
        stored.selectExpr("repeat(`a b`, 1000) AS `a b`"),
        stored.select(F.explode("numbers")),
        stored.select("id").union(stored.select("id")),
        stored.select("a b").join(stored.select("a b"), "a b"),
        stored.select("nested"),
    ]
    assert [sizes.size_upper_bound(df) for df in unbounded_dfs] == [None] * len(
        unbounded_dfs
    )


def test_small_subset_of_large_scratch_table_can_be_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "1000")
    ids = materialize(session.range(1000))
    assert (
        estimate_tasks_for_table(ids),
        estimate_tasks_for_table(ids.filter("id < 10")),
    ) == (17, 1)


def test_upper_bound_of_empty_table_is_zero(spark):
    assert (
        sizes.size_upper_bound(materialize(spark.range(0).selectExpr("string(id)")))
        == 0
    )
