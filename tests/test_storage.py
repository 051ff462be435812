"""Tests for the table store and temporary (scratch) tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from halfstar.session import run_concurrently
from halfstar.storage.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from halfstar.storage.store import TableStore
from tests.comparison import assert_rows_equal


def test_commit_overwrites_and_appends_without_affecting_snapshots(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(
        {"latest": spark.range(1)}, append={"log": spark.range(1)}, notes={"a": 1}
    )
    snapshot_df = store.read("latest")
    store.commit(
        {"latest": spark.range(5, 6)}, append={"log": spark.range(5, 6)}, notes={"b": 2}
    )

    reopened = TableStore(spark, str(tmp_path))
    assert (reopened.names, reopened.notes) == (["latest", "log"], {"a": 1, "b": 2})
    assert_rows_equal(reopened.read("latest"), [(5,)])
    assert_rows_equal(reopened.read("log"), [(0,), (5,)])
    assert_rows_equal(snapshot_df, [(0,)])


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit({"good": spark.range(1)})
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made-up failure')) AS id"
    )
    with pytest.raises(PySparkException):
        store.commit({"good": spark.range(9), "bad": failing_df}, notes={"done": True})

    reopened = TableStore(spark, str(tmp_path))
    assert (reopened.names, reopened.notes) == (["good"], {})
    assert_rows_equal(reopened.read("good"), [(0,)])


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    writer.commit(notes={"by": "first"})
    with pytest.raises(FileExistsError):
        stale_writer.commit(notes={"by": "second"})


def test_compaction_merges_small_parts_and_skips_large_ones(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    part_counts = []
    for batch_id in range(6):
        store.commit(
            append={"log": spark.range(batch_id, batch_id + 1, numPartitions=1)}
        )
        store.compact("log", lambda df: df.coalesce(1), fan_in=2)
        part_counts.append(len(store.paths("log")))
    assert part_counts == [1, 1, 2, 1, 2, 2]
    assert_rows_equal(
        TableStore(spark, str(tmp_path)).read("log"),
        [(batch_id,) for batch_id in range(6)],
    )


def test_committed_stage_is_not_recomputed(spark, tmp_path):
    TableStore(spark, str(tmp_path)).once("stage", lambda: spark.range(2))
    assert_rows_equal(
        TableStore(spark, str(tmp_path)).once("stage", pytest.fail), [(0,), (1,)]
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_iteration_checkpoint_retains_only_latest_version(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.advance(spark.range(2))
    second_df = checkpoint.advance(first_df.selectExpr("id + 1 AS id"))
    assert_rows_equal(second_df, [(1,), (2,)])
    assert (
        get_first_input_file(second_df).exists()
        and not get_first_input_file(first_df).exists()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = run_concurrently(
            spark, materialize, [spark.range(1), spark.range(2)]
        )
    assert get_first_input_file(unscoped_df).exists()
    assert not any(get_first_input_file(df).exists() for df in scoped_dfs)


def test_store_opens_latest_version_after_each_commit(spark, tmp_path):
    for n_commits in range(19):
        store = TableStore(spark, str(tmp_path))
        assert store.notes.get("next", 0) == n_commits
        store.commit(notes={"next": n_commits + 1})
