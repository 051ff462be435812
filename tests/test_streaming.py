"""Tests that streaming job results are independent of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.cli import STREAMING_JOBS
from halfstar.queries import streams
from halfstar.session import run_concurrently
from halfstar.sources.tables import SCHEMAS, read_table
from halfstar.storage.store import TableStore
from halfstar.streaming.activity import RatingSessions
from halfstar.streaming.effects import MovieEffects
from halfstar.streaming.feed import FeedJob, read_feed
from halfstar.streaming.tables import CurrentRatings
from tests.awkward import to_arrow_table
from tests.comparison import assert_matches_sql, assert_rows_equal, get_reference_sql


class EventFileSource:
    """A streaming file source that tests populate with synthetic events."""

    def __init__(self, spark, source_dir: Path) -> None:
        source_dir.mkdir()
        self.folder = source_dir
        self.events = read_feed(spark, str(source_dir))

    def deliver(self, events, modified_at: int | None = None) -> None:
        temp_path = self.folder / ".draft"
        pq.write_table(events, temp_path)
        if modified_at:
            os.utime(temp_path, (modified_at, modified_at))
        temp_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def rate(self, *events: tuple) -> None:
        """Write a file of ``(event_id, rating, ts)`` events for a single user and movie."""
        rows = [(event_id, 1, 1, rating, ts, 0) for event_id, rating, ts in events]
        self.deliver(to_arrow_table(SCHEMAS["rating_events"], rows))


def stop_in_batch(job: FeedJob, source: EventFileSource, after_commit: bool) -> None:
    """Inject a failure into the job's next new micro-batch, before or after its rows are committed."""
    original_apply = job._apply

    def fail_batch(*args):
        if after_commit:
            original_apply(*args)
        raise RuntimeError("made-up stop")

    setattr(job, "_apply" if after_commit else "additions", fail_batch)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        job.catch_up(source.events)


@pytest.fixture(scope="module")
def interrupted_results(spark, data_dirs, tmp_path_factory):
    """Return each job's result after three input files, with failures before and after a commit."""
    data_dir = data_dirs["awkward"]
    base_dir = tmp_path_factory.mktemp("feeds")
    events = pq.read_table(f"{data_dir}/rating_events.parquet")

    def run_with_failures(job_name: str):
        def create_job() -> FeedJob:
            job_class, *table_names = STREAMING_JOBS[job_name]
            input_dfs = (
                read_table(spark, data_dir, table_name) for table_name in table_names
            )
            job = job_class(spark, str(base_dir / f"{job_name}-output"), *input_dfs)
            job.fan_in = 2
            return job

        source = EventFileSource(spark, base_dir / job_name)
        source.deliver(events[:300])
        stop_in_batch(create_job(), source, after_commit=True)
        source.deliver(events[300:500])
        stop_in_batch(create_job(), source, after_commit=False)
        source.deliver(events[500:], modified_at=1_000_000_000)
        return create_job().catch_up(source.events).toArrow()

    return dict(
        zip(STREAMING_JOBS, run_concurrently(spark, run_with_failures, STREAMING_JOBS))
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_results_are_independent_of_restarts_and_batch_boundaries(
    interrupted_results, data_dirs, name
):
    reference_sql = get_reference_sql(
        getattr(streams, f"stream_{name.replace('-', '_')}")
    )
    assert_matches_sql(interrupted_results[name], reference_sql, data_dirs["awkward"])


def test_movie_effects_are_readable_while_query_is_active(spark, tmp_path):
    source = EventFileSource(spark, tmp_path / "feed")
    job = MovieEffects(spark, str(tmp_path / "output"))
    assert_rows_equal(job.current(), [])
    query = job.start(source.events)
    try:
        for event, n_ratings, mean in (((1, 4.0, 0), 1, 4.0), ((2, 1.0, 0), 2, 2.5)):
            source.rate(event, (1, 4.0, 0))
            query.processAllAvailable()
            assert_rows_equal(job.current(), [(1, n_ratings, mean, mean, 0.0)])
        assert any(
            "rocksdb" in metric
            for metric in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()


def test_job_fails_to_start_when_checkpoint_is_lost(spark, tmp_path):
    source = EventFileSource(spark, tmp_path / "feed")
    job = MovieEffects(spark, str(tmp_path / "output"))
    TableStore(spark, job.output).commit(notes={"last_batch": 0})
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        job.start(source.events)


def test_late_event_merges_two_sessions(spark, tmp_path):
    source = EventFileSource(spark, tmp_path / "feed")
    job = RatingSessions(spark, str(tmp_path / "output"))
    source.rate((1, 1.0, 100), (2, 2.0, 3700), (3, 5.0, 5501))
    assert job.catch_up(source.events).count() == 3
    source.rate((4, 3.0, 1900))
    assert_rows_equal(
        job.catch_up(source.events), [(1, 100, 3700, 3, 2.0), (1, 5501, 5501, 1, 5.0)]
    )


@pytest.mark.parametrize("fold_share", [0.1, 100])
def test_tombstone_supersedes_older_events_but_not_newer_ones(
    spark, table, tmp_path, fold_share
):
    initial_ratings_df = table(SCHEMAS["ratings"], [(9, 1, 1, 3.0, 100)])
    source = EventFileSource(spark, tmp_path / "feed")
    job = CurrentRatings(spark, str(tmp_path / "output"), initial_ratings_df)
    job.fan_in, job.fold_share = 2, fold_share
    assert_rows_equal(job.current(), [(1, 1, 3.0, 100, None)])
    for event in ((5, None, 100), (4, 2.0, 100), (6, 2.0, 99)):
        source.rate(event)
        assert_rows_equal(job.catch_up(source.events), [])
    source.rate((1, 4.5, 101))
    assert_rows_equal(job.catch_up(source.events), [(1, 1, 4.5, 101, 1)])
    assert len(TableStore(spark, job.output).paths("rollup")) == 1
    assert job.table("rollup").isEmpty() == (fold_share < 1)
