"""Tests that the CLI dispatches to queries, loaders, batch jobs and feed jobs."""

import inspect

import pytest

from halfstar.cli import BATCH_JOBS, main


@pytest.fixture
def run(spark, capsys):
    def run_and_capture(*args) -> str:
        main(["--cluster", *map(str, args)])
        return capsys.readouterr().out

    return run_and_capture


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_input_table_count_matches_job_signature(name):
    job, *tables = BATCH_JOBS[name]
    assert list(inspect.signature(job).parameters).index("output") == len(tables)
