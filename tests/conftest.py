"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.partitioning import BROADCAST_BYTES_CONF, MIN_HOT_ROWS_CONF
from halfstar.queries import get_all_queries
from halfstar.session import create_local_session
from tests.awkward import to_arrow_table, make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Limit JIT compilation: on tiny test data, optimizing generated code costs more than it saves.
    jvm_options = (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = create_local_session(
        settings={"spark.driver.extraJavaOptions": jvm_options}
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session with a large UTC offset and broadcast joins disabled to mimic full scale."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set(MIN_HOT_ROWS_CONF, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture
def table(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(to_arrow_table(schema, rows))


@pytest.fixture
def patch_here(monkeypatch) -> Callable[[object, str, Callable], None]:
    """Patch a function in the test's context only, leaving background queries unaffected."""
    in_test_context = ContextVar("is_own", default=False)

    def patch(target: object, name: str, replacement: Callable) -> None:
        original = getattr(target, name)

        def dispatch(*args, **kwargs):
            return (replacement if in_test_context.get() else original)(*args, **kwargs)

        in_test_context.set(True)
        monkeypatch.setattr(target, name, dispatch)

    return patch


class DataDirs(dict):
    """Map dataset names to directories. Only external datasets require ``TEST_DATA_DIR``."""

    def __missing__(self, data_set: str) -> str:
        scale_factor = {"small": "sf0.001", "medium": "sf0.01"}[data_set]
        return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataDirs:
    return DataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def data_dir(data_dirs, data_set) -> str:
    """Return the directory for the test's ``data_set`` parameter."""
    return data_dirs[data_set]


@pytest.fixture(scope="session")
def pending_results(request, spark, cramped_spark, data_dirs) -> Iterator[dict]:
    """Run the selected tests' queries concurrently, since one small query leaves cores idle."""

    def run_query(query_name: str, data_set: str) -> pa.Table:
        session = cramped_spark if data_set == "awkward" else spark
        return get_all_queries()[query_name](session, data_dirs[data_set]).toArrow()

    selected_cases = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["data_set"])
        for test in request.session.items
        if "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(max(1, min(6, os.cpu_count() - 2)))
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, query, data_set) -> pa.Table:
    """Return the query result for the test's ``query`` and ``data_set`` parameters."""
    return pending_results[query, data_set].result()
