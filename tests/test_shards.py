"""Test that sharded rows aggregate and join correctly, and large fits shuffle only packed rows."""

import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models import fitting
from halfstar.operators.partitioning import BROADCAST_BYTES_CONF, TASK_ROWS_CONF
from halfstar.operators.shards import lookup_by_id, sharded
from halfstar.queries import get_all_queries
from halfstar.queries.inputs import catalogue, history, probe
from halfstar.storage import scratch
from halfstar.streaming.effects import ErrorMonitor
from tests.awkward import write_tables
from tests.comparison import assert_rows_equal, get_physical_plan, to_tuples


@pytest.fixture
def tight_spark(spark) -> SparkSession:
    """Return a session with 200 rows per task and a broadcast limit too low for 100 users or movies."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_CONF, "200")
    session.conf.set(BROADCAST_BYTES_CONF, "3000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def service(tmp_path_factory) -> str:
    """Write tables with a hot movie ID, movies missing from the catalogue, nulls and unseen probe IDs."""
    rng = random.Random(0)

    def generate_ratings(n_rows: int, n_ids: int) -> list[tuple]:
        ids = [None, *range(-5, n_ids)]
        rating_values = [None, *(n / 2 for n in range(1, 11))]
        column_choices = (
            ids,
            ids + [889] * 50,
            rating_values,
            [None, 1_200_000_000, 1_300_000_000],
        )
        return [(n, *map(rng.choice, column_choices)) for n in range(n_rows)]

    titles = [None, "Ferry (1998)", "Signal (2001)"]
    genres = [None, "", "Drama", "Drama|Spy"]
    movies = [(n, rng.choice(titles), rng.choice(genres)) for n in [*range(140), 889]]
    tables = {
        "ratings": generate_ratings(1200, 150),
        "probe_ratings": generate_ratings(300, 170),
        "movies": movies,
    }
    return write_tables(tmp_path_factory.mktemp("service"), tables)


@pytest.fixture
def stored_columns(patch_here) -> set[str]:
    """Record the column names of all scratch tables written during the test."""
    columns = set()
    original_write = scratch._write_and_read

    def write_spy(df: DataFrame, *args) -> DataFrame:
        columns.update(df.columns)
        return original_write(df, *args)

    patch_here(scratch, "_write_and_read", write_spy)
    return columns


def fail_on_row_shuffle(*args) -> None:
    pytest.fail("Ratings were shuffled row by row")


@pytest.mark.parametrize("common", ["7", "NULL"])
def test_sharding_distributes_hot_key_and_colocates_other_keys(spark, common):
    df = spark.range(0, 6000, 1, 3).selectExpr(
        f"if(id % 3 > 0, {common}, id % 500) AS key", "id"
    )
    with sharded(df, "key", 12, df) as shards:
        partitioned_df = shards.select("key", "id").withColumn(
            "task", F.spark_partition_id()
        )
        assert_rows_equal(partitioned_df.drop("task"), to_tuples(df))
        assert (
            max(size for _, size in to_tuples(partitioned_df.groupBy("task").count()))
            < 0.2 * 6000
        )
        partitions_per_key = to_tuples(
            partitioned_df.groupBy("key").agg(F.count_distinct("task"))
        )
        assert all(
            n == 1 for key, n in partitions_per_key if key not in [None, *shards.hot]
        )
    assert not shards.pieces.is_cached


@pytest.mark.parametrize("n_ids", [1, 250])
def test_sharded_lookup_matches_left_join(tight_spark, n_ids):
    df = tight_spark.range(0, 600, 1, 2).selectExpr(
        "id AS shard", "nullif(int(id % 300) - 9, 3) AS key", "string(id) AS `a.b c`"
    )
    lookup_df = tight_spark.range(0, 300, 1, 2).selectExpr(
        "array(id / 2) AS values",
        f"nullif(id % {n_ids}, 5) AS key",
        "xxhash64(id) AS id",
    )
    joined = lookup_by_id(df, lookup_df, "key", df)
    expected = df.join(lookup_df, "key", "left")
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(joined)
    assert joined.dtypes == expected.dtypes
    assert_rows_equal(joined, to_tuples(expected))


def test_lookup_supports_non_integer_join_keys(tight_spark):
    def create_string_key_df(n_rows: int, value_column: str) -> DataFrame:
        return tight_spark.range(n_rows).selectExpr(
            "string(id % 300) AS key", f"id AS {value_column}"
        )

    df = create_string_key_df(600, "own")
    lookup_df = create_string_key_df(200, "other")
    assert_rows_equal(
        lookup_by_id(df, lookup_df, "key", df),
        to_tuples(df.join(lookup_df, "key", "left")),
    )


def test_error_monitor_joins_batch_only_for_scoring(tight_spark, service, tmp_path):
    ratings = history(tight_spark, service)
    movies = catalogue(tight_spark, service)
    monitor = ErrorMonitor(tight_spark, str(tmp_path), ratings, movies)
    rows_read = tight_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monitor.movies = movies.mapInArrow(count_rows, movies.schema)
    events = probe(tight_spark, service)
    assert len(to_tuples(monitor.contributions(events))) == events.count()
    # The catalogue is scanned once to measure its size and once for the join.
    assert rows_read.value == 2 * movies.count()


def test_shards_encode_ratings_and_movie_attributes_compactly(spark):
    ratings = spark.range(0, 200_000, 1, 1).selectExpr(
        "pmod(hash(id, 1), 20000) * 977L AS user_id",
        "pmod(hash(id, 2), 200) AS movie",
        "(pmod(hash(id, 3), 10) + 1) / 2 AS rating",
    )
    df = ratings.selectExpr(
        "user_id",
        "rating",
        "concat('Drama|Spy|', hash(movie)) AS genres",
        "bigint(pmod(hash(movie, 4), 9000)) AS n",
        "pmod(hash(movie, 5), 90000) / 2 AS total",
    )
    with sharded(df, "user_id", 16, df) as shards:
        n_bytes = shards.pieces.agg(F.sum(F.length("rows"))).first()[0]
    assert n_bytes < 4.2 * 200_000 + 4000 * shards.n_shards


@pytest.mark.parametrize(
    "key", ["tinyint(id % 9)", "if(id % 2 = 0, -1, 1) * 9223372036854775807"]
)
def test_shard_round_trip_is_lossless(spark, key):
    df = spark.range(0, 300, 1, 1).selectExpr(
        f"if(id % 7 = 0, NULL, {key}) AS key",
        "double(array('NaN', '-0.0', '0.0', '-Inf', NULL)[id % 5]) AS odd",
        "float(id / 7) AS single",
        "smallint(id) AS short",
        "nullif(xxhash64(id), xxhash64(3L)) AS wide",
        "CAST(id / 8 AS decimal(30, 3)) AS exact",
        "nullif(id % 3, 0) = 1 AS flag",
        "date_from_unix_date(int(id * 999 - 200000)) AS day",
        "array('', 'Féerie', NULL)[id % 3] AS text",
        "array(array(id / 3, NULL), array(), NULL)[id % 3] AS list",
    )
    columns = df.columns[::-1]
    with sharded(df, "key", 2, df) as shards:
        actual = to_tuples(shards.select(*columns))
    assert sorted(map(repr, actual)) == sorted(
        map(repr, to_tuples(df.select(*columns)))
    )
