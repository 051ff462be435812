"""Predefined queries over the rating service's tables: ``query(spark, data_dir) -> DataFrame``.

A query that wraps a job runs it in a new scratch folder and returns its main table. To persist the
output, call the job in ``halfstar.plans`` or ``halfstar.streaming`` with your own output folder.

Queries that can be expressed in plain SQL are followed by an equivalent ``<NAME>_SQL`` statement in
the DuckDB dialect. The tests compare the results of the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "study",
    "ingestion",
    "cleaning",
    "upkeep",
    "splits",
    "profiles",
    "trends",
    "effects",
    "evaluation",
    "recommendations",
    "structure",
    "estimates",
    "streams",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public query functions defined in a topic's module, keyed by name."""
    module = import_module(f"{__name__}.{topic}")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
