"""A table store over a job's output folder, with atomic commits across named Parquet tables.

Every write goes to a new subfolder, or *part*, and is visible only once a manifest references it::

    <folder>/ratings/000001-5f3a9c1e/part-*.parquet
    <folder>/_manifests/0000000001.json

An interrupted job therefore leaves the previous version intact, and nothing is ever overwritten or
deleted. A folder supports a single writer at a time and any number of readers.

Frequently updated tables can be bucketed with ``Buckets``. Each bucket of a write is then a
separate part, so an update reads and replaces only the buckets that contain its keys.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from threading import Lock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.functions.formulas import sql_name
from halfstar.session import run_concurrently
from halfstar.storage import files
from halfstar.storage.buckets import Buckets

log = logging.getLogger(__name__)


class Contents(NamedTuple):
    """An object's tables and metadata (``notes``), to be committed together with others."""

    tables: dict[str, DataFrame]
    notes: dict[str, Any]

    @classmethod
    def joined(cls, contents: Iterable["Contents"]) -> "Contents":
        """Merge the tables and notes of several ``Contents`` into one."""
        merged = cls({}, {})
        for item in contents:
            merged.tables.update(item.tables)
            merged.notes.update(item.notes)
        return merged


class TableStore:
    """A snapshot of an output folder's tables and notes, as of opening or its own last commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._publishing = Lock()
        # Manifest state for each table: its schema, its parts with their commit counts, and its
        # bucket spec if it is bucketed.
        self._state = {
            "version": 0,
            "schemas": {},
            "parts": {},
            "buckets": {},
            "notes": {},
        }
        if version := self._latest_version():
            self._state |= json.loads(files.read_text(spark, self._manifest(version)))

    def __contains__(self, name: str) -> bool:
        return name in self._state["parts"]

    @property
    def names(self) -> list[str]:
        """The names of the committed tables."""
        return sorted(self._state["parts"])

    @property
    def notes(self) -> dict[str, Any]:
        """The JSON metadata committed with the tables."""
        return dict(self._state["notes"])

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet folders, oldest first, for use by external tools."""
        if name not in self:
            raise KeyError(f"{self.folder} has no table {name!r}, only {self.names}")
        return [f"{self.folder}/{name}/{part}" for part in self._state["parts"][name]]

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows. Later commits don't affect the returned DataFrame."""
        return self._scan(name, self.paths(name))

    def read_near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets for the given keys, or the full table if it is not bucketed."""
        buckets = self.buckets(name)
        if buckets is None:
            return self.read(name)
        bucket_dirs = buckets.subfolders_of(keys_df)
        paths = [
            path for path in self.paths(name) if path.rpartition("/")[2] in bucket_dirs
        ]
        return (
            self._scan(name, paths)
            if paths
            else self._scan(name, self.paths(name)[:1]).limit(0)
        )

    def buckets(self, name: str) -> Buckets | None:
        """Return a table's bucket spec, or None if it is not bucketed."""
        spec = self._state["buckets"].get(name)
        return spec and Buckets(*spec)

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
        patch: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        partition_by: str | None = None,
        buckets: Mapping[str, Buckets] | None = None,
    ) -> None:
        """Replace, append to or patch tables and set notes in a single atomic commit.

        Args:
            patch: The result of ``read_near``, with rows updated or inserted but none deleted.
            partition_by: The partition column for replaced tables that contain it.
            buckets: Bucket specs for tables that are written in full. Later writes reuse them.
        """
        replace, append, patch = replace or {}, append or {}, patch or {}
        changed = {**replace, **append, **patch}
        bucket_specs = {
            name: (None if name in replace else self.buckets(name))
            or (buckets or {}).get(name)
            for name in changed
        }

        def write_table(name: str) -> list[str]:
            if bucket_specs[name]:
                return self._write_buckets(name, changed[name], bucket_specs[name])
            is_partitioned = name in replace and partition_by in replace[name].columns
            return [
                self._write(
                    name, changed[name], partition_by if is_partitioned else None
                )
            ]

        def merge_parts(name: str, new_parts: list[str]) -> dict[str, int]:
            old_parts = {} if name in replace else self._state["parts"].get(name, {})
            patched_buckets = (
                {"", *map(_get_partition_bucket, new_parts)} if name in patch else set()
            )
            retained = {
                part: n
                for part, n in old_parts.items()
                if _get_partition_bucket(part) not in patched_buckets
            }
            return retained | dict.fromkeys(new_parts, 1)

        written = run_concurrently(self.spark, write_table, changed)
        with self._publishing:
            self._publish(
                schemas={name: df.schema.jsonValue() for name, df in changed.items()},
                parts={
                    name: merge_parts(name, new_parts)
                    for name, new_parts in zip(changed, written)
                },
                buckets=bucket_specs,
                notes=notes or {},
            )
        log.info("Committed %s to %s", ", ".join(changed) or "notes", self.folder)

    def once(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Read a table, first building and committing it if missing, so reruns can resume."""
        if name not in self:
            self.commit({name: build_fn()}, partition_by=partition_by)
        return self.read(name)

    def compact(
        self, name: str, merge_fn: Callable[[DataFrame], DataFrame], fan_in: int
    ) -> None:
        """Compact an appended table's newest ``fan_in`` parts once their commit counts are equal.

        After c appends, both the number of parts and the write amplification are about log(c).
        """
        with self._publishing:
            while True:
                parts = list(self._state["parts"][name].items())
                commit_counts = [n for _, n in parts[-fan_in:]]
                if len(commit_counts) < fan_in or commit_counts[0] > commit_counts[-1]:
                    return
                part = self._write(
                    name, merge_fn(self._scan(name, self.paths(name)[-fan_in:]))
                )
                self._publish(
                    parts={name: {**dict(parts[:-fan_in]), part: sum(commit_counts)}}
                )

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a directory listing.

        This relies on versions being consecutive from 1.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["schemas"][name])
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*map(sql_name, schema.names))
        )

    def _new_part(self) -> str:
        return f"{self._state['version'] + 1:06d}-{uuid4().hex[:8]}"

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        part = self._new_part()
        df.write.parquet(f"{self.folder}/{name}/{part}", partitionBy=partition_by)
        return part

    def _write_buckets(self, name: str, df: DataFrame, buckets: Buckets) -> list[str]:
        part = self._new_part()
        subfolders = buckets.write(df, f"{self.folder}/{name}/{part}")
        return [f"{part}/{subfolder}" for subfolder in subfolders] or [part]

    def _publish(self, **changes: Mapping[str, Any]) -> None:
        version = self._state["version"] + 1
        updated = {
            field: {**self._state[field], **values} for field, values in changes.items()
        }
        manifest = json.dumps({**self._state, **updated, "version": version})
        files.publish_text(self.spark, self._manifest(version), manifest)
        self._state = json.loads(manifest)


def _get_partition_bucket(part: str) -> str:
    return part.partition("/")[2]
