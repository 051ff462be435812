"""Checksums for comparing table contents with a single scan of each table and no join."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import run_concurrently


class Checksum(NamedTuple):
    """A table's row count and sum of row hashes. Ignores row order but reflects duplicates."""

    n_rows: int
    total: int


def compute_checksums(*tables: DataFrame) -> list[Checksum]:
    """Return each table's checksum. The checksum of a union is the field-wise sum over its inputs."""

    def compute_checksum(rows: DataFrame) -> Checksum:
        # xxhash64 skips nulls, so hash the null flags too to detect a value moving to a null column.
        row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
        n_rows, total = rows.agg(
            F.count("*"), F.sum(row_hash.cast("decimal(28)"))
        ).first()
        return Checksum(n_rows, int(total or 0))

    return run_concurrently(tables[0].sparkSession, compute_checksum, tables)
