"""Hash-partition a table into bucket subfolders, so that an update touches only a few of them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.storage import files

ROWS_PER_BUCKET = 8_000_000
MIN_BUCKETS = 16
# Capped because the manifest lists every bucket.
MAX_BUCKETS = 1 << 16


class Buckets(NamedTuple):
    """A bucketing spec that assigns rows to ``n`` buckets by a hash of their ``keys``."""

    keys: Sequence[str]
    n: int

    @classmethod
    def fitting(cls, df: DataFrame, *keys: str) -> "Buckets":
        """Choose a bucket count for a table about the size of the materialized table ``df``."""
        return cls(
            keys, min(max(df.count() // ROWS_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)
        )

    def subfolders_of(self, df: DataFrame) -> set[str]:
        """Return the bucket subfolders that the keys in ``df`` hash to."""
        return {
            f"bucket={n}" for (n,) in df.select(self._number()).distinct().collect()
        }

    def write(self, df: DataFrame, folder: str) -> list[str]:
        """Write ``df`` to a new folder, partitioned by bucket, and return the subfolder names.

        A bucket skewed by a hot key is split across tasks.
        """
        bucketed_df = df.withColumn("bucket", self._number()).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.parquet(folder, partitionBy="bucket")
        return files.list_subfolders(df.sparkSession, folder)

    def _number(self) -> Column:
        # Cast to string so that equal keys of different integer types get the same hash.
        return F.pmod(
            F.xxhash64(*(F.col(key).cast("string") for key in self.keys)), F.lit(self.n)
        )
