"""Semi-joins and anti-joins against a much larger reference table.

Coverage checks use these to compare a hold-out set with the history before it. Nearly all keys
match, so only the few missing keys are materialized and joined back, and the rows are not shuffled
as long as those keys can be broadcast. To find them, a Bloom filter of the probe keys prefilters
the large table during the scan, and an exact join removes the false positives.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.formulas import sql_name
from halfstar.operators.joins import Keys, to_key_list, lookup
from halfstar.operators.partitioning import get_broadcast_limit, count_by_key
from halfstar.storage.scratch import materialize

# At 16 bits per key, the false positive rate is about 1 in 250. Below 2, most other keys pass.
BITS_PER_KEY = 16
LEAST_BITS_PER_KEY = 2
MOST_PROBES = 6
# Every task gets its own copy of the filter, so cap its size at a fraction of the broadcast limit.
FILTER_SHARE = 0.25


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, which allows false positives but no false negatives.

    All bits of a key lie in one 64-bit word (Putze, Sanders and Singler, 2007), so the filter is
    built with a plain ``bit_or`` per word, and a probe is one memory access in generated code.
    """

    words: DataFrame
    n_words: int
    n_probes: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> "BloomFilter | None":
        """Build a filter of ``keys``, or return None if a broadcastable one would be ineffective."""
        spark = keys.sparkSession
        max_words = int(FILTER_SHARE * get_broadcast_limit(spark)) // 8
        n_words = min(n_keys * BITS_PER_KEY // 64 + 1, max_words)
        bits_per_key = 64 * n_words / max(n_keys, 1)
        if bits_per_key < LEAST_BITS_PER_KEY:
            return None
        n_probes = min(round(bits_per_key * math.log(2)), MOST_PROBES)

        word, mask = _bloom_word_and_mask(keys.columns, n_words, n_probes)
        nonzero_words = keys.groupBy(word).agg(F.bit_or(mask)).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(
            spark.createDataFrame(pa.table({"words": [words]})), n_words, n_probes
        )

    def might_hold(self, *columns: str) -> Column:
        """Test whether a row's key may be in the set. Column types must match the key types."""
        word, mask = _bloom_word_and_mask(columns, self.n_words, self.n_probes)
        return F.bitwise_not(self.words.scalar()[word]).bitwiseAND(mask) == 0


def _bloom_word_and_mask(
    columns: Sequence[str], n_words: int, n_probes: int
) -> tuple[Column, Column]:
    """Return a key's word index (from the high hash bits) and mask (six low bits per probe)."""
    hash_sql = f"xxhash64({', '.join(map(sql_name, columns))})"
    word = f"int(shiftrightunsigned({hash_sql}, {6 * MOST_PROBES}) % {n_words})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
        for n in range(n_probes)
    )
    return F.expr(word), F.expr(" | ".join(bits))


@dataclass(frozen=True)
class AbsentKeys:
    """Keys missing from a reference table, stored with their row counts as ``[*keys, n]``.

    ``counts`` has the same schema and covers all input keys. All key comparisons are null-safe.
    """

    keys: Sequence[str]
    table: DataFrame
    counts: DataFrame

    @classmethod
    def find(cls, rows: DataFrame, reference: DataFrame, on: Keys) -> "AbsentKeys":
        """Find the keys of ``rows`` missing from ``reference``, reading only the key columns."""
        keys = to_key_list(on)
        # Equal numbers of different types hash differently, so cast both sides to the wider type.
        probe_keys, reference_keys = rows.select(keys), reference.select(keys)
        widened_cols = [
            F.col(f.name).cast(f.dataType)
            for f in probe_keys.unionByName(reference_keys).schema
        ]
        counts = materialize(count_by_key(probe_keys.select(widened_cols), *keys))

        reference_keys = reference_keys.select(widened_cols)
        if bloom := BloomFilter.of(counts.select(keys), counts.count()):
            reference_keys = reference_keys.filter(bloom.might_hold(*keys))
        # Union and aggregate to join both sides in one shuffle, with keys deduplicated map-side.
        combined = counts.selectExpr("*", "true AS is_absent").unionByName(
            reference_keys.selectExpr("*", "0L AS n", "false AS is_absent")
        )
        key_stats = combined.groupBy(keys).agg(
            F.sum("n").alias("n"), F.every("is_absent").alias("lacks")
        )
        return cls(keys, materialize(key_stats.filter("lacks").drop("lacks")), counts)

    def known_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key exists in the reference table."""
        return self._look_up(rows, "left_anti")

    def unknown_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is missing from the reference table."""
        return self._look_up(rows, "left_semi")

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true where the row's key is missing."""
        flagged = self._look_up(rows, "left", F.lit(True).alias(name))
        return flagged.withColumn(name, F.col(name).isNotNull())

    def _look_up(self, rows: DataFrame, how: str, *extra_cols: Column) -> DataFrame:
        table = self.table.select(*self.keys, *extra_cols)
        return lookup(rows, table, self.keys, how, counts=self.counts, match_nulls=True)


def semi_join(rows: DataFrame, reference: DataFrame, on: Keys) -> DataFrame:
    """Return the rows, including duplicates, whose single or composite key is in ``reference``."""
    return AbsentKeys.find(rows, reference, on).known_rows(rows)


def anti_join(rows: DataFrame, reference: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key is not in ``reference``, the complement of ``semi_join``."""
    return AbsentKeys.find(rows, reference, on).unknown_rows(rows)


def build_id_bitmap(rows: DataFrame, id_column: str) -> DataFrame:
    """Return an exact bitmap of integer ids as ``[word, bits]``, 64 consecutive ids per row."""
    word, mask = _bitmap_word_and_mask(id_column)
    return rows.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))


def exclude_bitmap_ids(
    rows: DataFrame, id_column: str, bitmaps: DataFrame
) -> DataFrame:
    """Drop rows whose id is in any ``build_id_bitmap`` output, reading only the rows' id range."""
    word, mask = _bitmap_word_and_mask(id_column)
    min_word, max_word = map(F.lit, rows.agg(F.min(word), F.max(word)).first())
    in_range = bitmaps.filter(F.col("word").between(min_word, max_word))
    merged_bitmap = materialize(
        in_range.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    joined = lookup(rows.withColumn("word", word), merged_bitmap, "word").fillna(
        0, "bits"
    )
    return joined.filter(F.col("bits").bitwiseAND(mask) == 0).select(rows.columns)


def _bitmap_word_and_mask(id_column: str) -> tuple[Column, Column]:
    return F.shiftright(id_column, 6), F.expr(
        f"shiftleft(1L, int({sql_name(id_column)} & 63))"
    )
