"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.formulas import unique_column_name
from halfstar.llm.columns import document_key, map_texts
from halfstar.llm.components import connected_components
from halfstar.llm.vantage_trees import find_close_links
from halfstar.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint of the full text by bitwise majority vote of shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle's words are
    joined by spaces and hashed with XXH64. Repeated shingles count each time, and a tied bit is 0.
    Text shorter than ``shingle_words`` forms one shingle. Null text, or text without words, gives 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _majority_bits(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())

    return map_texts(text, compute_fingerprints, "long")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``[doc_id, fingerprint, component_id]`` for every row; other columns are ignored.

    Fingerprints match when their Hamming distance is at most ``max_distance``, and no match is
    missed. ``component_id`` is the minimum id in the row's connected component, including its own.
    Texts without words, duplicate rows and null ids are matched like any others; a component with
    only null ids has a null ``component_id``. Texts are never truncated, and an empty table gives
    no rows.
    """
    fingerprints_df, representatives_df = _group_by_fingerprint(
        docs_df, shingle_words, max_distance
    )
    return fingerprints_df.join(representatives_df, "fingerprint").select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row with the minimum id from each of the ``near_duplicate_groups``."""
    _, representatives_df = _group_by_fingerprint(docs_df, shingle_words, max_distance)
    join_key = unique_column_name(docs_df, "key")
    # With a string key and an inner join, the deduplication and the join share one shuffle of the texts.
    deduplicated_df = docs_df.withColumn(
        join_key, document_key().cast("string")
    ).dropDuplicates([join_key])
    retained_keys_df = representatives_df.select(
        F.col("leader").cast("string").alias(join_key)
    ).distinct()
    return deduplicated_df.join(retained_keys_df, join_key).drop(join_key)


def _group_by_fingerprint(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``[key, fingerprint]`` per row and ``[fingerprint, leader]`` per distinct fingerprint.

    ``leader`` is the minimum key in the fingerprint's component, with null ids ordered last.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs_df.select(document_key().alias("key"), fingerprint)
    )
    # Deduplicate fingerprints first so that exact duplicates add no cost to the search.
    min_key = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    ).alias("first")
    points_df = materialize(fingerprints_df.groupBy("fingerprint").agg(min_key))

    labels_df = connected_components(find_close_links(points_df, max_distance)).toDF(
        "fingerprint", "label"
    )
    labelled_df = points_df.join(labels_df, "fingerprint", "left")
    labelled_df = materialize(
        labelled_df.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    representatives_df = materialize(
        labelled_df.groupBy("label").agg(F.min("first").key.alias("leader"))
    )
    return fingerprints_df, labelled_df.join(representatives_df, "label").select(
        "fingerprint", "leader"
    )
