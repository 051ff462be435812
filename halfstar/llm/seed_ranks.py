"""Initial ranks for prefix doubling, computed by comparing the suffixes' leading bytes directly.

Shuffling the bytes at every position would multiply the data volume by the depth. Instead, the
strings are split into fragments whose windows all select the same n-gram under winnowing. Equal
windows select the same n-gram, so partitioning and sorting the fragments by it co-locates them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    binary_array,
    take_byte_ranges,
    concat_ranges,
    flatten_bytes,
    list_array,
    list_offsets,
    run_offsets,
    rebatch_by_group,
)
from halfstar.llm.winnowing import gram_hashes, winnow
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import IterationCheckpoint, materialize

# Maximum fragments per n-gram to rank in one task. N-grams with more are treated as hot keys.
GROUP_SHREDS = 1 << 15
WINDOWS_AT_ONCE = 1 << 20


def compute_seed_ranks(
    strings_df: DataFrame, depth: int, checkpoint: IterationCheckpoint
) -> DataFrame:
    """Return ``[position, length, rank]`` runs for positions whose next ``depth`` bytes recur."""

    def split_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _extract_fragments(batch, depth)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _rank_groups(batch, depth) for batch in rebatch_by_group(batches, "gram")
        )

    schema = "gram long, bytes binary, positions array<long>"
    fragments_df = checkpoint.advance(
        strings_df.select("position", "bytes").mapInArrow(split_strings, schema)
    )
    gram_counts_df = fragments_df.groupBy("gram").agg(
        F.sum(F.array_size("positions")).alias("n")
    )
    hot_grams_df = materialize(
        gram_counts_df.filter(F.col("n") > GROUP_SHREDS).select("gram")
    )
    runs_df = (
        lookup(fragments_df, hot_grams_df, "gram", "left_anti")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(rank_partition, "position long, length long, rank long")
    )
    if hot_grams_df.isEmpty():
        return runs_df
    return runs_df.union(
        _rank_by_window(lookup(fragments_df, hot_grams_df, "gram", "left_semi"), depth)
    )


def _extract_fragments(batch: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    """Yield fragments with their start positions, deduplicated within each output batch."""
    gram_size = -(-depth // 3)
    data, offsets = flatten_bytes(batch["bytes"])
    position_shifts = batch["position"].to_numpy() - offsets[:-1]
    for selected in winnow(data, offsets, depth, gram_size, WINDOWS_AT_ONCE):
        sizes = selected.n_windows + depth - 1
        fragments = take_byte_ranges(
            data, selected.first_window, sizes
        ).dictionary_encode()
        codes = fragments.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        group_offsets = run_offsets(codes[order])
        positions = selected.first_window + position_shifts[selected.text_number]
        yield pa.record_batch(
            {
                "gram": gram_hashes(
                    data, selected.gram_start[order[group_offsets[:-1]]], gram_size
                ),
                "bytes": fragments.dictionary.cast(pa.binary()),
                "positions": list_array(positions[order], group_offsets),
            }
        )


def _rank_groups(fragments: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(fragments["bytes"])
    positions = fragments["positions"].flatten().to_numpy()
    position_offsets = list_offsets(fragments["positions"])
    n_windows = np.diff(offsets) - depth + 1
    n_copies = np.diff(position_offsets)
    fragment_ids = np.repeat(np.arange(len(fragments)), n_windows)
    starts = concat_ranges(offsets[:-1], n_windows)
    window_offsets = starts - offsets[fragment_ids]

    windows = binary_array(
        sliding_window_view(data, depth)[starts], np.arange(len(starts) + 1) * depth
    )
    bucket_ids = windows.dictionary_encode().indices.to_numpy()
    min_positions = np.full(bucket_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(
        min_positions,
        bucket_ids,
        np.minimum.reduceat(positions, position_offsets[:-1])[fragment_ids]
        + window_offsets,
    )
    ranks = min_positions[bucket_ids]
    is_duplicate = (np.bincount(bucket_ids, n_copies[fragment_ids]) > 1)[bucket_ids]

    run_bounds = run_offsets(fragment_ids, ranks - window_offsets, is_duplicate)
    is_duplicate_run = is_duplicate[run_bounds[:-1]]
    run_starts = run_bounds[:-1][is_duplicate_run]
    run_lengths = np.diff(run_bounds)[is_duplicate_run]
    run_counts = n_copies[fragment_ids[run_starts]]
    fragment_starts = positions[
        concat_ranges(position_offsets[fragment_ids[run_starts]], run_counts)
    ]
    return pa.record_batch(
        {
            "position": fragment_starts
            + np.repeat(window_offsets[run_starts], run_counts),
            "length": np.repeat(run_lengths, run_counts),
            "rank": np.repeat(ranks[run_starts], run_counts),
        }
    )


def _rank_by_window(fragments_df: DataFrame, depth: int) -> DataFrame:
    """Compute the same ranks as ``_rank_groups`` for hot n-grams, shuffling by window to avoid skew."""
    fragments_df = fragments_df.withColumn("first", F.array_min("positions"))
    offset_expr = f"explode(sequence(0, length(bytes) - {depth})) AS inset"
    windows_df = fragments_df.selectExpr(
        "first", "bytes", "size(positions) AS copies", offset_expr
    ).selectExpr(
        "first", "copies", "inset", f"substring(bytes, inset + 1, {depth}) AS window"
    )
    buckets_df = windows_df.groupBy("window").agg(
        F.expr("min(first + inset) AS rank"), F.expr("sum(copies) > 1 AS is_shared")
    )
    run_window_spec = Window.partitionBy(
        "first", F.col("rank") - F.col("inset")
    ).orderBy("inset")
    runs_df = (
        windows_df.join(buckets_df.filter("is_shared").hint("rebalance"), "window")
        .withColumn("gaps", F.col("inset") - F.row_number().over(run_window_spec))
        .groupBy("first", F.col("rank") - F.col("inset"), "gaps")
        .agg(
            F.min("inset").alias("inset"),
            F.count("*").alias("length"),
            F.min("rank").alias("rank"),
        )
    )
    exploded_df = runs_df.join(fragments_df, "first").withColumn(
        "start", F.explode("positions")
    )
    return exploded_df.selectExpr("start + inset AS position", "length", "rank")
