"""Distributed prefix doubling to find suffixes with a common prefix in a table of byte strings.

Every byte has a position, and its suffix has a rank. Two suffixes have the same rank at depth ``h``
if their first ``h`` bytes are equal. Each iteration pairs a position's rank with the rank ``h``
positions ahead, sorts the pairs in Spark, and re-ranks, which doubles the depth (Manber and Myers,
"Suffix Arrays", 1993). Suffixes that become unique are discarded (Dementiev et al., "Better
External Memory Suffix Array Construction", 2008).

Finding repeats requires only the suffix array's buckets of equal suffixes, not their order, so a
bucket's rank is its minimum position. Position and rank then increase together along a repeated
substring, and can be run-length encoded as a single ``[position, length, rank]`` row.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    block_slices,
    list_array,
    columns_to_numpy,
    offsets_of,
    run_offsets,
    segment_ids,
    rebatch_by_group,
)
from halfstar.llm.seed_ranks import compute_seed_ranks
from halfstar.storage.scratch import IterationCheckpoint

# Pairing is partitioned into pages of positions, and re-ranking into blocks of ranks.
PAGE = 1 << 15
BLOCK = 1 << 10
RANKS_AT_ONCE = 1 << 18


def find_repeated_suffixes(
    strings: DataFrame, depth: int, seed_depth: int, checkpoint: IterationCheckpoint
) -> DataFrame:
    """Return ``[position, length, rank]`` runs of suffixes whose first ``depth`` bytes are repeated.

    Args:
        strings: A materialized ``[position, bytes]`` table with an unused position after each string.
        seed_depth: Number of bytes compared in the initial ranking.
        checkpoint: Stores the latest iteration's table, from which the result is derived.
    """
    current_depth = min(seed_depth, depth)
    runs = compute_seed_ranks(strings, current_depth, checkpoint)
    while current_depth < depth:
        offset = min(current_depth, depth - current_depth)
        pairs = checkpoint.advance(_build_rank_pairs(runs, offset))
        if pairs.isEmpty():
            return pairs.select("position", "length", "rank")
        runs = _rank_pairs(pairs)
        current_depth += offset
    return runs


def _build_rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Pair each position's rank with the rank ``offset`` positions ahead.

    Returns ``[position, length, rank, shift, block]``, where the second rank is ``rank + shift``.
    If the suffix ahead has been discarded, the position is also unique and produces no pair.
    """

    def pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "page"):
            for start, end in pairwise(run_offsets(batch["page"].to_numpy()).tolist()):
                yield _build_page_rank_pairs(batch[start:end], offset)

    pages_expr = f"sequence((position - {offset}) DIV {PAGE}, (position + length - 1) DIV {PAGE})"
    pairs = (
        runs.withColumn("page", F.explode(F.expr(pages_expr)))
        .repartition("page")
        .sortWithinPartitions("page", "position")
        .mapInArrow(pair_batches, "position long, length long, rank long, shift long")
    )
    blocks_expr = (
        f"explode(sequence(rank DIV {BLOCK}, (rank + length - 1) DIV {BLOCK})) AS block"
    )
    start = f"greatest(rank, block * {BLOCK})"
    end = f"least(rank + length, (block + 1) * {BLOCK})"
    return pairs.selectExpr("*", blocks_expr).selectExpr(
        f"position + ({start} - rank) AS position",
        f"{end} - {start} AS length",
        f"{start} AS rank",
        "shift",
        "block",
    )


def _build_page_rank_pairs(runs: pa.RecordBatch, offset: int) -> pa.RecordBatch:
    page, position, length, rank = columns_to_numpy(
        runs, "page", "position", "length", "rank"
    )
    merged_offsets = run_offsets(rank - position, position - offsets_of(length)[:-1])
    starts = position[merged_offsets[:-1]]
    ends = (position + length)[merged_offsets[1:] - 1]
    rank_delta = (rank - position)[merged_offsets[:-1]]

    boundaries = np.concatenate([starts, ends, starts - offset, ends - offset])
    boundaries = np.sort(boundaries.clip(page[0] * PAGE, (page[0] + 1) * PAGE))
    span_starts, sizes = boundaries[:-1], np.diff(boundaries)
    left_run, right_run = (
        np.searchsorted(starts, span_starts + step, side="right") - 1
        for step in (0, offset)
    )
    is_paired = (
        (sizes > 0)
        & (left_run >= 0)
        & (span_starts < ends[left_run])
        & (span_starts + offset < ends[right_run])
    )
    span_starts, left_run, right_run = (
        span_starts[is_paired],
        left_run[is_paired],
        right_run[is_paired],
    )
    shift = offset + rank_delta[right_run] - rank_delta[left_run]
    return pa.record_batch(
        {
            "position": span_starts,
            "length": sizes[is_paired],
            "rank": span_starts + rank_delta[left_run],
            "shift": shift,
        }
    )


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Rank each pair by the minimum position where it occurs, and drop pairs that occur only once.

    Identical runs are pre-aggregated, so a substring with any number of copies is sorted as one row.
    """

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "shift", "block"):
            group_offsets = run_offsets(*columns_to_numpy(batch, "shift", "block"))
            for group_slice in block_slices(
                np.full(len(group_offsets) - 1, BLOCK), RANKS_AT_ONCE
            ):
                yield _rank_blocks(
                    batch[
                        group_offsets[group_slice.start] : group_offsets[
                            group_slice.stop
                        ]
                    ]
                )

    rank_updates = (
        pairs.groupBy("shift", "block", "rank", "length")
        .agg(F.min("position").alias("position"), F.count("*").alias("copies"))
        .repartition("shift", "block")
        .sortWithinPartitions("shift", "rank")
        .mapInArrow(
            rank_batches,
            "shift long, block long, moves array<struct<start: long, end: long, by: long>>",
        )
    )
    overlap_expr = (
        "filter(moves, move -> move.start < rank + length AND move.end > rank)"
    )
    return (
        pairs.join(rank_updates, ["shift", "block"])
        .selectExpr("position", "length", "rank", f"inline({overlap_expr})")
        .selectExpr(
            "position + (greatest(start, rank) - rank) AS position",
            "least(end, rank + length) - greatest(start, rank) AS length",
            "greatest(start, rank) + by AS rank",
        )
    )


def _rank_blocks(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Return the repeated rank ranges for each shift and block, with the rank delta of each range."""
    column_names = "shift", "block", "rank", "length", "position", "copies"
    shift, block, rank, length, position, copies = columns_to_numpy(runs, *column_names)
    group_offsets = run_offsets(shift, block)
    # Map each rank pair to a slot in a flat array with one contiguous block per group.
    n_slots = (len(group_offsets) - 1) * BLOCK
    slot = segment_ids(group_offsets) * BLOCK + rank % BLOCK
    count_deltas = np.bincount(slot, copies, n_slots + 1) - np.bincount(
        slot + length, copies, n_slots + 1
    )
    is_repeated = np.cumsum(count_deltas[:-1]) > 1
    rank_delta = _min_over_ranges(slot, length, position - rank, n_slots)

    boundaries = run_offsets(rank_delta, is_repeated, np.arange(n_slots) // BLOCK)
    is_repeated_range = is_repeated[boundaries[:-1]]
    start_slots = boundaries[:-1][is_repeated_range]
    sizes = np.diff(boundaries)[is_repeated_range]
    start_ranks = (
        block[group_offsets[start_slots // BLOCK]] * BLOCK + start_slots % BLOCK
    )
    rank_updates = pa.StructArray.from_arrays(
        [start_ranks, start_ranks + sizes, rank_delta[start_slots]],
        ["start", "end", "by"],
    )
    offsets = np.searchsorted(start_slots, np.arange(len(group_offsets)) * BLOCK)
    return pa.record_batch(
        {
            "shift": shift[group_offsets[:-1]],
            "block": block[group_offsets[:-1]],
            "moves": list_array(rank_updates, offsets),
        }
    )


def _min_over_ranges(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return, for each slot, the minimum value among the ranges that cover it.

    Uses a reverse sparse table: two power-of-two spans cover each range, and each level's minima
    are pushed down to the next.
    """
    minima = np.full(n_slots, np.iinfo(np.int64).max)
    for level in reversed(range(int(lengths.max()).bit_length())):
        size = 1 << level
        minima[size:] = np.minimum(minima[size:], minima[:-size])
        level_indices = np.flatnonzero(lengths >> level == 1)
        np.minimum.at(minima, starts[level_indices], values[level_indices])
        np.minimum.at(
            minima,
            starts[level_indices] + lengths[level_indices] - size,
            values[level_indices],
        )
    return minima
