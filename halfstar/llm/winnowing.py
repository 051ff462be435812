"""Winnowing: select one k-gram per text window, such that identical windows select the same one.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Adjacent windows usually select the same k-gram, so the fingerprints are sparse.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from halfstar.llm.arrays import mix64, run_offsets

# Any function of a k-gram is a valid sort key; hashing this many leading bytes is random enough.
ORDER_BYTES = 16


class GramSelections(NamedTuple):
    """Runs of consecutive windows, each with the start offset of the k-gram they all selected."""

    first_window: np.ndarray
    n_windows: np.ndarray
    gram_start: np.ndarray
    text_number: np.ndarray


def winnow(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    gram_size: int,
    windows_at_once: int,
) -> Iterator[GramSelections]:
    """Yield k-gram selections for all windows in ``data`` that don't cross the text ``offsets``.

    The data is processed in chunks, so memory use is independent of text length.
    """
    for start in range(0, len(data) - window_size + 1, windows_at_once):
        chunk = data[start : start + windows_at_once + window_size - 1]
        run_starts, run_lengths, gram_starts, text_idx = _select_grams(
            chunk, (offsets - start).clip(0, len(chunk)), window_size, gram_size
        )
        yield GramSelections(
            start + run_starts, run_lengths, start + gram_starts, text_idx
        )


def _select_grams(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> GramSelections:
    n_grams = len(data) - gram_size + 1
    hashes = _sliding_reduce(
        data.astype(np.uint32), min(gram_size, ORDER_BYTES), _combine_hashes
    )[:n_grams]
    sort_keys = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        n_grams, dtype=np.uint64
    )
    gram_starts = _sliding_reduce(
        sort_keys, window_size - gram_size + 1, np.minimum
    ).astype(np.uint32)

    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([run_offsets(gram_starts), offsets[:-1], start_limits])
    )
    run_starts = boundaries[:-1]
    run_lengths = np.diff(boundaries)
    text_idx = np.searchsorted(offsets[:-1], run_starts, side="right") - 1
    is_valid = (run_lengths > 0) & (run_starts < start_limits[text_idx])
    run_starts = run_starts[is_valid]
    return GramSelections(
        run_starts,
        run_lengths[is_valid],
        gram_starts[run_starts].astype(np.int64),
        text_idx[is_valid],
    )


def gram_hashes(data: np.ndarray, starts: np.ndarray, gram_size: int) -> np.ndarray:
    """Return signed 64-bit hashes of the k-grams at ``starts``."""
    padded = np.zeros((len(starts), -(-gram_size // 8) * 8), np.uint8)
    padded[:, :gram_size] = sliding_window_view(data, gram_size)[starts]
    hashes = np.ones(len(starts), np.uint64)
    for word in padded.view(np.uint64).T:
        hashes = mix64(hashes + word)
    return hashes.view(np.int64)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint32(0x01000193) + right) * np.uint32(0x9E3779B1)
    return mixed ^ (mixed >> np.uint32(15))


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
