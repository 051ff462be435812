"""Word tokenization for batches of texts, so that expensive work runs once per distinct word."""

from array import array
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    list_offsets,
    offsets_of,
    run_offsets,
    segment_ids,
)

# Larger blocks contain more repeated words, so they benefit more from deduplication.
WORD_BLOCK_BYTES = 2 << 20
CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 120


class Words(NamedTuple):
    """Dictionary-encoded word sequences: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lower-case the texts and split them on whitespace."""
        return cls.from_lists(pc.utf8_split_whitespace(pc.utf8_lower(texts)))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        words = word_lists.flatten()
        non_empty_idx = np.flatnonzero(pc.binary_length(words).to_numpy())
        encoded = words.take(non_empty_idx).dictionary_encode()
        offsets = np.searchsorted(non_empty_idx, list_offsets(word_lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counted(self) -> tuple["Words", np.ndarray]:
        """Return each text's distinct words and their counts within that text."""
        pairs = np.sort(segment_ids(self.offsets) << 32 | self.codes)
        runs = run_offsets(pairs)
        codes = pairs[runs[:-1]] & 0xFFFFFFFF
        return Words(
            self.vocabulary, codes, np.searchsorted(runs, self.offsets)
        ), np.diff(runs)


class WordwiseEncoder:
    """Encodes texts word by word, caching the token ids of each word.

    Args:
        mark_boundaries: Returns whether a word starts at each byte after the first. It must only
            mark positions where splitting a text does not change its encoding.
        encode_word: Returns the token ids of a single word.
    """

    def __init__(
        self,
        mark_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_word: Callable[[str], Iterable[int]],
    ) -> None:
        self._mark_cuts = mark_boundaries
        self._encode_word = encode_word
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._mark_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        return list_array(
            ids.flatten(), list_offsets(ids)[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: Iterable[bytes]) -> pa.ListArray:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        packed = [self._known.get(word) or self._learn(word) for word in words]
        ids = np.frombuffer(b"".join(packed), np.int32)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed))
        return list_array(ids, offsets_of(sizes) // ids.itemsize)

    def _learn(self, word: bytes) -> bytes:
        packed = self._known[word] = array(
            "i", self._encode_word(word.decode())
        ).tobytes()
        self._known_bytes += CACHE_ENTRY_BYTES + len(word) + len(packed)
        return packed
