"""Fast encoding with a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

import json
from collections.abc import Iterable
from functools import cache, cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from halfstar.llm.pre_tokens import (
    BytePairMerger,
    PreTokenizer,
    byte_alphabet,
    validate_byte_level_spec,
)
from halfstar.llm.words import WordwiseEncoder

# Split regex of the byte-level pre-tokenizer.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on a million whitespace characters.
LONG_WORD_THRESHOLD = 1000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class BytePairEncoder:
    """Equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, but several times faster.

    Each distinct word is encoded once per task. Ordinary words are encoded by ``tiktoken`` with the
    same merges. Very long words are merged in windows to limit memory use. Words containing an
    added token take the same fallback path, which maps the added token to its id.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        validate_byte_level_spec(spec)
        self._added = [token["content"] for token in spec["added_tokens"]]
        char_to_byte = byte_alphabet()
        self._ranks = {
            bytes(map(char_to_byte.get, token)): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self._added
        }

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        return self._wordwise(texts)

    @cached_property
    def _wordwise(self) -> WordwiseEncoder:
        encoding = tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        # Don't capture ``self`` in the closure: a reference cycle would keep a finished task's word
        # cache in memory until the next garbage collection.
        added_tokens = self._added
        get_merger = cache(partial(BytePairMerger, self._definition))
        pre_tokenize = PreTokenizer(added_tokens)

        def encode_word(word: str) -> Iterable[int]:
            if len(word) <= LONG_WORD_THRESHOLD and not any(
                map(word.__contains__, added_tokens)
            ):
                return encoding.encode_ordinary(word)
            pre_tokens = pre_tokenize(pa.array([word]))
            ids = pa.array(
                (
                    get_merger().ids(pre_token.as_py())
                    for pre_token in pre_tokens.vocabulary
                ),
                _TOKEN_IDS_TYPE,
            )
            return ids.take(pre_tokens.codes).flatten().to_numpy()

        return WordwiseEncoder(_find_whitespace_boundaries, encode_word)


def _find_whitespace_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag spaces and newlines that follow a visible character, where the regex always splits."""
    is_boundary = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, all non-ASCII whitespace begins with C2 (two bytes) or E1 to E3 (three bytes).
    is_boundary[1:] &= data[:-2] != 0xC2
    is_boundary[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary
