"""The two steps of byte-level BPE as standalone components: pre-tokenization and merging.

Both match the ``tokenizers`` library exactly, using only a small multiple of the text size in memory.
"""

import re
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from tokenizers import Token, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from halfstar.llm.arrays import binary_array, flatten_bytes
from halfstar.llm.words import Words

Summary = TypeVar("Summary")

UNKNOWN, LETTER, DIGIT, SIGN, SPACE = range(5)
# Suffixes that form a pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The library uses about 150 bytes of memory per input byte when merging.
MERGE_WINDOW = 1 << 15


class PreTokenizer:
    """Splits texts into pre-tokens. Merges never cross a pre-token boundary.

    A pre-token is an added token, a contraction, or a run of letters, digits, symbols or whitespace.
    The last whitespace character before non-whitespace is split from its run and, if it is a space,
    prefixed to the next pre-token.
    """

    def __init__(self, added_tokens: Sequence[str]) -> None:
        longest_first = sorted(
            (token.encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.zeros(0x110000, np.uint8)

    def __call__(self, texts: pa.Array) -> Words:
        """Split non-null texts into pre-tokens, returned as UTF-8 bytes."""
        data, offsets = flatten_bytes(texts)
        is_boundary, in_added_token = self._stretches(data, offsets)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        characters = np.frombuffer(f"{str(data, 'utf-8')} ".encode("utf-32-le"), "<u4")
        is_split = np.zeros(len(data) + 1, bool)
        is_split[is_char_start] = self._starts(characters, is_boundary[is_char_start])
        split_offsets = np.flatnonzero(is_split & ~in_added_token)
        encoded = binary_array(data, split_offsets).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(split_offsets, offsets),
        )

    def _stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of text and added-token boundaries, and of positions inside added tokens."""
        is_boundary, in_added_token = np.zeros((2, len(data) + 1), bool)
        is_boundary[offsets] = True
        for start, end in (
            pairwise(offsets.tolist()) if self._added.search(data) else ()
        ):
            for match in self._added.finditer(data, start, end):
                is_boundary[match.start()] = is_boundary[match.end()] = True
                in_added_token[match.start() + 1 : match.end()] = True
        return is_boundary, in_added_token

    def _starts(self, characters: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        char_classes = self._kinds_of(characters)
        is_start = is_boundary.copy()
        is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            characters[:-1] != ord(" ")
        )
        is_start[:-1] |= (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:]
        )

        apostrophes = np.flatnonzero(is_start & (characters == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (characters[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _kinds_of(self, characters: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[characters]
        if char_classes.all():
            return char_classes
        for code_point in np.unique(characters[char_classes == UNKNOWN]).tolist():
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[characters]


def _classify_character(character: str) -> int:
    """Classify a character by probing the library's pre-tokenizer, to match its Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {LETTER: "a", DIGIT: "1", SIGN: "!"}
    return next(
        (
            char_class
            for char_class, prefix in examples.items()
            if len(split(prefix + character)) == 1
        ),
        SPACE,
    )


class BytePairMerger:
    """Applies the BPE merges from a ``tokenizers`` JSON definition to individual pre-tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = tokenizer.model.tokenize
        self._spelling = {
            byte: character for character, byte in byte_alphabet().items()
        }
        self._added = {
            token.content.encode(): Token(token_id, token.content, (0, 0))
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }

    def count(self, pre_token: bytes) -> int:
        """Return the number of tokens after merging."""
        return sum(self._by_window(pre_token, len, MERGE_WINDOW))

    def ids(self, pre_token: bytes) -> np.ndarray:
        """Return the token ids after merging."""

        def get_ids(tokens: list[Token]) -> np.ndarray:
            return np.array([token.id for token in tokens], np.int32)

        return np.concatenate(
            [get_ids([]), *self._by_window(pre_token, get_ids, MERGE_WINDOW)]
        )

    def _by_window(
        self, pre_token: bytes, summarize: Callable[[list[Token]], Summary], window: int
    ) -> list[Summary]:
        """Merge a pre-token window by window and return a summary of each window's tokens.

        A token list equals the full BPE output if and only if every adjacent pair is unchanged when
        re-merged in isolation. That holds within a window, so only window boundaries need checking.
        The check almost always passes, since each window's unstable tail is deferred to the next.
        """
        if pre_token in self._added:
            return [summarize([self._added[pre_token]])]
        summaries, pos, prev_token = [], 0, ""
        while pos < len(pre_token):
            window_text = (
                pre_token[pos : pos + window]
                .decode("latin-1")
                .translate(self._spelling)
            )
            tokens = self._merge(window_text)
            boundary_pair = [prev_token, tokens[0].value]
            if (
                prev_token
                and [token.value for token in self._merge("".join(boundary_pair))]
                != boundary_pair
            ):
                return self._by_window(pre_token, summarize, 4 * window)
            if pos + window >= len(pre_token):
                return [*summaries, summarize(tokens)]
            del tokens[1 + len(tokens) * 7 // 8 :]
            summaries.append(summarize(tokens))
            pos = pos + sum(len(token.value) for token in tokens)
            prev_token = tokens[-1].value
        return summaries


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte map. Visible bytes represent themselves; others start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def validate_byte_level_spec(spec: dict) -> None:
    """Raise ``ValueError`` if a parsed tokenizer file needs more than plain byte-level BPE."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in model.get("merges", [])
    )
    merged_ids = [model["vocab"].get("".join(pair), -1) for pair in merge_pairs]
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or spec["normalizer"]
            or model.get("dropout")
        )
        and merged_ids == sorted(merged_ids)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE, with ids in merge order, is supported"
        )
