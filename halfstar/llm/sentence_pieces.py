"""SentencePiece encoding and decoding as Spark columns, for BPE models."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.arrays import binary_array, block_slices, flatten_bytes, list_offsets
from halfstar.llm.backtracking import BacktrackingEncoder
from halfstar.llm.columns import map_texts
from halfstar.llm.piece_model import CONTROL, NORMAL, SPACE_MARKER, UNKNOWN, PieceModel
from halfstar.llm.words import WORD_BLOCK_BYTES, WordwiseEncoder

DECODE_BLOCK_IDS = 1 << 20


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode the full text to token ids, matching the sentencepiece library, without BOS or EOS.

    Null or empty text gives an empty array. Out-of-vocabulary characters use byte fallback. Runtime
    is linear in the text length, and merges with equal scores apply leftmost first. Duplicate rows
    get the same value, other columns are ignored, and an empty table stays empty.
    """
    return map_texts(text, _PieceEncoder(model), "array<int>", WORD_BLOCK_BYTES)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, matching the sentencepiece library.

    A null or empty array gives an empty string. Control ids produce no output, and each invalid
    UTF-8 byte becomes U+FFFD. Null and out-of-range ids are treated as the unknown id.
    """
    decoder = _PieceDecoder(model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for block in block_slices(
                np.diff(list_offsets(id_lists)), DECODE_BLOCK_IDS
            ):
                yield decoder(id_lists[block])

    return decoded(ids)


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
    encoder = _PieceEncoder(model)
    decoder = _PieceDecoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    return map_texts(
        text,
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
        WORD_BLOCK_BYTES,
    )


class _PieceEncoder:
    """Splits texts at byte pairs that occur in no piece, and encodes each distinct segment once."""

    def __init__(self, model: PieceModel) -> None:
        self._adds_space = model.adds_space
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece in model.pieces:
            if piece.kind == NORMAL:
                data = np.frombuffer(model.surface(piece), np.uint8)
                self._separable[data[:-1], data[1:]] = False
        self._wordwise = WordwiseEncoder(self._mark_cuts, BacktrackingEncoder(model))

    def _mark_cuts(self, data: np.ndarray) -> np.ndarray:
        return self._separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return self._wordwise(texts)


class _PieceDecoder:
    """Decodes token ids by concatenating the surface forms of their pieces."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = [model.surface(piece) for piece in model.pieces]
        piece_types = [piece.kind for piece in model.pieces]
        self._unknown_id = piece_types.index(UNKNOWN)
        self._is_control = np.array(piece_types) == CONTROL
        # The second half of the lookup table holds start-of-text forms, without the prefix space
        # added during encoding.
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if piece_type == NORMAL and model.adds_space
                else surface
            )
            for surface, piece_type in zip(surfaces, piece_types)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        n_pieces = len(self._is_control)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, np.int64(self._unknown_id))
        offsets = list_offsets(id_lists)
        is_control = self._is_control[ids]

        non_control_idx = np.append(np.flatnonzero(~is_control), len(ids))
        first_token_idx = non_control_idx[
            np.searchsorted(non_control_idx, offsets[:-1])
        ]
        ids[first_token_idx[first_token_idx < offsets[1:]]] += n_pieces

        # Split at control ids so that bytes on either side never combine into one character.
        split_points = np.union1d(offsets, np.flatnonzero(is_control))
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        segments = list(
            map(
                _decode_utf8_lenient,
                binary_array(data, byte_offsets[split_points]).to_pylist(),
            )
        )
        row_offsets = np.searchsorted(split_points, offsets).tolist()
        return pa.array(
            ["".join(segments[a:b]) for a, b in zip(row_offsets, row_offsets[1:])],
            pa.string(),
        )


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )
