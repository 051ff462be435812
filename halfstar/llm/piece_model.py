"""Parse the vocabulary and settings of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

# The character that represents a space in pieces.
SPACE_MARKER = "\u2581"
# Enum values defined by the file format: the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
MERGE_TYPE = 2
# Protobuf field numbers of the model, piece, trainer spec and normalizer spec messages.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5


class Piece(NamedTuple):
    """A vocabulary entry. Merges with a higher score are applied first."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A BPE model with byte fallback and no text normalization. Token ids index ``pieces``."""

    pieces: list[Piece]
    adds_space: bool
    unknown_surface: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a local ``.model`` file. Raise ``ValueError`` if the model is unsupported."""
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_fields(dict(fields)[field_number]))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            _piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        unsupported = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != MERGE_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces last": trainer.get(_SPACE_AS_SUFFIX),
            "normalizes characters": normalizer.get(_CHARACTER_MAP),
            "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "leaves spaces unmarked": not normalizer.get(_MARK_SPACES, True),
            "has user-defined or unused pieces": any(
                p.kind in (USER_DEFINED, UNUSED) for p in pieces
            ),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"The model {' and '.join(reasons)}, which is not supported"
            )
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode())
        return cls(pieces, bool(normalizer.get(_DUMMY_PREFIX, True)), unknown_surface)

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == NORMAL:
            return piece.text.replace(SPACE_MARKER, " ").encode()
        if piece.kind == BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        return self.unknown_surface if piece.kind == UNKNOWN else b""


def _piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
