"""Divide a ZIP file into input splits that tasks can read in parallel.

The central directory at the end of the file lists every member's offset, so planning reads nothing
else. A compressed member can only be decompressed from its start, so it forms a single split. A
stored (uncompressed) member is split into byte ranges, each owning the lines that start within it.

A member's checksum is verified even if no task reads all of it. CRC-32 is linear, so each split
computes a partial checksum, and for an intact member these XOR to the checksum in the directory.
"""

import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from typing import BinaryIO, NamedTuple

# Exceptions that ``zipfile`` raises on corrupt, encrypted or unsupported input.
ZIP_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# ZIP format constants: the local file header (signature, name length and extra field length), the
# flags for encrypted and patched members, and the reflected CRC-32 polynomial (x^0 in the top bit).
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_LOCAL_HEADER_SIGNATURE = b"PK\x03\x04"
_UNSUPPORTED_FLAGS = 0x01 | 0x20 | 0x40
_CRC32_POLYNOMIAL = 0xEDB88320


class MemberSplit(NamedTuple):
    """The byte range ``[start, end)`` of a member whose uncompressed length is ``size``."""

    member_name: str
    header_offset: int
    method: int
    packed_size: int
    size: int
    crc: int
    start: int
    end: int

    @property
    def is_whole(self) -> bool:
        """Whether the split covers the entire member."""
        return self.end - self.start == self.size


def plan_splits(
    source: BinaryIO, paths: Collection[str] | None, range_bytes: int
) -> list[MemberSplit]:
    """Return the splits for the members with the given full paths, or for all members.

    Every member has at least one split. If a path has duplicate entries, the last one is used.
    """
    with zipfile.ZipFile(source) as archive:
        all_entries = archive.infolist()
        directory_offset = archive.start_dir
    offsets = sorted(entry.header_offset for entry in all_entries)
    next_offset = dict(zip(offsets, [*offsets[1:], directory_offset]))
    entries_by_path = {
        entry.orig_filename: entry for entry in all_entries if not entry.is_dir()
    }

    splits = []
    for path, entry in entries_by_path.items():
        if paths is not None and path not in paths:
            continue
        offset, size = entry.header_offset, entry.file_size
        is_stored = entry.compress_type == zipfile.ZIP_STORED
        is_in_bounds = (
            0 <= offset < next_offset[offset] - entry.compress_size <= directory_offset
        )
        has_valid_size = size == entry.compress_size if is_stored else size < 1 << 63
        if entry.flag_bits & _UNSUPPORTED_FLAGS or not (
            is_in_bounds and has_valid_size
        ):
            raise zipfile.BadZipFile(
                f"{path} is encrypted, or is not where it should be"
            )
        member = path, offset, entry.compress_type, entry.compress_size, size, entry.CRC
        starts = range(0, size, range_bytes) if is_stored and size else [0]
        splits += (
            MemberSplit(*member, start, end)
            for start, end in zip(starts, [*starts[1:], size])
        )
    return splits


class SplitReader:
    """Line reader for one split. If it covers the entire member, the CRC is verified at EOF."""

    def __init__(self, source: BinaryIO, piece: MemberSplit) -> None:
        self._source, self._piece = source, piece
        self._position, self._crc = piece.start, 0
        self.n_lines = 0

    def blocks(self, block_bytes: int) -> Iterator[tuple[int, bytes]]:
        """Yield ``(first line number within the split, block of complete lines joined by LF)``."""
        with self._open(max(self._piece.start - 1, 0)) as member:
            # A line that crosses a split boundary belongs to the split in which it starts.
            skipped = member.read(1) if self._piece.start else b"\n"
            while not skipped.endswith(b"\n") and self._left:
                skipped = self._counted(member.readline(min(block_bytes, self._left)))
            while self._left:
                block = member.read(min(block_bytes, self._left))
                block = self._counted(
                    block if block.endswith(b"\n") else block + member.readline()
                )
                text = block.replace(b"\r\n", b"\n").removesuffix(b"\n")
                yield self.n_lines + 1, text
                self.n_lines += text.count(b"\n") + 1
            if self._piece.is_whole:
                member.read(1)

    def checksum_share(self) -> int:
        """Return this split's partial checksum. Call only after reading all blocks.

        The partial checksums of an intact member XOR to 0.
        """
        expected = self._piece.crc if self._piece.start == 0 else 0
        return expected ^ _crc32_shift(self._crc, self._piece.size - self._piece.end)

    @property
    def _left(self) -> int:
        return max(self._piece.end - self._position, 0)

    def _counted(self, data: bytes) -> bytes:
        if not data:
            raise EOFError(
                f"{self._piece.member_name} is shorter than the directory says"
            )
        self._crc = zlib.crc32(data[: self._left], self._crc)
        self._position += len(data)
        return data

    def _open(self, offset: int) -> zipfile.ZipExtFile:
        """Open the member at a byte offset, without rereading the central directory per split."""
        source, split = self._source, self._piece
        source.seek(split.header_offset)
        header = source.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
        signature, name_length, extra_length = struct.unpack(
            _LOCAL_HEADER_FORMAT, header
        )
        raw_name = source.read(name_length)
        decoded_names = raw_name.decode("cp437"), raw_name.decode(errors="replace")
        if (
            signature != _LOCAL_HEADER_SIGNATURE
            or split.member_name not in decoded_names
        ):
            raise zipfile.BadZipFile(f"The header of {split.member_name} is damaged")
        source.seek(source.tell() + extra_length + offset)

        entry = zipfile.ZipInfo(split.member_name)
        entry.compress_type, entry.CRC = split.method, (
            split.crc if split.is_whole else None
        )
        entry.compress_size, entry.file_size = (
            split.packed_size - offset,
            split.size - offset,
        )
        return zipfile.ZipExtFile(source, "rb", entry)


def _crc32_shift(crc: int, n_bytes: int) -> int:
    """Multiply a CRC by x^(8 * n_bytes), giving its contribution when ``n_bytes`` bytes follow."""
    power = 1 << (31 - 8)
    while n_bytes:
        if n_bytes & 1:
            crc = _gf2_multiply(crc, power)
        power = _gf2_multiply(power, power)
        n_bytes = n_bytes >> 1
    return crc


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = (b >> 1) ^ (_CRC32_POLYNOMIAL * (b & 1))
    return product
