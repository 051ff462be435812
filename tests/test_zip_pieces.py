"""Tests that reading a ZIP archive in splits matches a full read in lines, line numbers and validation."""

import io
import random
import zipfile
from functools import reduce
from operator import xor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.sources import archives
from halfstar.sources.archive_folders import list_archives
from halfstar.sources.zip_pieces import ZIP_READ_ERRORS, SplitReader, plan_splits
from tests import brute_force
from tests.awkward import make_zip
from tests.brute_force import MOVIES_MEMBER, RATINGS_MEMBER
from tests.comparison import assert_rows_equal

COMPRESSION_METHODS = [
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
]


def read_lines_in_pieces(
    data: bytes, range_bytes: int, block_bytes: int = 4
) -> dict | None:
    """Return each member's lines, read one split at a time, or None if the archive is unreadable."""
    lines_by_member, partial_checksums = {}, {}
    try:
        for split in plan_splits(io.BytesIO(data), None, range_bytes):
            reader, split_lines = SplitReader(io.BytesIO(data), split), []
            for first_line_number, block in reader.blocks(block_bytes):
                assert first_line_number == len(split_lines) + 1
                split_lines += block.decode(errors="replace").split("\n")
            lines_by_member.setdefault(split.member_name, []).extend(split_lines)
            partial_checksums.setdefault(split.member_name, []).append(
                reader.checksum_share()
            )
    except ZIP_READ_ERRORS:
        return None
    return (
        None
        if any(reduce(xor, checksums) for checksums in partial_checksums.values())
        else lines_by_member
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    text=st.text("ab映\r\n\n", max_size=40),
    method=st.sampled_from([zipfile.ZIP_STORED] * 4 + COMPRESSION_METHODS),
    range_bytes=st.integers(1, 12),
    block_bytes=st.integers(1, 12),
)
def test_lines_are_independent_of_split_boundaries(
    text, method, range_bytes, block_bytes
):
    data = make_zip({"é": text, "empty": "", "reversed": text[::-1]}, method)
    assert read_lines_in_pieces(
        data, range_bytes, block_bytes
    ) == brute_force.read_member_lines(data, None)


@pytest.mark.parametrize("method", COMPRESSION_METHODS[:2])
def test_single_byte_corruption_never_yields_incorrect_lines(method):
    # Simulate corruption by inverting each byte in turn.
    data = make_zip({"a": "first line\nsecond\r\nthird", "b": "x\n" * 9}, method)
    expected = brute_force.read_member_lines(data, None)
    for offset in range(len(data)):
        actual = read_lines_in_pieces(
            data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset + 1 :], 5
        )
        assert actual is None or actual.items() <= expected.items()


def test_split_planning_reads_only_central_directory():
    class CountingBytesIO(io.BytesIO):
        n_read = 0

        def read(self, size=-1):
            data = super().read(size)
            self.n_read += len(data)
            return data

    source = CountingBytesIO(
        make_zip({"a": "line\n" * 200_000, "b": "other"}, zipfile.ZIP_STORED)
    )
    splits = plan_splits(source, ["a"], 100_000)
    assert len(splits) == 10 and source.n_read < 1000
    list(SplitReader(source, splits[4]).blocks(10_000))
    assert source.n_read < 110_000


def test_single_archive_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 1000)
    rng = random.Random(0)
    text = "".join(
        "é" * n + rng.choice(["\n", "\r\n"]) for n in rng.choices([0, 3, 9, 1200], k=99)
    )
    valid_zip = make_zip(
        {RATINGS_MEMBER: text + "last", MOVIES_MEMBER: "one"}, zipfile.ZIP_STORED
    )
    (tmp_path / "sound.zip").write_bytes(valid_zip)
    # Simulate corruption inside a split that still reads without error in isolation.
    (tmp_path / "damaged.zip").write_bytes(valid_zip[:9000] + b"ok" + valid_zip[9002:])
    archives_df = list_archives(spark, str(tmp_path))

    partitions_df = archives.read_splits(archives_df).select(
        "archive_name", F.spark_partition_id()
    )
    assert partitions_df.distinct().filter("archive_name = 'sound.zip'").count() >= 6
    expected = brute_force.read_member_lines(valid_zip)
    assert_rows_equal(
        archives.unpack_archives(archives_df).lines(),
        [
            ("sound.zip", path, *line)
            for path in expected
            for line in enumerate(expected[path], 1)
        ],
    )
    assert_rows_equal(
        archives.validate_archives(archives_df),
        [("sound.zip", "ok", 100, 1), ("damaged.zip", "unreadable", None, None)],
    )
