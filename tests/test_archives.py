"""Tests for ZIP archive processing, from input validation to the study's results table."""

import io
import re
import zipfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlsplit

import pytest

from halfstar.plans.ingest import ingest_archives, store_archive_lines
from halfstar.sources import archive_folders, archives
from halfstar.sources.archive_folders import list_archives, write_archives
from halfstar.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.awkward import make_zip
from tests.brute_force import EFFECT_KEYS, MOVIES_MEMBER, RATINGS_MEMBER
from tests.comparison import assert_rows_equal, to_tuples


def read_expected_member_lines(data_dir: str, **kwargs) -> dict[str, dict | None]:
    archive_rows = brute_force.read(data_dir, "rating_archives")
    return {
        r["archive_name"]: brute_force.read_member_lines(r["zip_bytes"], **kwargs)
        for r in archive_rows
    }


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_selects_single_member_using_last_duplicate_entry(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    with zipfile.ZipFile(tmp_path / "inbox" / "x.zip", "w") as archive:
        for path, text in [
            ("a", "old"),
            ("A", "other"),
            ("d/", ""),
            ("a", "\ufeffnew\n\n"),
        ]:
            archive.writestr(path, text)
    lines_df = store_archive_lines(
        spark, str(tmp_path / "inbox"), str(tmp_path / "out")
    ).read("lines")
    assert lines_df.count() == 3
    assert_rows_equal(
        archives.select_member_lines(lines_df, "a"),
        [("x.zip", 1, "\ufeffnew"), ("x.zip", 2, "")],
    )


def build_expected_study_sets(data_dir: str) -> tuple[list[dict], ...]:
    rows = brute_force.ingest(data_dir)
    for row in rows:
        year = brute_force.release_year(row["movie_id"], row["title"])
        row["year_diff"] = (
            None if year is None else brute_force.year_from_timestamp(row["ts"]) - year
        )
        row["rating_id"] = f"{row['archive_name']}:{row['line_no']}"
    return brute_force.study_sets(rows)


def test_archives_round_trip_through_directory(spark, data_dirs, tmp_path):
    archives_df = read_table(spark, data_dirs["awkward"], "rating_archives")
    input_dir = tmp_path / "in box"
    write_archives(archives_df, str(input_dir))
    listing = to_tuples(list_archives(spark, str(input_dir)))
    actual = {
        name: Path(unquote(urlsplit(uri).path)).read_bytes() or None
        for name, uri in listing
    }
    assert actual == dict(to_tuples(archives_df))
    assert list(tmp_path.iterdir()) == [input_dir]


VALID_ARCHIVE_NAMES = [
    "киноклуб" * 15 + ".zip",
    "100%41 [a]+b?#*.zip",
    "x" * 255,
    "a=b",
    "🎬\u00a0.gz",
]
INVALID_ARCHIVE_NAMES = [
    "",
    ".",
    "_a",
    "a/b",
    "a:b",
    "я" * 3000,
    "original-names",
    "a.renamed",
    "a\n",
]


def test_arbitrary_archive_names_round_trip_through_directory(spark, table, tmp_path):
    names = VALID_ARCHIVE_NAMES + INVALID_ARCHIVE_NAMES
    input_dir = tmp_path / "входящие 100%"
    archive_rows = [
        (name, make_zip({"name": str(index)})) for index, name in enumerate(names)
    ]
    write_archives(table(SCHEMAS["rating_archives"], archive_rows), str(input_dir))
    assert all((input_dir / name).is_file() for name in VALID_ARCHIVE_NAMES)
    lines_df = archives.scan_member(list_archives(spark, str(input_dir)), "name")
    assert_rows_equal(
        lines_df, [(name, 1, str(index)) for index, name in enumerate(names)]
    )


def test_ingests_archives_from_hadoop_only_filesystem(spark, tmp_path):
    members = {RATINGS_MEMBER: "1::2::3::4\n", MOVIES_MEMBER: "2::Two::Spy"}
    (tmp_path / "é 100%41.zip").write_bytes(make_zip(members))
    (tmp_path / "nothing.zip").write_bytes(b"")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.club.link./in", tmp_path.as_uri()
    )
    store = ingest_archives(spark, "viewfs://club/in", str(tmp_path / "_out"))
    assert_rows_equal(
        store.read("ratings"), [("é 100%41.zip", 1, 1, 2, 3.0, 4, "Two", "Spy")]
    )
    assert store.read("quarantine").first().archive_name == "nothing.zip"


@pytest.mark.parametrize("block_bytes", [1, 2, 5])
def test_handles_lines_split_across_block_boundaries(table, monkeypatch, block_bytes):
    monkeypatch.setattr(archives, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(archives, "BATCH_BYTES", 3)
    zip_bytes = make_zip(
        {RATINGS_MEMBER: "a\r\n\n映画\r\nb\rc\n\r\nlast", MOVIES_MEMBER: ""}
    )
    unpacked = archives.unpack_archives(
        table(SCHEMAS["rating_archives"], [("x", zip_bytes)])
    )
    assert unpacked.blocks.count() > 2
    lines_df = archives.select_member_lines(unpacked.lines(), RATINGS_MEMBER).drop(
        "archive_name"
    )
    assert_rows_equal(lines_df, enumerate(["a", "", "映画", "b\rc", "", "last"], 1))


def test_ingest_records_quarantine_reasons_with_custom_member_paths(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The malformed lines and corrupt archives are synthetic test data.
    members = {"d/r.dat": "1::2::9::4\n1::2::3::4\n", "d/m.dat": "x::y\n2::Two::Spy"}
    (input_dir / "good.zip").write_bytes(make_zip(members))
    (input_dir / "half.zip").write_bytes(make_zip({"d/r.dat": "1::2::3::4"}))
    (input_dir / "nothing.zip").write_bytes(b"")

    # Archives are never loaded as a single binary value, so Spark's size limit does not apply.
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    store = ingest_archives(
        session, str(input_dir), str(tmp_path / "out"), archives.MemberPaths(*members)
    )

    assert_rows_equal(
        store.read("ratings"), [("good.zip", 2, 1, 2, 3.0, 4, "Two", "Spy")]
    )
    assert_rows_equal(
        store.read("quarantine").select("archive_name", "member", "line_no", "reason"),
        [
            ("good.zip", "d/r.dat", 1, "bad rating"),
            ("good.zip", "d/m.dat", 1, "bad movie_id"),
            ("half.zip", None, None, "incomplete archive"),
            ("nothing.zip", None, None, "unreadable archive"),
        ],
    )


def test_storage_error_fails_job_instead_of_quarantining_archive(table, monkeypatch):
    # Stub a filesystem whose files open successfully but raise on read.
    class FailingStream(io.BytesIO):
        def read(self, size=None):
            raise OSError("made-up outage")

    failing_fs = SimpleNamespace(open_input_file=lambda _: FailingStream(bytes(100)))
    original_locate = archive_folders._locate
    monkeypatch.setattr(
        archive_folders,
        "_locate",
        lambda uri: (failing_fs, uri) if uri == "flaky:" else original_locate(uri),
    )
    listing_df = table("archive_name string, uri string", [("a", "flaky:/a")])
    with pytest.raises(Exception, match="made-up outage"):
        archives.validate_archives(listing_df).collect()
