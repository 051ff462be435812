"""Tests that exports are standard ZIP files that round-trip every rating the format can represent."""

import re
from pathlib import Path

import pytest

from halfstar.plans import export
from halfstar.plans.export import get_archive_folder, export_archives
from halfstar.sources.tables import SCHEMAS
from halfstar.storage.store import TableStore
from tests import brute_force
from tests.brute_force import MOVIES_MEMBER, RATINGS_MEMBER
from tests.comparison import assert_rows_equal


def contents(store: TableStore) -> list[dict]:
    files = Path(get_archive_folder(store)).iterdir()
    return [brute_force.read_member_lines(file.read_bytes(), None) for file in files]


def test_exports_valid_rows_and_quarantines_invalid_rows(table, tmp_path):
    titles = [":Été (1999) ", None, "a::b", "ends:", "fine", "unrated::"]
    genres = [":Spy::x", None, "", "", "two\rlines", ""]
    ratings = [(movie, 7, movie, 4.0, 0) for movie in (0, 1, 2, 3, 4, 9)]
    ratings += [(10, -1, 0, 3.5, 0), (11, 7, 10**18, 3.5, 0), (12, 7, 0, 3.5, None)]
    store = export_archives(
        table(SCHEMAS["ratings"], ratings + [(13, 7, 0, 4.0, 0)]),
        table(SCHEMAS["movies"], list(zip(range(6), titles, genres))),
        str(tmp_path),
    )
    assert contents(store) == [
        {
            RATINGS_MEMBER: [f"7::{movie}::4::0" for movie in (0, 0, 1, 2, 3, 4, 9)],
            MOVIES_MEMBER: ["0:::Été (1999) :::Spy::x", "1::::"],
        }
    ]
    assert_rows_equal(
        store.read("quarantined_ratings").select("rating_id", "reason"),
        [(10, "bad user_id"), (11, "bad movie_id"), (12, "missing ts")],
    )
    assert_rows_equal(
        store.read("quarantined_movies").select("movie_id", "reason"),
        [
            (2, "delimiter in title"),
            (3, "delimiter in title"),
            (4, "line break in text"),
        ],
    )


def test_balances_skewed_movie_and_overwrites_export_only_after_validation(
    spark, table, tmp_path, patch_here
):
    ratings = spark.range(3000).selectExpr(
        "id AS rating_id",
        "1L AS user_id",
        "if(id % 2 = 0, 0, id) AS movie_id",
        "3D AS rating",
    )
    ratings = ratings.selectExpr("*", "0L AS ts")
    movies = table(SCHEMAS["movies"], [])
    first_export = export_archives(
        ratings, movies, str(tmp_path), ratings_per_archive=500
    )
    sizes = [len(members[RATINGS_MEMBER]) for members in contents(first_export)]
    assert len(sizes) == 6 and sum(sizes) == 3000 and max(sizes) < 650

    second_export = export_archives(
        ratings.filter("rating_id = 1"), movies, str(tmp_path)
    )
    assert contents(second_export) == [
        {RATINGS_MEMBER: ["1::1::3::0"], MOVIES_MEMBER: []}
    ]

    # Inject a fault: make the writer corrupt every rating value.
    original_pack = export.pack_archives
    corrupt_expr = "replace(raw_line, '::3::0', '::4::0') AS raw_line"
    patch_here(
        export,
        "pack_archives",
        lambda lines, *args: original_pack(
            lines.selectExpr("archive_name", "member_name", corrupt_expr), *args
        ),
    )
    with pytest.raises(RuntimeError, match="are not the 3000 ratings"):
        export_archives(ratings, movies, str(tmp_path))
    assert get_archive_folder(TableStore(spark, str(tmp_path))) == get_archive_folder(
        second_export
    )
