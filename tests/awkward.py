"""A small data set of edge cases. All of it is synthetic, including the corrupt files."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.tables import SCHEMAS

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

HOT_MOVIE = 1
HOT_USER = 2**40
UNLISTED_MOVIES = [889, 7777]
MOVIE_IDS = [-5, 0, 2**62, *range(1, 150)]
YEAR_2000 = 946_684_800
YEAR_2025 = 1_735_689_600

EDGE_CASE_TITLES = [
    None,
    "",
    "No year",
    "Gamma (06) (1994)",
    "(500) Steps (2009)",
    "Tight(1999)",
    "Series (2000-)",
    "Tabbed \t (1980) (restored) ",
    "Unbroken\u00a0(2015)",
    "Wide (１９９０)",
    "Far off (123456789)",
    "Too long (1234567890)",
    '"Quoted" $1 \\ 映画 🎬 (2001)\n',
    "Separated (2002)\u2028",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "|",
    "Drama| Drama ||Spy",
    "drama",
    "Spy|Drama",
    "Féerie",
    "(unsorted)",
]
MANY_GENRES = "|".join(f"Tag {number}" for number in range(70))
EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    "user::movie::rating::ts",
    " 007 :: 3 :: 04.50 :: 12 ",
    "1\t2\t0.5\t9999999999",
    "1::2\t5.000::0",
    "999999999999999999::2::3::4",
    "9999999999999999999::2::3::4",
    "1::2::3::99999999999",
    "1::2::3::4::",
    "1::2::3",
    "1:::2::3::4",
    "1::::3::4",
    "-1::2::3::4",
    "+1::2::3::4",
    '"1"::2::3::4',
    "１::2::3::4",
    "1::2::3::4\u0085",
    *(
        f"1::2::{stars}::4"
        for stars in ("NA", "NaN", "0", "5.5", "3.7", "3.", ".5", "3,5", "3.05")
    ),
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    "3::a::b::c",
    "4::a:::b",
    "5::a",
    "6",
    " 007 :: padded (1990) :: Spy ",
    '8::"Unclosed (1991)::Drama',
    "::no id::Drama",
    "9::first (1992)::Spy",
    "9::second (1993)::Spy",
    "900::映画 (2020)::Féerie",
]


def to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema such as ``"id long, name string"``."""
    fields = dict(field.split() for field in schema.split(", "))
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_zip(members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build an in-memory ZIP archive from a mapping of member names to text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "ratings": _add_row_ids(_history(rng), rng),
        "probe_ratings": _add_row_ids(
            [_random_rating(rng, n_users=140) for _ in range(600)], rng
        ),
        "movies": _make_movies(rng),
        "rating_events": _make_events(rng),
        "rating_lines": _assign_file_names(_make_rating_lines(rng, 200) * 2, rng),
        "movie_lines": _assign_file_names(EDGE_CASE_MOVIE_LINES * 2, rng),
        "rating_archives": _make_archives(rng),
        "year_fixes": [
            (1, 1, 1950),
            (2, 1, 1960),
            (3, 1, None),
            (4, 889, 1994),
            (5, 7777, 1970),
            (6, None, 1980),
        ],
    }


def _maybe_null(value, rng: random.Random):
    return None if rng.random() < 0.02 else value


def _random_rating(rng: random.Random, n_users: int = 120) -> tuple:
    user = rng.randrange(-3, rng.randrange(1, n_users))
    movie = (
        HOT_MOVIE
        if rng.random() < 1 / 3
        else rng.choice(MOVIE_IDS[:40] + UNLISTED_MOVIES)
    )
    half_stars = min(10, 1 + user % 3 + movie % 5 + rng.randrange(5))
    boundary_ts = rng.choice([0, YEAR_2000 - 1, YEAR_2000, 9_999_999_999])
    ts = boundary_ts if rng.random() < 0.1 else YEAR_2000 + rng.randrange(130_000_000)
    return tuple(_maybe_null(value, rng) for value in (user, movie, half_stars / 2, ts))


def _history(rng: random.Random) -> list[tuple]:
    def make_ratings(user: int, movies) -> list[tuple]:
        return [
            (user, movie, rng.randrange(1, 11) / 2, YEAR_2000 + 5) for movie in movies
        ]

    rows = [_random_rating(rng) for _ in range(1200)]
    rows += rows[:40] + make_ratings(HOT_USER, MOVIE_IDS[:-5]) * 2
    for user_offset, start in enumerate([0, 0, 0, 1, 8, 8, 9]):
        rows += make_ratings(500 + user_offset, MOVIE_IDS[start : start + 24])
    for chain_index in range(25):
        rows += make_ratings(
            1000 + chain_index, [1000 + chain_index, 1001 + chain_index]
        )
    return rows + make_ratings(2000, [2000])


def _add_row_ids(rows: list[tuple], rng: random.Random) -> list[tuple]:
    ids = rng.sample(range(-len(rows), 2 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _make_movies(rng: random.Random) -> list[tuple]:
    def sample_genres() -> str:
        return "|".join(
            rng.sample(["Drama", "Spy", "Comedy", "Sport", "Crime"], rng.randint(1, 3))
        )

    titles = EDGE_CASE_TITLES + [
        f"Film {n} ({rng.randrange(1990, 2004)})" for n in MOVIE_IDS
    ]
    genres = EDGE_CASE_GENRES + [MANY_GENRES] + [sample_genres() for _ in MOVIE_IDS]
    return list(zip(MOVIE_IDS, titles, genres))


def _make_events(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(500):
        user, movie, rating, old_ts = _random_rating(rng, n_users=12)
        logged_ts = YEAR_2025 + event_id * 1800
        ts = rng.choice(
            [
                old_ts,
                *(logged_ts - delay for delay in (-60, 0, 0, 1, 3600, 3601, 90_000)),
            ]
        )
        logged_at = datetime.fromtimestamp(logged_ts, UTC) + timedelta(
            microseconds=999_999
        )
        rating = None if rng.random() < 0.1 else rating
        user = 900 if rng.random() < 0.1 else user
        events.append((event_id, user, movie, rating, ts, logged_at))
    events += events[:30] + [events[77]] * 200
    rng.shuffle(events)
    return events


def _make_rating_lines(rng: random.Random, n: int) -> list[str]:
    return [
        "::".join(map(str, _random_rating(rng))) for _ in range(n)
    ] + EDGE_CASE_RATING_LINES


def _assign_file_names(lines: list[str], rng: random.Random) -> list[tuple]:
    names = ["week_1.dat", "week_2.dat", "007", "_a b+c%41=/é.dat", ""]
    return [(rng.choice(names), line) for line in lines]


def _make_archives(rng: random.Random) -> list[tuple]:
    def make_members(line_end: str, suffix: str) -> dict[str, str]:
        movie_lines = [
            f"{n}::Film ({rng.randrange(1990, 1993)})::Spy" for n in range(30)
        ]
        return {
            "export/ratings.dat": line_end.join(_make_rating_lines(rng, 250)) + suffix,
            "export/movies.dat": line_end.join(EDGE_CASE_MOVIE_LINES + movie_lines)
            + suffix,
            "export/old/ratings.dat": "1::1::1::1\n",
        }

    uncompressed_zip = make_zip(make_members("\n", ""), zipfile.ZIP_STORED)
    return [
        ("plain.zip", make_zip(make_members("\n", "\n"))),
        ("_crlf [1] 100%41+é.zip", make_zip(make_members("\r\n", "\r\n\r\n"))),
        ("../stored.zip", uncompressed_zip),
        (
            "empty members.zip",
            make_zip({"export/ratings.dat": "", "export/movies.dat": ""}),
        ),
        (
            "no movies.zip",
            make_zip({"export/ratings.dat": "1::1::1::1", "export/Movies.dat": ""}),
        ),
        (
            "bad checksum.zip",
            uncompressed_zip.replace(b"second (1993)", b"second (1994)"),
        ),
        ("cut off.zip", uncompressed_zip[:-40]),
        ("text.zip", b"<html>not found</html>"),
        ("null.zip", None),
    ]
