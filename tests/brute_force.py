"""Brute-force reference implementations used to verify the library's results."""

import hashlib
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"
EFFECT_KEYS = ("movie_id", "user_id", "year_diff", "genres")


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_complete_rows(data_dir: str, name: str = "ratings") -> list[dict]:
    rows = read(data_dir, name)
    return [
        row
        for row in rows
        if None not in (row["user_id"], row["movie_id"], row["rating"])
    ]


def group_by(rows: list[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def movies_by_user(rows: list[dict]) -> dict[int, set[int]]:
    by_user = group_by(rows, "user_id")
    return {user: {row["movie_id"] for row in group} for user, group in by_user.items()}


def genres_by_movie(data_dir: str) -> dict[int, set[str]]:
    genres = defaultdict(set)
    for movie in read(data_dir, "movies"):
        tokens = (movie["genres"] or "").split("|")
        genres[movie["movie_id"]] = {token.strip(" ") for token in tokens} - {""}
    return genres


def year_from_timestamp(ts: int) -> int:
    return np.datetime64(ts, "s").item().year


def release_year(movie_id: int, title: str | None) -> int | None:
    match = re.search(r"\(([0-9]{1,9})\)", title or "")
    return 1994 if movie_id == 889 else match and int(match[1])


def catalogue(data_dir: str) -> dict[int, dict]:
    default_movie = {"title": None, "genres": None}
    return defaultdict(
        lambda: default_movie, {r["movie_id"]: r for r in read(data_dir, "movies")}
    )


def read_rows_with_features(data_dir: str, name: str = "ratings") -> list[dict]:
    movies = catalogue(data_dir)
    rows = read_complete_rows(data_dir, name)
    for row in rows:
        movie = movies[row["movie_id"]]
        year = release_year(row["movie_id"], movie["title"])
        has_dates = year is not None and row["ts"] is not None
        row["year_diff"] = year_from_timestamp(row["ts"]) - year if has_dates else None
        row["genres"] = movie["genres"]
    return rows


def root_mean_square(errors) -> float | None:
    squares = [error * error for error in errors]
    return math.sqrt(sum(squares) / len(squares)) if squares else None


def read_member_lines(
    zip_bytes: bytes | None, paths=(RATINGS_MEMBER, MOVIES_MEMBER)
) -> dict | None:
    """Read the lines of the given members (all if ``paths`` is None), or None if any is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        member_names = [
            name for name in archive.namelist() if paths is None or name in paths
        ]
        member_lines = {
            name: re.split("\r?\n", archive.read(name).decode())
            for name in member_names
        }
    except zipfile.BadZipFile:
        return None
    return {
        name: lines if lines[-1] else lines[:-1] for name, lines in member_lines.items()
    }


def parse_rating_line(line: str) -> tuple | None:
    fields = [field.strip(" ") for field in re.split("::|\t", line)]
    patterns = ("[0-9]{1,18}", "[0-9]{1,18}", r"[0-9]+(\.[0-9]+)?", "[0-9]{1,10}")
    if len(fields) != 4 or not all(map(re.fullmatch, patterns, fields)):
        return None
    if 2 * Decimal(fields[2]) not in range(1, 11):
        return None
    return int(fields[0]), int(fields[1]), float(fields[2]), int(fields[3])


def parse_movie_line(line: str) -> tuple:
    id_text, title, genres = (line.split("::", 2) + ["", ""])[:3]
    return (
        int(id_text) if re.fullmatch(" *[0-9]{1,18} *", id_text) else None,
        title,
        genres,
    )


def ingest(data_dir: str) -> list[dict]:
    """Return the valid ratings of each valid archive, joined to that archive's movie catalogue."""
    columns = (
        "archive_name",
        "line_no",
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "title",
        "genres",
    )
    rows = []
    for archive in read(data_dir, "rating_archives"):
        members = read_member_lines(archive["zip_bytes"]) or {}
        if len(members) < 2:
            continue
        entries = map(parse_movie_line, reversed(members[MOVIES_MEMBER]))
        movie_lookup = {movie: attrs for movie, *attrs in entries}
        for line_no, line in enumerate(members[RATINGS_MEMBER], 1):
            if fields := parse_rating_line(line):
                attrs = movie_lookup.get(fields[1], (None, None))
                rows.append(
                    dict(
                        zip(
                            columns, (archive["archive_name"], line_no, *fields, *attrs)
                        )
                    )
                )
    return rows


def draw(rows: list[dict], seed: int) -> tuple[list[dict], list[dict]]:
    """Take a 10% sample stratified by rating and return ``(remaining, sampled)``."""
    bin_edges = set(
        np.quantile([row["rating"] for row in rows] or [0], [0, 0.25, 0.5, 0.75])
    )
    strata = defaultdict(list)
    for row in rows:
        strata[max(1, sum(edge < row["rating"] for edge in bin_edges))].append(row)
    remaining, sampled = [], []
    for stratum in strata.values():
        stratum.sort(
            key=lambda row: hashlib.md5(f"{seed}:{row['rating_id']}".encode()).digest()
        )
        sample_size = math.ceil(len(stratum) / 10)
        sampled += stratum[:sample_size]
        remaining += stratum[sample_size:]
    return remaining, sampled


def study_sets(rows: list[dict]) -> tuple[list[dict], list[dict], list[dict]]:
    """Split the rows into train, test and validation sets."""
    dev, holdout = draw(rows, 1)
    users = set(group_by(dev, "user_id"))
    movies = set(group_by(dev, "movie_id"))
    validation = []
    for row in holdout:
        (
            validation if row["user_id"] in users and row["movie_id"] in movies else dev
        ).append(row)
    return *draw(dev, 125), validation


def fit(
    train: list[dict], keys=EFFECT_KEYS, lam: float | None = None
) -> Callable[[dict], list]:
    """Fit a bias model that maps a row to mu and its effects, with None for an unseen level.

    Fits the unregularized model if ``lam`` is None, and the final regularized model otherwise.
    """
    mu = float(np.mean([row["rating"] for row in train])) if train else None
    rows = [{**row, "residual": row["rating"] - mu} for row in train]
    effects = {}
    for key in keys:
        for level, group in group_by(rows, key).items():
            effect = sum(row["residual"] for row in group) / (len(group) + (lam or 0))
            if lam is not None and key in ("year_diff", "genres"):
                effect /= len(group)
            effects[key, level] = effect
            for row in group:
                row["residual"] -= effect
    return lambda row: [mu, *(effects.get((key, row[key])) for key in keys)]


def fit_effects(
    train: list[dict], keys: list[tuple], lam: float
) -> Callable[[dict], list]:
    """Fit a model like ``fit``, with one regularized effect per tuple of key columns."""
    mu = float(np.mean([row["rating"] for row in train]))
    tables = []

    def get_terms(row: dict) -> list:
        return [
            mu,
            *(table.get(tuple(map(row.get, key))) for key, table in zip(keys, tables)),
        ]

    for key in keys:
        residuals = defaultdict(list)
        for row in train:
            residuals[tuple(map(row.get, key))].append(
                row["rating"] - sum(get_terms(row))
            )
        tables.append(
            {
                level: sum(group) / (len(group) + lam)
                for level, group in residuals.items()
            }
        )
    return get_terms


def prediction_errors(model: Callable[[dict], list], rows: list[dict]) -> list[float]:
    return [
        row["rating"] - (0 if None in model(row) else sum(model(row))) for row in rows
    ]


def score(model: Callable[[dict], list], rows: list[dict]) -> tuple:
    """Return the scored row count, the unscorable row count and the RMSE."""
    return (
        len(rows),
        sum(None in model(row) for row in rows),
        root_mean_square(prediction_errors(model, rows)),
    )


def components(edges: set[tuple[int, int]]) -> list[tuple]:
    neighbours = defaultdict(set)
    for user, movie in edges:
        neighbours["user", user].add(("movie", movie))
        neighbours["movie", movie].add(("user", user))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        movies = [node_id for node_type, node_id in component if node_type == "movie"]
        summary = min(movies), len(component) - len(movies), len(movies)
        rows += [(*node, *summary) for node in component]
    return rows


def k_core(rows: list[dict], min_degree: int) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda r: (-1 if r["ts"] is None else r["ts"], r["rating_id"])
    )
    core, prev_size = (
        list({(row["user_id"], row["movie_id"]): row for row in sorted_rows}.values()),
        None,
    )
    while len(core) != prev_size:
        prev_size = len(core)
        for key in ("user_id", "movie_id"):
            core = [
                row
                for group in group_by(core, key).values()
                if len(group) >= min_degree
                for row in group
            ]
    return [
        (row["rating_id"], row["user_id"], row["movie_id"], row["rating"])
        for row in core
    ]
