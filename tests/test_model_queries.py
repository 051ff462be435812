"""Test tuning, diagnostics and recommendations against a row-by-row Python reference."""

import math
from collections import defaultdict

import numpy as np
import pytest

from halfstar.models.cross_validation import cross_validate
from halfstar.sources.tables import SCHEMAS
from tests.brute_force import (
    EFFECT_KEYS,
    read_complete_rows,
    read_rows_with_features,
    fit,
    group_by,
    score,
)
from tests.comparison import assert_rows_equal


def fit_movie_user_model(data_dir: str):
    return fit(read_complete_rows(data_dir), EFFECT_KEYS[:2], lam=5)


def score_probe_rows(data_dir: str) -> list[dict]:
    model = fit_movie_user_model(data_dir)
    probe = read_complete_rows(data_dir, "probe_ratings")
    return [
        {**row, "prediction": sum(model(row))}
        for row in probe
        if None not in model(row)
    ]


def mean(rows: list[dict], column: str = "rating") -> float:
    return sum(row[column] for row in rows) / len(rows)


def compute_smoothed_movie_means(rows: list[dict], lam: float = 5) -> dict[int, float]:
    mu = mean(rows)
    by_movie = group_by(rows, "movie_id").items()
    return defaultdict(
        lambda: mu,
        {m: (mean(r) * len(r) + lam * mu) / (len(r) + lam) for m, r in by_movie},
    )


def rank_movies_by_score(movies, scores: dict[int, float]) -> list[int]:
    return sorted(movies, key=lambda movie: (-round(scores[movie], 9), movie))


def cross_validation_errors(rows: list[dict], lam: float) -> tuple:
    fold_errors = [
        score(fit([r for r in rows if r["rating_id"] % 5 != fold], lam=lam), held_out)[
            2
        ]
        for fold in range(5)
        if (held_out := [r for r in rows if r["rating_id"] % 5 == fold])
    ]
    return lam, sum(fold_errors) / len(fold_errors), min(fold_errors), max(fold_errors)


@pytest.mark.parametrize(
    ("ids", "expected"),
    [((0, 5), (0.0, *[math.sqrt(10)] * 3)), ((-1, 5), (0.0, 2.0, 2.0, 2.0))],
    ids=["one fold has nothing to learn from", "two folds predict each other"],
)
def test_cross_validation_ignores_empty_folds(table, ids, expected):
    ratings = table(
        SCHEMAS["ratings"], [(ids[0], 1, 1, 2.0, None), (ids[1], 1, 1, 4.0, None)]
    )
    assert_rows_equal(
        cross_validate(ratings, table(SCHEMAS["movies"], []), grid=[0]), [expected]
    )
