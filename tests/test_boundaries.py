"""Boundary-condition tests for the queries, using synthetic data and hand-computed results."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from halfstar.models.tuning import mark_best
from halfstar.operators.leakage import audit_leakage
from halfstar.plans.promotion import backtest_recommendations
from halfstar.plans.report import explore_dev_set
from halfstar.queries import get_all_queries
from halfstar.queries.inputs import catalogue, history
from halfstar.settings import StudySettings
from halfstar.sources.tables import SCHEMAS
from tests import brute_force
from tests.awkward import write_tables
from tests.brute_force import read_rows_with_features, group_by
from tests.comparison import assert_rows_equal

SECONDS_PER_DAY = 86_400
MONDAY = date(1970, 1, 5)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner for (user_id, movie_id, rating, ts) rows, assigning IDs from 0."""

    def run_query(
        query: str,
        ratings: list[tuple],
        movies: list[tuple] = (),
        **extra_tables: list[tuple],
    ):
        tables = {
            "ratings": [(n, *row) for n, row in enumerate(ratings)],
            "movies": movies,
        }
        return get_all_queries()[query](
            spark, write_tables(tmp_path, tables | extra_tables)
        )

    return run_query


def test_mark_best_treats_rmse_equal_to_nine_decimals_as_tie(table):
    curve = table(
        "lam double, rmse double", [(0.0, 1 + 2e-9), (1.0, 1 + 2e-10), (2.0, 1.0)]
    )
    assert mark_best(curve).filter("is_best").first().lam == 1


def test_report_stores_source_table_for_each_figure(spark, data_dirs, tmp_path):
    data_dir = data_dirs["small"]
    limits = {"user": 6, "movie": 9}
    settings = StudySettings(
        light_user_max=limits["user"], light_movie_max=limits["movie"]
    )
    store = explore_dev_set(
        history(spark, data_dir), catalogue(spark, data_dir), str(tmp_path), settings
    )
    train, test, _ = brute_force.study_sets(read_rows_with_features(data_dir))
    dev = train + test

    rating_counts = Counter(row["rating"] for row in dev)
    assert_rows_equal(
        store.read("rating_distribution"),
        [(r, n, n / len(dev)) for r, n in rating_counts.items()],
    )
    summaries = []
    for kind, limit in limits.items():
        sizes = [len(group) for group in group_by(dev, f"{kind}_id").values()]
        assert_rows_equal(store.read(f"{kind}_histogram"), Counter(sizes).items())
        assert_rows_equal(
            store.read(f"light_{kind}_histogram"),
            Counter(n for n in sizes if n <= limit).items(),
        )
        q1, median, q3 = np.quantile(sizes, [0.25, 0.5, 0.75]).tolist()
        summaries.append(
            (
                kind,
                len(sizes),
                min(sizes),
                q1,
                median,
                len(dev) / len(sizes),
                q3,
                max(sizes),
            )
        )
    assert_rows_equal(store.read("activity_summaries"), summaries)

    user_ratings = {
        user: [row["rating"] for row in group]
        for user, group in group_by(dev, "user_id").items()
    }
    stddevs = [
        (u, len(r), float(np.std(r, ddof=1)) if r[1:] else None)
        for u, r in user_ratings.items()
    ]
    assert_rows_equal(
        store.read("light_user_spreads"),
        [row for row in stddevs if row[1] <= limits["user"]],
    )

    correlations = []
    for movie, group in group_by(
        [row for row in dev if row["year_diff"] is not None], "movie_id"
    ).items():
        ages = [row["year_diff"] for row in group]
        ratings = [row["rating"] for row in group]
        if np.ptp(ages) and np.ptp(ratings):
            correlations.append((movie, float(np.corrcoef(ages, ratings)[0, 1])))
    assert_rows_equal(
        store.read("age_correlations").select("movie_id", "correlation").dropna(),
        correlations,
    )
    bins = store.read("age_correlation_histogram").collect()
    assert sum(row[-1] for row in bins) == len(correlations)
    assert all(
        n <= sum(lo - 1e-8 <= r <= hi + 1e-8 for _, r in correlations)
        for _, lo, hi, n in bins
    )


# Two users, three movies and one duplicate row. The last three rows have a null required field.
SAMPLE_RATINGS = [
    (1, 7, 4.0, 0),
    (1, 7, 4.0, 0),
    (2, 7, 1.0, None),
    (2, 8, 3.0, 5),
    (1, 9, 3.0, 6),
]
SAMPLE_RATINGS += [(None, 10, 3.0, 0), (3, None, 3.0, 0), (4, 8, None, 0)]


def test_hit_rate_uses_top_ten_unrated_movies_per_user(table, tmp_path):
    # Movies 1 to 12 are tied, except that user 20 has rated movie 1 and user 21 movie 12.
    rows = [(movie, movie, 3.0, 0) for movie in range(1, 13)]
    rows += [(20, 1, 3.0, 0), (20, 11, 5.0, 1), (21, 12, 3.0, 0), (21, 11, 4.0, 1)]
    rows += [(1, 99, 1.0, 1)]
    ratings = table(SCHEMAS["ratings"], [(n, *row) for n, row in enumerate(rows)])
    store = backtest_recommendations(ratings, str(tmp_path))
    assert_rows_equal(
        store.read("ranks"),
        [
            (20, 11, 5.0, 11, 10, 11),
            (21, 11, 4.0, 11, 11, 11),
            (1, 99, 1.0, 11, None, None),
        ],
    )
    assert_rows_equal(store.read("hit_rates"), [(3, 1 / 3, 0.0)])


def test_leakage_audit_counts_holdout_rows_once_and_treats_null_timestamps_as_equal_not_earlier(
    table,
):
    train = [(1, 1, 4.0, None), (1, 1, 4.0, None), (1, 2, 2.0, 10), (2, 2, 2.0, 5)]
    test = [(1, 1, 4.0, None), (1, 2, 3.0, 9), (2, 3, 4.0, 5), (3, 1, 4.0, 7)]
    validation = [(3, 1, 1.0, 6)]
    splits = {"train": train, "test": test, "validation": validation}
    schema = "user_id long, movie_id long, rating double, ts long, set_name string"
    assert_rows_equal(
        audit_leakage(
            table(schema, [(*row, name) for name in splits for row in splits[name]])
        ),
        [
            ("test", "train", 4, 2, 1, 1, 1, 1, 0.5),
            ("validation", "train", 1, 0, 0, 0, 1, 0, 1.0),
            ("validation", "test", 1, 1, 0, 1, 0, 0, 1.0),
        ],
    )
