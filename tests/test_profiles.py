"""Test summary statistics and correlations on inputs small enough to verify by hand."""

from halfstar.operators.ageing import (
    aggregate_cleaned_by_movie_age,
    age_correlations,
    build_correlation_histogram,
)
from halfstar.operators.profiles import (
    summarize_columns,
    summarize_counts,
    filter_low_activity,
)
from tests.comparison import assert_rows_equal


def test_quartiles_are_interpolated(table):
    counts = table("n long", [(1,), (2,), (4,), (10,)])
    assert_rows_equal(
        summarize_counts(counts, "user"), [("user", 4, 1, 1.75, 3.0, 4.25, 5.5, 10)]
    )
    assert_rows_equal(
        summarize_columns(counts), [("n", 1.0, 1.75, 3.0, 4.25, 5.5, 10.0)]
    )
    assert_rows_equal(filter_low_activity(counts), [(1,), (2,), (4,)])


def test_correlation_is_null_when_undefined_and_exact_for_extreme_ages(table):
    points = {
        1: [(1, 2.0), (2, 3.0), (4, 3.0), (None, 0.5)],
        2: [(1, 2.0), (1, 3.0)],
        3: [(1, 3.5), (2, 3.5), (3, 3.5)],
        4: [(None, 1.0)],
        5: [(-999_999_999, 2.0), (-999_999_998, 3.0), (-999_999_996, 3.0)],
    }
    rows = [(movie, *point) for movie in points for point in points[movie]]
    aggregates_df = aggregate_cleaned_by_movie_age(
        table("movie_id long, year_diff int, rating double", rows)
    )
    expected_corr = 2 / 7**0.5
    expected = [
        (1, 4, expected_corr),
        (2, 2, None),
        (3, 3, None),
        (4, 1, None),
        (5, 3, expected_corr),
    ]
    assert_rows_equal(age_correlations(aggregates_df), expected, tolerance=1e-14)


def test_histogram_bins_are_right_closed_and_may_be_empty(table):
    correlations = table("correlation double", [(-1.0,), (-0.5,), (1.0,), (None,)])
    expected = [(1, -1.5, -0.5, 2), (2, -0.5, 0.5, 0), (3, 0.5, 1.5, 1)]
    assert_rows_equal(build_correlation_histogram(correlations, bins=3), expected)


def test_histogram_of_one_value_has_one_bin(table):
    correlations = table("correlation double", [(0.25,), (0.25,)])
    assert_rows_equal(build_correlation_histogram(correlations), [(1, 0.25, 0.25, 2)])
