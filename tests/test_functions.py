"""Tests for column expressions on edge cases that a naive Spark implementation gets wrong."""

from datetime import date, datetime

from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date, utc_datetime, utc_week_start, utc_year
from halfstar.functions.text import percent_decode, split_fixed
from halfstar.functions.titles import (
    first_year,
    single_genres,
    strip_year,
    trailing_year,
)
from tests.awkward import to_arrow_table
from tests.comparison import assert_rows_equal


def assert_column_outputs(table, columns, cases: list[tuple]) -> None:
    """Assert that the columns evaluate to the expected values for each (text, *expected) case."""
    input_df = table("text string", [case[:1] for case in cases])
    assert_rows_equal(input_df.select("text", *columns), cases)


def test_extracts_and_strips_title_years(table):
    assert_column_outputs(
        table,
        [first_year("text"), strip_year("text"), trailing_year("text")],
        [
            ("Alpha (1995)", 1995, "Alpha", 1995),
            ("Gamma (06) (1994)", 6, "Gamma (1994)", 1994),
            ("(500) Steps (2009)", 500, "(500) Steps", 2009),
            ("Two (a.k.a. Deux) \t(1980) ", 1980, "Two (a.k.a. Deux) ", 1980),
            ("Tight(1999)", 1999, "Tight(1999)", 1999),
            ("Cut (1982) (restored)", 1982, "Cut (restored)", None),
            ("Series (2000-)", None, "Series (2000-)", None),
            ("Wide (１９９０)", None, "Wide (１９９０)", None),
            ("Long (1234567890)", None, "Long (1234567890)", None),
            (None, None, None, None),
        ],
    )


def test_single_genres_splits_trims_and_deduplicates(table):
    cases = [
        ("Spy| Drama ||Spy|spy", ["Spy", "Drama", "spy"]),
        (" | ", []),
        ("", []),
        (None, []),
    ]
    assert_column_outputs(table, [single_genres("text")], cases)


def test_split_fixed_pads_and_keeps_the_remainder(table):
    cases = [
        ("3::a::b::c", "3", "a", "b::c"),
        ("4::a:::b", "4", "a", ":b"),
        ("5::a", "5", "a", ""),
        ("", "", "", ""),
    ]
    assert_column_outputs(table, split_fixed("text", 3), cases)


def test_percent_decode_preserves_plus_signs_and_invalid_escapes(table):
    assert_column_outputs(
        table, [percent_decode(F.col("text"))], [("a%20b+c", "a b+c"), ("100%", "100%")]
    )


def test_utc_functions_ignore_session_time_zone(cramped_spark):
    timestamps = cramped_spark.createDataFrame(
        to_arrow_table("ts long", [(0,), (946_684_799,), (9_999_999_999,), (None,)])
    )
    functions = (utc_datetime, utc_date, utc_week_start, utc_year)
    assert_rows_equal(
        timestamps.select([function(F.col("ts")) for function in functions]),
        [
            (datetime(1970, 1, 1), date(1970, 1, 1), date(1969, 12, 29), 1970),
            (
                datetime(1999, 12, 31, 23, 59, 59),
                date(1999, 12, 31),
                date(1999, 12, 27),
                1999,
            ),
            (
                datetime(2286, 11, 20, 17, 46, 39),
                date(2286, 11, 20),
                date(2286, 11, 15),
                2286,
            ),
            (None, None, None, None),
        ],
    )
