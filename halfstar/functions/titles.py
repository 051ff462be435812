"""Release years and genres in catalogue text such as ``Ferry, The (1998)`` and ``Drama|Spy``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

BRACKETED_NUMBER = r"\(([0-9]{1,9})\)"
TRAILING_YEAR = r"\(([0-9]{4})\)\s*\z"


def first_year(title: Column | str) -> Column:
    """Extract the first parenthesized number, which the study treats as the release year."""
    return F.regexp_extract(title, BRACKETED_NUMBER, 1).try_cast("int")


def trailing_year(title: Column | str) -> Column:
    """The bracketed four-digit number that ends the title: right for ``(500) Steps (2009)``."""
    return F.regexp_extract(title, TRAILING_YEAR, 1).try_cast("int")


def count_bracketed_numbers(title: Column | str) -> Column:
    """Count the parenthesized numbers in the title, returning 0 for null."""
    return F.coalesce(F.regexp_count(title, F.lit(BRACKETED_NUMBER)), F.lit(0))


def strip_year(title: Column | str) -> Column:
    """Remove the first parenthesized number preceded by whitespace, along with that whitespace."""
    # The pattern captures and reinserts the rest of the title, so only the first match is removed.
    return F.regexp_replace(title, rf"(?s)(?<!\s)\s++{BRACKETED_NUMBER}(.*)", "$2")


def override_year(
    movie_id: Column, year: Column, overrides: Mapping[int, int]
) -> Column:
    """Return the movie's year from the small ``overrides`` mapping, falling back to ``year``."""
    cases = (
        F.when(movie_id == override_id, new_year)
        for override_id, new_year in overrides.items()
    )
    return F.coalesce(*cases, year)


def single_genres(genres: Column | str) -> Column:
    """Split a genres string into distinct, trimmed, non-empty values; null gives an empty array."""
    parts = F.split(F.coalesce(genres, F.lit("")), r"\|")
    return F.array_distinct(
        F.array_remove(F.transform(parts, lambda genre: F.trim(genre)), "")
    )
