"""Helpers for parsing ``::``-delimited text lines."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "::"


def replace_delimiter(line: Column | str, replacement: str = "\t") -> Column:
    """Replace every non-overlapping ``::`` in the line, scanning left to right."""
    return F.replace(line, F.lit(DELIMITER), F.lit(replacement))


def split_fixed(
    line: Column | str, n_fields: int, delimiter: str = DELIMITER
) -> list[Column]:
    """Split into exactly ``n_fields`` fields; the last keeps the rest, missing ones are empty."""
    fields = F.split(line, re.escape(delimiter), n_fields)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(n_fields)]


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, returning the text unchanged if any are malformed."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
