"""Helpers for filtering vectors by finite values and consistent dimension."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    # Unlike higher-order functions, these support codegen. array_max returns NaN if any element is
    # NaN, and array_contains returns null if there is no match and the array contains a null.
    doubles = vector.cast("array<double>")
    max_value = F.coalesce(F.array_max(doubles), F.lit(0.0))
    return ~F.array_contains(doubles, -math.inf) & (max_value < math.inf)


def most_common_length(df: DataFrame, vector: Column) -> int:
    """Return the most common non-empty vector length (shortest on ties), or 0 if there is none."""
    length = F.nullif(F.array_size(vector), F.lit(0))
    return df.agg(F.mode(length, deterministic=True)).first()[0] or 0
