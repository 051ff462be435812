"""Helpers for building SQL expression strings.

Models need hundreds of similar terms. A SQL string takes a single JVM call, whereas each ``Column``
operator takes several.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"{float(value)!r}D"


def sql_name(column: str) -> str:
    """Quote a column name as a SQL identifier so it can contain any character."""
    return f"`{column.replace('`', '``')}`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def sql_array(exprs: Iterable[str]) -> str:
    """Build a SQL ``array(...)`` expression from the given expressions."""
    return f"array({', '.join(exprs)})"
