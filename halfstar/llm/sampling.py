"""Deterministic samples of bounded size, for fitting models and indexes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import hashed_uniform
from halfstar.storage.scratch import materialize, scratch_scope

LARGE_ROW_SHARE = 0.01


def uniform(*keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the keys."""
    return hashed_uniform(F.lit("sample"), *keys)


def bounded_sample(
    df: DataFrame,
    sort_key: Column,
    max_rows: int,
    row_bytes: Column | None = None,
    max_bytes: int = 0,
) -> pa.Table:
    """Collect rows in ascending ``sort_key`` order, up to the row and byte limits.

    Args:
        sort_key: ``uniform`` times the row count. For a class-balanced sample, use ``uniform``
            times the size of the row's class times the number of classes.
        row_bytes: The size of a row, if rows vary in size. The total stays within ``max_bytes``.
            Very large rows have their sort key scaled up so that they can't exhaust the budget.
    """
    size = F.lit(0) if row_bytes is None else row_bytes
    keyed_df = df.select(
        sort_key.alias("turn"), size.alias("size"), F.struct("*").alias("row")
    )
    size_penalty = F.greatest(
        F.lit(1), F.col("size") / (LARGE_ROW_SHARE * max_bytes + 1)
    )
    # Filter out rows whose sort key is beyond the row limit at scan time.
    eligible_df = keyed_df.filter(F.col("turn") < max_rows)
    with scratch_scope():
        candidates_df = materialize(
            eligible_df.withColumn("turn", (F.col("turn") + 1) * size_penalty)
        )
        top_rows = (
            candidates_df.select("turn", "size")
            .orderBy("turn", "size")
            .limit(max_rows)
            .toArrow()
        )
        n_rows = int(
            np.searchsorted(
                np.cumsum(top_rows["size"].to_numpy()), max_bytes, side="right"
            )
        )
        cutoff = float(top_rows["turn"].to_numpy()[:n_rows].max(initial=-1))
        sample_df = candidates_df.filter(F.col("turn") <= cutoff).orderBy(
            "turn", "size", "row"
        )
        return sample_df.limit(n_rows).select("row.*").toArrow()
