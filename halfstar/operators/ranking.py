"""Ranks, row numbers and running totals that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from halfstar.functions.stats import sum_columns
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import HotKeys, count_by_key
from halfstar.storage.scratch import materialize

SPAN_BITS = 17


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``pos``.

    Spark also applies this limit before the shuffle, so each task shuffles at most ``k`` rows of
    a skewed group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("pos", row_number).filter(F.col("pos") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_k_per_group(df, keys, order_by, 1).drop("pos")


def with_global_position(
    df: DataFrame, order_by: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Add ``position``, the exact 1-based row number in a total order over the whole DataFrame.

    If ``weight`` is given, ``position`` is the cumulative weight up to and including the row.

    Range partitions are numbered in parallel, then offset by the sizes of the preceding
    partitions. The offsets table has one row per shuffle partition.
    """
    weight_sum = F.sum(weight or F.lit(1))
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    offsets = (
        partitioned_df.groupBy("range")
        .agg(weight_sum.alias("size"))
        .select(
            "range", _sum_over("size", _preceding_window([], "range")).alias("offset")
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.col("offset") + weight_sum.over(running_window)
    joined_df = partitioned_df.join(F.broadcast(offsets), "range")
    return materialize(joined_df.select(*df.columns, position.alias("position")))


def with_prior_totals(
    df: DataFrame, key: str, order_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Add the sum of each measure over rows with the same key and a smaller ``order_col``.

    ``order_col`` must be a non-null integer column, such as a timestamp in seconds. Non-hot keys
    use a plain window. Hot keys are split into spans (fixed-width ranges of ``order_col``) that
    are summed in parallel.
    """
    prior_window = _preceding_window([key], order_col)
    running_totals = {
        name: _sum_over(measure, prior_window) for name, measure in measures.items()
    }
    hot_keys = HotKeys.find(count_by_key(df, key), [key], per_task=1)
    if not hot_keys:
        return df.withColumns(running_totals)
    non_hot_df, hot_df = hot_keys.split(df)
    hot_totals = materialize(_prior_totals_by_span(hot_df, key, order_col, measures))
    return non_hot_df.withColumns(running_totals).unionByName(
        lookup(hot_df, hot_totals, [key, order_col])
    )


def _prior_totals_by_span(
    df: DataFrame, key: str, order_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Return prior totals as ``[key, order_col, *measures]``.

    Each is the total of all earlier spans plus that of the earlier rows in the current span.
    """
    aggregated_df = (
        df.groupBy(key, order_col)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumn("span", F.shiftright(order_col, SPAN_BITS))
    )
    prior_spans_window = _preceding_window([key], "span")
    span_offsets = (
        aggregated_df.groupBy(key, "span")
        .agg(*sum_columns(*measures))
        .withColumns(
            {
                f"carried_{name}": _sum_over(name, prior_spans_window)
                for name in measures
            }
        )
        .drop(*measures)
    )
    in_span_window = _preceding_window([key, "span"], order_col)
    totals = {
        name: F.col(f"carried_{name}") + _sum_over(name, in_span_window)
        for name in measures
    }
    return (
        aggregated_df.join(span_offsets, [key, "span"])
        .withColumns(totals)
        .select(key, order_col, *measures)
    )


def _preceding_window(partition_by: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _sum_over(measure: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(measure).over(window), F.lit(0))
