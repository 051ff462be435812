"""Exact order statistics for a numeric column of any cardinality.

The values are never sorted or held in a single task. The first pass counts them in log-scale
buckets about 4% wide. Each later pass splits only the buckets that contain a target rank, until
each of those holds one distinct value. A pass is one partial aggregation with a bounded number of
groups, and its range filter is pushed down to the scan. A coarse scale such as half-star ratings
takes one pass, timestamps in seconds take three, and any doubles or longs take at most six.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

Number = int | float | Decimal

# Doubles span about 2,100 powers of two, so the first pass has at most 68,000 buckets per group.
BANDS_PER_OCTAVE = 16
LEAST_OCTAVE = -1075
# Each refinement pass splits a bucket into at most FAN_OUT + 1 sub-buckets.
FAN_OUT = 8192


class Bucket(NamedTuple):
    """A histogram bucket of ``n`` values, from ``low`` to ``high`` inclusive."""

    low: Number
    high: Number
    n: int


class Histogram:
    """Disjoint buckets in ascending order that together cover all values of a column."""

    def __init__(self, buckets: Iterable[Bucket] = ()) -> None:
        self.bands = sorted(bucket for bucket in buckets if bucket.n)
        self._lows = [bucket.low for bucket in self.bands]
        self._before = [0, *accumulate(bucket.n for bucket in self.bands)]

    @property
    def n(self) -> int:
        """The total number of values."""
        return self._before[-1]

    def band_at(self, rank: int) -> Bucket:
        """Return the bucket containing the ``rank``-th smallest value (1-based)."""
        if not 1 <= rank <= self.n:
            raise ValueError(f"There is no rank {rank} among {self.n} values")
        return self.bands[bisect_left(self._before, rank) - 1]

    def value_at(self, rank: int) -> Number:
        """Return the ``rank``-th smallest value. The histogram must be refined for that rank."""
        bucket = self.band_at(rank)
        if bucket.low != bucket.high:
            raise ValueError(f"Rank {rank} is only known to lie in {bucket}")
        return bucket.low

    def count_up_to(self, value: Number) -> int:
        """Count the values less than or equal to ``value``, which must come from ``value_at``."""
        return self._before[bisect_right(self._lows, value)]

    def position(self, share: float | Fraction) -> Fraction:
        """Return the fractional rank of a quantile: ``1 + share * (n - 1)``."""
        return 1 + Fraction(str(share)) * (self.n - 1)

    def ranks_around(self, probabilities: Iterable[float | Fraction]) -> set[int]:
        """Return the ranks needed to interpolate the given quantiles."""
        positions = map(self.position, probabilities if self.n else ())
        return {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }

    def quantile(self, share: float | Fraction) -> Fraction:
        """Return a linearly interpolated quantile, without rounding.

        The histogram must be refined for the ranks given by ``ranks_around``.
        """
        position = self.position(share)
        lower, upper = (
            Fraction(self.value_at(round_fn(position)))
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (position % 1)

    def without(self, part: "Histogram") -> "Histogram":
        """Subtract the histogram of a subset of the rows. Both must be first-pass histograms."""
        counts = [bucket.n for bucket in self.bands]
        for bucket in part.bands:
            counts[bisect_right(self._lows, bucket.low) - 1] -= bucket.n
        return Histogram(bucket._replace(n=n) for bucket, n in zip(self.bands, counts))


def is_finite(value: Column) -> Column:
    """Return a predicate that excludes null, NaN and infinite values."""
    return F.abs(value.cast("double")) < math.inf


def build_histogram(rows: DataFrame, value: Column | str) -> Histogram:
    """Build the first-pass histogram of a column."""
    return _build_initial_histograms(_select_finite_values(rows, value, None)).get(
        0, Histogram()
    )


def narrowed(
    rows: DataFrame, value: Column | str, start: Histogram, ranks: Iterable[int]
) -> Histogram:
    """Refine the column's histogram ``start`` until the values at ``ranks`` are exact."""
    return _refine_histograms(
        _select_finite_values(rows, value, None), {0: start}, {0: list(ranks)}
    )[0]


def exact_quantiles(
    rows: DataFrame, value: Column | str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute the same result as ``percentile`` without holding all distinct values in one task."""
    initial = build_histogram(rows, value)
    refined = narrowed(rows, value, initial, initial.ranks_around(probabilities))
    return [float(refined.quantile(p)) if refined.n else None for p in probabilities]


def kth_smallest_by(
    rows: DataFrame, value: Column | str, by: str, rank_fn: Callable[[int], int]
) -> dict[Hashable, Number | None]:
    """Return the ``rank_fn(n)``-th smallest of each group's n values, or None if out of range.

    Intended for a small number of groups. All groups are processed in the same passes, however
    skewed their sizes are. A null key forms its own group.
    """
    values = _select_finite_values(rows, value, by)
    initial = _build_initial_histograms(values)
    ranks = {
        group: [rank_fn(hist.n)]
        for group, hist in initial.items()
        if 1 <= rank_fn(hist.n) <= hist.n
    }
    refined = _refine_histograms(values, initial, ranks)
    return dict.fromkeys(initial) | {
        group: refined[group].value_at(k) for group, [k] in ranks.items()
    }


def _select_finite_values(
    rows: DataFrame, value: Column | str, by: str | None
) -> DataFrame:
    values = rows.select(F.lit(0) if by is None else by, value).toDF("group", "value")
    data_type = values.schema["value"].dataType
    if not isinstance(data_type, NumericType):
        raise TypeError(f"{value} is {data_type.simpleString()}, not a number")
    return values


def _build_initial_histograms(values: DataFrame) -> dict[Hashable, Histogram]:
    exponent = f"(log2(abs(double(value))) - {LEAST_OCTAVE})"
    bucket_id = (
        f"if(value = 0, 0, bigint(signum(value) * {exponent} * {BANDS_PER_OCTAVE}))"
    )
    buckets_by_group = _count_bands(
        values.filter(is_finite(F.col("value"))), F.expr(bucket_id)
    )
    return {group: Histogram(buckets) for group, buckets in buckets_by_group.items()}


def _refine_histograms(
    values: DataFrame,
    start: Mapping[Hashable, Histogram],
    ranks: Mapping[Hashable, Sequence[int]],
) -> dict[Hashable, Histogram]:
    histograms = dict(start)
    while True:
        targets = {
            (group, histograms[group].band_at(rank))
            for group in ranks
            for rank in ranks[group]
        }
        to_split = [
            (group, bucket) for group, bucket in targets if bucket.low != bucket.high
        ]
        if not to_split:
            return histograms
        for group, sub_buckets in _split_buckets(values, to_split).items():
            unchanged = (
                bucket
                for bucket in histograms[group].bands
                if (group, bucket) not in to_split
            )
            histograms[group] = Histogram([*unchanged, *sub_buckets])
        if any(histograms[group].n != start[group].n for group, _ in to_split):
            raise RuntimeError(
                "The values changed between two passes; store them first"
            )


def _split_buckets(
    values: DataFrame, to_split: list[tuple[Hashable, Bucket]]
) -> dict[Hashable, list[Bucket]]:
    group_col = F.col("group")
    value_col = F.col("value")
    predicates = [
        group_col.eqNullSafe(group) & value_col.between(bucket.low, bucket.high)
        for group, bucket in to_split
    ]
    sub_bucket_ids = (
        F.when(in_bucket, i * 2 * FAN_OUT + _sub_bucket_index(bucket))
        for i, (in_bucket, (_, bucket)) in enumerate(zip(predicates, to_split))
    )
    buckets_by_group = _count_bands(
        values.filter(reduce(or_, predicates)), F.coalesce(*sub_bucket_ids)
    )
    return {group: buckets_by_group[group] for group, _ in to_split}


def _sub_bucket_index(band: Bucket) -> Column:
    """Return the sub-bucket index, from 0 at the bound nearer zero to ``FAN_OUT`` at the other."""
    # Within a power of two, the remainder equals the difference and is exact in every numeric type.
    offset = (F.col("value") % F.lit(band.low if band.low > 0 else band.high)).cast(
        "double"
    )
    width = float(Fraction(band.high) - Fraction(band.low))
    return (F.abs(offset) / width * FAN_OUT).cast("long")


def _count_bands(values: DataFrame, band: Column) -> dict[Hashable, list[Bucket]]:
    counts = values.groupBy("group", band.alias("band")).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    buckets_by_group = defaultdict(list)
    for group, _, *fields in counts.collect():
        buckets_by_group[group].append(Bucket(*fields))
    return buckets_by_group
