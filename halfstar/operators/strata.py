"""Exact quantile binning of a numeric target for stratified sampling."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.formulas import sql_name
from halfstar.operators.quantiles import (
    Histogram,
    Number,
    is_finite,
    build_histogram,
    narrowed,
)
from halfstar.session import create_small_dataframe

N_STRATA = 4


def validate_holdout_share(share: float) -> None:
    """Raise ``ValueError`` unless ``share`` is in (0, 1]."""
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")


class Stratum(NamedTuple):
    """A bin of ``n`` rows whose target is in the interval ``(bottom, top]``.

    The first stratum also includes its lower bound, which is the minimum. ``last`` is the largest
    observed target that is at most ``top``. Unlike an interpolated quantile, it has the target's
    data type, so comparisons are exact even for longs that a double can't represent.
    """

    bottom: float
    top: float
    last: Number
    n: int


@dataclass(frozen=True)
class Strata:
    """The strata of the column ``target``, numbered from 1. Some may be empty."""

    target: str
    members: tuple[Stratum, ...]

    @property
    def sizes(self) -> dict[int, int]:
        """The row count of each non-empty stratum."""
        return {
            number: stratum.n
            for number, stratum in enumerate(self.members, 1)
            if stratum.n
        }

    def quotas(self, share: float) -> dict[int, int]:
        """Return ``ceil(share * n)`` per non-empty stratum, with ``share`` as an exact decimal."""
        validate_holdout_share(share)
        return {
            number: math.ceil(Fraction(str(share)) * n)
            for number, n in self.sizes.items()
        }

    def number(self) -> Column:
        """Return each row's stratum number, or null if its target is null, NaN or infinite."""
        value = F.col(sql_name(self.target))
        exceeds_bounds = (
            (value > stratum.last).cast("int") for stratum in self.members[:-1]
        )
        return F.when(is_finite(value), sum(exceeds_bounds, F.lit(1)))

    def top(self) -> Column:
        """Return the upper bound of each row's stratum."""
        upper_bounds = F.lit([stratum.top for stratum in self.members]).cast(
            "array<double>"
        )
        return F.get(upper_bounds, self.number() - 1)

    def report(self, spark: SparkSession, share: float) -> DataFrame:
        """Return ``[stratum, bottom, top, n_rows, quota]`` with one row per stratum."""
        quotas = self.quotas(share)
        rows = [
            (number, stratum.bottom, stratum.top, stratum.n, quotas.get(number, 0))
            for number, stratum in enumerate(self.members, 1)
        ]
        schema = "stratum int, bottom double, top double, n_rows long, quota long"
        return create_small_dataframe(spark, rows, schema)


def find_strata(
    df: DataFrame,
    target: str = "rating",
    n_strata: int = N_STRATA,
    start: Histogram | None = None,
) -> Strata:
    """Bin an integer or fractional target into ``n_strata`` quantile bins (quartiles by default).

    Duplicate bin edges are dropped, so equal targets share a stratum and there may be fewer strata
    than requested. Pass a precomputed ``build_histogram`` result as ``start`` to save a scan.
    """
    if n_strata < 1:
        raise ValueError(f"There must be at least one stratum, not {n_strata}")
    target_col = sql_name(target)
    start = build_histogram(df, target_col) if start is None else start
    if not start.n:
        return Strata(target, ())
    probabilities = [Fraction(i, n_strata) for i in range(n_strata + 1)]
    histogram = narrowed(df, target_col, start, start.ranks_around(probabilities))
    max_value_by_edge = {
        histogram.quantile(p): histogram.value_at(math.floor(histogram.position(p)))
        for p in probabilities
    }
    edges = sorted(max_value_by_edge)
    strata, cumulative_count = [], 0
    for lower, upper in pairwise(edges if len(edges) > 1 else edges * 2):
        n = histogram.count_up_to(max_value_by_edge[upper]) - cumulative_count
        strata.append(Stratum(float(lower), float(upper), max_value_by_edge[upper], n))
        cumulative_count += n
    return Strata(target, tuple(strata))
