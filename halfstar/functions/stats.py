"""Statistical functions that Spark lacks, or whose built-in versions fail on degenerate groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.settings import MAX_RATING, MID_RATING, MIN_RATING

TIE_DECIMALS = 9


def rmse(error: Column) -> Column:
    """Aggregate function: return the root mean squared error, or null for empty input."""
    return F.sqrt(F.avg(error * error))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def pooled_mean() -> Column:
    """Aggregate function: return the mean rating from partial aggregates ``n`` and ``total``."""
    return F.sum("total") / F.sum("n")


def pearson_from_sums() -> Column:
    """Compute the Pearson correlation of x and y from the columns ``n, sx, sy, sxx, syy, sxy``.

    Returns null if either variable is constant, whereas Spark's ``corr`` raises an error.
    """
    n, sx, sy, sxx, syy, sxy = (
        F.col(name).cast("double") for name in ("n", "sx", "sy", "sxx", "syy", "sxy")
    )
    scaled_var_x = n * sxx - sx * sx
    scaled_var_y = n * syy - sy * sy
    return F.when(
        (scaled_var_x > 0) & (scaled_var_y > 0),
        (n * sxy - sx * sy) / F.sqrt(scaled_var_x * scaled_var_y),
    )


def round_for_ranking(value: Column | str) -> Column:
    """Round to nine decimals so that floating-point summation order does not affect rankings."""
    # Avoid ``F.round``, which allocates a BigDecimal for every row.
    scale = 10.0**TIE_DECIMALS
    return F.rint((F.col(value) if isinstance(value, str) else value) * scale) / scale


def clip_to_rating_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating scale, replacing null with the scale's midpoint."""
    imputed = F.coalesce(prediction, F.lit(MID_RATING))
    return F.least(F.greatest(imputed, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def hashed_uniform(*seeds: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1), deterministic across runs and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)
