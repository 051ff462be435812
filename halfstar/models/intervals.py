"""Prediction intervals that contain the true rating with a given probability.

Uses split conformal prediction (Lei et al., "Distribution-Free Predictive Inference for
Regression", 2018): the width is an order statistic of the model's errors on held-out ratings.
Predictions are more accurate for active users, so each user activity band gets its own width.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import round_for_ranking, clip_to_rating_scale
from halfstar.models.bias import BiasModel
from halfstar.operators.quantiles import kth_smallest_by
from halfstar.storage.scratch import materialize
from halfstar.storage.store import TableStore

COVERAGE = 0.9
# Minimum number of training ratings per user for each band.
USER_BANDS = (0, 1, 10, 100, 1000)


@dataclass(frozen=True)
class IntervalModel:
    """A bias model with a user effect, plus each band's half-width (None if too few samples)."""

    model: BiasModel
    half_widths: Mapping[int, float | None]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the columns ``user_band, prediction, half_width, lo, hi``.

        Bounds are clipped to the rating scale. Rows with an unseen level get a null half-width,
        and any row with a null half-width gets an interval spanning the whole scale.
        """
        banded = _with_user_band(self.model.predict(df), list(self.half_widths))
        width_cases = (
            F.when(F.col("user_band") == band, F.lit(width).cast("double"))
            for band, width in self.half_widths.items()
        )
        margin = F.coalesce("half_width", F.lit(math.inf))
        return (
            banded.withColumn(
                "half_width", F.when(~F.col("is_missing"), F.coalesce(*width_cases))
            )
            .select(*df.columns, "user_band", "prediction", "half_width")
            .withColumn("lo", clip_to_rating_scale(F.col("prediction") - margin))
            .withColumn("hi", clip_to_rating_scale(F.col("prediction") + margin))
        )

    def save(self, store: TableStore, name: str = "model") -> None:
        """Save the model and its half-widths in a single commit."""
        tables, metadata = self.model.contents(name)
        metadata[name]["half_widths"] = list(self.half_widths.items())
        store.commit(tables, notes=metadata)

    @classmethod
    def load(cls, store: TableStore, name: str = "model") -> "IntervalModel":
        """Load a saved model and its half-widths."""
        return cls(BiasModel.load(store, name), dict(store.notes[name]["half_widths"]))


def calibrate(
    model: BiasModel,
    holdout: DataFrame,
    coverage: float = COVERAGE,
    bands: Sequence[int] = USER_BANDS,
) -> IntervalModel:
    """Set each band's half-width to the ``ceil(coverage * (m + 1))``-th smallest of its m errors.

    Rows with an unseen level are excluded. The order statistics are exact and are computed without
    sorting any band.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not at {coverage}")
    scored = _with_user_band(model.predict(holdout).filter("NOT is_missing"), bands)
    errors = materialize(
        scored.selectExpr("user_band", "abs(rating - prediction) AS error")
    )
    quantile = Fraction(str(coverage))
    half_widths = kth_smallest_by(
        errors, "error", "user_band", lambda m: math.ceil(quantile * (m + 1))
    )
    return IntervalModel(model, {band: half_widths.get(band) for band in bands})


def is_covered() -> Column:
    """Return whether ``rating`` is within its interval, with bounds rounded to nine decimals."""
    return F.col("rating").between(round_for_ranking("lo"), round_for_ranking("hi"))


def compute_coverage_by_band(intervals: DataFrame) -> DataFrame:
    """Return interval metrics as ``[user_band, n, half_width, mean_length, covered_share]``."""
    return intervals.groupBy("user_band").agg(
        F.count("*").alias("n"),
        F.max("half_width").alias("half_width"),
        F.avg(F.col("hi") - F.col("lo")).alias("mean_length"),
        F.avg(is_covered().cast("double")).alias("covered_share"),
    )


def _with_user_band(scored: DataFrame, bands: Sequence[int]) -> DataFrame:
    n_ratings = F.coalesce("n_user", F.lit(0))
    band_cases = (
        F.when(n_ratings >= band, band) for band in sorted(bands, reverse=True)
    )
    return scored.withColumn("user_band", F.coalesce(*band_cases))
