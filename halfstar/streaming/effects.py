"""Streaming updates of model effects and error. A revised rating counts as an additional one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date
from halfstar.models.bias import (
    MOVIE_EFFECT,
    USER_EFFECT,
    BiasModel,
    final_recipe,
    get_effect_keys,
)
from halfstar.models.fitting import fit, fit_movie_and_user
from halfstar.operators.cleaning import clean, drop_incomplete_ratings
from halfstar.operators.joins import lookup
from halfstar.operators.profiles import compute_global_mean
from halfstar.settings import DEFAULT_LAMBDA
from halfstar.storage.store import TableStore
from halfstar.streaming.feed import RollupJob


class MovieEffects(RollupJob):
    """Maintains the feed's global mean rating and each movie's regularized effect.

    Only counts and sums are stored, so a change in the mean requires no rows to be rewritten.
    """

    keys = ("movie_id",)
    measures = {"n": F.sum, "total": F.sum}

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        return drop_incomplete_ratings(batch_df).selectExpr(
            "movie_id", "1L AS n", "rating AS total"
        )

    def current(self, lam: float = DEFAULT_LAMBDA) -> DataFrame:
        totals_df = self.table("rollup")
        mu = F.lit(compute_global_mean(totals_df)).cast("double")
        n, total = F.col("n"), F.col("total")
        return self.merge(totals_df).select(
            "movie_id",
            "n",
            (total / n).alias("mean_rating"),
            mu.alias("mu"),
            ((total - n * mu) / (n + lam)).alias("effect"),
        )


class UserEffects(RollupJob):
    """Updates the effects of users in the feed, holding the global mean and movie effects fixed."""

    keys = ("user_id",)
    measures = {"n_events": F.sum, "residual": F.sum}

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        ratings: DataFrame,
        lam: float = DEFAULT_LAMBDA,
    ) -> None:
        super().__init__(spark, output)
        self.model = BiasModel.load_or_fit(
            TableStore(spark, output),
            lambda: fit_movie_and_user(drop_incomplete_ratings(ratings), lam),
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        residual = (
            F.col("rating") - F.lit(self.model.mu) - F.coalesce("effect", F.lit(0.0))
        )
        return lookup(
            drop_incomplete_ratings(batch_df),
            self.model.tables[MOVIE_EFFECT],
            "movie_id",
        ).select("user_id", F.lit(1).alias("n_events"), residual.alias("residual"))

    def current(self) -> DataFrame:
        stored_weight = F.col("n") + self.model.recipe[USER_EFFECT].lam
        residual = F.col("effect") * stored_weight + F.col("residual")
        users_df = self.rollup().join(self.model.tables[USER_EFFECT], "user_id", "left")
        return users_df.fillna(0, ["n", "effect"]).select(
            "user_id",
            F.col("n").alias("n_stored"),
            "n_events",
            (residual / (stored_weight + F.col("n_events"))).alias("effect"),
        )


class ErrorMonitor(RollupJob):
    """Tracks the frozen final model's daily RMSE and unscorable ratings to detect model drift."""

    keys = ("rate_day",)
    measures = {"n_scored": F.sum, "n_missing": F.sum, "squared_error": F.sum}

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        ratings: DataFrame,
        movies: DataFrame,
        lam: float = DEFAULT_LAMBDA,
    ) -> None:
        super().__init__(spark, output)
        self.movies = movies
        self.model = BiasModel.load_or_fit(
            TableStore(spark, output),
            lambda: fit(drop_incomplete_ratings(ratings), final_recipe(lam), movies),
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        events_df = drop_incomplete_ratings(batch_df).withColumn(
            "rate_day", utc_date(F.col("ts"))
        )
        features_df = clean(events_df, self.movies).select(
            "rate_day", "rating", *get_effect_keys(self.model.tables)
        )
        return self.model.predict(features_df, source=events_df).selectExpr(
            "rate_day",
            "1L AS n_scored",
            "int(is_missing) AS n_missing",
            "(rating - prediction) * (rating - prediction) AS squared_error",
        )

    def current(self) -> DataFrame:
        return self.rollup().selectExpr(
            "rate_day",
            "n_scored",
            "n_missing",
            "sqrt(squared_error / n_scored) AS rmse",
        )
