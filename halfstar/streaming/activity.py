"""Streaming metrics for user activity and the feed's data quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date
from halfstar.functions.stats import pooled_mean
from halfstar.operators.cleaning import drop_incomplete_ratings, dated
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k_per_group
from halfstar.streaming.feed import RollupJob

SESSION_GAP_SECONDS = 1800
LATENESS_THRESHOLD_SECONDS = 3600


def _timestamped_ratings(batch_df: DataFrame) -> DataFrame:
    """Return complete, timestamped events with their UTC date and count and sum measures."""
    return dated(drop_incomplete_ratings(batch_df)).withColumns(
        {"rate_day": utc_date(F.col("ts")), "n": F.lit(1), "total": F.col("rating")}
    )


class DailyDistribution(RollupJob):
    """Computes the daily distribution of rating values."""

    keys = ("rate_day", "rating")
    measures = {"n": F.sum}

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        return _timestamped_ratings(batch_df)

    def current(self) -> DataFrame:
        day_total = F.sum("n").over(Window.partitionBy("rate_day"))
        return self.rollup().withColumn("fraction", F.col("n") / day_total)


class TrendingMovies(RollupJob):
    """Ranks the most rated movies in each sliding window of days.

    Aggregates are stored per day and exploded into windows on read, so each event is stored once.
    """

    keys = ("rate_day", "movie_id")
    measures = {"n": F.sum, "total": F.sum}

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        return _timestamped_ratings(batch_df)

    def current(self, window_days: int = 7, k: int = 10) -> DataFrame:
        windowed_df = (
            self.rollup()
            .withColumn(
                "days_in", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
            )
            .groupBy(
                F.date_sub("rate_day", "days_in").alias("window_start"), "movie_id"
            )
            .agg(F.sum("n").alias("n"), pooled_mean().alias("mean_rating"))
        )
        return top_k_per_group(
            windowed_df, ["window_start"], [F.desc("n"), "movie_id"], k
        ).select("window_start", "pos", "movie_id", "n", "mean_rating")


class RatingSessions(RollupJob):
    """Sessionizes each user's ratings, starting a new session after a gap of over 30 minutes.

    Aggregates are stored per user and 30-minute slot. A session gap cannot fall within a slot, so
    sessions are sequences of slots, and an arbitrarily late event can still merge two sessions.
    Each user has at most 48 slots per day.
    """

    keys = ("user_id", "slot")
    measures = {"first_ts": F.min, "last_ts": F.max, "n": F.sum, "total": F.sum}

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        slot_expr = f"ts div {SESSION_GAP_SECONDS} AS slot"
        return _timestamped_ratings(batch_df).selectExpr(
            "*", slot_expr, "ts AS first_ts", "ts AS last_ts"
        )

    def current(self) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("slot")
        gap = F.col("first_ts") - F.lag("last_ts").over(user_window)
        return (
            self.rollup()
            .withColumn("after_gap", gap > SESSION_GAP_SECONDS)
            .withColumn("sitting", F.count_if("after_gap").over(user_window))
            .groupBy("user_id", "sitting")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n").alias("n_ratings"),
                pooled_mean().alias("mean_rating"),
            )
            .drop("sitting")
        )


class FeedHealth(RollupJob):
    """Tracks duplicate, incomplete, withdrawn, unknown-movie and late events per log date."""

    keys = ("log_day",)
    measures = {
        "n_rows": F.sum,
        "n_events": F.sum,
        "n_incomplete": F.sum,
        "n_withdrawals": F.sum,
        "n_unlisted": F.sum,
        "n_late": F.sum,
        "max_delay": F.max,
    }

    def __init__(self, spark: SparkSession, output: str, movies: DataFrame) -> None:
        super().__init__(spark, output)
        self.listed = movies.select("movie_id", F.lit(True).alias("listed"))

    def admit(self, events_df: DataFrame) -> DataFrame:
        # Raw deliveries are counted too, so each bypasses deduplication with only its log time.
        deliveries_df = events_df.select("logged_at")
        return (
            super()
            .admit(events_df)
            .unionByName(deliveries_df, allowMissingColumns=True)
        )

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        logged_ts = F.unix_seconds("logged_at")
        df = batch_df.withColumns(
            {"log_day": utc_date(logged_ts), "delay": logged_ts - F.col("ts")}
        )
        deliveries_df = df.filter("event_id IS NULL").selectExpr(
            "log_day", "1 AS n_rows"
        )
        events_df = lookup(
            df.filter("event_id IS NOT NULL"), self.listed, "movie_id"
        ).selectExpr(
            "log_day",
            "1 AS n_events",
            "int(user_id IS NULL OR movie_id IS NULL OR ts IS NULL) AS n_incomplete",
            "int(rating IS NULL) AS n_withdrawals",
            "int(movie_id IS NOT NULL AND listed IS NULL) AS n_unlisted",
            f"if(delay > {LATENESS_THRESHOLD_SECONDS}, 1, 0) AS n_late",
            "delay AS max_delay",
        )
        return deliveries_df.unionByName(events_df, allowMissingColumns=True)

    def current(self) -> DataFrame:
        return self.rollup()
