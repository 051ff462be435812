"""Rating validity periods (SCD Type 2 history) for point-in-time queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.cleaning import (
    USER_MOVIE_KEY,
    REQUIRED_COLUMNS,
    drop_incomplete_ratings,
    dated,
)
from halfstar.operators.partitioning import HotKeys, count_by_key
from halfstar.operators.ranking import SPAN_BITS, first_per_key
from halfstar.storage.scratch import materialize


def build_validity_periods(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``[user_id, movie_id, rating, valid_from, valid_to, version_no]``.

    A period lasts until the user changes or deletes the rating; ``valid_to`` is exclusive. Records
    with the same user, movie and second are deduplicated, preferring events over stored ratings and
    then the highest id. Records without a timestamp are dropped. Hot user-movie keys are split into
    time spans that are processed in parallel.
    """
    ratings_df = drop_incomplete_ratings(ratings).selectExpr(
        *REQUIRED_COLUMNS, "ts", "false AS is_event", "rating_id AS id"
    )
    events_df = events.dropna(subset=USER_MOVIE_KEY).selectExpr(
        *REQUIRED_COLUMNS, "ts", "true AS is_event", "event_id AS id"
    )
    deduped_df = first_per_key(
        dated(ratings_df.union(events_df)),
        [*USER_MOVIE_KEY, "ts"],
        [F.desc("is_event"), F.desc("id")],
    )
    records = materialize(deduped_df.select(*REQUIRED_COLUMNS, "ts"))

    hot_keys = HotKeys.find(
        count_by_key(records, *USER_MOVIE_KEY), USER_MOVIE_KEY, per_task=1
    )
    non_hot_df, hot_df = hot_keys.split(records) if hot_keys else (records, None)
    single_span_df = non_hot_df.selectExpr(
        "*", "NULL AS rating_before", "NULL AS ts_after", "0 AS n_before"
    )
    periods = _build_periods(
        _filter_changes(single_span_df, USER_MOVIE_KEY), USER_MOVIE_KEY
    )
    return periods.union(_build_periods_by_span(hot_df)) if hot_keys else periods


def get_ratings_as_of(periods: DataFrame, ts: int) -> DataFrame:
    """Return the ratings that were valid at ``ts`` as ``[user_id, movie_id, rating]``."""
    has_ended = F.coalesce(F.col("valid_to") <= ts, F.lit(False))
    return periods.filter((F.col("valid_from") <= ts) & ~has_ended).select(
        *REQUIRED_COLUMNS
    )


def _filter_changes(records: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Keep the records whose rating differs from the previous one.

    The first record in each group is compared with ``rating_before``.
    """
    window = Window.partitionBy(*partition_by).orderBy("ts")
    is_first = F.row_number().over(window) == 1
    prev_rating = F.when(is_first, F.col("rating_before")).otherwise(
        F.lag("rating").over(window)
    )
    return records.withColumn("before", prev_rating).filter(
        "rating IS DISTINCT FROM before"
    )


def _build_periods(changes: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Convert rating changes into validity periods.

    ``n_before`` is the number of periods preceding the group, and ``ts_after`` is the timestamp of
    the first change after it.
    """
    window = Window.partitionBy(*partition_by).orderBy("ts")
    return changes.select(
        *REQUIRED_COLUMNS,
        F.col("ts").alias("valid_from"),
        F.coalesce(F.lead("ts").over(window), "ts_after").alias("valid_to"),
        (F.col("n_before") + F.count("rating").over(window)).alias("version_no"),
    ).filter("rating IS NOT NULL")


def _build_periods_by_span(records: DataFrame) -> DataFrame:
    span_key = [*USER_MOVIE_KEY, "span"]
    span_window = Window.partitionBy(*USER_MOVIE_KEY).orderBy("span")
    records = records.withColumn("span", F.shiftright("ts", SPAN_BITS))
    last_ratings = records.groupBy(span_key).agg(F.max_by("rating", "ts").alias("last"))
    prev_ratings = last_ratings.select(
        *span_key, F.lag("last").over(span_window).alias("rating_before")
    )
    changes = materialize(
        _filter_changes(records.join(prev_ratings, span_key), span_key)
    )

    span_stats = changes.groupBy(span_key).agg(
        F.min("ts").alias("first"), F.count("rating").alias("n")
    )
    span_boundaries = span_stats.select(
        *span_key,
        F.lead("first").over(span_window).alias("ts_after"),
        (F.sum("n").over(span_window) - F.col("n")).alias("n_before"),
    )
    return _build_periods(changes.join(span_boundaries, span_key), span_key)
