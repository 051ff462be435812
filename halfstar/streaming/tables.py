"""Rating tables maintained incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.cleaning import (
    USER_MOVIE_KEY,
    REQUIRED_COLUMNS,
    clean,
    drop_incomplete_ratings,
    incomplete,
    get_latest_ratings,
)
from halfstar.operators.merges import upsert_rows, select_affected_rows
from halfstar.operators.ranking import first_per_key
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import TableStore
from halfstar.streaming.feed import FeedJob, RollupJob


class CleanIngest(FeedJob):
    """Appends complete events and features to ``ratings``; quarantines others in ``set_aside``."""

    def __init__(self, spark: SparkSession, output: str, movies: DataFrame) -> None:
        super().__init__(spark, output)
        self.movies = movies

    def additions(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        cleaned_df = clean(drop_incomplete_ratings(batch_df), self.movies).drop(
            "title", "logged_at"
        )
        return {"ratings": cleaned_df, "set_aside": incomplete(batch_df)}

    def current(self) -> DataFrame:
        return self.table("ratings")


class CurrentRatings(RollupJob):
    """Maintains the latest rating per user and movie, applying revisions and withdrawals.

    The table is seeded from the stored ratings and uses merge-on-read: each batch appends the
    latest event per key instead of rewriting the table, and reads pick the latest row. A withdrawal
    is kept as a tombstone with a null rating, so an older, late-arriving event can't restore the
    rating. Reads resolve only the keys that have events and pass other stored rows through.
    """

    # Compact the events into the stored table once they exceed this fraction of its row count.
    fold_share = 0.1

    def __init__(self, spark: SparkSession, output: str, ratings: DataFrame) -> None:
        super().__init__(spark, output)
        null_event_id = F.lit(None).cast("long").alias("event_id")
        TableStore(spark, output).once(
            "stored",
            lambda: get_latest_ratings(drop_incomplete_ratings(ratings)).select(
                *REQUIRED_COLUMNS, "ts", null_event_id
            ),
        )

    def admit(self, events_df: DataFrame) -> DataFrame:
        # Applying an event is idempotent, so this job needs no deduplication state.
        return events_df.dropna(subset=USER_MOVIE_KEY)

    def contributions(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(*REQUIRED_COLUMNS, "ts", "event_id")

    def merge(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df, USER_MOVIE_KEY, [F.desc_nulls_last("ts"), F.desc_nulls_last("event_id")]
        )

    def tidy(self, store: TableStore) -> None:
        events_df = store.read("rollup")
        if events_df.count() > self.fold_share * store.read("stored").count():
            with scratch_scope():
                store.commit(
                    {"stored": self._latest_rows(store), "rollup": events_df.limit(0)}
                )
        super().tidy(store)

    def current(self) -> DataFrame:
        return self._latest_rows(TableStore(self.spark, self.output)).filter(
            "rating IS NOT NULL"
        )

    def _latest_rows(self, store: TableStore) -> DataFrame:
        stored_df = store.read("stored")
        if "rollup" not in store:
            return stored_df
        events_df = store.read("rollup")
        affected_df = select_affected_rows(
            stored_df, events_df.select(*USER_MOVIE_KEY).distinct(), USER_MOVIE_KEY
        )
        return upsert_rows(
            stored_df,
            materialize(self.merge(events_df.unionByName(affected_df))),
            USER_MOVIE_KEY,
        )
