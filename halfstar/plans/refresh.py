"""Incremental updates of the movie and user bias model, with results equal to a full refit.

New ratings change the global mean mu, and with it every effect, so the model stores aggregates that
are independent of mu. A movie's effect is ``level - mu * weight``, with
``level = total / (n + lam)`` and ``weight = n / (n + lam)``. Both terms are summed per user over
that user's ratings. A refresh adds the new rows to these sums and propagates each affected movie's
delta to the users who previously rated it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import sum_columns
from halfstar.operators.cleaning import (
    USER_MOVIE_KEY,
    REQUIRED_COLUMNS,
    drop_incomplete_ratings,
)
from halfstar.operators.joins import lookup
from halfstar.operators.merges import upsert_rows, select_affected_rows
from halfstar.operators.profiles import compute_global_mean, aggregate_rating_totals
from halfstar.plans.ingest import build_delivery_tables, filter_unprocessed_lines
from halfstar.settings import DEFAULT_LAMBDA
from halfstar.storage.buckets import Buckets
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import TableStore


@scratch_scope()
def start_model(
    ratings: DataFrame, output: str, lam: float = DEFAULT_LAMBDA
) -> TableStore:
    """Fit and save the initial model, unless ``output`` already contains one."""
    store = TableStore(ratings.sparkSession, output)
    if "movie_sums" not in store:
        valid_ratings = drop_incomplete_ratings(ratings).select(*REQUIRED_COLUMNS)
        movie_sums = materialize(aggregate_rating_totals(valid_ratings, "movie_id"))
        user_sums = materialize(
            _sum_by_key(_user_terms(valid_ratings, movie_sums, lam), "user_id")
        )
        store.commit(
            {
                "movie_sums": movie_sums,
                "user_sums": user_sums,
                "rated": valid_ratings.select(*USER_MOVIE_KEY),
            },
            notes={"lam": lam, "mu": compute_global_mean(movie_sums)},
            buckets={
                "movie_sums": Buckets.fitting(movie_sums, "movie_id"),
                "user_sums": Buckets.fitting(user_sums, "user_id"),
                "rated": Buckets.fitting(ratings, "movie_id"),
            },
        )
    return store


@scratch_scope()
def refresh_model(lines: DataFrame, output: str) -> TableStore:
    """Update the model from the rating files in ``lines`` not yet recorded in the ``files`` table.

    Only the buckets of the affected movies and their raters are rewritten, and only the affected
    movies' buckets of ``rated`` are read. If there are no new files, no model tables are read.
    """
    store = TableStore(lines.sparkSession, output)
    lam = store.notes["lam"]
    lines = filter_unprocessed_lines(lines, store)
    if lines.isEmpty():
        return store
    batch_tables = build_delivery_tables(lines)
    new_ratings = materialize(batch_tables.pop("ratings").select(*REQUIRED_COLUMNS))

    batch_sums = materialize(aggregate_rating_totals(new_ratings, "movie_id"))
    stored_movie_sums = store.read_near("movie_sums", batch_sums)
    old_sums = select_affected_rows(stored_movie_sums, batch_sums, ["movie_id"])
    old_sums = old_sums.selectExpr("*", "n AS old_n", "total AS old_total")
    movie_sums = materialize(
        _sum_by_key(
            old_sums.unionByName(batch_sums, allowMissingColumns=True), "movie_id"
        )
    )

    new_terms = _movie_terms("n", "total", lam)
    old_terms = _movie_terms("old_n", "old_total", lam)
    movie_deltas = movie_sums.filter("old_n > 0").select(
        "movie_id",
        *((new_terms[name] - old_terms[name]).alias(name) for name in new_terms),
    )
    raters = store.read_near("rated", movie_deltas)
    rater_deltas = lookup(
        raters, movie_deltas, "movie_id", "inner", counts=stored_movie_sums
    )
    user_deltas = _user_terms(new_ratings, movie_sums, lam)
    user_deltas = user_deltas.unionByName(
        rater_deltas.drop("movie_id"), allowMissingColumns=True
    )
    user_deltas = materialize(_sum_by_key(user_deltas, "user_id"))
    stored_user_sums = store.read_near("user_sums", user_deltas)
    user_terms = select_affected_rows(
        stored_user_sums, user_deltas, ["user_id"]
    ).unionByName(user_deltas)

    store.commit(
        patch={
            "movie_sums": upsert_rows(stored_movie_sums, movie_sums, ["movie_id"]),
            "user_sums": upsert_rows(
                stored_user_sums,
                materialize(_sum_by_key(user_terms, "user_id")),
                ["user_id"],
            ),
        },
        append={"rated": new_ratings.select(*USER_MOVIE_KEY), **batch_tables},
        notes={
            "mu": compute_global_mean(store.read("movie_sums").unionByName(batch_sums))
        },
    )
    return store


def load_current_effects(store: TableStore) -> DataFrame:
    """Return the saved effects as of the last refresh: ``[kind, entity_id, n, effect, mu]``."""
    mu = F.lit(store.notes["mu"]).cast("double")
    lam = store.notes["lam"]

    def compute_effects(kind: str, explained_sum: Column) -> DataFrame:
        effect = (F.col("total") - F.col("n") * mu - explained_sum) / (F.col("n") + lam)
        return store.read(f"{kind}_sums").select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("entity_id"),
            "n",
            effect.alias("effect"),
            mu.alias("mu"),
        )

    movie_effect_sum = F.col("level") - mu * F.col("weight")
    return compute_effects("movie", F.lit(0.0)).unionByName(
        compute_effects("user", movie_effect_sum)
    )


def _movie_terms(count_col: str, total_col: str, lam: float) -> dict[str, Column]:
    return {
        "level": F.col(total_col) / (F.col(count_col) + lam),
        "weight": F.col(count_col) / (F.col(count_col) + lam),
    }


def _user_terms(ratings: DataFrame, movie_sums: DataFrame, lam: float) -> DataFrame:
    """Return each rating's contribution to its user's sums."""
    term_columns = _movie_terms("n", "total", lam)
    movie_terms = movie_sums.withColumns(term_columns).select("movie_id", *term_columns)
    return lookup(ratings, movie_terms, "movie_id", counts=movie_sums).selectExpr(
        "user_id", "1L AS n", "rating AS total", *term_columns
    )


def _sum_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(*sum_columns(*df.drop(key).columns))
