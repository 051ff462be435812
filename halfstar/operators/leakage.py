"""Checks for data leakage and distribution shift between hold-out and training sets."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import sum_columns
from halfstar.operators.cleaning import USER_MOVIE_KEY, REQUIRED_COLUMNS
from halfstar.operators.joins import lookup
from halfstar.operators.profiles import combine_single_rows
from halfstar.storage.scratch import materialize

SET_NAMES = ("train", "test", "validation")
SET_COMPARISONS = (("validation", "train"), ("validation", "test"), ("test", "train"))
COUNT_COLUMNS = (
    "n_rows",
    "n_same_pair",
    "n_same_row",
    "n_look_ahead",
    "n_new_user",
    "n_new_movie",
)


def audit_leakage(ratings: DataFrame) -> DataFrame:
    """Return ``[held_set, other_set, *COUNT_COLUMNS, rating_gap]`` for each of ``SET_COMPARISONS``.

    All counts refer to rows of the hold-out set: the total, rows whose user-movie pair or full row
    also occurs in the other set, rows whose user has a later rating there, and rows whose user or
    movie is missing from it. ``rating_gap`` is the Kolmogorov-Smirnov distance between the two
    sets' rating distributions.

    Rows are aggregated per key and set rather than joined, so duplicates cause no join fan-out.
    """
    set_counts = [
        F.count_if(F.col("set_name") == name).alias(name) for name in SET_NAMES
    ]
    row_counts = materialize(ratings.groupBy(*REQUIRED_COLUMNS, "ts").agg(*set_counts))

    def sum_counts_by(keys: Sequence[str]) -> DataFrame:
        return row_counts.groupBy(*keys).agg(*sum_columns(*SET_NAMES))

    last_timestamps = (
        F.expr(f"max(if({name} > 0, ts, NULL)) AS last_{name}") for name in SET_NAMES
    )
    user_stats = row_counts.groupBy("user_id").agg(
        F.count("*").alias("n"), *sum_columns(*SET_NAMES), *last_timestamps
    )
    user_stats = materialize(user_stats)
    holdout_with_last_ts = lookup(
        row_counts.filter("test + validation > 0"),
        user_stats.drop("n", *SET_NAMES),
        "user_id",
        counts=user_stats,
    )
    rating_cdfs = sum_counts_by(["rating"]).selectExpr(
        *(
            f"try_divide(sum({s}) OVER (ORDER BY rating), sum({s}) OVER ()) AS {s}"
            for s in SET_NAMES
        )
    )

    def overlap_count_sql(holdout: str, other: str) -> str:
        return f"sum({holdout}) FILTER (WHERE {other} > 0)"

    def unseen_count_sql(holdout: str, other: str) -> str:
        return f"sum({holdout}) FILTER (WHERE {other} = 0)"

    metrics = combine_single_rows(
        _aggregate_per_comparison(
            user_stats, "n_rows", lambda holdout, _: f"sum({holdout})"
        ),
        _aggregate_per_comparison(
            sum_counts_by(USER_MOVIE_KEY), "n_same_pair", overlap_count_sql
        ),
        _aggregate_per_comparison(row_counts, "n_same_row", overlap_count_sql),
        _aggregate_per_comparison(
            holdout_with_last_ts,
            "n_look_ahead",
            lambda holdout, other: f"sum(if(ts < last_{other}, {holdout}, 0))",
        ),
        _aggregate_per_comparison(user_stats, "n_new_user", unseen_count_sql),
        _aggregate_per_comparison(
            sum_counts_by(["movie_id"]), "n_new_movie", unseen_count_sql
        ),
        _aggregate_per_comparison(
            rating_cdfs,
            "rating_gap",
            lambda holdout, other: f"max(abs({holdout} - {other}))",
        ),
    )
    holdout_sets, other_sets = map(list, zip(*SET_COMPARISONS))
    labelled = metrics.select(
        F.lit(holdout_sets).alias("held_set"), F.lit(other_sets).alias("other_set"), "*"
    )
    return labelled.select(F.inline(F.arrays_zip(*labelled.columns))).fillna(
        0, list(COUNT_COLUMNS)
    )


def _aggregate_per_comparison(
    df: DataFrame, name: str, build_sql: Callable[[str, str], str]
) -> DataFrame:
    """Return a single row with an array column holding the aggregate for each comparison."""
    return df.agg(
        F.array(*(F.expr(build_sql(*pair)) for pair in SET_COMPARISONS)).alias(name)
    )
