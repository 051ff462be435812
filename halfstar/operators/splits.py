"""Deterministic holdout splits.

Sampling takes an exact quota from each stratum of a numeric target: the rows with the smallest MD5
digest of ``"<seed>:<row key>"``. The result is independent of row order and partitioning. Strata
are few and very large, so they are never sorted. One pass finds each stratum's cutoff digest, and
sampling is then a comparison that needs no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.formulas import unique_column_name
from halfstar.operators.cleaning import (
    USER_MOVIE_KEY,
    latest_first_order,
    get_latest_ratings,
)
from halfstar.operators.joins import Keys, lookup
from halfstar.operators.membership import AbsentKeys
from halfstar.operators.partitioning import count_by_key, repartition_if_small
from halfstar.operators.quantiles import build_histogram
from halfstar.operators.ranking import top_k_per_group
from halfstar.operators.strata import Strata, find_strata
from halfstar.session import run_concurrently
from halfstar.settings import HOLDOUT_FRACTION, DEFAULT_STUDY_SETTINGS, StudySettings
from halfstar.storage.scratch import materialize

DIGEST_SPACE = 1 << 128
# Sentinel strings that sort before and after every hex digest.
BEFORE_DIGESTS, AFTER_DIGESTS = "", "g"
BAND_SIGMAS = 6.0
# Maps each cold-start flag to the key that a model must have seen in training to score a rating.
UNSEEN_IDS = MappingProxyType({"new_user": "user_id", "new_movie": "movie_id"})

# A non-null column or expression that uniquely identifies a row.
RowKey = Column | str


def row_digest(seed: int, key: RowKey) -> Column:
    """Return the seeded hex digest that determines the sampling order."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), key))


def mark_stratified_holdout(
    rows: DataFrame,
    seed: int,
    share: float = HOLDOUT_FRACTION,
    key: RowKey = "rating_id",
    *,
    by: Strata | str = "rating",
    reused: bool = False,
) -> DataFrame:
    """Add ``stratum``, and set ``is_holdout`` on exactly ``ceil(share * n)`` of a stratum's n rows.

    Digests are uniformly distributed, so a stratum's cutoff lies near the ``share`` quantile of the
    digest range. Digests outside a band around that point are clamped to its bounds, which leaves
    about sqrt(n) values to sort. In the rare case that a cutoff falls outside its band, the search
    is retried with wider bands. Existing ``stratum`` and ``is_holdout`` columns are overwritten,
    and all other columns are preserved.

    Args:
        by: A numeric column to bin by quartile, or strata precomputed for these rows. A row whose
            target is null, NaN or infinite has no stratum and is never sampled.
        reused: Whether the result will be read repeatedly. If so, it is materialized, so each row
            is hashed only once and reading the holdout skips most other rows.
    """
    strata = find_strata(rows, by) if isinstance(by, str) else by
    quotas = strata.quotas(share)
    stratified = (repartition_if_small(rows, key) if reused else rows).withColumn(
        "stratum", strata.number()
    )
    digest_col = unique_column_name(rows, "digest")
    candidate_col = unique_column_name(rows, "is_near")

    sigmas = BAND_SIGMAS
    while True:
        lower, upper = (
            _cutoff_bounds(strata, share, sign * sigmas) for sign in (-1, 1)
        )
        clamped = F.least(
            F.greatest(row_digest(seed, key), _lookup_by_stratum(lower)),
            _lookup_by_stratum(upper),
        )
        hashed = stratified.withColumn(digest_col, clamped)
        hashed = hashed.withColumn(
            candidate_col, F.col(digest_col) < _lookup_by_stratum(upper)
        )
        if reused:
            hashed = materialize(hashed, partition_by=candidate_col)
        candidates = hashed.filter(candidate_col) if reused else hashed
        cutoffs = _find_cutoff_digests(
            candidates.select("stratum", F.col(digest_col).alias("digest")), quotas
        )
        if all(
            lower[stratum] < cutoffs.get(stratum, "") < upper[stratum]
            for stratum in quotas
        ):
            is_holdout = F.col(candidate_col) & (
                F.col(digest_col) <= _lookup_by_stratum(cutoffs)
            )
            return hashed.withColumn("is_holdout", is_holdout).drop(
                digest_col, candidate_col
            )
        if set(lower.values()) == {_digest_at_fraction(0)} and set(upper.values()) == {
            _digest_at_fraction(1)
        }:
            raise ValueError(
                "A stratum has too few rows; were the strata found for other rows?"
            )
        sigmas *= 4


def _find_cutoff_digests(
    hashed: DataFrame, quotas: Mapping[int, int]
) -> dict[int, str]:
    """Return the digest at which each stratum's cumulative row count reaches its quota."""
    cumulative_count = F.sum("n").over(Window.partitionBy("stratum").orderBy("digest"))
    cutoffs = (
        count_by_key(hashed, "stratum", "digest")
        .withColumn("excess", cumulative_count - _lookup_by_stratum(quotas, None))
        .filter("0 <= excess AND excess < n")
    )
    return dict(cutoffs.select("stratum", "digest").collect())


def _cutoff_bounds(strata: Strata, share: float, sigmas: float) -> dict[int, str]:
    """Return the digest ``sigmas`` standard deviations from each stratum's expected cutoff."""
    return {
        stratum: _digest_at_fraction(
            share + sigmas * (math.sqrt(share * (1 - share) / n) + 1 / n)
        )
        for stratum, n in strata.sizes.items()
    }


def _digest_at_fraction(fraction: float) -> str:
    """Return the digest at ``fraction`` of the digest range, or a sentinel if outside (0, 1)."""
    if fraction <= 0:
        return BEFORE_DIGESTS
    return AFTER_DIGESTS if fraction >= 1 else f"{int(fraction * DIGEST_SPACE):032x}"


def _lookup_by_stratum(
    values: Mapping[int, int | str], default: str | None = BEFORE_DIGESTS
) -> Column:
    """Map each row's stratum to its value, using ``default`` for a null or unmapped stratum."""
    cases = (
        f"if(stratum = {stratum}, {value!r}, NULL)" for stratum, value in values.items()
    )
    return F.coalesce(*map(F.expr, cases), F.lit(default))


def split_by_holdout_flag(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``mark_stratified_holdout`` into non-holdout and holdout rows."""
    return df.filter("NOT is_holdout"), df.filter("is_holdout")


def _find_absent_keys(
    candidates: DataFrame, reference: DataFrame, keys: Sequence[Keys]
) -> list[AbsentKeys]:
    return run_concurrently(
        reference.sparkSession, partial(AbsentKeys.find, candidates, reference), keys
    )


def filter_known_keys(
    candidates: DataFrame, reference: DataFrame, *keys: Keys
) -> DataFrame:
    """Keep candidates whose keys all occur in ``reference``, not necessarily in the same row."""
    filtered = candidates
    for absent_keys in _find_absent_keys(candidates, reference, keys):
        filtered = absent_keys.known_rows(filtered)
    return filtered


def flag_unknown_keys(
    candidates: DataFrame, reference: DataFrame, flags: Mapping[str, Keys] = UNSEEN_IDS
) -> DataFrame:
    """Add a boolean column per entry in ``flags``, true if that key is not in ``reference``."""
    flagged = candidates
    for name, absent_keys in zip(
        flags, _find_absent_keys(candidates, reference, list(flags.values()))
    ):
        flagged = absent_keys.flag(flagged, name)
    return flagged


def repair_supplied_holdout(
    dev: DataFrame, holdout: DataFrame, flags: Mapping[str, Keys] = UNSEEN_IDS
) -> DataFrame:
    """Union dev and holdout, adding ``set_name`` and the flags from ``flag_unknown_keys``.

    Holdout rows whose keys all occur in dev are labelled validation; all other rows are dev. This
    is a single pass: moving a row to dev doesn't make its keys known for other holdout rows.
    """
    set_name = F.when(reduce(or_, map(F.col, flags)), "dev").otherwise("validation")
    labelled = flag_unknown_keys(holdout, dev, flags).withColumn("set_name", set_name)
    dev_columns = {**dict.fromkeys(flags, F.lit(False)), "set_name": F.lit("dev")}
    return dev.withColumns(dev_columns).unionByName(labelled)


def repair_coverage(df: DataFrame, keys: Sequence[str] = USER_MOVIE_KEY) -> DataFrame:
    """Replace ``is_holdout`` with ``set_name`` (dev or validation) and ``moved_back``.

    A holdout row moves back to dev if, for any of the non-null ``keys`` (user and movie by
    default), every row with the same value was held out, because a model could not score it. One
    pass finds these few values for all keys, and only the holdout rows are joined to them.
    """
    grouped = df.groupingSets([[key] for key in keys], *keys)
    uncovered = materialize(
        grouped.agg(F.every("is_holdout").alias("flag")).filter("flag")
    )

    dev, candidates = (
        subset.drop("is_holdout") for subset in split_by_holdout_flag(df)
    )
    flagged = candidates
    for key in keys:
        uncovered_keys = uncovered.selectExpr(key, f"flag AS uncovered_{key}").dropna()
        flagged = lookup(
            flagged, uncovered_keys, key, counts=count_by_key(candidates, key)
        )
    moved_back = F.coalesce(*(f"uncovered_{key}" for key in keys), F.lit(False))
    set_name = F.when(moved_back, "dev").otherwise("validation")
    labelled = materialize(
        flagged.select(
            *dev.columns, set_name.alias("set_name"), moved_back.alias("moved_back")
        )
    )
    return dev.selectExpr("*", "'dev' AS set_name", "false AS moved_back").unionByName(
        labelled
    )


def split_dev_validation(
    ratings: DataFrame,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
    key: RowKey = "rating_id",
    by: Strata | str = "rating",
) -> DataFrame:
    """Add ``set_name`` and ``moved_back`` for a stratified dev/validation split.

    Every user and movie in validation also occurs in dev.
    """
    seed = settings.validation_seed
    share = settings.holdout_share
    flagged = mark_stratified_holdout(ratings, seed, share, key, by=by, reused=True)
    return repair_coverage(flagged.drop("stratum"))


def split_train_test(
    dev: DataFrame,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
    key: RowKey = "rating_id",
    by: Strata | str = "rating",
) -> DataFrame:
    """Set ``set_name`` to train or test. Test may contain users and movies not seen in train."""
    flagged = mark_stratified_holdout(
        dev, settings.test_seed, settings.holdout_share, key, by=by
    )
    set_name = F.when(F.col("is_holdout"), "test").otherwise("train")
    return flagged.withColumn("set_name", set_name).drop("stratum", "is_holdout")


def study_sets(
    ratings: DataFrame,
    settings: StudySettings = DEFAULT_STUDY_SETTINGS,
    key: RowKey = "rating_id",
    by: str = "rating",
) -> DataFrame:
    """Add ``set_name`` by holding out validation first, then splitting dev into train and test."""
    full_histogram = build_histogram(ratings, by)
    outer_split = split_dev_validation(
        ratings, settings, key, find_strata(ratings, by, start=full_histogram)
    )
    dev, validation = (
        outer_split.filter(F.col("set_name") == name) for name in ("dev", "validation")
    )
    dev_histogram = full_histogram.without(build_histogram(validation, by))
    inner_split = split_train_test(
        dev, settings, key, find_strata(dev, by, start=dev_histogram)
    )
    return inner_split.unionByName(validation).drop("moved_back")


def select_sets(labelled: DataFrame, *set_names: str) -> DataFrame:
    """Filter to the named sets and drop the ``set_name`` column."""
    return labelled.filter(F.col("set_name").isin(*set_names)).drop("set_name")


def split_leave_last_out(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user and movie, and add ``set_name``.

    For users with at least two movies, the most recent rating is test. All other rows are train.
    """
    latest_ratings = materialize(get_latest_ratings(ratings))
    test_ids = (
        top_k_per_group(latest_ratings, ["user_id"], latest_first_order(), 2)
        .groupBy("user_id")
        .agg(F.min_by("rating_id", "pos").alias("test_id"), F.count("*").alias("n"))
        .filter("n = 2")
        .drop("n")
    )
    set_name = F.when(F.col("rating_id") == F.col("test_id"), "test").otherwise("train")
    return lookup(latest_ratings, materialize(test_ids), "user_id").select(
        *ratings.columns, set_name.alias("set_name")
    )
