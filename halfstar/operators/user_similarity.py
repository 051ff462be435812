"""Jaccard similarity of users' rated movies, for finding similar users and duplicate accounts.

This is a set-similarity join. Identical movie lists are deduplicated before comparison, and every
candidate pair's overlap is counted exactly. Candidates are generated in one of two ways:

* MinHash LSH, which may miss a few matches, but whose cost per user grows slowly.
* An extended prefix filter (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012).
  Lists that overlap enough must share several of their rarest movies, so only those are join keys.
  It has no false negatives, but on a fixed catalogue its cost is almost quadratic in the users.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.cleaning import USER_MOVIE_KEY
from halfstar.operators.joins import lookup, tiled_join
from halfstar.operators.min_hashing import find_candidate_pairs
from halfstar.operators.partitioning import count_by_key
from halfstar.operators.ranking import with_prior_totals
from halfstar.storage.scratch import materialize

BANDS_PER_DOUBLING = 4


def find_similar_users(
    ratings: DataFrame,
    min_jaccard: float = 0.5,
    min_movies: int = 20,
    miss_rate: float = 0.0,
) -> DataFrame:
    """Return ``[user_a, user_b, n_common, jaccard]`` for user pairs that reach ``min_jaccard``.

    Only users who rated at least ``min_movies`` distinct movies are compared.

    Args:
        miss_rate: The acceptable false negative rate for a pair exactly at ``min_jaccard``. Values
            above 0 enable MinHash LSH. Identical lists always match, and there are no false
            positives.
    """
    threshold = Fraction(str(min_jaccard))
    if not 0 < threshold <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    active_users = materialize(
        count_by_key(ratings, "user_id").filter(F.col("n") >= min_movies)
    )
    user_movies = lookup(
        ratings.select(*USER_MOVIE_KEY),
        active_users,
        "user_id",
        "left_semi",
        counts=active_users,
    )
    user_movies = materialize(user_movies.distinct())

    user_lists = materialize(_assign_list_ids(user_movies, min_movies))
    distinct_lists = user_lists.filter("user_id = list_id")
    entries = lookup(
        user_movies,
        distinct_lists.select("user_id", "size"),
        "user_id",
        "inner",
        reused=True,
    )
    entries = entries.withColumnRenamed("user_id", "list_id")

    if miss_rate:
        candidates = find_candidate_pairs(entries, threshold, miss_rate)
    else:
        candidates = _find_candidate_pairs(entries, threshold)
    matches = _count_overlaps(materialize(candidates), entries).filter(
        F.col("n_common") * threshold.denominator
        >= F.col("n_either") * threshold.numerator
    )
    exact_matches = distinct_lists.filter("n_holders > 1").selectExpr(
        "list_id AS list_a", "list_id AS list_b", "size AS n_common", "size AS n_either"
    )
    return _expand_to_user_pairs(
        materialize(matches.unionByName(exact_matches)), user_lists
    )


def _assign_list_ids(user_movies: DataFrame, min_movies: int) -> DataFrame:
    """Return ``[user_id, size, list_id, n_holders]`` per user.

    ``list_id`` is the smallest ``user_id`` among the users with an identical movie list.
    """
    fingerprint_cols = ["size", "print_1", "print_2"]
    fingerprints = materialize(
        user_movies.groupBy("user_id")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64(F.lit(1), "movie_id")).alias("print_1"),
            F.bit_xor(F.xxhash64(F.lit(2), "movie_id")).alias("print_2"),
        )
        .filter(F.col("size") >= min_movies)
    )
    distinct_lists = fingerprints.groupBy(fingerprint_cols).agg(
        F.min("user_id").alias("list_id"), F.count("*").alias("n_holders")
    )
    return lookup(fingerprints, distinct_lists, fingerprint_cols).select(
        "user_id", "size", "list_id", "n_holders"
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return F.ceil(count * fraction.numerator / fraction.denominator)


def _size_band(size: Column) -> Column:
    return F.floor(BANDS_PER_DOUBLING * F.log2(size))


def _find_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return prefix-filter candidates as ``[list_a, list_b, size_a, size_b]``, shorter list first.

    If two lists share ``min_overlap`` movies, then the ``min_prefix_overlap`` rarest of these are
    among the ``size - min_overlap + min_prefix_overlap`` rarest of each list. A movie in the
    shorter list is joined only to the size bands for which it is still within that prefix.
    """
    popularity = materialize(count_by_key(entries, "movie_id"))
    ranked = lookup(entries, popularity, "movie_id", counts=popularity, reused=True)
    ranked = ranked.withColumnRenamed("n", "n_raters")
    ranked = with_prior_totals(ranked, "list_id", "n_raters", {"rarer": F.lit(1)})

    def min_prefix_overlap(size: Column) -> Column:
        return F.least(2 + F.floor(size / 16), _ceil_fraction(size, threshold))

    def min_overlap(size_a: Column, size_b: Column) -> Column:
        return _ceil_fraction(size_a + size_b, threshold / (1 + threshold))

    size, rarity_rank = F.col("size"), F.col("rarer")
    in_long_prefix = rarity_rank < size - _ceil_fraction(
        size, threshold
    ) + min_prefix_overlap(size)
    in_short_prefix = rarity_rank < size - min_overlap(size, size) + min_prefix_overlap(
        size
    )
    prefixes = materialize(
        ranked.filter(in_long_prefix).select("movie_id", "list_id", "size", "rarer")
    )
    shorter = prefixes.filter(in_short_prefix).toDF(
        "movie_id", "list_a", "size_a", "rarer_a"
    )
    longer = prefixes.toDF("movie_id", "list_b", "size_b", "rarer_b")

    size_a, size_b = F.col("size_a"), F.col("size_b")
    prefix_offset = min_prefix_overlap(size_a) - min_overlap(size_a, size_b)
    max_overlap = F.least(
        size_a, size_a - F.col("rarer_a") + min_prefix_overlap(size_a) - 1
    )
    max_size_b = _ceil_fraction(max_overlap, (1 + threshold) / threshold) - size_a
    bands = F.sequence(_size_band(size_a), _size_band(F.greatest(size_a, max_size_b)))
    shorter = shorter.withColumn("band", F.explode(bands))
    longer = longer.withColumn("band", _size_band(size_b))
    return (
        tiled_join(shorter, longer, "movie_id", "band")
        .filter("size_a < size_b OR (size_a = size_b AND list_a < list_b)")
        .filter(
            (F.col("rarer_a") < size_a + prefix_offset)
            & (F.col("rarer_b") < size_b + prefix_offset)
        )
        .groupBy("list_a", "list_b", "size_a", "size_b")
        .count()
        .filter(F.col("count") >= min_prefix_overlap(size_a))
        .drop("count")
    )


def _count_overlaps(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Return intersection and union sizes as ``[list_a, list_b, n_common, n_either]``.

    Overlaps are counted with joins, so no list has to be collected into an array.
    """

    def get_candidate_entries(list_id_col: str) -> DataFrame:
        list_movies = entries.select(F.col("list_id").alias(list_id_col), "movie_id")
        return materialize(
            lookup(
                list_movies,
                candidates.select(list_id_col).distinct(),
                list_id_col,
                "left_semi",
            )
        )

    return (
        tiled_join(candidates, get_candidate_entries("list_a"), "list_a")
        .join(get_candidate_entries("list_b"), ["list_b", "movie_id"])
        .groupBy("list_a", "list_b", "size_a", "size_b")
        .agg(F.count("*").alias("n_common"))
        .selectExpr(
            "list_a", "list_b", "n_common", "size_a + size_b - n_common AS n_either"
        )
    )


def _expand_to_user_pairs(matches: DataFrame, user_lists: DataFrame) -> DataFrame:
    """Expand each matching pair of lists into all pairs of users who have those lists."""
    left_users = user_lists.selectExpr("list_id AS list_a", "user_id AS one")
    left_expanded = materialize(tiled_join(matches, left_users, "list_a"))
    return (
        tiled_join(
            left_expanded,
            user_lists.selectExpr("list_id AS list_b", "user_id AS other"),
            "list_b",
        )
        .filter("list_a != list_b OR one < other")
        .selectExpr(
            "least(one, other) AS user_a",
            "greatest(one, other) AS user_b",
            "n_common",
            "n_common / n_either AS jaccard",
        )
    )
