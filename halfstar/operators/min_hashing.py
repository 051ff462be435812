"""MinHash LSH to find candidate pairs of similar lists without a self-join on their entries.

The probability that two lists share a MinHash value equals their Jaccard similarity. Each list is
assigned to a few buckets, one per hash. Popular entries produce oversized buckets, which are split
recursively on further hashes until they are small. Each split has enough independent branches for
a similar pair to stay together in one of them at any depth, while dissimilar pairs separate quickly
(Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", ICDE 2018).
"""

import math
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup, tiled_join
from halfstar.storage.scratch import IterationCheckpoint, materialize

N_HASHES = 128
SMALL_BUCKET_SIZE = 64
# A sketch packs the two lowest bits of every hash into 64-bit words.
_SKETCH_COLUMNS = {
    f"bits_{offset}_{bit}": (offset, bit)
    for offset in range(0, N_HASHES, 64)
    for bit in (0, 1)
}
_MEMBER_COLUMNS = ["list_id", "size", *_SKETCH_COLUMNS]


class Search(NamedTuple):
    """LSH parameters: root buckets per list, branches per split, and minimum sketch matches."""

    n_roots: int
    fan_out: int
    least_agreement: int

    @classmethod
    def reaching(cls, threshold: Fraction, miss_rate: float) -> "Search":
        """Return the cheapest parameters that meet ``miss_rate`` for pairs exactly at ``threshold``.

        Bucketing gets 90% of the false negative budget, and the sketch filter gets 10%.
        """
        match_pmf = _binomial_pmf(float(threshold))
        min_matches = _lower_tail_cutoff(match_pmf, 0.1 * miss_rate)
        if not min_matches or miss_rate >= 1:
            raise ValueError(
                f"No search at a similarity of {threshold} misses {miss_rate}"
            )
        # Even a pair with only min_matches equal hashes collides in more than one branch on average.
        fan_out = N_HASHES // min_matches + 1
        root_miss_probs = [
            _miss_probability(n / N_HASHES, fan_out) for n in range(N_HASHES + 1)
        ]

        def expected_miss_rate(n_roots: int) -> float:
            return sum(
                prob * miss_prob**n_roots
                for prob, miss_prob in zip(match_pmf, root_miss_probs)
            )

        n_roots = next(n for n in count(1) if expected_miss_rate(n) <= 0.9 * miss_rate)
        sketch_match_pmf = _binomial_pmf(float(threshold + (1 - threshold) / 4))
        return cls(
            n_roots, fan_out, _lower_tail_cutoff(sketch_match_pmf, 0.1 * miss_rate)
        )


def _binomial_pmf(p: float) -> list[float]:
    return [
        math.comb(N_HASHES, n) * p**n * (1 - p) ** (N_HASHES - n)
        for n in range(N_HASHES + 1)
    ]


def _lower_tail_cutoff(pmf: list[float], alpha: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= alpha``."""
    return sum(cumulative_prob <= alpha for cumulative_prob in accumulate(pmf))


def _miss_probability(match_rate: float, fan_out: int) -> float:
    """Return the probability that two lists share no bucket under one root at unbounded depth."""
    miss_prob = 0.0
    for _ in range(N_HASHES):
        miss_prob = 1 - match_rate + match_rate * miss_prob**fan_out
    return miss_prob


def find_candidate_pairs(
    entries: DataFrame, threshold: Fraction, miss_rate: float
) -> DataFrame:
    """Return pairs to compare exactly as ``[list_a, list_b, size_a, size_b]``, shorter list first.

    Args:
        entries: ``[list_id, size, movie_id]``, with one row per movie in each list.
        miss_rate: The false negative rate for pairs whose similarity equals ``threshold``. It drops
            quickly for more similar pairs. The result is deterministic for a given input.
    """
    params = Search.reaching(threshold, miss_rate)
    members = assign_lsh_buckets(entries, params)
    shorter, longer = (
        members.withColumnsRenamed({name: f"{name}_{side}" for name in _MEMBER_COLUMNS})
        for side in "ab"
    )
    mismatch_counts = (
        f"bit_count((bits_{offset}_0_a ^ bits_{offset}_0_b) | (bits_{offset}_1_a ^ bits_{offset}_1_b))"
        for offset in range(0, N_HASHES, 64)
    )
    return (
        tiled_join(shorter, longer, "bucket")
        .filter("size_a < size_b OR (size_a = size_b AND list_id_a < list_id_b)")
        .filter(
            F.col("size_a") * threshold.denominator
            >= F.col("size_b") * threshold.numerator
        )
        .filter(f"{' + '.join(mismatch_counts)} <= {N_HASHES - params.least_agreement}")
        .selectExpr("list_id_a AS list_a", "list_id_b AS list_b", "size_a", "size_b")
        .distinct()
    )


def assign_lsh_buckets(entries: DataFrame, params: Search) -> DataFrame:
    """Return ``[bucket, list_id, size, *sketch]``. Each bucket is small or holds similar lists."""
    signatures = materialize(_compute_signatures(entries))
    hashes = signatures.select("list_id", "hashes")
    member_checkpoint = IterationCheckpoint()
    stats_checkpoint = IterationCheckpoint()
    leaf_buckets = []
    members = _split_buckets(
        signatures.withColumn("bucket", F.lit(0).cast("long")), params.n_roots
    )
    # Splitting scales a bucket's pair count by its mean similarity times the number of branches.
    should_split = (F.count("*") > SMALL_BUCKET_SIZE) & (
        _estimate_mean_similarity() * (params.fan_out + 1) < 1
    )
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("n"), should_split.alias("crowded")
        )
        bucket_stats = stats_checkpoint.advance(bucket_stats.filter("n > 1"))
        labelled = materialize(
            lookup(members, bucket_stats, "bucket", "inner", counts=bucket_stats)
        )
        leaf_buckets.append(
            labelled.filter("NOT crowded").select("bucket", *_MEMBER_COLUMNS)
        )
        if bucket_stats.filter("crowded").isEmpty():
            return reduce(DataFrame.unionByName, leaf_buckets)
        to_split = lookup(labelled.filter("crowded"), hashes, "list_id", "inner")
        members = member_checkpoint.advance(_split_buckets(to_split, params.fan_out))


def _compute_signatures(entries: DataFrame) -> DataFrame:
    """Return ``[list_id, size, hashes, *sketch]``, using map-side minima to avoid collecting lists."""
    min_hashes = (f"min(hash({seed}, entry))" for seed in range(N_HASHES))
    sketch_words = (
        f"aggregate(slice(hashes, {offset + 1}, 64), 0L, (w, h) -> w << 1 | getbit(h, {bit})) {name}"
        for name, (offset, bit) in _SKETCH_COLUMNS.items()
    )
    return (
        entries.withColumn("entry", F.xxhash64("movie_id"))
        .groupBy("list_id", "size")
        .agg(F.expr(f"array({', '.join(min_hashes)}) AS hashes"))
        .selectExpr("*", *sketch_words)
    )


def _split_buckets(members: DataFrame, n_branches: int) -> DataFrame:
    """Emit each row once per branch, rebucketed by the MinHash that its bucket and branch select."""
    selected_hash = f"hashes[pmod(hash(bucket, way), {N_HASHES})]"
    exploded = members.selectExpr("*", f"explode(sequence(1, {n_branches})) AS way")
    return exploded.selectExpr(
        f"xxhash64(bucket, way, {selected_hash}) AS bucket", *_MEMBER_COLUMNS
    )


def _estimate_mean_similarity(n_bits: int = 32) -> Column:
    """Estimate a group's mean pairwise similarity from the mean squared bias of its sketch bits."""
    squared_biases = (
        f"pow(2 * sum(getbit(bits_0_0, {bit})) / count(*) - 1, 2)"
        for bit in range(n_bits)
    )
    return F.expr(f"({' + '.join(squared_biases)}) / {n_bits}")
