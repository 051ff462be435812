"""Weighted MinHash signatures for estimating the generalised Jaccard similarity of weighted terms.

The collision rate equals the sum of minimum weights divided by the sum of maximum weights. Sampling
follows Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.arrays import list_offsets, matrix_to_list_array, mix64
from halfstar.llm.columns import map_texts
from halfstar.llm.words import Words

N_SAMPLES = 128
POOL_BITS = 16
TERMS_PER_BATCH = 512


def text_signature(
    text: Column | str, n_samples: int = N_SAMPLES, seed: int = 0
) -> Column:
    """Compute the weighted MinHash signature of a text as ``n_samples`` integers.

    Terms are lower-cased words, weighted by ``1 + log(count)``. The signature depends only on the
    text, so identical texts and duplicate rows get identical signatures and other columns are
    ignored. Null texts and texts without words get all zeros. Empty input yields empty output.
    """
    sampler = _WeightedMinHashSampler(n_samples, seed)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        words, counts = Words.of(texts).counted()
        return sampler(
            _hash_terms(words.vocabulary)[words.codes],
            1 + np.log(counts),
            words.offsets,
        )

    return map_texts(text, compute_signatures, "array<int>")


def weighted_signature(
    weights: Column | str, n_samples: int = N_SAMPLES, seed: int = 0
) -> Column:
    """Compute the weighted MinHash signature of a map from terms to custom weights, such as TF-IDF.

    Only positive, finite weights are used. Null maps and maps with no such weights get all zeros.
    """
    sampler = _WeightedMinHashSampler(n_samples, seed)

    @F.arrow_udf("array<int>")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for entries in batches:
            terms, values = entries.flatten().flatten()
            yield sampler(_hash_terms(terms), values.to_numpy(), list_offsets(entries))

    valid_weights = F.map_filter(
        weights, lambda _, weight: (weight > 0) & (weight < float("inf"))
    )
    return compute_signatures(F.map_entries(valid_weights.cast("map<string, double>")))


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching samples in two signatures, or null if either is null."""
    matches = F.zip_with(signature, other, lambda left, right: left == right)
    return F.array_size(F.array_remove(matches, False)) / F.array_size(signature)


def signature_hex(signature: Column | str) -> Column:
    """Format a signature as a hex string with eight digits per sample."""
    digits = F.transform(
        signature, lambda sample: F.right(F.hex(sample + (1 << 33)), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def _hash_terms(terms: pa.Array) -> np.ndarray:
    encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(terms))


class _WeightedMinHashSampler:
    """For each sample, selects the term with the minimum key and its quantised log weight.

    Each term needs three random numbers per sample, which must be the same wherever it occurs.
    They are read from three precomputed pools, at three indices derived from the term's hash.
    """

    def __init__(self, n_samples: int, seed: int) -> None:
        self._n_samples, self._seed = n_samples, seed

    @cached_property
    def _pools(self) -> list[np.ndarray]:
        """Random pools of Gamma(2, 1) step sizes, logs of Gamma(2, 1) scales and uniform phases."""
        counters = np.arange(5 * ((1 << POOL_BITS) + self._n_samples), dtype=np.uint64)
        bits = mix64(mix64(counters + np.uint64(1)) ^ np.uint64(self._seed))
        u = (((bits >> np.uint64(12)) + 0.5) / (1 << 52)).reshape(5, -1)
        pools = -np.log(u[0] * u[1]), np.log(-np.log(u[2] * u[3])), u[4]
        return [
            sliding_window_view(pool.astype(np.float32), self._n_samples)
            for pool in pools
        ]

    def __call__(
        self, term_hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Compute one signature for each segment of ``term_hashes`` delimited by ``offsets``."""
        log_weights = np.log(weights).astype(np.float32)[:, None]
        shifts = np.arange(3, dtype=np.uint64)[:, None] * np.uint64(POOL_BITS)
        pool_indices = (term_hashes >> shifts & np.uint64((1 << POOL_BITS) - 1)).astype(
            np.intp
        )
        signatures = np.zeros((len(offsets) - 1, self._n_samples), np.int32)
        for signature, (start, end) in zip(signatures, pairwise(offsets.tolist())):
            min_keys = np.full(self._n_samples, np.inf, np.float32)
            # Process terms in hash order so that identical sets break ties the same way.
            order = start + np.argsort(term_hashes[start:end])
            for batch_start in range(0, len(order), TERMS_PER_BATCH):
                batch = order[batch_start : batch_start + TERMS_PER_BATCH]
                keys, samples = self._least(
                    term_hashes[batch], log_weights[batch], pool_indices[:, batch]
                )
                np.copyto(signature, samples, where=keys < min_keys)
                np.minimum(min_keys, keys, out=min_keys)
        return matrix_to_list_array(signatures)

    def _least(
        self, term_hashes: np.ndarray, log_weights: np.ndarray, pool_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        step_size, log_scale, phase = (
            pool[idx] for pool, idx in zip(self._pools, pool_indices)
        )
        steps = log_weights / step_size
        np.floor(np.add(steps, phase, out=steps), out=steps)
        # Compute log_scale - step_size * (steps - phase + 1) in place to avoid temporary arrays.
        phase -= steps
        phase -= 1
        log_keys = np.add(
            log_scale, np.multiply(phase, step_size, out=phase), out=phase
        )
        min_idx = log_keys.argmin(axis=0), np.arange(self._n_samples)
        samples = mix64(
            term_hashes[min_idx[0]] + steps[min_idx].astype(np.int64).view(np.uint64)
        )
        return log_keys[min_idx], samples.astype(np.int32)
