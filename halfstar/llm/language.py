"""Language identification from averaged embeddings of hashed subwords.

The classifier follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), and
its confidence is calibrated with temperature scaling (Guo et al., 2017). A softmax can only choose
among known languages, so a text must also contain enough of the predicted language's common subwords.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import concat_ranges, offsets_of, segment_sums
from halfstar.llm.columns import map_texts, sanitize_text
from halfstar.llm.sampling import bounded_sample, uniform
from halfstar.llm.words import WORD_BLOCK_BYTES, Words
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key
from halfstar.storage.scratch import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.6
LONGEST_SUBWORD = 4
BUCKET_BITS = 18
DIMENSIONS = 16
EMBEDDING_RATE, OUTPUT_RATE = 8.0, 0.02
# Number of passes over the full texts. Training also mixes in excerpts, capped by word count and
# characters per word, to cover the short texts that a sample may lack.
N_EPOCHS = 2
EXCERPT_WORDS, EXCERPT_WORD_CHARACTERS = 128, 64
# Hold out every Nth sampled document of each language for calibration.
CALIBRATION_EVERY = 8
CALIBRATION_EXCERPTS = 2000
# A language's core is its most frequent max-length subwords, covering this fraction of occurrences.
CORE_SHARE = 0.95
# A text is out of distribution if its core coverage is below this fraction of the language's median.
FOREIGN_BELOW = 0.7
CHARACTERS_AT_ONCE = 1 << 18

SubwordBag = tuple[np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """Linear classifier whose logits are ``weights`` times a text's mean subword ``embeddings``.

    ``cores`` is a mask of each language's core buckets. ``usual_shares`` is each language's median
    core coverage: the fraction of a held-out text's max-length subwords that fall in the core.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    cores: np.ndarray
    usual_shares: np.ndarray


def train_language_model(
    docs: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
    n_steps: int = 20_000,
) -> LanguageModel:
    """Train a language classifier on the ``text`` of documents with a non-null ``lang``.

    Training uses a deterministic sample of full texts, balanced across languages and capped at
    ``max_documents`` and ``max_bytes``. Stochastic gradient descent runs over each full text twice,
    plus ``n_steps`` short random excerpts. Every eighth text of a language is held out and used,
    in full and as excerpts, to calibrate the scores and the rejection threshold. Texts without
    letters are skipped. If there are no examples, the model has no languages.
    """
    labelled_docs = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", "text"
    )
    lang_counts = materialize(count_by_key(labelled_docs, "lang"))
    sample_order = uniform("doc_id") * F.col("n") * lang_counts.count()
    examples = lookup(
        labelled_docs, lang_counts, "lang", counts=lang_counts
    ).withColumn("text", sanitize_text("text"))
    sample = bounded_sample(
        examples, sample_order, max_documents, F.octet_length("text"), max_bytes
    )
    sample = sample.filter(_has_letter(sample["text"]))
    if not len(sample):
        return LanguageModel([], *[np.zeros(0)] * 4)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    bags = _SubwordBags(sample["text"].combine_chunks())
    is_holdout = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        text_indices = np.flatnonzero(labels == language)
        is_holdout[text_indices[CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY]] = True
    embeddings, weights = _train_sgd(bags, labels, np.flatnonzero(~is_holdout), n_steps)
    if is_holdout.any():
        weights /= _fit_temperature(
            bags, labels, np.flatnonzero(is_holdout), embeddings, weights
        )
    core_stats = (
        _select_core_buckets(bags, labels == language, is_holdout)
        for language in range(len(languages))
    )
    cores, median_coverages = map(np.array, zip(*core_stats))
    # Project the embeddings onto the span of the weights, so there is less to serialize and average.
    basis, weights = np.linalg.qr(weights.T)
    embeddings = np.ascontiguousarray((embeddings @ basis).T)
    return LanguageModel(
        languages.tolist(), embeddings, weights.T, cores, median_coverages
    )


def identify_language(
    text: Column | str, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Return a struct of the full text's most likely ``lang``, its ``score``, and ``rejected``.

    The score is the calibrated probability that the prediction is correct. A text is rejected if it
    scores below ``min_confidence``, as evenly mixed-language texts do. A text with far fewer of the
    language's common subwords than usual is out of distribution and scores 0; this check requires
    at least eight training texts for the language. Ties are broken by language name. Null texts,
    texts without letters, and all texts under a model with no languages are labelled ``und``, score
    0 and are rejected. Duplicate rows get the same result, other columns are ignored, and empty
    input gives empty output.
    """

    def identify_batch(texts: pa.Array) -> pa.Array:
        is_scorable = _has_letter(texts).to_numpy(zero_copy_only=False) & bool(
            model.languages
        )
        predicted, score = (
            _predict_language(texts, model) if is_scorable.any() else (0, 0.0)
        )
        lang_names = pa.array([UNDETERMINED, *model.languages]).take(
            (predicted + 1) * is_scorable
        )
        score = score * is_scorable
        rejected = ~is_scorable | (score < min_confidence)
        return pa.StructArray.from_arrays(
            [lang_names, score, rejected], ["lang", "score", "rejected"]
        )

    result_type = "struct<lang: string, score: double, rejected: boolean>"
    return map_texts(text, identify_batch, result_type, WORD_BLOCK_BYTES)


def _has_letter(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _flatten_characters(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the space-padded words and the offset of each word's leading space.

    Anything other than letters and combining marks is replaced with a space.
    """
    letters = pc.replace_substring_regex(vocabulary, r"[^\pL\pM]+", " ")
    offsets = offsets_of(pc.utf8_length(letters).to_numpy() + 1)
    padded = " ".join(
        ["", *letters.to_numpy(zero_copy_only=False), " " * LONGEST_SUBWORD]
    )
    return np.frombuffer(padded.encode("utf-32-le"), "<u4"), offsets


def _hash_subwords(characters: np.ndarray, start: int, end: int) -> np.ndarray:
    """Hash the subwords starting in a range to buckets, one row per length. 0 means no subword."""
    characters = characters[start : end + LONGEST_SUBWORD]
    size = end - start
    is_letter = characters != ord(" ")
    buckets = np.zeros((LONGEST_SUBWORD, size), np.int32)
    hashes = np.zeros(size, np.uint32)
    is_subword = is_letter[:size]
    for offset in range(LONGEST_SUBWORD):
        hashes = (
            (hashes ^ hashes >> 15) + characters[offset : size + offset]
        ) * np.uint32(0x9E3779B1)
        if offset == 1:
            is_subword = is_subword | is_letter[1 : size + 1]
        elif offset > 1:
            is_subword = is_subword & is_letter[offset - 1 : size + offset - 1]
        buckets[offset] = ((hashes >> (32 - BUCKET_BITS)) + 1) * is_subword
    return buckets


class _LanguageScores(NamedTuple):
    """Per-text logits and max-length subword counts, both in total and in each language's core."""

    logits: np.ndarray
    n_longest: np.ndarray
    n_in_core: np.ndarray


def _score_texts(texts: pa.Array, model: LanguageModel) -> _LanguageScores:
    def iter_features(buckets: np.ndarray) -> Iterator[np.ndarray]:
        yield from ((buckets > 0).sum(axis=0), buckets[-1] > 0)
        yield from (core.take(buckets[-1]) for core in model.cores)
        yield from (
            dimension.take(buckets).sum(axis=0) for dimension in model.embeddings
        )

    words = Words.of(texts)
    characters, offsets = _flatten_characters(words.vocabulary)
    word_features = np.zeros(
        (2 + len(model.cores) + len(model.embeddings), len(words.vocabulary))
    )
    for start in range(0, offsets[-1], CHARACTERS_AT_ONCE):
        end = min(start + CHARACTERS_AT_ONCE, offsets[-1])
        first_word, last_word = (
            np.searchsorted(offsets, [start, end - 1], side="right") - 1
        )
        word_starts = np.maximum(offsets[first_word : last_word + 1] - start, 0)
        buckets = _hash_subwords(characters, start, end).astype(np.intp)
        for sums, values in zip(word_features, iter_features(buckets)):
            sums[first_word : last_word + 1] += np.add.reduceat(
                values.astype(np.float32), word_starts
            )

    codes = words.codes.astype(np.intp)
    n_subwords, n_longest, *rest = (
        segment_sums(sums[codes], words.offsets) for sums in word_features
    )
    n_in_core, embedding_sums = np.split(np.stack(rest), [len(model.cores)])
    logits = model.weights @ (embedding_sums / np.maximum(n_subwords, 1))
    return _LanguageScores(logits.T, n_longest, n_in_core.T)


def _predict_language(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of each text's most likely language."""
    logits, n_longest, n_in_core = _score_texts(texts, model)
    predicted = logits.argmax(axis=1)
    # The square root allows for sampling noise, so very short texts are not out of distribution.
    min_in_core = FOREIGN_BELOW * model.usual_shares[predicted] * n_longest - np.sqrt(
        n_longest
    )
    is_in_distribution = n_in_core[np.arange(len(predicted)), predicted] >= min_in_core
    return predicted, _softmax(logits).max(axis=1) * is_in_distribution


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class _SubwordBags:
    """Builds bags of subwords (buckets and their relative frequencies) for texts and excerpts."""

    def __init__(self, texts: pa.Array) -> None:
        self.random = np.random.default_rng(0)
        self._words = Words.of(texts)
        characters, self._offsets = _flatten_characters(self._words.vocabulary)
        self._buckets = _hash_subwords(characters, 0, self._offsets[-1])
        self._sizes = np.diff(self._offsets)

    def whole(self, text: int, min_length: int = 1) -> SubwordBag:
        """Return the bag of all subwords in a text with at least ``min_length`` characters."""
        words = self._words.codes[slice(*self._words.offsets[text : text + 2])]
        positions = concat_ranges(self._offsets[words], self._sizes[words])
        return _build_bag(self._buckets[min_length - 1 :].take(positions, axis=1))

    def excerpt(self, text: int) -> SubwordBag:
        """Return the bag for a random span of words with a log-uniform length."""
        text_start, text_end = self._words.offsets[text : text + 2]
        length = min(int(EXCERPT_WORDS ** self.random.random()), text_end - text_start)
        start = self.random.integers(text_start, text_end - length + 1)
        words = self._words.codes[start : start + length]
        sizes = np.minimum(self._sizes[words], EXCERPT_WORD_CHARACTERS)
        starts = self._offsets[words] + self.random.integers(
            self._sizes[words] - sizes + 1
        )
        return _build_bag(self._buckets.take(concat_ranges(starts, sizes), axis=1))

    def examples(
        self, text_indices: np.ndarray, n_epochs: int, n_excerpts: int
    ) -> Iterator[tuple[int, SubwordBag]]:
        """Yield each full text ``n_epochs`` times and ``n_excerpts`` excerpts, in random order."""
        source_indices = np.append(
            self.random.choice(text_indices, n_excerpts),
            np.tile(text_indices, n_epochs),
        )
        for i in self.random.permutation(len(source_indices)):
            yield source_indices[i], (self.excerpt if i < n_excerpts else self.whole)(
                source_indices[i]
            )


def _build_bag(buckets: np.ndarray) -> SubwordBag:
    buckets, counts = np.unique(buckets[buckets > 0], return_counts=True)
    return buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _train_sgd(
    bags: _SubwordBags, labels: np.ndarray, train_indices: np.ndarray, n_excerpts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights by SGD on the log loss, with linear learning rate decay."""
    embeddings = np.zeros(((1 << BUCKET_BITS) + 1, DIMENSIONS), np.float32)
    weights = bags.random.normal(0, 0.5, (labels.max() + 1, DIMENSIONS)).astype(
        np.float32
    )
    n_steps = N_EPOCHS * len(train_indices) + n_excerpts
    for step, (text_index, (buckets, freqs)) in enumerate(
        bags.examples(train_indices, N_EPOCHS, n_excerpts)
    ):
        bag_embeddings = embeddings[buckets]
        mean_embedding = freqs @ bag_embeddings
        error = _softmax(weights @ mean_embedding)
        error[labels[text_index]] -= 1
        error *= 1 - step / n_steps
        embeddings[buckets] = bag_embeddings - freqs[:, None] * (
            EMBEDDING_RATE * error @ weights
        )
        weights -= OUTPUT_RATE * error[:, None] * mean_embedding
    return embeddings, weights


def _select_core_buckets(
    bags: _SubwordBags, in_language: np.ndarray, is_holdout: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return a language's core bucket mask and its median coverage of held-out texts (0 if none)."""
    totals = np.zeros((1 << BUCKET_BITS) + 1)
    for text_index in np.flatnonzero(in_language & ~is_holdout):
        buckets, freqs = bags.whole(text_index, LONGEST_SUBWORD)
        totals[buckets] += freqs
    sorted_totals = np.sort(totals)
    is_core = (
        totals
        >= sorted_totals[
            np.searchsorted(
                sorted_totals.cumsum(), (1 - CORE_SHARE) * sorted_totals.sum()
            )
        ]
    )
    holdout_bags = (
        bags.whole(text_index, LONGEST_SUBWORD)
        for text_index in np.flatnonzero(in_language & is_holdout)
    )
    return is_core, np.median(
        [freqs[is_core[buckets]].sum() for buckets, freqs in holdout_bags] or [0]
    )


def _fit_temperature(
    bags: _SubwordBags,
    labels: np.ndarray,
    holdout_indices: np.ndarray,
    embeddings: np.ndarray,
    weights: np.ndarray,
) -> float:
    """Return the softmax temperature that minimizes the log loss on held-out texts."""
    sampled_indices, mean_embeddings = [], []
    for text_index, (buckets, freqs) in bags.examples(
        holdout_indices, 1, CALIBRATION_EXCERPTS
    ):
        sampled_indices.append(text_index)
        mean_embeddings.append(freqs @ embeddings[buckets])
    logits = (mean_embeddings @ weights.T).astype(np.float64)
    # Label smoothing by one pseudo-example avoids overconfidence when the sample has no errors.
    smoothing = 1 / (len(sampled_indices) + 2)
    targets = np.eye(len(weights))[labels[sampled_indices]] * (
        1 - smoothing
    ) + smoothing / len(weights)
    temperatures = np.geomspace(1 / 8, 8, 61)
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
