"""Document quality classification with gradient-boosted trees over text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    list_array_to_matrix,
    flatten_bytes,
    matrix_to_list_array,
    segment_ids,
    segment_sums,
)
from halfstar.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from halfstar.llm.columns import map_texts
from halfstar.llm.sampling import bounded_sample, uniform
from halfstar.llm.words import Words
from halfstar.storage.scratch import materialize

# Byte classes whose relative frequencies are used as features. All other bytes count as symbols.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".",
    "pause": b",;:",
    "outcry": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
STATISTIC_NAMES = (
    "n_bytes",
    *(f"{byte_class}_share" for byte_class in (*BYTE_CLASSES, "symbol")),
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "plain_word_share",
    "distinct_word_share",
    "word_entropy",
    "word_collision_rate",
    "stutter_share",
    "distinct_word_pair_share",
    "n_lines",
    "mean_line_length",
    "finished_line_share",
    "distinct_line_share",
    "distinct_line_length_share",
)


def text_statistics(text: Column | str) -> Column:
    """Compute the feature array of the full text, in ``STATISTIC_NAMES`` order.

    All values are 0 for a null or empty text.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        stats = (
            _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
        )
        return matrix_to_list_array(
            np.stack([stats[name] for name in STATISTIC_NAMES], axis=1).astype(
                np.float32
            )
        )

    return map_texts(text, compute_statistics, "array<float>")


def train_quality_model(
    examples: DataFrame, max_examples: int = 100_000
) -> BoostedTrees:
    """Fit boosted trees to ``[doc_id, statistics, label]`` rows.

    Larger inputs are sampled deterministically down to ``max_examples``. Rows whose label is
    neither 0 nor 1 are skipped. With no examples, the model always predicts 0.5.
    """
    valid_df = materialize(
        examples.filter("label IN (0, 1)").select("doc_id", "statistics", "label")
    )
    sample = bounded_sample(
        valid_df, uniform("doc_id", "statistics") * valid_df.count(), max_examples
    )
    features = (
        pc.list_flatten(sample["statistics"])
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    return fit_boosted_trees(features, sample["label"].to_numpy())


def quality_score(statistics: Column | str, model: BoostedTrees) -> Column:
    """Predict the probability of label 1 from the output of ``text_statistics``."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(list_array_to_matrix(features)))

    return score(statistics)


def score_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> DataFrame:
    """Train on ``[doc_id, label]`` and return ``[doc_id, score]`` for every document row.

    Texts are read once and never truncated. The score depends only on the text, so identical texts
    get the same score, and a null text is scored as empty. Duplicate rows and null ids are scored
    like any other row. Labels without a matching document are ignored, as are other columns. An
    empty input gives an empty result.
    """
    features_df = materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    examples = features_df.join(labels.select("doc_id", "label").distinct(), "doc_id")
    model = train_quality_model(examples, max_examples)
    return features_df.select(
        "doc_id", quality_score("statistics", model).alias("score")
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _mean_per_text(tokens: Words, vocab_values: pa.Array) -> np.ndarray:
    """Average ``vocab_values``, which has one value per vocabulary entry, over each text's tokens."""
    values = vocab_values.to_numpy(zero_copy_only=False).astype(np.int64)
    return _safe_ratio(
        segment_sums(values[tokens.codes], tokens.offsets), np.diff(tokens.offsets)
    )


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    n_bytes = np.diff(offsets)
    class_counts = {
        name: counts[:, list(members)].sum(axis=1)
        for name, members in BYTE_CLASSES.items()
    }
    class_counts["symbol"] = n_bytes - sum(class_counts.values())
    return {"n_bytes": n_bytes} | {
        f"{name}_share": _safe_ratio(n, n_bytes) for name, n in class_counts.items()
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    distinct, counts = words.counted()
    n_words = np.diff(words.offsets)
    lengths = pc.utf8_length(words.vocabulary)
    frequencies = counts / n_words[segment_ids(distinct.offsets)]

    # Use -1 as a sentinel for the first word of each text, which has no predecessor.
    prev_codes = np.append(-1, words.codes).astype(np.int64)
    prev_codes[words.offsets] = -1
    encoded = pa.array(prev_codes[:-1] << 32 | words.codes).dictionary_encode()
    bigrams, _ = Words(
        encoded.dictionary, encoded.indices.to_numpy(), words.offsets
    ).counted()
    repeats_prev = (prev_codes[:-1] == words.codes).astype(np.int64)
    return {
        "n_words": n_words,
        "mean_word_length": _mean_per_text(words, lengths),
        "short_word_share": _mean_per_text(words, pc.less_equal(lengths, 3)),
        "long_word_share": _mean_per_text(words, pc.greater(lengths, 15)),
        "plain_word_share": _mean_per_text(words, pc.utf8_is_alpha(words.vocabulary)),
        "distinct_word_share": _safe_ratio(np.diff(distinct.offsets), n_words),
        "word_entropy": segment_sums(
            -frequencies * np.log2(frequencies), distinct.offsets
        ),
        "word_collision_rate": _safe_ratio(
            segment_sums(counts**2, distinct.offsets), n_words**2
        ),
        "stutter_share": _safe_ratio(
            segment_sums(repeats_prev, words.offsets), n_words
        ),
        "distinct_word_pair_share": _safe_ratio(np.diff(bigrams.offsets), n_words),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    distinct, _ = lines.counted()
    lengths = pc.utf8_length(lines.vocabulary)
    total_length, distinct_length = (
        segment_sums(lengths.to_numpy()[x.codes], x.offsets) for x in (lines, distinct)
    )
    last_char = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.vocabulary), -1)
    return {
        "n_lines": np.diff(lines.offsets),
        "mean_line_length": _mean_per_text(lines, lengths),
        "finished_line_share": _mean_per_text(
            lines, pc.is_in(last_char, pa.array(list('.!?"'), last_char.type))
        ),
        "distinct_line_share": _safe_ratio(
            np.diff(distinct.offsets), np.diff(lines.offsets)
        ),
        "distinct_line_length_share": _safe_ratio(distinct_length, total_length),
    }
