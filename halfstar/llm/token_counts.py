"""Exact per-document token counts, computed without encoding the documents.

BPE merges never cross a pre-token boundary, so a text's token count is the sum over its pre-tokens.
The piece count of each distinct pre-token in the corpus is computed once, joined to per-document
pre-token frequencies, and summed. Neither token ids nor document texts are stored or shuffled.

Pre-token frequencies are heavily skewed. A bounded number of the most frequent pre-tokens, which
make up most of any text, use a broadcast join. Only the rare ones are shuffled, and none of those is
frequent enough to skew a partition.
"""

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.stats import sum_columns
from halfstar.llm.arrays import segment_ids
from halfstar.llm.columns import text_blocks, sanitize_text
from halfstar.llm.pre_tokens import (
    BytePairMerger,
    PreTokenizer,
    validate_byte_level_spec,
)
from halfstar.llm.words import WORD_BLOCK_BYTES, Words
from halfstar.operators.partitioning import count_by_key
from halfstar.storage.scratch import materialize, eager_shuffle_cleanup

# Maximum number of pre-tokens to broadcast. With keys of at most 32 bytes, they take under 30 MB.
MAX_COMMON_PRE_TOKENS = 1 << 19
DIGEST_BYTES = 32

_DOCUMENT_KEYS = ("doc_id", "text_hash")
_JOIN_KEY_EXPR = f"if(length(pre_token) < {DIGEST_BYTES}, pre_token, unhex(sha2(pre_token, 256))) AS key"


def count_tokens(
    docs_df: DataFrame, vocabulary_path: str, max_common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``[doc_id, n_copies, n_bytes, n_tokens]`` using a byte-level BPE vocabulary file.

    ``n_tokens`` is the length of ``Tokenizer.encode(text, add_special_tokens=False)``, so a special
    token's string inside a text counts as one token. Texts are never truncated, and null or empty
    text has zero bytes and tokens. Duplicate rows collapse into one, with their count in
    ``n_copies``; an id that is null or has several texts gets one row per distinct text.
    Nothing is ranked, so there are no ties. Other columns are ignored, and an empty table stays
    empty. The texts are scanned twice. ``max_common`` affects the query plan, not the result.
    """
    tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    validate_byte_level_spec(spec)
    added_tokens = [token["content"] for token in spec["added_tokens"]]

    with eager_shuffle_cleanup(docs_df.sparkSession):
        piece_counts_df = materialize(
            _with_piece_counts(
                corpus_frequencies(docs_df, added_tokens), tokenizer_json
            )
        )
        is_common = F.col("frequency") > _rare_frequency_threshold(
            piece_counts_df, max_common
        )
        common_df, rare_df = (
            piece_counts_df.filter(condition).drop("frequency")
            for condition in (is_common, ~is_common)
        )
        subtotals_df = materialize(
            _compute_subtotals(document_frequencies(docs_df, added_tokens), common_df)
        )
    rare_subtotals_df = subtotals_df.join(rare_df.hint("merge"), "key")
    rare_subtotals_df = rare_subtotals_df.withColumn(
        "n_tokens", F.col("n_tokens") * F.col("n_pieces")
    ).drop("n_pieces")
    combined_df = subtotals_df.filter("key IS NULL").unionByName(rare_subtotals_df)
    totals_df = combined_df.groupBy(*_DOCUMENT_KEYS).agg(
        *sum_columns("n_copies", "n_bytes", "n_tokens")
    )
    return totals_df.selectExpr(
        "doc_id",
        "n_copies",
        "n_bytes DIV n_copies AS n_bytes",
        "n_tokens DIV n_copies AS n_tokens",
    )


def corpus_frequencies(docs_df: DataFrame, added_tokens: list[str]) -> DataFrame:
    """Return corpus-wide ``[pre_token, frequency]``, given a vocabulary's ``added_tokens``."""

    def count_block(_: pa.RecordBatch, words: Words) -> Iterator[pa.RecordBatch]:
        frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
        pre_tokens = words.vocabulary.cast(pa.binary())
        yield pa.record_batch({"pre_token": pre_tokens, "frequency": frequencies})

    texts_df = docs_df.select(sanitize_text("text").alias("text"))
    return (
        _count_pre_tokens(texts_df, added_tokens, count_block)
        .groupBy("pre_token")
        .agg(*sum_columns("frequency"))
    )


def document_frequencies(docs_df: DataFrame, added_tokens: list[str]) -> DataFrame:
    """Return per-document counts as ``[doc_id, text_hash, pre_token, frequency]``.

    Each document also gets a sentinel row with null ``pre_token`` and ``frequency``.
    """

    def count_block(keys: pa.RecordBatch, words: Words) -> Iterator[pa.RecordBatch]:
        distinct_words, frequencies = words.counted()
        pre_tokens = words.vocabulary.cast(pa.binary()).take(distinct_words.codes)
        for doc_keys, *values in (
            (keys, pa.nulls(len(keys), pa.binary()), pa.nulls(len(keys), pa.int64())),
            (keys.take(segment_ids(distinct_words.offsets)), pre_tokens, frequencies),
        ):
            yield pa.record_batch(
                doc_keys.columns + values, [*_DOCUMENT_KEYS, "pre_token", "frequency"]
            )

    text = sanitize_text("text")
    texts_df = docs_df.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    return _count_pre_tokens(texts_df, added_tokens, count_block)


def _rare_frequency_threshold(piece_counts_df: DataFrame, max_common: int) -> int:
    """Return a frequency threshold that at most ``max_common`` pre-tokens exceed.

    N tokens have fewer than sqrt(2N) distinct frequencies, so the unpartitioned window stays small.
    """
    histogram_df = count_by_key(piece_counts_df, "frequency")
    cumulative_df = histogram_df.selectExpr(
        "frequency", "sum(n) OVER (ORDER BY frequency DESC) AS n_so_far"
    )
    return (
        cumulative_df.filter(F.col("n_so_far") > max_common)
        .agg(F.max("frequency"))
        .first()[0]
        or 0
    )


def _compute_subtotals(frequencies_df: DataFrame, common_df: DataFrame) -> DataFrame:
    """Aggregate each document into a null-``key`` row for common pre-tokens and a row per rare one.

    A rare pre-token counts as one piece until it is joined to its actual piece count.
    """
    return (
        frequencies_df.selectExpr("*", _JOIN_KEY_EXPR)
        .join(F.broadcast(common_df), "key", "left")
        .groupBy(*_DOCUMENT_KEYS, F.expr("if(n_pieces IS NULL, key, NULL) AS key"))
        .agg(
            F.expr("count_if(pre_token IS NULL) AS n_copies"),
            F.expr("coalesce(sum(frequency * length(pre_token)), 0) AS n_bytes"),
            F.expr("coalesce(sum(frequency * coalesce(n_pieces, 1)), 0) AS n_tokens"),
        )
    )


def _count_pre_tokens(
    texts_df: DataFrame,
    added_tokens: list[str],
    count_block: Callable[[pa.RecordBatch, Words], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Replace ``text`` with ``pre_token`` and ``frequency``, calling ``count_block`` per text block."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenize = PreTokenizer(added_tokens)
        for batch in batches:
            for block in text_blocks(batch["text"], WORD_BLOCK_BYTES):
                rows = batch[block]
                yield from count_block(
                    rows.drop_columns("text"), pre_tokenize(rows["text"])
                )

    template_df = texts_df.drop("text").selectExpr(
        "*", "binary(NULL) pre_token", "bigint(NULL) frequency"
    )
    return texts_df.mapInArrow(count_partition, template_df.schema)


def _with_piece_counts(frequencies_df: DataFrame, tokenizer_json: str) -> DataFrame:
    @F.arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = BytePairMerger(tokenizer_json)
        for pre_tokens in batches:
            yield pa.array(map(merger.count, pre_tokens.to_pylist()), pa.int64())

    n_pieces = count_pieces("pre_token").alias("n_pieces")
    return frequencies_df.select(F.expr(_JOIN_KEY_EXPR), "frequency", n_pieces)
