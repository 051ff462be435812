"""Tests for token counting, checked against the ``tokenizers`` library."""

import random
import tracemalloc
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import pre_tokens
from halfstar.llm.pre_tokens import BytePairMerger, PreTokenizer
from halfstar.llm.queries import token_totals
from halfstar.llm.tables import BYTE_PAIR_VOCABULARY, vocabulary_path
from halfstar.llm.token_counts import corpus_frequencies, count_tokens
from tests.comparison import assert_rows_equal

END = "<|endoftext|>"
EDGE_CASE_CHARACTERS = "é映٣\u00a0\u2003\x1c\x85\u0301\0"
FRAGMENTS = [
    *" \n\t'strevmld9!<|",
    *EDGE_CASE_CHARACTERS,
    "  ",
    "'ll",
    "'re",
    END,
    END[:7],
]
FRAGMENT_STRATEGY = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY, max_size=25).map("".join)
PRE_TOKENIZER = PreTokenizer([END])


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(BYTE_PAIR_VOCABULARY))


@cache
def merger() -> BytePairMerger:
    return BytePairMerger(
        Path(vocabulary_path(BYTE_PAIR_VOCABULARY)).read_text(encoding="utf-8")
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_pre_tokens_and_token_ids_match_reference_tokenizer(texts):
    words = PRE_TOKENIZER(pa.array(texts, pa.string()))
    actual = words.vocabulary.take(words.codes).to_pylist()
    for text, start, end in zip(texts, words.offsets, words.offsets[1:]):
        expected = []
        for part in text.split(END):
            spans = (span for _, span in library().pre_tokenizer.pre_tokenize_str(part))
            expected += [*(part[slice(*span)] for span in spans), END]
        assert [word.decode() for word in actual[start:end]] == expected[:-1]
        assert [
            token_id for word in actual[start:end] for token_id in merger().ids(word)
        ] == reference_token_ids(text)


@pytest.mark.parametrize("window", [1, 5, 64, 1000])
def test_windowed_merge_of_long_pre_tokens_is_exact(monkeypatch, window):
    monkeypatch.setattr(pre_tokens, "MERGE_WINDOW", window)
    rng = random.Random(window)
    for alphabet in (
        "a",
        "=",
        "=-",
        "0123456789",
        "etaoin",
        "映画の日本語",
        ["inter", "nation", "al"],
    ):
        word = "".join(rng.choices(alphabet, k=3001))
        assert merger().ids(word.encode()).tolist() == reference_token_ids(word)
        assert merger().count(word.encode()) == len(reference_token_ids(word))


def test_peak_memory_is_bounded_for_large_text_without_spaces():
    texts = pa.array(["x" * 20_000_000])
    tracemalloc.start()
    words = PRE_TOKENIZER(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(words.codes) == 1 and peak_bytes < 16 * texts.nbytes


def test_corpus_frequencies_returns_one_row_per_pre_token(documents):
    frequencies_df = corpus_frequencies(
        documents(["a b b", "a b", None]).repartition(3), []
    )
    assert_rows_equal(frequencies_df, [(b"a", 2), (b" b", 3)])


# Cases: all pre-tokens are treated as rare, the most frequent are broadcast, or all are broadcast.
@pytest.mark.parametrize("max_common", [1, 20, 1 << 20])
def test_edge_case_counts_do_not_depend_on_join_strategy(
    documents, cluttered, max_common
):
    long_word = "antidisestablishmentarianism" * 2
    texts = [
        None,
        "",
        " ",
        f"it's{END} 映画 🎬\n\n",
        "the end " * 50_000,
        "ab" * 100_000,
    ]
    rows = [*enumerate(texts), (None, long_word), (None, f"{long_word}\n{long_word}s")]
    rows += [(2, "other"), rows[0], rows[3], rows[3]]
    docs_df = cluttered(documents(rows))
    assert_rows_equal(
        count_tokens(docs_df, vocabulary_path(BYTE_PAIR_VOCABULARY), max_common),
        [
            (
                doc_id,
                n_copies,
                len((text or "").encode()),
                len(reference_token_ids(text)),
            )
            for (doc_id, text), n_copies in Counter(rows).items()
        ],
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        count_tokens(documents([]), vocabulary_path(BYTE_PAIR_VOCABULARY)).collect()
        == []
    )


def test_rejects_non_byte_level_vocabulary(documents):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(["a"]), vocabulary_path("word_bpe_49k.json"))


def test_token_totals_query_matches_reference_tokenizer(spark, corpus_dir, corpus):
    token_counts = {
        doc_id: len(reference_token_ids(text)) for doc_id, text in corpus.items()
    }
    assert_rows_equal(
        token_totals(spark, corpus_dir),
        [
            (
                doc_id,
                len((corpus[doc_id] or "").encode()),
                token_counts[doc_id],
                token_counts[doc_id] > 512,
            )
            for doc_id in corpus
        ],
    )
