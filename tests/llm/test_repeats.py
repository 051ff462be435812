"""Tests for suffix-array deduplication, checked against brute-force sliding-window counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm import prefix_doubling, repeats, seed_ranks
from halfstar.llm.arrays import offsets_of
from halfstar.llm.queries import repeat_removal
from halfstar.llm.repeats import remove_repeats, with_repeat_spans
from halfstar.llm.winnowing import winnow
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text, sha256


def expected_repeated_spans(
    texts: list[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[pos : pos + min_bytes])
        for t in encoded
        for pos in range(len(t) - min_bytes + 1)
    )
    spans_per_text = []
    for text in encoded:
        spans = []
        for pos in range(len(text) - min_bytes + 1):
            if counts[hash(text[pos : pos + min_bytes])] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + min_bytes,
                    )
                )
        spans_per_text.append(spans)
    return spans_per_text


def collect_repeated_spans(docs_df, *args) -> list[list[tuple[int, int]]]:
    rows = sorted(
        with_repeat_spans(docs_df, *args).select("doc_id", "repeats").collect()
    )
    return [list(map(tuple, row.repeats)) for row in rows]


def make_overlapping_texts(seed: int) -> list[str]:
    """Build texts from overlapping substrings of a few passages, some of them periodic.

    Substring lengths vary so that they fall on both sides of each tested threshold.
    """
    rng = random.Random(seed)
    passages = [generate_random_text(n, 120, "abé") for n in range(4)] + [
        "ab" * 300,
        "z" * 500,
    ]

    def sample_substring() -> str:
        start = rng.randrange(300)
        return rng.choice(passages)[start : start + rng.randrange(260)] + rng.choice(
            "#$%"
        )

    return [
        "".join(sample_substring() for _ in range(rng.randrange(5))) for _ in range(60)
    ]


@pytest.mark.parametrize("min_bytes, seed_bytes", [(200, 50), (37, 3), (5, 50)])
def test_spans_match_brute_force(documents, min_bytes, seed_bytes):
    texts = make_overlapping_texts(min_bytes) + EDGE_CASE_TEXTS
    assert collect_repeated_spans(
        documents(texts), min_bytes, seed_bytes
    ) == expected_repeated_spans(texts, min_bytes)


def test_skewed_ngrams_and_small_pages_do_not_change_spans(documents, monkeypatch):
    monkeypatch.setattr(seed_ranks, "GROUP_SHREDS", 6)
    monkeypatch.setattr(prefix_doubling, "PAGE", 64)
    monkeypatch.setattr(prefix_doubling, "BLOCK", 16)
    texts = make_overlapping_texts(1) + [
        f"{generate_random_text(n, 9)} {generate_random_text(0, 30)} {generate_random_text(-n, 9)}"
        for n in range(1, 30)
    ]
    assert collect_repeated_spans(documents(texts), 90, 20) == expected_repeated_spans(
        texts, 90
    )


@pytest.mark.parametrize(
    "n_bytes, most_in_a_task", [(1000, range(64, 65)), (200_000, range(32))]
)
def test_duplicate_spans_are_colocated_only_when_small(spark, n_bytes, most_in_a_task):
    texts_df = spark.range(64).selectExpr(
        "id AS key", f"binary(repeat('x', {n_bytes})) AS bytes"
    )
    full_span_expr = (
        f"array(struct(0 AS start, {n_bytes} AS end, 7L AS gram, 64L AS n)) AS spans"
    )
    positions_df = repeats._assign_span_positions(
        texts_df, spark.range(64).selectExpr("xxhash64(id) AS owner", full_span_expr)
    )
    positions = positions_df.select("position").toArrow()["position"].to_numpy()
    assert len(set(positions)) == 64
    assert (
        max(Counter(positions // repeats.POSITIONS_PER_TASK).values()) in most_in_a_task
    )


def test_threshold_is_exact_and_spans_do_not_cross_documents(documents):
    at_threshold, below_threshold, split_text, self_repeat = (
        generate_random_text(n, 80)[:size]
        for n, size in enumerate((200, 199, 240, 210))
    )
    long_text = f"{self_repeat}<{generate_random_text(9, 250_000)}>{self_repeat}"
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_text,
        split_text[:120],
        split_text[120:],
    ]
    size = len(long_text)
    expected = [
        [(1, 201)],
        [(1, 201)],
        [],
        [],
        [],
        [],
        [],
        [(0, 210), (size - 210, size)],
    ]
    assert collect_repeated_spans(documents([*texts, long_text])) == expected


def test_detects_self_overlapping_repeats_in_periodic_text(documents):
    texts = ["z" * 200, "y" * 201, "<" + "a" * 140_000 + ">", "tick tock " * 9000]
    assert collect_repeated_spans(documents(texts)) == [
        [],
        [(0, 201)],
        [(1, 140_001)],
        [(0, 90_000)],
    ]


def test_removal_preserves_rows_columns_and_utf8_boundaries(documents, cluttered):
    shared_passage = generate_random_text(1, 60)
    duplicate_text = generate_random_text(2, 60)
    # é and è share their first byte, and é and ũ their last.
    rows = [
        (1, f"aé{shared_passage}éb"),
        (None, f"cũ{shared_passage}èd"),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, "x"),
        (4, None),
    ]
    docs_df = cluttered(documents(rows))
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    result_rows = result_df.collect()
    assert Counter(row[:2] for row in result_rows) == Counter(
        [(1, "ab"), (None, "cd"), (3, ""), (3, ""), (3, "x"), (4, None)]
    )
    assert {value for row in result_rows for value in row[2:]} == {"extra"}


def test_empty_input_returns_no_rows(documents):
    assert collect_repeated_spans(documents([])) == []


def test_repeat_removal_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = []
    for (doc_id, text), spans in zip(
        corpus.items(), expected_repeated_spans(list(corpus.values()), 200)
    ):
        deduplicated = bytearray(text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans),
                sha256(bytes(deduplicated)),
            )
        )
    assert sorted(map(tuple, repeat_removal(spark, corpus_dir).collect())) == sorted(
        expected
    )


@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.integers(1, 5),
    st.integers(0, 7),
)
def test_winnow_selects_one_ngram_per_window_based_on_content(
    texts, ngram_size, extra_bytes
):
    concatenated = "".join(texts).encode()
    window_size = ngram_size + extra_bytes
    offsets = offsets_of(np.array([len(text) for text in texts]))
    batches = winnow(
        np.frombuffer(concatenated, np.uint8),
        offsets,
        window_size,
        ngram_size,
        windows_at_once=23,
    )
    runs = [run for batch in batches for run in zip(*batch)]
    assert all(
        offsets[text_index] <= run_start < offsets[text_index + 1]
        for run_start, _, _, text_index in runs
    )
    ngram_offsets = [
        (pos, ngram_pos - pos)
        for run_start, n, ngram_pos, _ in runs
        for pos in range(run_start, run_start + n)
    ]
    window_starts = [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window_size + 1)
    ]
    assert [pos for pos, _ in ngram_offsets] == window_starts
    content_offset_pairs = {
        (concatenated[pos : pos + window_size], offset) for pos, offset in ngram_offsets
    }
    assert len(content_offset_pairs) == len(dict(content_offset_pairs))
