"""Tests that signature collision rates approximate weighted Jaccard similarity."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.llm.weighted_sampling import (
    signature_similarity,
    signature_hex,
    text_signature,
    weighted_signature,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text, collect_column_values


def weighted_jaccard(left: dict, right: dict) -> float:
    weights = [(left.get(term, 0), right.get(term, 0)) for term in left | right]
    return sum(map(min, weights)) / sum(map(max, weights))


def signature_match_rate(left: list, right: list) -> float:
    return sum(a == b for a, b in zip(left, right, strict=True)) / len(left)


def test_collision_rate_approximates_weighted_jaccard(table):
    rng = random.Random(0)
    base = {f"t{n}": rng.expovariate(1) for n in range(1500)}
    weighted_sets = [
        base,
        {term: 4 * weight for term, weight in base.items()},
        {term: weight * rng.uniform(0.5, 1.5) for term, weight in base.items()},
        dict(list(base.items())[:900]),
        base | {"heavy": 1500.0},
        {"elsewhere": 1.0},
    ]
    terms_df = table(
        "doc_id long, terms map<string, double>", list(enumerate(weighted_sets))
    )
    signatures = collect_column_values(
        terms_df, weighted_signature("terms", n_samples=4096)
    )
    for terms, signature in zip(weighted_sets, signatures):
        assert signature_match_rate(signatures[0], signature) == pytest.approx(
            weighted_jaccard(base, terms), abs=0.03
        )


def test_ignores_null_non_positive_and_non_finite_weights(table):
    invalid_weights = {"b": None, "c": 0.0, "d": -1.0, "e": math.nan, "f": math.inf}
    weighted_sets = [
        {"a": 0.5},
        {"a": 0.5} | invalid_weights,
        invalid_weights,
        {},
        None,
    ]
    terms_df = table(
        "doc_id long, terms map<string, double>", list(enumerate(weighted_sets))
    )
    valid_signature, mixed_signature, *empty_signatures = collect_column_values(
        terms_df, weighted_signature("terms", n_samples=8)
    )
    assert valid_signature == mixed_signature != [0] * 8
    assert empty_signatures == [[0] * 8] * 3


def test_text_signature_uses_term_frequencies_without_truncation(documents):
    prefix = generate_random_text(1, 40_000, "abcd")
    texts = [
        f"{prefix} {generate_random_text(2, 30_000, 'abcd')}",
        f"{prefix.upper()} {generate_random_text(3, 20_000)}",
    ]
    weights = [
        {w: 1 + math.log(n) for w, n in Counter(t.lower().split()).items()}
        for t in texts
    ]
    match_rate = signature_match_rate(
        *collect_column_values(documents(texts), text_signature("text", n_samples=2048))
    )
    assert match_rate == pytest.approx(weighted_jaccard(*weights), abs=0.04)


def test_signatures_do_not_depend_on_row_order_or_partitioning(documents, cluttered):
    docs_df = cluttered(documents(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1])).repartition(
        3
    )
    signatures = collect_column_values(docs_df, text_signature("text"))
    assert signatures == signatures[::-1]
    assert signatures[:3] == [[0] * 128] * 3
    assert collect_column_values(documents([]), text_signature("text")) == []


def test_signature_similarity_and_hex_encoding(spark):
    left = F.lit([1, -1, 255, -(2**31)])
    right = F.lit([1, 0, 255, 7])
    row = (
        spark.range(1)
        .select(signature_similarity(left, right), signature_hex(left))
        .first()
    )
    assert tuple(row) == (0.5, "00000001ffffffff000000ff80000000")
