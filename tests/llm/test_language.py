"""Tests for language identification accuracy, calibration and rejection."""

import base64
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.llm import language
from halfstar.llm.language import LanguageModel, identify_language, train_language_model
from halfstar.llm.queries import language_labels
from halfstar.llm.sampling import bounded_sample, uniform
from tests.llm.texts import generate_random_text, collect_column_values

# Three synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"one": "abcdefg", "three": "cdefgéñ", "two": "bcdefgh"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def model(table, cluttered):
    languages = [*ALPHABETS, "one", "one"] * 80
    rows = [
        (i, generate_random_text(i, 80, ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, *rows[1][1:]),
        (900, None, "one"),
        (901, "123", "none"),
        (902, "x", None),
    ]
    return train_language_model(cluttered(table(LABELLED_SCHEMA, rows)), n_steps=5000)


def test_rejects_texts_without_letters_and_unknown_scripts(documents, model):
    assert model.languages == list(ALPHABETS)
    mixed_text = f"{generate_random_text(1, 2000, ALPHABETS['one'])} {generate_random_text(2, 400_000, ALPHABETS['two'])}"
    texts = [
        None,
        "",
        " 12 + 3! 🙂",
        "совсем другой язык",
        generate_random_text(-1, 30, ALPHABETS["three"]).upper(),
    ]
    *no_letters, unknown_script, uppercase, mixed = collect_column_values(
        documents([*texts, mixed_text]), identify_language("text", model)
    )
    assert no_letters == [("und", 0.0, True)] * 3
    assert unknown_script.rejected and unknown_script.lang in ALPHABETS
    assert (uppercase.lang, uppercase.rejected) == ("three", False)
    assert (mixed.lang, mixed.rejected) == ("two", False)


def test_scores_are_calibrated_on_short_texts(documents, model):
    languages = list(ALPHABETS) * 500
    texts = [
        generate_random_text(5000 + i, 2 ** (i % 7), ALPHABETS[lang])
        for i, lang in enumerate(languages)
    ]
    predictions = collect_column_values(
        documents(texts), identify_language("text", model)
    )
    is_correct = np.array(
        [pred.lang == lang for pred, lang in zip(predictions, languages)]
    )
    is_rejected = np.array([pred.rejected for pred in predictions])
    assert np.mean([pred.score for pred in predictions]) == pytest.approx(
        is_correct.mean(), abs=0.04
    )
    assert is_correct[is_rejected].mean() < 0.7 < 0.9 < is_correct[~is_rejected].mean()


def test_training_does_not_truncate_long_texts_without_spaces(documents, table):
    def make_unspaced_text(seed: int, n_words: int, lang: str) -> str:
        return "".join(generate_random_text(seed, n_words, ALPHABETS[lang]).split())

    rows = [
        (i, "z" * 500 + make_unspaced_text(i, 100_000, lang), lang)
        for i, lang in enumerate(ALPHABETS)
    ]
    model = train_language_model(table(LABELLED_SCHEMA, rows), n_steps=5000)
    docs_df = documents([make_unspaced_text(9, 40, lang) for lang in ALPHABETS])
    predictions = collect_column_values(docs_df, identify_language("text", model))
    assert [pred.lang for pred in predictions if not pred.rejected] == list(ALPHABETS)


def test_single_language_model_rejects_other_scripts_languages_and_noise(
    documents, table
):
    rows = [
        (i, generate_random_text(i, 200, ALPHABETS["one"]), "one") for i in range(40)
    ]
    model = train_language_model(table(LABELLED_SCHEMA, rows), n_steps=100)
    noise = [
        base64.b64encode(random.Random(seed).randbytes(120)).decode()
        for seed in range(20)
    ]
    negatives = [
        "совсем другой язык",
        "これは全く別の言語です",
        generate_random_text(99, 40, "defghij"),
        *noise,
    ]
    texts = [
        *negatives,
        *(generate_random_text(100 + i, 1 + i, ALPHABETS["one"]) for i in range(30)),
    ]
    predictions = collect_column_values(
        documents(texts), identify_language("text", model)
    )
    assert [pred.rejected for pred in predictions] == [True] * len(negatives) + [
        False
    ] * 30


def test_learns_languages_from_full_texts_alone(documents, table):
    rows = [
        (i, generate_random_text(i, 300, ALPHABETS[lang]), lang)
        for i, lang in enumerate([*ALPHABETS] * 40)
    ]
    model = train_language_model(table(LABELLED_SCHEMA, rows), n_steps=0)
    docs_df = documents(
        [generate_random_text(999, 300, alphabet) for alphabet in ALPHABETS.values()]
    )
    predictions = collect_column_values(docs_df, identify_language("text", model))
    assert [pred.lang for pred in predictions] == list(ALPHABETS)


@pytest.mark.parametrize("at_once", [3, 1000])
def test_logits_match_naive_subword_reference(monkeypatch, at_once):
    def hash_to_bucket(subword: str) -> int:
        hash_value = 0
        for character in subword:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
        return (hash_value >> (32 - language.BUCKET_BITS)) + 1

    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", at_once)
    embeddings = np.random.default_rng(0).normal(size=(2, 2**language.BUCKET_BITS + 1))
    embeddings[:, 0] = 0
    model = LanguageModel(
        ["a", "b"], embeddings, np.array([[1, 2], [3, 4]]), embeddings > 0, np.zeros(2)
    )
    texts = ["A rose, a ROSE's 3rd", "Straße漢字 x", "o"]
    for text, *actual in zip(texts, *language._score_texts(pa.array(texts), model)):
        words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        ]
        mean_embedding = np.mean(
            [embeddings[:, hash_to_bucket(ngram)] for ngram in ngrams if ngram != " "],
            axis=0,
        )
        four_gram_buckets = [
            hash_to_bucket(ngram) for ngram in ngrams if len(ngram) == 4
        ]
        expected = (
            model.weights @ mean_embedding,
            len(four_gram_buckets),
            model.cores[:, four_gram_buckets].sum(axis=1),
        )
        assert np.hstack(actual) == pytest.approx(np.hstack(expected), abs=1e-5)


def test_ties_resolve_to_first_language_for_duplicate_rows(documents):
    zeros = np.zeros((2, 2**language.BUCKET_BITS + 1))
    model = LanguageModel(["a", "b"], zeros, np.eye(2), zeros > 0, np.zeros(2))
    duplicates_df = documents([(1, "text")] * 2)
    assert (
        collect_column_values(duplicates_df, identify_language("text", model))
        == [("a", 0.5, True)] * 2
    )


def test_empty_training_set_predicts_undetermined(documents, table):
    model = train_language_model(table(LABELLED_SCHEMA, []))
    assert collect_column_values(
        documents(["text"]), identify_language("text", model)
    ) == [("und", 0.0, True)]
    assert collect_column_values(documents([]), identify_language("text", model)) == []


def test_bounded_sample_respects_limits_and_is_deterministic(spark):
    def sample_ids(n_partitions: int, *size_limit_args) -> list[int]:
        df = spark.range(0, 5000, 1, n_partitions)
        return bounded_sample(df, uniform("id") * 5000, 400, *size_limit_args)[
            "id"
        ].to_pylist()

    row_limited_ids = sample_ids(1)
    assert 340 <= len(row_limited_ids) <= 400
    assert sample_ids(7, F.lit(10), 1005) == row_limited_ids[:100]
    assert (
        sample_ids(3, F.expr(f"if(id = {row_limited_ids[0]}, 9000, 10)"), 1005)
        == row_limited_ids[1:101]
    )


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    columns = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    true_labels = dict(zip(columns["doc_id"], columns["lang"]))
    rows = language_labels(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = Counter(
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    )
    assert outcomes[True] >= 0.97 * outcomes.total()
