"""Tests for the quality classifier, its text features and its gradient-boosted trees."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.llm.boosted_trees import L2_REGULARIZATION, fit_boosted_trees
from halfstar.llm.quality import STATISTIC_NAMES, score_quality, text_statistics
from halfstar.llm.queries import quality_scores
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text, collect_column_values

LABEL_SCHEMA = "doc_id long, label int"


def test_text_statistics_match_hand_computed_values(documents):
    texts = [
        "go",
        "Go go 12.\nGo go 12.\n\né #",
        None,
        "",
        generate_random_text(1, 250_000),
    ]
    _, short_stats, null_stats, empty_stats, long_stats = collect_column_values(
        documents(texts), text_statistics("text")
    )
    expected = {
        "n_bytes": 25,
        "upper_share": 2 / 25,
        "digit_share": 4 / 25,
        "non_ascii_share": 2 / 25,
        "symbol_share": 1 / 25,
        "n_words": 8,
        "mean_word_length": 2,
        "plain_word_share": 5 / 8,
        "distinct_word_share": 4 / 8,
        "word_entropy": 1.75,
        "stutter_share": 2 / 8,
        "distinct_word_pair_share": 6 / 8,
        "n_lines": 3,
        "finished_line_share": 2 / 3,
        "distinct_line_length_share": 12 / 21,
    }
    actual = dict(zip(STATISTIC_NAMES, short_stats, strict=True))
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert null_stats == empty_stats == [0] * len(STATISTIC_NAMES)
    assert long_stats[STATISTIC_NAMES.index("n_words")] == 250_000


def test_trees_learn_feature_interaction_and_match_per_row_traversal():
    samples = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (np.abs(samples[:, 1]) > 1)).astype(int)
    model = fit_boosted_trees(samples[:5000], labels[:5000])
    scores = model.predict(samples[5000:])
    assert np.mean((scores > 0.5) == labels[5000:]) > 0.97

    for sample, score in zip(samples[5000:5020], scores):
        margin = model.base
        for features, thresholds, leaves in zip(*model[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(0)
    samples = rng.integers(12, size=(900, 3)).astype(float)
    labels = (samples @ [1, -0.7, 0.4] + rng.normal(0, 4, len(samples)) > 4).astype(int)
    model = fit_boosted_trees(samples, labels, n_trees=4, depth=3, rate=0.5)
    margins = np.full(len(samples), model.base)

    def grow_tree(node_mask: np.ndarray, depth: int, probs: np.ndarray) -> None:
        def compute_leaf_weight(mask: np.ndarray) -> float:
            return (labels - probs)[mask].sum() / (
                (probs - probs**2)[mask].sum() + L2_REGULARIZATION
            )

        def score_split(child_masks: tuple) -> float:
            return sum(
                compute_leaf_weight(mask) * (labels - probs)[mask].sum()
                for mask in child_masks
            )

        if not depth:
            margins[node_mask] += 0.5 * compute_leaf_weight(node_mask)
            return
        splits = [
            (node_mask & (x <= threshold), node_mask & (x > threshold))
            for x in samples.T
            for threshold in range(12)
        ]
        for child_mask in max(splits, key=score_split):
            grow_tree(child_mask, depth - 1, probs)

    for _ in range(4):
        grow_tree(np.ones(len(samples), bool), 3, 1 / (1 + np.exp(-margins)))
    assert model.predict(samples) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_edge_case_rows_are_scored_by_text_only(documents, table, cluttered):
    # The uppercase texts are synthetic examples of low-quality documents.
    rows = [
        (
            n,
            (
                generate_random_text(n, 30)
                if n % 2
                else generate_random_text(n, 30).upper() + "!!!"
            ),
        )
        for n in range(100)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 200), (None, rows[1][1]), rows[0]]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (81, None),
        (82, 7),
        (None, 1),
        (999, 0),
    ]
    scored_rows = score_quality(
        cluttered(documents(rows)), table(LABEL_SCHEMA, labels), 60
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 < score < 1 for score in scores.values()
    )
    assert all((scores[n] > 0.5) == n % 2 for n in range(100))
    assert scores[None] == scores[1] and scores[200] == scores[201]


def test_score_defaults_to_one_half_without_labels(documents, table):
    assert score_quality(documents(["a"]), table(LABEL_SCHEMA, [])).first().score == 0.5
    assert score_quality(documents([]), table(LABEL_SCHEMA, [(1, 1)])).isEmpty()


def test_quality_scores_query_meets_per_class_holdout_accuracy(spark, corpus_dir):
    label_columns = pq.read_table(f"{corpus_dir}/labels.parquet").to_pydict()
    labels = dict(zip(label_columns["doc_id"], label_columns["quality"]))
    rows = quality_scores(spark, corpus_dir).filter("held_out").collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [r.predicted == label for r in rows if labels.get(r.doc_id) == label]
            )
            >= 0.8
        )
