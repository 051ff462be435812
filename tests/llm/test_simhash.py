"""Tests for SimHash near-duplicate grouping, checked against all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from halfstar.llm import vantage_trees
from halfstar.llm.components import connected_components
from halfstar.llm.queries import simhash_groups
from halfstar.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from halfstar.llm.vantage_trees import find_close_links
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text, collect_column_values


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def min_node_by_component(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(component): min(component)
        for component in {id(c): c for c in components.values()}.values()
    }
    return {node: min_nodes[id(component)] for node, component in components.items()}


def brute_force_close_pairs(
    ids: list, fingerprints: np.ndarray, max_distance: int
) -> list[tuple]:
    hamming_distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    return [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.triu(hamming_distances <= max_distance, 1))
    ]


def test_fingerprints_match_reference_implementation(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a B c d",
        generate_random_text(1, 80_000),
        "tick tock " * 70_000,
    ]
    actual = collect_column_values(documents(texts), simhash("text"))
    assert [value % 2**64 for value in actual] == list(map(plain_simhash, texts))


@pytest.mark.parametrize(
    "max_distance, worthwhile", [(3, 0.85), (3, 0.0), (1, 0.85), (6, 0.85)]
)
def test_small_shards_preserve_connected_components(
    table, monkeypatch, max_distance, worthwhile
):
    monkeypatch.setattr(vantage_trees, "LEAF_SIZE", 16)
    monkeypatch.setattr(vantage_trees, "WORTHWHILE", worthwhile)
    rng = random.Random(max_distance)

    def flip_bits(value: int, n_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    values = [rng.getrandbits(64) for _ in range(1500)] + [0, 2**63, 2**64 - 1]
    values += [flip_bits(value, max_distance + rng.randrange(2)) for value in values]
    values += [
        flip_bits(values[0], rng.randrange(7), bit_width=20) for _ in range(1200)
    ]
    fingerprints = np.unique(np.array(values, np.uint64))
    node_ids = fingerprints.view(np.int64).tolist()
    edges = find_close_links(
        table("fingerprint long", [(n,) for n in node_ids]), max_distance, 400
    ).collect()
    expected = min_node_by_component(
        node_ids, brute_force_close_pairs(node_ids, fingerprints, max_distance)
    )
    assert min_node_by_component(node_ids, edges) == expected


def test_connected_components_handles_long_chains_and_large_stars(table):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(5000, n) for n in range(1000, 3000)]
        + [(-7, -8)]
    )
    labels = dict(connected_components(table("node long, other long", edges)).collect())
    assert sorted(Counter(labels.values()).values()) == [2, 61, 2001]
    assert all(labels[src] == labels[dst] == labels[labels[src]] for src, dst in edges)


def test_groups_and_deduplicates_edge_case_rows(documents, cluttered):
    text = generate_random_text(1, 3000)
    other_text = generate_random_text(2, 50)
    rows = [
        (5, text),
        (4, text + " more"),
        (None, text.upper()),
        (7, other_text),
        (7, other_text),
        (4, "own"),
    ]
    docs_df = cluttered(documents([*rows, (9, None), (8, " "), (None, "nameless")]))
    groups = Counter(
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(docs_df).collect()
    )
    assert groups == Counter(
        [
            (5, 4),
            (4, 4),
            (None, 4),
            (7, 7),
            (7, 7),
            (4, 4),
            (9, 8),
            (8, 8),
            (None, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], (7, other_text), (4, "own"), (8, " "), (None, "nameless")]
    )


def test_empty_input_returns_no_rows(documents):
    assert near_duplicate_groups(documents([])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, corpus_dir, corpus):
    ids = list(corpus)
    fingerprints = [plain_simhash(text) for text in corpus.values()]
    component_ids = min_node_by_component(
        ids, brute_force_close_pairs(ids, np.array(fingerprints, np.uint64), 3)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]
    assert sorted(map(tuple, simhash_groups(spark, corpus_dir).collect())) == sorted(
        expected
    )
