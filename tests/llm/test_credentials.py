"""Tests for credential detection and redaction. All credentials in this file are fake."""

import random
import re

from halfstar.llm.credentials import credential_spans, redacted
from halfstar.llm.queries import credential_scan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    sha256,
    collect_column_values,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp0/" * 5
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CREDENTIAL_KINDS = ("assign", "access", "hex")


def expected_credential_spans(
    text: str | None, whole: bool = False
) -> list[tuple[str, int, int]]:
    text = text or ""
    matches_by_kind = (
        [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    )
    all_matches = [
        (kind, m) for kind, matches in enumerate(matches_by_kind) for m in matches
    ]
    offsets = [(kind, m.span(0 if whole else m.re.groups)) for kind, m in all_matches]
    spans = sorted((start, kind, end) for kind, (start, end) in offsets)
    return [(CREDENTIAL_KINDS[kind], start, end) for start, kind, end in spans]


def test_strong_spans_match_regex_reference(documents):
    rng = random.Random(0)
    fragments = [
        "token",
        "ToKeN",
        "to\u212aen",
        "ſecret",
        "api_key",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "🙂",
    ]
    fragments += ["AKIA", "MADEUP00", "0123456789ab", "abcde", "\n", "user=me"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token:abcdefg",
        FAKE_ACCESS_KEY_ID[:-1],
        "f" * 23,
        f"{generate_random_text(1, 300_000)} {FAKE_ACCESS_KEY_ID}",
    ]
    actual = collect_column_values(documents(texts), credential_spans("text"))
    assert [
        [span[:3] for span in spans if span.kind in CREDENTIAL_KINDS]
        for spans in actual
    ] == [expected_credential_spans(text) for text in texts]


def test_spans_with_same_start_are_ordered_by_kind(documents):
    texts = [f"token={FAKE_ACCESS_KEY_ID}", "🙂 SECRET: '" + "ab" * 12]
    actual = collect_column_values(documents(texts), credential_spans("text"))
    assert [[span[:3] for span in spans] for spans in actual] == [
        [("assign", 6, 26), ("access", 6, 26)],
        [("assign", 11, 35), ("hex", 11, 35)],
    ]


def test_weak_matches_require_nearby_complementary_match_in_same_scope(documents):
    cases = {
        f"see {FAKE_SECRET_KEY}": [],
        "user=ann host=db.invalid https://docs.invalid": [],
        "pwd=abc and pwd=def": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": ["access", "key"],
        "user=ann\npwd=a!c\nhost=db.invalid:5432": ["user", "password", "host"],
        "postgres://ann:abc@db.invalid/app": ["userinfo", "url"],
        "login: ann password=madeup123": ["user", "assign"],
        "user=ann\n\npwd=abc": [],
        f"[one]\n{FAKE_ACCESS_KEY_ID}\n[two]\n{FAKE_SECRET_KEY}": ["access"],
        "user=ann" + " " * 196 + "pwd=abc": ["user", "password"],
        "user=ann" + " " * 197 + "pwd=abc": [],
        "user=ann " + "long" * 12: [],
    }
    actual = collect_column_values(documents(list(cases)), credential_spans("text"))
    assert [[span.kind for span in spans] for spans in actual] == list(cases.values())
    assert [span.linked for span in actual[3] + actual[8]] == [True, True, False]


def test_redaction_masks_overlapping_spans_once(documents, cluttered):
    texts = [
        "é token=" + "ab" * 15 + " end",
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID,
        "clean",
        None,
        "user=ann pwd=abc",
    ]
    expected = ["é token=* end", "*", "*", "clean", "", "user=* pwd=*"]
    assert (
        collect_column_values(cluttered(documents(texts)), redacted("text", "*"))
        == expected
    )


def test_empty_input_returns_no_rows(documents):
    assert collect_column_values(documents([]), credential_spans("text")) == []


def test_query_includes_key_name_in_assignment_span(spark, documents, tmp_path):
    texts = [
        "🙂 SECRET: '" + "ab" * 12,
        "login: ann password=madeup123",
        "user=token=madeup",
        None,
    ]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = credential_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    base_spans = ["assign:2:35,hex:11:35", "assign:11:29", "assign:5:17", ""]
    assert [row.base_sha256 for row in rows] == list(map(sha256, base_spans))
    expected_spans = [
        base_spans[0],
        f"user:7:10,{base_spans[1]}",
        f"{base_spans[2]},user:5:17",
        "",
    ]
    assert [row.spans for row in rows] == expected_spans


def test_query_matches_regex_reference(spark, corpus_dir, corpus):
    rows = credential_scan(spark, corpus_dir).collect()
    assert len(rows) == len(corpus) and any(row.spans for row in rows)
    for row in rows:
        spans = expected_credential_spans(corpus[row.doc_id], whole=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in CREDENTIAL_KINDS
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))
