"""Tests for encoding and decoding, checked against the ``sentencepiece`` library."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from halfstar.llm.backtracking import BacktrackingEncoder
from halfstar.llm.piece_model import BYTE, NORMAL, Piece, PieceModel
from halfstar.llm.queries import piece_round_trip
from halfstar.llm.sentence_pieces import decode, encode
from halfstar.llm.tables import PIECE_VOCABULARY, vocabulary_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    sha256,
    collect_column_values,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))


def test_encode_matches_sentencepiece(documents, cluttered, model, library):
    rng = random.Random(0)
    pieces = [piece.text for piece in model.pieces]
    texts = [
        "".join(rng.choices(pieces, k=30)).replace("\u2581", "", 10)
        for _ in range(2000)
    ]
    texts += ["".join(rng.choices(" \u2581-=.a\r\n\t", k=60)) for _ in range(300)]
    texts += [char * n + "x" for char in " -=*" for n in range(70)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_random_text(1, 40_000).replace(" ", ""),
    ]
    actual = collect_column_values(cluttered(documents(texts)), encode("text", model))
    assert actual == library.encode([text or "" for text in texts])


def test_decode_matches_sentencepiece(table, model, library):
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        35,
        259,
        260,
        28705,
        272,
        *(3 + byte for byte in "é漢🙂\u2581".encode()),
    ]
    id_sequences = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(4000)]
    id_sequences += [rng.choices(range(32000), k=20) for _ in range(200)]
    ids_df = table(
        "doc_id long, ids array<int>",
        list(enumerate([*id_sequences, None, [None, -1, 32000]])),
    )
    expected = [
        library.decode_ids(ids) if ids else "" for ids in [*id_sequences, [], [0, 0, 0]]
    ]
    assert collect_column_values(ids_df, decode("ids", model)) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(0, 4), min_size=1
    ),
    st.text("abc", max_size=30),
)
def test_backtracking_matches_naive_bpe_for_any_scores(scores, text):
    pieces = [Piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
    pieces += [Piece(piece, score, NORMAL) for piece, score in scores.items()]
    tokens = list(text)
    while merge_positions := [
        pos for pos in range(len(tokens) - 1) if tokens[pos] + tokens[pos + 1] in scores
    ]:
        pos = max(
            merge_positions, key=lambda pos: scores[tokens[pos] + tokens[pos + 1]]
        )
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    expected = [
        256 + list(scores).index(token) if token in scores else ord(token)
        for token in tokens
    ]
    assert BacktrackingEncoder(PieceModel(pieces, False, b""))(text) == expected


def test_rejects_unsupported_model_type(tmp_path):
    # A synthetic model file with default settings, which imply a unigram model.
    (tmp_path / "other.model").write_bytes(b"\x12\x00\x1a\x00")
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.load(str(tmp_path / "other.model"))


def test_empty_input_returns_no_rows(documents, model):
    assert (
        collect_column_values(documents([]), decode(encode("text", model), model)) == []
    )


def test_piece_round_trip_query_matches_sentencepiece(
    spark, corpus_dir, corpus, library
):
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in zip(corpus, library.encode(list(corpus.values())))
    ]
    assert sorted(map(tuple, piece_round_trip(spark, corpus_dir).collect())) == sorted(
        expected
    )
