"""Test that sequence packing preserves all tokens, respects capacity and wastes little space."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from halfstar.llm.byte_pairs import BytePairEncoder
from halfstar.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from halfstar.llm.queries import packed_pieces
from halfstar.llm.tables import BYTE_PAIR_VOCABULARY, vocabulary_path
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text


@pytest.fixture
def encoder() -> BytePairEncoder:
    return BytePairEncoder(vocabulary_path(BYTE_PAIR_VOCABULARY))


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_PAIR_VOCABULARY))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids([text for _, text in rows])
    ):
        token_ids = [*token_ids, 2]
        end_offsets = list(range(len(token_ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            checksum = zlib.crc32(
                struct.pack(f"<{end - start}I", *token_ids[start:end])
            )
            pieces[doc_id, piece_index, start, end - start, checksum] += 1
    return pieces


def sequence_sizes(pieces: list, capacity: int) -> list[int]:
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


def test_encoder_matches_reference_tokenizer(encoder):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\u00a0\u0085\u2003\u3000\x1cé漢🙂'.1a",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS[1:],
        generate_random_text(1, 20_000),
        " " * 1_100_000 + "x",
    ]
    assert encoder(pa.array(texts)).to_pylist() == reference_token_ids(texts)
    assert encoder(pa.array([""])).to_pylist() == [[]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(vocabulary_path("word_bpe_49k.json"))


def test_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: list[int], target_sequence: int, length: int) -> int:
        counts = Counter(
            gap - length * (i == target_sequence) for i, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    packer, gaps = SumOfSquaresPacker(20), []
    for length in random.Random(0).choices(range(1, 21), k=400):
        costs = {
            i: sum_of_squares(gaps, i, length)
            for i, gap in enumerate(gaps)
            if gap >= length
        }
        sequence_id, offset = packer.place(length)
        if costs:
            assert costs[sequence_id] == min(costs.values())
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_packs_edge_case_rows_and_preserves_token_ids(documents, cluttered, encoder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "again"),
        (50, "again"),
        (51, generate_random_text(1, 9000)),
    ]
    rows += [(60 + n, " a" * n) for n in (14, 15, 16, 31, 32)]
    packed_df = pack_documents(cluttered(documents(rows)), encoder, capacity=16)
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(rows, 16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(map(len, sequences.values())) == sorted(sequence_sizes(pieces, 16))
    assert all(
        sequences[p.sequence_id][p.offset :][: p.length] == p.ids for p in pieces
    )


def test_sharded_packing_is_independent_of_input_partitioning(table):
    lengths = random.Random(0).choices(range(1, 101), k=3000)
    rows = [(doc_id, 0, length, "old") for doc_id, length in enumerate(lengths)]
    pieces_df = table("doc_id long, piece int, length long, offset string", rows)
    plan, repartitioned_plan = (
        sorted(pack_pieces(pieces_df.repartition(n), 100, 5).collect()) for n in (1, 7)
    )
    assert plan == repartitioned_plan
    assert sum(sequence_sizes(plan, 100)) == sum(lengths)


@pytest.mark.parametrize("piece, length, n_shards", [("0", 50, 4), ("id", 100, 1)])
def test_duplicate_ids_and_long_texts_do_not_skew_partitions(
    spark, piece, length, n_shards
):
    pieces_df = spark.range(4000).selectExpr(
        "7L AS doc_id",
        f"int({piece}) AS piece",
        f"{length}L AS length",
        "id AS ids_crc32",
    )
    packed_df = pack_pieces(pieces_df, 100, n_shards, min_tasks=4)
    rows = packed_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert max(Counter(row.task for row in rows).values()) < 0.3 * len(rows)
    assert len(sequence_sizes(rows, 100)) <= 4000 * length // 100 + n_shards


def test_partition_count_scales_with_text_size(documents, encoder, monkeypatch):
    monkeypatch.setattr("halfstar.llm.packing.TASK_BYTES", 2000)
    packed_df = pack_documents(documents([" a" * 3000]), encoder, capacity=16)
    assert len(set(packed_df.selectExpr("spark_partition_id()").collect())) == 3


def test_empty_input_returns_no_rows(documents, encoder):
    assert pack_documents(documents([]), encoder).isEmpty()


def test_query_packs_within_one_percent_of_lower_bound(spark, corpus_dir, corpus):
    pieces = packed_pieces(spark, corpus_dir).collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(
        list(corpus.items()), 1024
    )
    sizes = sequence_sizes(pieces, 1024)
    assert len(sizes) <= 1.01 * math.ceil(sum(sizes) / 1024)
