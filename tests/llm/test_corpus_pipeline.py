"""Test that the corpus pipeline handles injected bad records and preserves clean documents."""

from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm.tables import BYTE_PAIR_VOCABULARY, SCHEMAS, vocabulary_path
from halfstar.storage.scratch import materialize
from tests.llm.texts import generate_random_text

PASSAGE = generate_random_text(100, 60, "abcde")


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "one"
) -> tuple:
    return doc_id, text, lang, None, len(text or "")


def make_clean_documents() -> list[tuple]:
    alphabets = {"one": "abcde", "two": "vwxyz"}
    return [
        make_document(i, generate_random_text(i, 60, alphabets[lang]), lang)
        for i, lang in enumerate([*alphabets] * 10)
    ]


def test_each_stage_takes_effect_and_preserves_columns(spark, table, cluttered):
    clean_rows = [
        *make_clean_documents(),
        make_document(None, generate_random_text(50, 40, "abcde"), None),
    ]
    long_text = generate_random_text(51, 30_000, "abcde")
    # The injected documents are synthetic, and the credential is fake.
    injected_rows = [
        *(
            make_document(30 + i, text, None)
            for i, text in enumerate([None, "", "42", "другой язык"])
        ),
        make_document(40, long_text),
        make_document(41, long_text + " abc"),
        clean_rows[0],
        make_document(42, f"{generate_random_text(52, 90, 'abcde')}1{PASSAGE}2"),
        make_document(43, f"3{PASSAGE}4{generate_random_text(53, 90, 'abcde')}"),
        make_document(44, PASSAGE),
        make_document(45, f"{generate_random_text(54, 40, 'abcde')} token=madeup123"),
    ]
    docs_df = cluttered(table(SCHEMAS["documents"], clean_rows + injected_rows))
    columns = docs_df.columns
    row_counts = [docs_df.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        row_counts.append(docs_df.count())
        assert docs_df.columns == columns
    assert [before - after for before, after in zip(row_counts, row_counts[1:])] == [
        4,
        2,
        1,
        0,
    ]
    assert {row[:5] for row in docs_df.collect()} == {
        *clean_rows,
        make_document(40, long_text),
        make_document(42, f"{generate_random_text(52, 90, 'abcde')}12"),
        make_document(43, f"34{generate_random_text(53, 90, 'abcde')}"),
        make_document(45, f"{generate_random_text(54, 40, 'abcde')} token=[REDACTED]"),
    }
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    assert packed_df.filter("piece = 0").count() == row_counts[-1]


def test_run_packs_retained_texts_and_masks_secrets_when_prefix_is_removed(
    spark, table, tmp_path
):
    clean_rows = make_clean_documents()
    prefixes = [" password=", " password=", " AKIA", " AKIA"]
    # These credentials are fake. Each follows a duplicated passage that ends with its prefix.
    secrets = ["Xmadeup111", "Ymadeup222", "MADEUP3333333333", "NOTREAL444444444"]
    unique_texts = [
        f"é{generate_random_text(60 + i, 90, 'abcde')}{i}" for i in range(4)
    ]
    injected_rows = [
        make_document(60 + i, f"{unique_texts[i]}{PASSAGE}{prefixes[i]}{secrets[i]}")
        for i in range(4)
    ]
    rows = [*clean_rows, make_document(99, clean_rows[0][1]), *injected_rows]
    table(SCHEMAS["documents"], rows).write.parquet(f"{tmp_path}/documents.parquet")

    session = spark.newSession()
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(session, str(tmp_path)).collect()):
        token_ids_by_doc[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_PAIR_VOCABULARY))
    masked_texts = {60 + i: unique_texts[i] + "*" * len(secrets[i]) for i in range(4)}
    expected = dict(row[:2] for row in clean_rows) | masked_texts
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected
    assert session.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) is None


def test_each_stage_handles_null_text_and_unlabelled_corpus(spark, table):
    docs_df = table(
        SCHEMAS["documents"], [(1, *[None] * 4), make_document(2, "abc", None)]
    )
    ids_by_stage = [
        stage(spark, docs_df, "").toArrow()["doc_id"]
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [sorted(ids.to_pylist()) for ids in ids_by_stage] == [
        [2],
        [1, 2],
        [2],
        [1, 2],
        [1, 2],
    ]


def test_empty_corpus_returns_no_rows(spark, table, tmp_path):
    table(SCHEMAS["documents"], []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
