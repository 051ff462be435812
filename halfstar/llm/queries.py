"""Predefined queries over the corpus tables: ``query(spark, data_dir) -> DataFrame``.

Each applies one operator to a whole table. Where the operator's output is large, the query returns
counts and digests instead, which is enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.byte_pairs import BytePairEncoder
from halfstar.llm.credentials import STRONG_KINDS, credential_spans
from halfstar.llm.html_layout import extract_visible_text
from halfstar.llm.language import identify_language, train_language_model
from halfstar.llm.packing import pack_documents
from halfstar.llm.piece_model import PieceModel
from halfstar.llm.projection_forest import nearest_neighbours
from halfstar.llm.quality import score_quality
from halfstar.llm.repeats import non_repeated_bytes, with_repeat_spans
from halfstar.llm.sentence_pieces import round_trip
from halfstar.llm.simhash import near_duplicate_groups
from halfstar.llm.tables import (
    BYTE_PAIR_VOCABULARY,
    PIECE_VOCABULARY,
    read_table,
    vocabulary_path,
)
from halfstar.llm.token_counts import count_tokens

QUERY_STRIDE = 50
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches.

    A strong span covers the full pattern match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", credential_spans("text", with_names=True).alias("found")
    ).select(
        "doc_id",
        *(
            F.array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        F.array_size(F.filter("found", lambda span: span.linked))
        .cast("long")
        .alias("n_linked"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of 200 bytes or more, and hash the remaining bytes."""
    return with_repeat_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        F.expr("bigint(array_size(repeats)) AS n_spans"),
        F.sha2(non_repeated_bytes("text", "repeats"), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = PieceModel.load(vocabulary_path(PIECE_VOCABULARY))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", round_trip("text", model).alias("trip")).selectExpr(
        "doc_id",
        "bigint(array_size(trip.ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(trip.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_visible_text("html").alias("text"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    scores = score_quality(
        read_table(spark, data_dir, "documents"), labels.filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    prediction = identify_language("text", train_language_model(docs.filter(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.rejected"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document chunk."""
    encoder = BytePairEncoder(vocabulary_path(BYTE_PAIR_VOCABULARY))
    return pack_documents(
        read_table(spark, data_dir, "documents"), encoder, with_ids=False
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(docs, vocabulary_path(BYTE_PAIR_VOCABULARY))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
