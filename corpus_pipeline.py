"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is called as ``stage(spark, docs, sf_dir)`` on the full output of the previous stage.
All stages except the last preserve the input columns, including extra columns of any name; those
that modify the text also update ``n_chars``. Every stage processes texts of any length without
truncation, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.byte_pairs import BytePairEncoder
from halfstar.llm.credentials import redacted, starred_out
from halfstar.llm.language import identify_language, train_language_model
from halfstar.llm.packing import pack_documents
from halfstar.llm.repeats import remove_repeats
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.tables import BYTE_PAIR_VOCABULARY, read_table, vocabulary_path
from halfstar.storage.scratch import IterationCheckpoint, temporary_setting

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "4m"


def _get_arrow_batch_size(spark: SparkSession) -> str:
    return spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Decorate a stage to use small Arrow batches, unless the session already configures a size.

    A task holds several off-heap copies of a batch, and Spark's default size is 64 MB. Stages are
    evaluated lazily, so the setting must stay in effect after the call; ``run`` restores it.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(ARROW_BATCH_SETTING, _get_arrow_batch_size(spark))
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_small_arrow_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the input's ``lang`` labels.

    Null texts and texts without letters are dropped. Unlabelled documents are classified by their
    text like any other. If there are no labels to train on, every document containing a letter is
    kept and a warning is logged. Duplicate rows are either all kept or all dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        log.warning(
            "No document has both a label and a letter, so no language is rejected"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(~identify_language("text", model).rejected)


@_with_small_arrow_batches
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping exactly one row with the smallest id per cluster.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


@_with_small_arrow_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicated passages and drop documents that end up blank.

    Null and blank texts are also dropped, as are duplicate rows that reach the minimum passage
    length. Removing a shared template could strip ``password=`` and leave a bare value that no
    later scan can detect, so credentials are masked first in any text that loses a passage.
    """
    deduped_df = remove_repeats(docs, mask=starred_out).filter(
        F.col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", F.char_length("text").cast("long"))


@_with_small_arrow_batches
def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every document. All rows are kept, and null texts become empty."""
    redacted_df = docs.withColumn("text", redacted("text"))
    return redacted_df.withColumn("n_chars", F.char_length("text").cast("long"))


@_with_small_arrow_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields one chunk containing only the EOS token. Duplicate rows are each
    packed.
    """
    return pack_documents(docs, BytePairEncoder(vocabulary_path(BYTE_PAIR_VOCABULARY)))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table, checkpointing after each one."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    with temporary_setting(spark, ARROW_BATCH_SETTING, _get_arrow_batch_size(spark)):
        for _, stage in STAGES:
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
