"""Exact substring deduplication: remove long passages that recur in a corpus, via a suffix array.

Ranking every byte would shuffle the corpus many times, and most bytes are not part of any repeat.
A winnowing pass therefore first filters out the windows that cannot recur, because their selected
n-gram occurs nowhere else. This prefilter has no false negatives and does not affect the result:
prefix doubling ranks every byte of the remaining candidate spans, and only equal ranks count as a
repeat.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.formulas import unique_column_name
from halfstar.llm.arrays import flatten_bytes, offsets_of
from halfstar.llm.columns import attach, document_key, text_blocks, text_bytes
from halfstar.llm.prefix_doubling import find_repeated_suffixes
from halfstar.llm.winnowing import gram_hashes, winnow
from halfstar.operators.partitioning import get_shuffle_partitions
from halfstar.storage.scratch import IterationCheckpoint, eager_shuffle_cleanup

MIN_REPEAT_BYTES = 200
SEED_BYTES = 50
# Spans that share an n-gram are co-located, in groups of up to roughly this many spans and bytes.
NEIGHBOURS, NEIGHBOUR_BYTES = 1024, 1 << 20
POSITIONS_PER_TASK = 1 << 40
JOIN_BUCKET_SIZE = 2048
WINDOWS_PER_BATCH = 1 << 17


def with_repeat_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    seed_bytes: int = SEED_BYTES,
    name: str = "repeats",
) -> DataFrame:
    """Add an array column ``name`` with the maximal ``[start, end)`` spans of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs at another
    position, in the same document or a different one. All occurrences count, including overlapping
    ones, so no tie-breaking is needed. Substrings never cross document boundaries.

    Null, empty and short texts get no spans. Duplicate rows count as repeats of each other, and a
    null id is treated like any other id. ``seed_bytes`` is the initial prefix length for doubling;
    it affects the cost, not the result. Texts may have any length, and an empty input gives an
    empty result. Other columns pass through, but an existing column ``name`` is replaced.
    """
    texts = docs.select(document_key().alias("key"), text_bytes("text").alias("bytes"))
    step_checkpoint = IterationCheckpoint()
    result_checkpoint = IterationCheckpoint()
    with eager_shuffle_cleanup(docs.sparkSession):
        candidates = step_checkpoint.advance(
            _find_candidate_spans(
                step_checkpoint.advance(_winnow_texts(texts, min_bytes))
            )
        )
        segments = result_checkpoint.advance(_assign_span_positions(texts, candidates))
        runs = find_repeated_suffixes(segments, min_bytes, seed_bytes, step_checkpoint)
        spans = result_checkpoint.advance(_covered_spans(runs, segments, min_bytes))
    return attach(docs, document_key(), spans, name).withColumn(
        name, F.coalesce(name, F.array())
    )


def non_repeated_bytes(text: Column | str, repeats: Column | str) -> Column:
    """Return the bytes of a text outside its ``repeats``. They may begin or end mid-character."""
    return _remove_spans(text, repeats, b"".join)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    mask: Callable[[bytes], bytes] = bytes,
) -> DataFrame:
    """Remove the spans found by ``with_repeat_spans`` from ``text``, keeping all rows and columns.

    A character that a span covers only partially is removed entirely. A null text stays null.
    ``mask`` is applied before removal, only to texts that have spans, and must preserve their byte
    length. Use it to redact content that could no longer be detected once the spans are removed.
    """

    def join_valid_utf8(parts: list[bytes]) -> bytes:
        return "".join(part.decode(errors="ignore") for part in parts).encode()

    spans_col = unique_column_name(docs, "repeats")
    cleaned_text = _remove_spans("text", spans_col, join_valid_utf8, mask).cast(
        "string"
    )
    annotated_df = with_repeat_spans(docs, min_bytes, name=spans_col)
    return annotated_df.withColumn(
        "text", F.when(F.col("text").isNotNull(), cleaned_text)
    ).drop(spans_col)


def _remove_spans(
    text: Column | str,
    spans: Column | str,
    join_parts: Callable[[list[bytes]], bytes],
    mask: Callable[[bytes], bytes] = bytes,
) -> Column:
    def remove_from_text(data: bytes, spans: list[dict]) -> bytes:
        data = mask(data) if spans else data
        bounds = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(data),
        ]
        return join_parts(
            [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for block in text_blocks(texts):
                cleaned = map(
                    remove_from_text, texts[block].to_pylist(), spans[block].to_pylist()
                )
                yield pa.array(cleaned, pa.binary())

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    return remove_spans_udf.asNondeterministic()(text_bytes(text), spans)


def _winnow_texts(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``[owner, gram, start, end]`` for each run of windows that select the same n-gram."""
    gram_size = -(-window_size // 3)

    def select_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["bytes"])
            for selected in winnow(
                data, offsets, window_size, gram_size, WINDOWS_PER_BATCH
            ):
                start = selected.first_window - offsets[selected.text_number]
                yield pa.record_batch(
                    {
                        "owner": batch["owner"].take(selected.text_number),
                        "gram": gram_hashes(data, selected.gram_start, gram_size),
                        "start": pa.array(start, pa.int32()),
                        "end": pa.array(
                            start + selected.n_windows - 1 + window_size, pa.int32()
                        ),
                    }
                )

    # Hashing document keys and n-grams is safe here, since a collision only adds candidates.
    hashed_df = texts.select(F.xxhash64("key").alias("owner"), "bytes")
    return hashed_df.mapInArrow(
        select_fingerprints, "owner long, gram long, start int, end int"
    )


def _find_candidate_spans(fingerprints: DataFrame) -> DataFrame:
    """Return ``[owner, spans]``: the merged windows whose n-gram is selected more than once.

    Each span also has its minimum ``gram``, and the number of times ``n`` that it was selected.
    """
    repeated_grams = (
        fingerprints.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1")
    )
    # Without a separate shuffle, the aggregate would prevent Spark from splitting skewed n-grams.
    candidates = fingerprints.join(repeated_grams.hint("rebalance"), "gram")
    min_gram_aggs = F.min("gram").alias("gram"), F.min_by("n", "gram").alias("n")
    return _merge_spans(candidates, "owner", *min_gram_aggs)


def _merge_spans(spans: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Merge each key's overlapping or adjacent spans into a sorted array, as ``[key, spans]``."""
    window_spec = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn(
            "opens", (F.col("start") > F.coalesce(prev_max_end, F.lit(-1))).cast("int")
        )
        .withColumn(
            "union",
            F.sum("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(key, "union")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs)
    )
    span = F.struct(*merged.drop(key, "union").columns)
    return merged.groupBy(key).agg(F.array_sort(F.collect_list(span)).alias("spans"))


def _assign_span_positions(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract candidate spans and assign global positions, co-locating spans that share an n-gram.

    The columns are ``[key, start, bytes, position]``.
    """

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_position = TaskContext.get().partitionId() * POSITIONS_PER_TASK
        for batch in batches:
            positions = next_position + offsets_of(
                pc.binary_length(batch["bytes"]).to_numpy() + 1
            )
            next_position = positions[-1]
            yield batch.append_column("position", pa.array(positions[:-1]))

    # Longer spans get more salt buckets, so copies of a very large text spread across partitions.
    salt_factor = F.greatest(
        F.expr("end - start") / NEIGHBOUR_BYTES, F.lit(1 / NEIGHBOURS)
    )
    partition_key = F.xxhash64(
        "gram", F.pmod("owner", F.ceil(F.col("n") * salt_factor))
    )
    segments = (
        texts.join(candidates, F.xxhash64("key") == F.col("owner"))
        .selectExpr("key", "owner", "bytes", "inline(spans)")
        .withColumn("bytes", F.expr("substring(bytes, start + 1, end - start)"))
        .select("key", "start", "bytes", partition_key.alias("place"))
        .repartition(get_shuffle_partitions(texts.sparkSession), "place")
        .sortWithinPartitions("place")
        .drop("place")
    )
    return segments.mapInArrow(
        assign_positions, segments.withColumn("position", F.expr("0L")).schema
    )


def _covered_spans(runs: DataFrame, segments: DataFrame, window_size: int) -> DataFrame:
    """Return ``[key, spans]``: each document's byte ranges covered by the windows in ``runs``."""
    last_bucket = f"(position + length(bytes)) DIV {JOIN_BUCKET_SIZE}"
    buckets = (
        f"explode(sequence(position DIV {JOIN_BUCKET_SIZE}, {last_bucket})) AS bucket"
    )
    bucketed_segments = segments.selectExpr(
        "key",
        "start",
        "position AS first",
        "position + length(bytes) AS beyond",
        buckets,
    )
    join_condition = F.expr(
        f"position DIV {JOIN_BUCKET_SIZE} = bucket AND first <= position AND position < beyond"
    )
    spans = runs.join(bucketed_segments, join_condition).selectExpr(
        "key",
        "start + (position - first) AS start",
        f"start + (position - first) + length - 1 + {window_size} AS end",
    )
    return _merge_spans(spans, "key")
