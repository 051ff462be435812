"""Test that the classifier queries do not leak held-out labels into training."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm.queries import language_labels, quality_scores
from tests.llm.texts import generate_random_text

# Two synthetic text classes, used as both language labels and quality labels.
TEXTS = [generate_random_text(i, 40, ("abcdefg", "defghij")[i % 2]) for i in range(120)]


@pytest.mark.parametrize(
    ("classify", "fold", "n_folds"), [(quality_scores, 0, 5), (language_labels, 1, 3)]
)
def test_flipping_held_out_labels_does_not_change_scores(
    spark, tmp_path_factory, classify, fold, n_folds
):
    ids = range(len(TEXTS))
    held_out_ids = {
        doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % n_folds == fold
    }

    def run_classifier(flipped_ids: set[int]) -> list:
        input_dir = tmp_path_factory.mktemp("corpus")
        labels = pa.array(
            [doc_id % 2 ^ (doc_id in flipped_ids) for doc_id in ids], pa.int32()
        )
        label_names = labels.cast(pa.string())
        docs = pa.table(
            {"doc_id": ids, "text": TEXTS, "lang": label_names, "source": label_names}
        )
        pq.write_table(docs, input_dir / "documents.parquet")
        pq.write_table(
            pa.table({"doc_id": ids, "quality": labels}), input_dir / "labels.parquet"
        )
        return sorted(classify(spark, str(input_dir)).collect())

    baseline_rows = run_classifier(set())
    assert {row.doc_id for row in baseline_rows if row.held_out} == held_out_ids
    assert max(row.score for row in baseline_rows) > 0.9
    assert run_classifier(held_out_ids) == baseline_rows
