"""Mine hard negatives for contrastive training.

Negatives are most informative when they are similar to the anchor. However, one that scores almost
as high as a true positive is often a false negative (Moreira et al., "NV-Retriever", 2024).
Negatives are therefore selected from a score window below each positive, highest score first.

Vectors are quantised to integers, so scores, ties and window bounds are exact and reproducible
across machines.
"""

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.vectors import most_common_length
from halfstar.llm.window_search import IndexSettings, WindowIndex
from halfstar.operators.ranking import top_k_per_group
from halfstar.session import create_small_dataframe
from halfstar.storage.scratch import materialize

TRIPLES_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)
# Inner products of vectors with a squared norm below this limit cannot overflow a long.
MAX_SQUARED_NORM = 2.0**62


class MiningConfig(NamedTuple):
    """Positive and negative counts, and the window bounds as fractions of the positive's score.

    Each vector component ``x`` is quantised to ``floor(scale * x)``.
    """

    n_positives: int = 5
    n_negatives: int = 10
    lowest: float = 0.3
    highest: float = 0.9
    scale: float = 256


def mine_hard_negatives(
    vectors_df: DataFrame,
    anchors_df: DataFrame,
    config: MiningConfig = MiningConfig(),
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Mine (anchor, positive, negative) triples using exact search.

    Returns ``[anchor_id, positive_id, rank, negative_id, positive_score, negative_score]``.

    Both inputs need ``vec_id``, ``embedding`` and a ``label`` of the same type; other columns are
    ignored. Rows are ranked by inner product with the anchor, descending, with ties broken by the
    smaller id. An anchor's positives are the top rows with the same label and a different id. Each
    positive's negatives are the top rows with a different label and a score within its window,
    bounds inclusive. There may be fewer of either than requested; a positive with an empty window
    produces no rows.

    Rows are dropped if the id, label or vector is null, or if the vector is empty, has a null or
    non-finite component, differs from the most common dimension, or has a norm large enough to
    overflow the scores. Duplicate rows are deduplicated; rows that share only an id are all kept.
    If either input is empty, the result is empty.
    """
    quantised_df = materialize(_quantise_vectors(vectors_df, config.scale))
    dimension = most_common_length(quantised_df, F.col("vector"))
    if not dimension:
        return create_small_dataframe(vectors_df.sparkSession, [], TRIPLES_SCHEMA)
    has_dimension = F.array_size("vector") == dimension
    # Rows with the same label and vector always tie, so only the lowest few ids can be selected.
    max_duplicates = max(config.n_positives + 1, config.n_negatives)
    candidates_df = top_k_per_group(
        quantised_df.filter(has_dimension),
        ["label", "vector"],
        ["vec_id"],
        max_duplicates,
    ).drop("pos")
    index = WindowIndex.build(materialize(candidates_df), settings)

    query_id = F.monotonically_increasing_id().alias("query")
    queries_df = materialize(
        _quantise_vectors(anchors_df, config.scale)
        .filter(has_dimension)
        .select(query_id, "*")
    )
    unbounded_window = {
        "lows": _singleton_array(-MAX_SQUARED_NORM),
        "highs": _singleton_array(MAX_SQUARED_NORM),
    }
    positives_df = materialize(
        index.search(
            queries_df.withColumns(unbounded_window),
            config.n_positives,
            same_label=True,
        )
        .groupBy("query")
        .agg(
            F.array_sort(F.collect_list(F.struct("pos", "vec_id", "score"))).alias(
                "positives"
            )
        )
        .join(queries_df.hint("merge"), "query")
    )
    lower_bounds = _window_bounds(config.lowest, F.ceil)
    upper_bounds = _window_bounds(config.highest, F.floor)
    windowed_df = positives_df.withColumns(
        {"lows": lower_bounds, "highs": upper_bounds}
    )
    negatives_df = index.search(
        windowed_df.drop("positives"), config.n_negatives, same_label=False
    )

    anchor_positives_df = positives_df.select(
        "query", F.col("vec_id").alias("anchor_id"), "positives"
    )
    return negatives_df.join(anchor_positives_df.hint("merge"), "query").selectExpr(
        "anchor_id",
        "positives[int(window)].vec_id AS positive_id",
        "pos AS rank",
        "vec_id AS negative_id",
        "positives[int(window)].score AS positive_score",
        "score AS negative_score",
    )


def _quantise_vectors(df: DataFrame, scale: float) -> DataFrame:
    """Return distinct valid rows as ``[vec_id, label, vector]``, with hashed labels and quantised vectors."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Evaluates to null or NaN if any component is null or NaN.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    vector = F.transform(scaled, lambda x: F.floor(x).try_cast("int"))
    return (
        df.filter("vec_id IS NOT NULL AND label IS NOT NULL")
        .filter(squared_norm_bound < MAX_SQUARED_NORM)
        .select(F.col("vec_id").cast("long"), F.xxhash64("label"), vector)
        .toDF("vec_id", "label", "vector")
        .distinct()
    )


def _singleton_array(value: float) -> Column:
    return F.array(F.lit(int(value)))


def _window_bounds(fraction: float, round_fn: Callable[[Column], Column]) -> Column:
    """Scale each positive's score by ``fraction``, using decimal arithmetic to keep bounds exact."""
    decimal_fraction = F.lit(Decimal(str(fraction)))
    return F.transform(
        "positives",
        lambda positive: round_fn(positive.score * decimal_fraction).cast("long"),
    )
