"""Distributed connected components using iterative graph contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.storage.scratch import IterationCheckpoint, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``[node, label]`` for an edge list ``[node, other]``; a label is a component member.

    In each iteration, every node takes the minimum of itself and its neighbours as its label, and
    nodes with the same label are merged. The first iteration orders nodes by value, which collapses
    stars centred on their smallest node. Each later iteration orders them by a newly seeded hash,
    so even a long chain converges in a logarithmic number of iterations.
    """
    checkpoint = IterationCheckpoint()
    label_history = []
    edges_df = checkpoint.advance(_symmetrize_edges(pairs_df))
    for iteration in count():
        if edges_df.isEmpty():
            break
        min_node = F.min(
            F.least(
                _node_order_key("node", iteration), _node_order_key("other", iteration)
            )
        ).node
        mapping_df = materialize(edges_df.groupBy("node").agg(min_node.alias("label")))
        label_history.append(mapping_df)
        relabelled_df = (
            edges_df.filter("node < other")
            .join(mapping_df, "node")
            .join(mapping_df.toDF("other", "other_label"), "other")
        )
        edges_df = checkpoint.advance(
            _symmetrize_edges(relabelled_df.select("label", "other_label"))
        )

    labels_df = label_history.pop() if label_history else edges_df.toDF("node", "label")
    for mapping_df in reversed(label_history):
        joined_df = mapping_df.join(labels_df.toDF("label", "final"), "label", "left")
        labels_df = joined_df.selectExpr("node", "coalesce(final, label) AS label")
    return labels_df


def _node_order_key(node_col: str, iteration: int) -> Column:
    priority = F.xxhash64(node_col, F.lit(iteration)) if iteration else F.col(node_col)
    return F.struct(priority.alias("turn"), F.col(node_col).alias("node"))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    both_directions = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    return (
        edges_df.toDF("a", "b").filter("a != b").selectExpr(both_directions).distinct()
    )
