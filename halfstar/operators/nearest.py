"""Exact k-nearest-neighbour search over low-dimensional vectors, by cosine similarity.

Points are sorted along a Z-order curve, which preserves locality, and split into blocks. Searching
a point's own block gives initial candidates and a radius that bounds its true neighbours. The query
then traverses a tree of block bounding boxes, one join per level, and searches every other block
that intersects that radius. In low dimensions, few blocks do.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.formulas import sql_array
from halfstar.operators.joins import lookup
from halfstar.operators.partitioning import count_by_key, get_shuffle_partitions
from halfstar.operators.ranking import top_k_per_group, with_global_position
from halfstar.storage.scratch import materialize

CODE_BITS = 60
FAN_OUT = 64


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, k: int = 10, block_size: int = 512
) -> DataFrame:
    """Return the ``k`` nearest neighbours per ``[id, vector]`` as ``[id, pos, neighbour_id, similarity]``.

    A point is never its own neighbour. Similarities are rounded to nine decimals, and ties are
    broken by the smaller id. A zero vector has similarity 0.
    """
    if not 1 <= dimensions <= CODE_BITS:
        raise ValueError(
            f"Vectors must have 1 to {CODE_BITS} dimensions, not {dimensions}"
        )
    axes = range(dimensions)
    norm_sql = "sqrt(" + " + ".join(f"vector[{i}] * vector[{i}]" for i in axes) + ")"
    unit_sql = sql_array(
        f"rint(coalesce(try_divide(vector[{i}], {norm_sql}), 0) * 1e13) / 1e13"
        for i in axes
    )
    normalized = materialize(points.selectExpr("id", f"{unit_sql} AS unit"))

    # Points with the same unit vector share one query, and only the first k + 1 by id can be
    # neighbours. Each query fetches k + 1 results because it also matches the point itself.
    candidates = top_k_per_group(normalized, ["unit"], ["id"], k + 1).selectExpr(
        "*", f"{_z_order_sql(dimensions)} AS code"
    )
    blocks = with_global_position(materialize(candidates), ["code", "id"]).selectExpr(
        "id", "unit", "pos = 1 AS searches", f"(position - 1) div {block_size} AS block"
    )
    queries = blocks.filter("searches").drop("searches")
    local_matches = materialize(
        _search_blocks(queries.withColumn("share", F.lit(0)), blocks, k + 1)
    )
    min_similarity = F.when(F.count("*") > k, F.min("similarity")).otherwise(-1)
    radii = local_matches.groupBy("id").agg(
        (2 - 2 * min_similarity + 1e-8).alias("sq_radius")
    )
    probes = _find_candidate_blocks(
        queries.join(radii, "id"), blocks, dimensions, block_size
    )

    nearest_first = [F.desc("similarity"), "neighbour_id"]
    matches = top_k_per_group(
        local_matches.union(_search_blocks(probes, blocks, k + 1)),
        ["id"],
        nearest_first,
        k + 1,
    )
    neighbour_lists = matches.groupBy("id").agg(
        F.expr("collect_list(struct(neighbour_id, similarity)) AS list")
    )
    lists_by_unit = materialize(
        neighbour_lists.join(queries, "id").select("unit", "list")
    )
    neighbours = lookup(normalized, lists_by_unit, "unit").selectExpr(
        "id", "inline(list)"
    )
    nearest = top_k_per_group(
        neighbours.filter("id != neighbour_id"), ["id"], nearest_first, k
    )
    return nearest.select("id", "pos", "neighbour_id", "similarity")


def _z_order_sql(dimensions: int) -> str:
    """Return SQL for the Z-order (Morton) code of the grid cell that contains ``unit``."""
    bits_per_axis = CODE_BITS // dimensions
    cells = [
        f"floor((unit[{i}] + 1) / 2.001D * {1 << bits_per_axis})"
        for i in range(dimensions)
    ]
    return " | ".join(
        f"shiftleft(shiftright({cell}, {bit}) & 1, {bit * dimensions + i})"
        for bit in range(bits_per_axis)
        for i, cell in enumerate(cells)
    )


def _find_candidate_blocks(
    queries: DataFrame, blocks: DataFrame, dimensions: int, block_size: int
) -> DataFrame:
    """Return ``[id, unit, block, share]`` for other blocks whose box intersects a query's radius.

    ``share`` is a salt that splits each block's queries into groups of about ``block_size``.
    """
    axes = range(dimensions)
    bbox_aggs = [
        F.expr(f"{sql_array(f'{agg_func}({corner}[{i}])' for i in axes)} AS {corner}")
        for agg_func, corner in (("min", "low"), ("max", "high"))
    ]
    corners = blocks.selectExpr("block", "unit AS low", "unit AS high")
    levels = [materialize(corners.groupBy("block").agg(*bbox_aggs))]
    n_boxes = levels[0].count()
    while n_boxes > FAN_OUT:
        parent = F.expr(f"block div {FAN_OUT} AS block")
        levels.append(materialize(levels[-1].groupBy(parent).agg(*bbox_aggs)))
        n_boxes = -(-n_boxes // FAN_OUT)

    axis_distances = (
        f"greatest(low[{i}] - unit[{i}], unit[{i}] - high[{i}], 0)" for i in axes
    )
    within_radius = (
        " + ".join(f"{distance} * {distance}" for distance in axis_distances)
        + " <= sq_radius"
    )
    probes = materialize(
        queries.selectExpr("id", "unit", "sq_radius", "block AS home", "0L AS block")
    )
    for boxes in reversed(levels):
        children = boxes.groupBy(F.expr(f"block div {FAN_OUT} AS parent")).agg(
            F.expr("collect_list(struct(block, low, high)) AS children")
        )
        expanded = lookup(
            probes.withColumnRenamed("block", "parent"), children, "parent"
        )
        expanded = expanded.selectExpr(
            "id", "unit", "sq_radius", "home", "inline(children)"
        )
        probes = materialize(expanded.filter(within_radius).drop("low", "high"))

    cross_block_probes = probes.filter("block != home")
    probe_counts = count_by_key(cross_block_probes, "block")
    salt = F.pmod(F.hash("id"), F.ceil(F.col("n") / block_size)).alias("share")
    return lookup(
        cross_block_probes, probe_counts, "block", counts=probe_counts
    ).select("id", "unit", "block", salt)


def _search_blocks(probes: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest points in each probed block as ``[id, neighbour_id, similarity]``."""

    def compute_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(batch["visitors"], batch["residents"]):
                (query_ids, query_vectors), (candidate_ids, candidate_vectors) = (
                    _unpack_points(queries),
                    _unpack_points(candidates),
                )
                similarities = np.einsum(
                    "id,jd->ij", query_vectors, candidate_vectors
                ).round(9)
                top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :k]
                yield pa.record_batch(
                    {
                        "id": np.repeat(query_ids, top_indices.shape[1]),
                        "neighbour_id": candidate_ids[top_indices].ravel(),
                        "similarity": np.take_along_axis(
                            similarities, top_indices, axis=1
                        ).ravel(),
                    }
                )

    sorted_points = F.array_sort(F.collect_list(F.struct("id", "unit")))
    return (
        probes.groupBy("block", "share")
        .agg(sorted_points.alias("visitors"))
        .join(blocks.groupBy("block").agg(sorted_points.alias("residents")), "block")
        .repartition(get_shuffle_partitions(probes.sparkSession), "block", "share")
        .mapInArrow(compute_top_k, "id long, neighbour_id long, similarity double")
    )


def _unpack_points(points: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = points.values.flatten()
    return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)
