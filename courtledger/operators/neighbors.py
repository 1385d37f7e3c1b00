"""Exact k-nearest-neighbor search for low-dimensional points.

The space is recursively partitioned at quantiles until every cell is small. A point's neighbors
in its own cell give an upper bound on its search radius, and only cells within that radius are
searched. The splits are stored as DataFrames, and each task holds one cell in memory at a time.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    percentile_approx,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from courtledger.operators.groups import join_back, get_top_n_per_group
from courtledger.workspace import spool

_FANOUT = 4
_ROOT_CELL = 1
_QUERY_BATCH_SIZE = 1024

# Pad the search radius so that floating-point rounding in a square root cannot exclude a cell.
_DISTANCE_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbors(
    points: DataFrame, dimensions: int, count: int, cell_size: int = 1024
) -> DataFrame:
    """Find the `count` nearest other points to each `id` by `vector`, or all if there are fewer.

    Returns `id`, a one-based rank `place`, `neighbor_id` and the Euclidean `distance`.
    """
    # Query each distinct vector once. Only its first `count + 1` duplicates are needed as candidates.
    points, k = spool(points), count + 1
    candidates = get_top_n_per_group(points, ["vector"], ["id"], k, place="copy")
    candidates, splits_by_level = _partition_into_cells(
        candidates, dimensions, max(cell_size, k)
    )
    queries = candidates.filter(col("copy") == 1)

    kth_distance = when(F.count("*") == k, F.max("distance"))
    local_bounds = (
        _search_cells(queries, candidates, k)
        .groupBy("id")
        .agg(kth_distance.alias("found"))
    )
    routed_queries = queries.join(local_bounds, "id").withColumns(
        {
            "cell": lit(_ROOT_CELL).cast("bigint"),
            "radius": coalesce("found", "reach") * _DISTANCE_TOLERANCE_FACTOR,
        }
    )
    for splits in splits_by_level:
        routed_queries = _assign_to_child_cells(routed_queries, splits, col("radius"))
    nearest = _search_cells(routed_queries, candidates, k)
    nearest = get_top_n_per_group(nearest, ["id"], ["distance", "neighbor_id"], k)

    neighbors_by_vector = nearest.join(queries, "id").select(
        "vector", "neighbor_id", "distance"
    )
    neighbors = join_back(points, neighbors_by_vector, ["vector"]).filter(
        col("id") != col("neighbor_id")
    )
    return get_top_n_per_group(
        neighbors, ["id"], ["distance", "neighbor_id"], count
    ).select("id", "place", "neighbor_id", "distance")


def _partition_into_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their assigned `cell`, and the splits at each level.

    The radius `reach` around a point contains either more than `cell_size` points or all points.
    """
    root_cols = {"cell": lit(_ROOT_CELL).cast("bigint"), "reach": lit(float("inf"))}
    points = spool(points.withColumns(root_cols))
    splits_by_level = []
    while not (
        splits := spool(_compute_cell_splits(points, dimensions, cell_size))
    ).isEmpty():
        splits_by_level.append(splits)
        points = spool(_assign_to_child_cells(points, splits, lit(0.0)))
    return points, splits_by_level


def _compute_cell_splits(
    points: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    """Compute each oversized cell's widest `axis`, split points (`cuts`) and `diagonal` length."""
    probabilities = [i / _FANOUT for i in range(1, _FANOUT)]

    def summarize_axis(axis: int) -> Column:
        values = col("vector")[axis]
        quantiles = percentile_approx(values, probabilities, 100)
        return struct(
            (F.max(values) - F.min(values)).alias("width"),
            lit(axis).alias("axis"),
            F.min(values).alias("lowest"),
            array_remove(quantiles, F.max(values)).alias("cuts"),
        )

    widest_axis = array_max("axes")
    # If most points share the maximum value, split at the midpoint so the cell is still divided.
    midpoint = widest_axis["lowest"] + widest_axis["width"] / 2
    split_points = when(
        size(widest_axis["cuts"]) > 0, array_distinct(widest_axis["cuts"])
    )
    squared_diagonal = aggregate(
        "axes.width", lit(0.0), lambda acc, width: acc + width * width
    )
    return (
        points.groupBy("cell")
        .agg(
            F.count("*").alias("size"),
            array(*map(summarize_axis, range(dimensions))).alias("axes"),
        )
        .filter(col("size") > cell_size)
        .select(
            "cell",
            widest_axis["axis"].alias("axis"),
            split_points.otherwise(array(midpoint)).alias("cuts"),
            sqrt(squared_diagonal).alias("diagonal"),
        )
    )


def _assign_to_child_cells(
    points: DataFrame, splits: DataFrame, radius: Column
) -> DataFrame:
    """Assign each point in a split cell to every child cell within `radius` of the point."""
    coordinate = col("vector")[col("axis")]

    def get_child_cell(position: Column) -> Column:
        return col("cell") * _FANOUT + size(
            F.filter("cuts", lambda split: split < position)
        )

    child_cells = sequence(
        get_child_cell(coordinate - radius), get_child_cell(coordinate + radius)
    )
    cells = when(isnull("cuts"), array("cell")).otherwise(child_cells)
    return (
        join_back(points, splits, ["cell"], "left")
        .withColumn("reach", coalesce("diagonal", "reach"))
        .withColumn("cell", explode(cells))
        .select(*points.columns)
    )


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find each query's `k` nearest candidates in every cell it is assigned to."""
    grouped_queries, grouped_candidates = (
        df.select("cell", "id", "vector").toDF("cell", "id", "vector").groupBy("cell")
        for df in (queries, candidates)
    )
    return grouped_queries.cogroup(grouped_candidates).applyInArrow(
        _make_cell_search(k), "id bigint, neighbor_id bigint, distance double"
    )


def _make_cell_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )

    def search_batch(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        axes = zip(to_matrix(queries).T, to_matrix(candidates).T)
        squared_distances = sum(
            np.subtract.outer(query_coords, candidate_coords) ** 2
            for query_coords, candidate_coords in axes
        )
        num_neighbors = min(k, candidates.num_rows)
        nearest_indices = np.argpartition(squared_distances, num_neighbors - 1, axis=1)[
            :, :num_neighbors
        ]
        return pa.table(
            {
                "id": np.repeat(queries["id"].to_numpy(), num_neighbors),
                "neighbor_id": candidates["id"].to_numpy()[nearest_indices].ravel(),
                "distance": np.sqrt(
                    np.take_along_axis(squared_distances, nearest_indices, axis=1)
                ).ravel(),
            }
        )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({})
        return pa.concat_tables(
            search_batch(queries.slice(start, _QUERY_BATCH_SIZE), candidates)
            for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE)
        )

    return search
