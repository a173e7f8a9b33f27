"""A hierarchical k-means tree of cells in vector space, which provides a join key for nearest-neighbour search.

Oversized cells are split recursively by k-means on a sample of their points, each in its own task. The tree is one
table per level and is never collected to the driver, so the number of cells grows with the data while their size
does not. Vectors may have missing values (NaN).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.randomness import random_below, uniform
from stayrisk.functions.sql import aggregate_by
from stayrisk.operators.matrices import (
    as_matrix,
    as_vectors,
    row_chunks,
    squared_distances,
)
from stayrisk.policy import SEED
from stayrisk.runtime import checkpoint, create_small_dataframe, get_partition_count

ROOT = 0
MAX_CHILDREN = 1024
# A cell is split when it exceeds this multiple of the target number of points.
MAX_SKEW_FACTOR = 4

_SAMPLE_ROWS_PER_CHILD = 24
_KMEANS_ITERATIONS = 4
_MAX_BROADCAST_CELLS = 1_000_000
_PIVOT_SCHEMA = "cell bigint, pivot array<double>, frame array<double>"
_ASSIGNMENT_SCHEMA = "id bigint, vector array<double>, cell bigint, part bigint"


def _broadcast_if_small(df: DataFrame, cells: int) -> DataFrame:
    """Add a broadcast hint if ``cells`` is small. ``df`` has one narrow row for each of at most ``cells`` cells."""
    return F.broadcast(df) if cells <= _MAX_BROADCAST_CELLS else df


def meet(
    left_df: DataFrame,
    right_df: DataFrame,
    cells: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    shard_rows: int,
) -> DataFrame:
    """Apply ``func`` in a salted cogroup on ``cell``: ``left_df`` (read twice) is sharded, ``right_df`` replicated."""
    shard_counts = _broadcast_if_small(
        aggregate_by(left_df, ["cell"], {"shards": f"ceil(count(*) / {shard_rows})"}),
        cells,
    )

    def group_by_shard(rows: DataFrame, shard_expr: str):
        # Both sides derive from left_df, so re-alias the columns: a cogroup needs them to be distinct attributes.
        aliased_columns = (f"{name} AS {name}" for name in rows.columns)
        salted = rows.join(shard_counts, "cell").selectExpr(
            *aliased_columns, f"{shard_expr} AS shard"
        )
        return salted.repartition(
            get_partition_count(rows.sparkSession), "cell", "shard"
        ).groupBy("cell", "shard")

    cogrouped = group_by_shard(
        left_df, random_below("shards", SEED, "shard", "id")
    ).cogroup(group_by_shard(right_df, "explode(sequence(0L, shards - 1))"))
    return cogrouped.applyInArrow(
        lambda left, right: func(left, right) if left and right else pa.table({}),
        schema,
    )


@dataclass(frozen=True)
class CellTree:
    """``points`` holds (cell, point_id, point), and each table in ``levels`` lists the children of the split cells.

    A level's columns are ``cell, child, size, is_split``, the ``centre``, and the bounding box ``low, high``, which
    is unbounded along any axis with missing values. ``cells`` is the total row count of all levels.
    """

    levels: list[DataFrame]
    points: DataFrame
    cells: int

    @classmethod
    def build(
        cls, points: DataFrame, count: int, cell_rows: int, shard_rows: int
    ) -> Self:
        """Build the tree from ``count`` materialized rows of (id, vector)."""
        oversized_cells = create_small_dataframe(
            points.sparkSession, [(ROOT, count)], "cell bigint, size bigint"
        )
        pending_points = points.selectExpr("*", f"{ROOT}L AS cell")
        levels = []
        leaf_dfs = []
        num_cells = 0
        num_to_split = 1
        while num_to_split:
            sample_size_expr = f"{_SAMPLE_ROWS_PER_CHILD} * least(greatest(size / {cell_rows}, 2), {MAX_CHILDREN})"
            sample = pending_points.join(
                _broadcast_if_small(oversized_cells, num_to_split), "cell"
            ).where(
                f"{uniform(SEED, 'cells', 'cell', 'id')} * size < {sample_size_expr}"
            )
            pivots = sample.groupBy("cell").applyInArrow(
                lambda rows: _plan_split(rows, cell_rows), _PIVOT_SCHEMA
            )
            assignments = meet(
                pending_points,
                pivots,
                num_to_split,
                _assign_to_pivots,
                _ASSIGNMENT_SCHEMA,
                shard_rows,
            )
            assigned_points = checkpoint(
                assignments.selectExpr(
                    "id", "vector", "cell", "xxhash64(cell, part) AS child"
                )
            )
            levels.append(
                checkpoint(
                    _measure(assigned_points).withColumn(
                        "is_split", F.col("size") > MAX_SKEW_FACTOR * cell_rows
                    )
                )
            )
            num_children, num_to_split = (
                levels[-1].selectExpr("count(*)", "count_if(is_split)").first()
            )
            oversized_cells = (
                levels[-1].where("is_split").selectExpr("child AS cell", "size")
            )
            num_cells = num_cells + num_children
            assigned_points = assigned_points.selectExpr(
                "id", "vector", "child AS cell"
            )
            pending_points = assigned_points.join(
                _broadcast_if_small(oversized_cells, num_to_split), "cell", "left_semi"
            )
            leaf_dfs.append(
                assigned_points.join(
                    _broadcast_if_small(oversized_cells, num_to_split),
                    "cell",
                    "left_anti",
                )
                if num_to_split
                else assigned_points
            )
        leaf_points = reduce(DataFrame.unionByName, leaf_dfs).selectExpr(
            "cell", "id AS point_id", "vector AS point"
        )
        return cls(levels, leaf_points, num_cells)


def _embed_vectors(vectors: np.ndarray, frame: np.ndarray) -> np.ndarray:
    """Centre the vectors and append missing-value indicators, so vectors missing the same values cluster together.

    ``frame`` holds the origin followed by the scale of the indicators.
    """
    return np.column_stack(
        [np.nan_to_num(vectors - frame[:-1]), frame[-1] * np.isnan(vectors)]
    )


def _nearest(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = row_chunks(len(rows), len(pivots))
    return np.concatenate(
        [squared_distances(rows[chunk], pivots).argmin(axis=1) for chunk in chunks]
    )


def _plan_split(sample: pa.Table, cell_rows: int) -> pa.Table:
    """Compute pivots with k-means, initialized from random rows plus one row per common missing-value pattern."""
    vectors = as_matrix(sample.sort_by("id")["vector"])
    origin = np.ma.median(np.ma.masked_invalid(vectors), axis=0).filled(0)
    frame = np.append(
        origin,
        3 * np.median(np.linalg.norm(np.nan_to_num(vectors - origin), axis=1)) or 1,
    )
    embedded = _embed_vectors(vectors, frame)
    target_children = min(
        math.ceil(sample["size"][0].as_py() / cell_rows), MAX_CHILDREN
    )
    missing_patterns = np.packbits(np.isnan(vectors), axis=1)
    _, first_indices, pattern_counts = np.unique(
        missing_patterns, axis=0, return_index=True, return_counts=True
    )
    common_pattern_indices = first_indices[pattern_counts >= _SAMPLE_ROWS_PER_CHILD / 4]
    pivots = embedded[
        np.union1d(
            np.random.default_rng(SEED).permutation(len(embedded))[:target_children],
            common_pattern_indices,
        )
    ]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels, cluster_sizes = np.unique(
            _nearest(embedded, pivots), return_inverse=True, return_counts=True
        )
        pivots = (
            np.column_stack([np.bincount(labels, column) for column in embedded.T])
            / cluster_sizes[:, None]
        )
    return pa.table(
        {
            "cell": np.full(len(pivots), sample["cell"][0].as_py()),
            "pivot": as_vectors(pivots),
            "frame": as_vectors(np.tile(frame, (len(pivots), 1))),
        }
    )


def _assign_to_pivots(points: pa.Table, plan: pa.Table) -> pa.Table:
    """Assign each point to its nearest pivot. With one distinct pivot, split the points in half so cells still shrink."""
    pivots = np.unique(as_matrix(plan["pivot"]), axis=0)
    embedded = _embed_vectors(as_matrix(points["vector"]), as_matrix(plan["frame"])[0])
    labels = (
        _nearest(embedded, pivots)
        if len(pivots) > 1
        else np.argsort(np.argsort(points["id"])) % 2
    )
    return points.select(["id", "vector", "cell"]).append_column(
        "part", pa.array(labels)
    )


def _measure(assigned_points: DataFrame) -> DataFrame:
    """Compute each child cell's size, centre and bounding box.

    The centre is null on any axis where at least half of the values are missing.
    """
    coordinates = assigned_points.selectExpr(
        "cell", "child", "posexplode(vector) AS (axis, x)"
    )
    axis_stats = aggregate_by(
        coordinates,
        ["cell", "child", "axis"],
        {
            "size": "count(*)",
            "centre": "IF(2 * count(x) > count(*), avg(x), NULL)",
            "low": "IF(count(x) = count(*), min(x), double('-inf'))",
            "high": "IF(count(x) = count(*), max(x), double('inf'))",
        },
    )
    axes_agg = {"axes": "sort_array(collect_list(struct(axis, centre, low, high)))"}
    return aggregate_by(axis_stats, ["cell", "child", "size"], axes_agg).select(
        "cell", "child", "size", "axes.centre", "axes.low", "axes.high"
    )
