"""Nearest-neighbour search implemented as a join on the cells of a tree index.

Points and queries are rows of (id bigint, vector array<double>). Entries may be null, and the distance is the
mean squared difference over the dimensions observed in both vectors. A complete query returns its k nearest
points. A query with missing values returns, for each missing dimension, the k nearest points with a value there.

A query descends the tree level by level and is compared only with the children and points of the cells it visits.
Cell sizes are bounded and each cell's queries are sharded, so task size does not grow with the data. When the
centroids fit in a broadcast, centroid search uses :mod:`stayrisk.operators.regions`, which shuffles far less.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayrisk.functions.randomness import uniform
from stayrisk.functions.sql import with_expressions, literal, aggregate_by
from stayrisk.operators.cells import ROOT, CellTree, meet
from stayrisk.operators.matrices import (
    as_matrix,
    smallest_k,
    mean_squared_differences,
    row_chunks,
)
from stayrisk.operators.ordering import top_per_key
from stayrisk.operators.regions import (
    HIT_SCHEMA,
    MAX_CENTROID_ENTRIES,
    NO_GAP,
    RegionIndex,
)
from stayrisk.policy import SEED
from stayrisk.runtime import checkpoint, materialise, create_small_dataframe

CELL_ROWS = 256
SHARD_ROWS = 4096
# Minimum number of cells that an approximate query probes.
MIN_PROBES = 12
AUDIT_QUERIES = 200

_HAS_OBSERVED_VALUES = "exists(vector, x -> x IS NOT NULL)"
_VISIT_SCHEMA = "id bigint, vector array<double>, radius double, cell bigint, is_split boolean, remoteness double, visit_no int"


def _search_shard(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Find the k nearest points in one shard per query and missing dimension, strictly within the query's radius."""
    points = points.sort_by("point_id")
    query_matrix = as_matrix(queries["vector"])
    point_matrix = as_matrix(points["point"])
    radii = queries["radius"].to_numpy()
    hits = [(*np.empty((3, 0), dtype=np.int64), np.empty(0))]
    for chunk in row_chunks(
        len(query_matrix) if len(point_matrix) else 0, len(point_matrix)
    ):
        distances = mean_squared_differences(query_matrix[chunk], point_matrix)
        top_k = smallest_k(distances, k)
        query_missing = np.isnan(query_matrix[chunk])
        for missing_dim in (NO_GAP, *np.flatnonzero(query_missing.any(axis=0))):
            rows = np.flatnonzero(
                ~query_missing.any(axis=1)
                if missing_dim == NO_GAP
                else query_missing[:, missing_dim]
            )
            columns, nearest = top_k[0][rows], top_k[1][rows]
            if (
                missing_dim != NO_GAP
                and (point_missing := np.isnan(point_matrix[:, missing_dim])).any()
            ):
                columns, nearest = smallest_k(
                    np.where(point_missing, np.inf, distances[rows]), k
                )
            row, position = np.nonzero(nearest < radii[chunk][rows, None])
            hits.append(
                (
                    chunk.start + rows[row],
                    np.full(len(row), missing_dim),
                    columns[row, position],
                    nearest[row, position],
                )
            )
    query_idx, missing_dim, point_idx, distance = map(
        np.concatenate, zip(*hits, strict=True)
    )
    return pa.table(
        {
            "id": queries["id"].take(query_idx),
            "gap": missing_dim.astype(np.int32),
            "point_id": points["point_id"].take(point_idx),
            "distance": distance,
            "value": pa.array(
                point_matrix[point_idx, missing_dim],
                pa.float64(),
                mask=missing_dim == NO_GAP,
            ),
            "visit_no": queries["visit_no"].take(query_idx),
        }
    )


def _centroid_distances(vectors: np.ndarray, children: pa.Table) -> np.ndarray:
    """Compute centroid distances, kept finite with no shared dimensions because the cell's points may share some."""
    return np.nan_to_num(
        mean_squared_differences(vectors, as_matrix(children["centre"]))
    )


def _bounding_box_distances(vectors: np.ndarray, children: pa.Table) -> np.ndarray:
    """Compute a lower bound on the distance to any point in each cell from its bounding box."""
    low = as_matrix(children["low"])
    high = as_matrix(children["high"])
    axis_distances = np.fmax(
        np.fmax(low - vectors[:, None], vectors[:, None] - high), 0
    )
    return np.einsum("qcd,qcd->qc", axis_distances, axis_distances) / (
        ~np.isnan(vectors)
    ).sum(axis=1, keepdims=True)


def _select_nearest_children(
    queries: pa.Table,
    children: pa.Table,
    measure: Callable[[np.ndarray, pa.Table], np.ndarray],
    reach: int,
) -> pa.Table:
    """Select up to ``reach`` nearest children of one cell for each query, strictly within the query's radius."""
    children = children.sort_by("child")
    vectors = as_matrix(queries["vector"])
    radii = queries["radius"]
    matches = []
    for chunk in row_chunks(
        len(vectors), len(children) * vectors.shape[1], entries=2**21
    ):
        distances = measure(vectors[chunk], children)
        order = distances.argsort(axis=1, kind="stable")[:, :reach]
        row, rank = np.nonzero(
            np.take_along_axis(distances, order, axis=1) < radii.to_numpy()[chunk, None]
        )
        matches.append(
            (
                chunk.start + row,
                order[row, rank],
                distances[row, order[row, rank]],
                rank + 1,
            )
        )
    query_idx, child_idx, distances, visit_no = map(
        np.concatenate, zip(*matches, strict=True)
    )
    return pa.table(
        {
            **{
                name: queries[name].take(query_idx)
                for name in ("id", "vector", "radius")
            },
            "cell": children["child"].take(child_idx),
            "is_split": children["is_split"].take(child_idx),
            "remoteness": distances,
            "visit_no": visit_no.astype(np.int32),
        }
    )


class NeighbourIndex:
    """An index of points for repeated k-nearest-neighbour searches.

    Searches read their queries several times and return (id, gap, point_id, distance, value, rank): ``gap`` is
    the missing dimension and ``value`` is the neighbour's value in it, or -1 and null for a complete query.
    The ``comparisons`` accumulator counts distance computations against cells and points.
    """

    def __init__(
        self,
        points: DataFrame,
        k: int,
        cell_rows: int = CELL_ROWS,
        shard_rows: int = SHARD_ROWS,
    ):
        self.k, self._shard_rows = k, shard_rows
        self.comparisons = points.sparkSession.sparkContext.accumulator(0)
        # Keep at most k duplicates of each vector; any more could only tie with the first k.
        self.points = checkpoint(
            top_per_key(points, ["vector"], ["id"], k).select("id", "vector")
        )
        n_points, n_dims = self.points.selectExpr(
            "count(*)", "max(size(vector))"
        ).first()
        self._tree = (
            CellTree.build(self.points, n_points, cell_rows, shard_rows)
            if n_points and n_dims
            else None
        )
        self._regions = (
            RegionIndex(self._tree)
            if self._tree and self._tree.cells * n_dims <= MAX_CENTROID_ENTRIES
            else None
        )

    def exact(self, queries: DataFrame) -> DataFrame:
        """Find the exact neighbours by deriving a radius from the nearest cells, then probing all cells within it."""
        return self._complete(queries, reach=2, doubtful="radius > 0")

    def approximate(
        self, queries: DataFrame, tolerance: float = 1.1, coverage: float = 0.98
    ) -> DataFrame:
        """Find approximate neighbours by probing the cells with the nearest centroids.

        An exhaustive search on a sample of queries estimates how many cells must be probed for a ``coverage``
        fraction of the results to lie within ``tolerance`` times the true k-th Euclidean distance.
        All queries then probe that many cells; those that find too few points fall back to exact search.
        """
        reach = MIN_PROBES
        if self._tree and self._tree.cells > reach:
            sample_df = queries.where(
                f"{uniform(SEED, 'audit', 'id')} * {queries.count()} < {AUDIT_QUERIES}"
            )
            hits_df = checkpoint(
                self._search_nearest(sample_df, self._tree.cells, tolerance**2)
            )
            kth_distances_df = aggregate_by(
                self._best(hits_df), ["id", "gap"], {"farthest": "max(distance)"}
            )
            within_tolerance_df = hits_df.join(kth_distances_df, ["id", "gap"]).where(
                f"distance <= farthest * {literal(tolerance**2)}"
            )
            first_hits_df = top_per_key(
                within_tolerance_df, ["id", "gap"], ["visit_no"], self.k
            )
            reach = max(
                reach,
                first_hits_df.selectExpr(
                    f"ceil(percentile(visit_no, {literal(coverage)}))"
                ).first()[0]
                or 0,
            )
        return self._complete(queries, reach, doubtful="radius = double('inf')")

    def _complete(self, queries: DataFrame, reach: int, doubtful: str) -> DataFrame:
        """Search the nearest cells, then run an exact search for queries that match the ``doubtful`` predicate."""
        initial_hits_df = materialise(self._best(self._search_nearest(queries, reach)))
        hit_stats_df = aggregate_by(
            initial_hits_df,
            ["id"],
            {"farthest": "max(distance)", "answers": "count(*)"},
        )
        expected_hits = f"{self.k} * greatest(1, size(filter(vector, x -> x IS NULL)))"
        unresolved_df = checkpoint(
            with_expressions(
                queries.join(hit_stats_df, "id", "left"),
                {"radius": f"IF(answers = {expected_hits}, farthest, double('inf'))"},
            ).where(doubtful)
        )
        if unresolved_df.isEmpty():
            return initial_hits_df
        extra_hits_df = self._search(unresolved_df, _bounding_box_distances).drop(
            "visit_no"
        )
        return self._best(
            initial_hits_df.drop("rank")
            .unionByName(extra_hits_df)
            .dropDuplicates(["id", "gap", "point_id"])
        )

    def _best(self, hits_df: DataFrame) -> DataFrame:
        return top_per_key(
            hits_df.drop("visit_no"), ["id", "gap"], ["distance", "point_id"], self.k
        )

    def _search_nearest(
        self, queries: DataFrame, reach: int, slack: float = 1.0
    ) -> DataFrame:
        """Search the cells with the nearest centroids. Hits beyond ``slack`` times the k-th distance may be pruned."""
        if self._regions is None:
            return self._search(queries, _centroid_distances, reach)
        return self._regions.search(
            queries.where(_HAS_OBSERVED_VALUES),
            self.k,
            reach,
            max(slack, 1.0),
            self.comparisons,
        )

    def _search(
        self,
        queries: DataFrame,
        measure: Callable[[np.ndarray, pa.Table], np.ndarray],
        reach: int | None = None,
    ) -> DataFrame:
        """Descend into the ``reach`` nearest cells at each level (all by default) and search their points."""
        if self._tree is None:
            return create_small_dataframe(queries.sparkSession, [], HIT_SCHEMA)
        reach = reach or self._tree.cells
        radius_expr = (
            "radius" if "radius" in queries.columns else "double('inf') AS radius"
        )
        valid_queries_df = queries.where(_HAS_OBSERVED_VALUES)
        frontier_df = valid_queries_df.selectExpr(
            "id", "vector", radius_expr, f"{ROOT}L AS cell"
        )
        visits_df = None
        for level in self._tree.levels:
            selected_df = self._meet(
                frontier_df,
                level,
                partial(_select_nearest_children, measure=measure, reach=reach),
                _VISIT_SCHEMA,
            )
            if visits_df is not None:
                candidates_df = selected_df.unionByName(visits_df.where("NOT is_split"))
                selected_df = top_per_key(
                    candidates_df, ["id"], ["remoteness", "cell"], reach, "visit_no"
                )
            visits_df = checkpoint(selected_df)
            frontier_df = visits_df.where("is_split")
        return self._meet(
            visits_df, self._tree.points, partial(_search_shard, k=self.k), HIT_SCHEMA
        )

    def _meet(
        self,
        visits_df: DataFrame,
        cell_contents_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        comparisons = self.comparisons

        def count_and_apply(queries: pa.Table, contents: pa.Table) -> pa.Table:
            comparisons.add(len(queries) * len(contents))
            return func(queries, contents)

        return meet(
            visits_df,
            cell_contents_df,
            self._tree.cells,
            count_and_apply,
            schema,
            self._shard_rows,
        )
