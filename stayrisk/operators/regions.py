"""Nearest-neighbour search that groups nearby cells into regions, shuffling each query per region instead of per cell.

Tasks traverse a broadcast tree of cell centroids. Queries and points are then cogrouped by region as packed matrices,
and each task emits only the nearest candidates per query and region.
"""

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.operators.cells import ROOT, CellTree, meet
from stayrisk.operators.matrices import (
    as_matrix,
    smallest_k,
    mean_squared_differences,
    pack,
    row_chunks,
    unpack,
)
from stayrisk.runtime import checkpoint, get_partition_count

NO_GAP = -1
HIT_SCHEMA = (
    "id bigint, gap int, point_id bigint, distance double, value double, visit_no int"
)
# Maximum number of elements in the centroid matrix for it to be broadcast.
MAX_CENTROID_ENTRIES = 2**23
REGION_ROWS = 2**17

_QUERY_BATCH_SCHEMA = (
    "id bigint, cell bigint, ids binary, vectors binary, visits binary"
)
_LEAF_SCHEMA = "cell bigint, leaf bigint, ids binary, vectors binary"
_VISITS_PER_BATCH = 2**20
_BATCHES_PER_SHARD = 8


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = values.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(values[order])) + 1
    return (
        (values[indices[0]], indices)
        for indices in np.split(order, starts)
        if len(indices)
    )


class _CellLookup(NamedTuple):
    """Tree lookup by cell index: centroids, ``children`` of split cells, and leaf ``regions`` (-1 for split cells)."""

    centres: np.ndarray
    top: np.ndarray
    children: dict[int, np.ndarray]
    regions: np.ndarray

    def remoteness(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return np.minimum(
            mean_squared_differences(vectors, self.centres[cells]), np.finfo(float).max
        )

    def descend(
        self, vectors: np.ndarray, reach: int, comparisons: Accumulator
    ) -> np.ndarray:
        """Find each vector's nearest leaves by beam search of width ``reach``, sorted by distance and padded with -1."""
        distances = self.remoteness(vectors, self.top)
        cells = np.broadcast_to(self.top, distances.shape)
        fanouts = np.zeros(len(self.centres) + 1, int)
        fanouts[list(self.children)] = list(map(len, self.children.values()))
        comparisons.add(distances.size)
        while True:
            columns, distances = smallest_k(distances, reach)
            cells = np.where(
                distances < np.inf, np.take_along_axis(cells, columns, axis=1), -1
            )
            child_counts = fanouts[cells]
            if not child_counts.any():
                return np.take_along_axis(cells, distances.argsort(axis=1), axis=1)
            comparisons.add(int(child_counts.sum()))
            (rows, positions), starts = (
                child_counts.nonzero(),
                cells.shape[1] + child_counts.cumsum(axis=1) - child_counts,
            )
            padding = ((0, 0), (0, child_counts.sum(axis=1).max()))
            cells = np.pad(cells, padding)
            distances = np.pad(distances, padding, constant_values=np.inf)
            distances[rows, positions] = np.inf
            for parent, indices in _group_indices_by_value(cells[rows, positions]):
                children = self.children[parent]
                slots = rows[indices, None], starts[
                    rows[indices], positions[indices], None
                ] + np.arange(len(children))
                cells[slots], distances[slots] = children, self.remoteness(
                    vectors[rows[indices]], children
                )


def _partition_leaves(
    centroids: np.ndarray, sizes: np.ndarray, leaves: np.ndarray
) -> Iterator[np.ndarray]:
    """Bisect leaves along their principal axis until each partition has one leaf or at most ``REGION_ROWS`` rows."""
    if len(leaves) == 1 or sizes[leaves].sum() <= REGION_ROWS:
        yield leaves
        return
    centred = np.nan_to_num(centroids[leaves], posinf=0, neginf=0)
    centred -= centred.mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    for half in np.array_split(leaves[(centred @ principal_axis).argsort()], 2):
        yield from _partition_leaves(centroids, sizes, half)


def _pack_visits(visits: np.ndarray) -> bytes:
    """Byte-shuffle and compress three rows of small int32 values. The near-constant high bytes compress well together."""
    return zlib.compress(
        visits.ravel().view(np.uint8).reshape(-1, 4).T.tobytes(), level=1
    )


def _unpack_visits(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view(np.int32)
        .reshape(3, -1)
    )


def _pack_leaf(points: pa.Table) -> pa.Table:
    points = points.sort_by("point_id")
    packed = {
        "ids": [np.array(points["point_id"], np.int64).tobytes()],
        "vectors": [pack(as_matrix(points["point"]))],
    }
    return pa.table(
        {"cell": points["region"][:1], "leaf": points["leaf"][:1], **packed}
    )


def _search_region(
    query_batches: pa.Table,
    leaves: pa.Table,
    k: int,
    slack: float,
    comparisons: Accumulator,
) -> pa.Table:
    """Return the k nearest points of each visited leaf per query and missing feature (``gap``).

    Points farther than ``slack`` times the k-th smallest distance across those leaves are pruned.
    """
    query_batches, row_by_leaf = query_batches.to_pydict(), {
        leaf: row for row, leaf in enumerate(leaves["leaf"].to_pylist())
    }
    query_ids = np.frombuffer(b"".join(query_batches["ids"]), np.int64)
    query_vectors = np.vstack(list(map(unpack, query_batches["vectors"])))
    batch_offsets = np.cumsum(
        [0, *(len(packed_ids) // 8 for packed_ids in query_batches["ids"][:-1])]
    )
    visit_queries, visit_leaves, visit_ranks = np.hstack(
        [
            _unpack_visits(visits) + np.int32([[offset], [0], [0]])
            for visits, offset in zip(
                query_batches["visits"], batch_offsets, strict=True
            )
        ]
    )
    # A query has one result slot per missing feature, or a single slot if it is complete. Its slots are contiguous.
    slot_mask = np.column_stack(
        [~np.isnan(query_vectors).any(axis=1), np.isnan(query_vectors)]
    )
    (slot_queries, slot_features), slot_counts = slot_mask.nonzero(), slot_mask.sum(
        axis=1
    )
    slot_features = slot_features + NO_GAP
    slot_ends = slot_counts.cumsum()
    best_distances = np.full((len(slot_queries), k), np.inf)
    hits = []

    # Search the best-ranked leaves first: they tighten the bounds most, so later leaves rarely need sorting.
    for leaf, visit_indices in sorted(
        _group_indices_by_value(visit_leaves),
        key=lambda group: visit_ranks[group[1]].mean(),
    ):
        point_ids = np.frombuffer(leaves["ids"][row_by_leaf[leaf]].as_py(), np.int64)
        point_vectors = unpack(leaves["vectors"][row_by_leaf[leaf]].as_py())
        missing_mask = np.vstack(
            [np.isnan(point_vectors).T, np.zeros(len(point_vectors), bool)]
        )
        comparisons.add(len(visit_indices) * len(point_vectors))
        for chunk in row_chunks(len(visit_indices), len(point_vectors), entries=2**17):
            queries = visit_queries[visit_indices[chunk]]
            distances = mean_squared_differences(query_vectors[queries], point_vectors)
            counts = slot_counts[queries]
            rows = np.arange(len(queries)).repeat(counts)
            slots = np.arange(len(rows)) + (slot_ends[queries] - counts.cumsum())[rows]
            within_bound = (
                distances.min(axis=1)[rows] <= slack * best_distances[slots, -1]
            )
            rows = rows[within_bound]
            slots = slots[within_bound]
            distances = distances[rows]
            if missing_mask.any():
                distances[missing_mask[slot_features[slots]]] = np.inf
            columns, nearest = smallest_k(distances, k)
            best_distances[slots] = np.sort(
                np.hstack([best_distances[slots], nearest]), axis=1
            )[:, :k]
            row, position = np.nonzero(
                (nearest <= slack * best_distances[slots, -1:]) & (nearest < np.inf)
            )
            slot = slots[row]
            point = columns[row, position]
            visit_rank = visit_ranks[visit_indices[chunk]][rows[row]]
            hits.append(
                (
                    slot,
                    nearest[row, position],
                    point_ids[point],
                    point_vectors[point, slot_features[slot]],
                    visit_rank,
                )
            )
        if len(hits) > 64:
            hits = [_merge_and_prune_hits(hits, slack * best_distances[:, -1])]
    slot, distance, point_id, value, visit_rank = _merge_and_prune_hits(
        hits, slack * best_distances[:, -1]
    )
    return pa.table(
        {
            "id": query_ids[slot_queries[slot]],
            "gap": slot_features[slot].astype(np.int32),
            "point_id": point_id,
            "distance": distance,
            "value": pa.array(value, mask=slot_features[slot] == NO_GAP),
            "visit_no": visit_rank,
        }
    )


def _merge_and_prune_hits(
    found: list[tuple[np.ndarray, ...]], bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Concatenate batches of (slot, distance, ...) columns, dropping hits beyond their slot's distance bound."""
    columns = list(map(np.concatenate, zip(*found, strict=True)))
    within_bound = columns[1] <= bounds[columns[0]]
    return tuple(column[within_bound] for column in columns)


class RegionIndex:
    """An index of tree leaves by region, for trees whose centroids total at most ``MAX_CENTROID_ENTRIES`` elements."""

    def __init__(self, tree: CellTree):
        spark = tree.points.sparkSession
        levels = reduce(DataFrame.unionByName, tree.levels)
        cells = (
            levels.select("cell", "child", "size", "is_split", "centre")
            .toArrow()
            .sort_by("child")
        )
        ids = cells["child"].to_numpy()
        centroids = as_matrix(cells["centre"])
        regions = np.full(len(cells), -1)
        leaves = np.flatnonzero(~cells["is_split"].to_numpy())
        for region, region_leaves in enumerate(
            _partition_leaves(centroids, cells["size"].to_numpy(), leaves)
        ):
            regions[region_leaves] = region
        children_by_parent_id = dict(_group_indices_by_value(cells["cell"].to_numpy()))
        root_children = children_by_parent_id.pop(ROOT)
        children = {
            ids.searchsorted(parent): indices
            for parent, indices in children_by_parent_id.items()
        }
        self._atlas = spark.sparkContext.broadcast(
            (centroids, root_children, children, regions)
        )
        self._count = int(regions.max()) + 1

        leaf_regions = spark.createDataFrame(
            pa.table({"cell": ids[leaves], "leaf": leaves, "region": regions[leaves]})
        )
        assigned_points = tree.points.join(
            F.broadcast(leaf_regions), "cell"
        ).repartition(get_partition_count(spark), "leaf")
        self._leaves = checkpoint(
            assigned_points.groupBy("leaf").applyInArrow(_pack_leaf, _LEAF_SCHEMA)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        reach: int,
        slack: float,
        comparisons: Accumulator,
    ) -> DataFrame:
        """Return candidate neighbours from each query's ``reach`` nearest leaves.

        The result includes each leaf's top k hits that are within ``slack`` times the k-th smallest distance.
        """
        broadcast_lookup = self._atlas

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = _CellLookup(*broadcast_lookup.value)
            estimated_width = len(lookup.top) + reach * math.ceil(
                len(lookup.centres) / len(lookup.top)
            )
            for batch in (
                input_batch[rows]
                for input_batch in batches
                for rows in row_chunks(len(input_batch), reach, _VISITS_PER_BATCH)
            ):
                ids = np.array(batch["id"], np.int64)
                vectors = as_matrix(batch["vector"])
                visit_chunks = []
                for chunk in row_chunks(
                    len(ids), min(estimated_width, len(lookup.centres)), entries=2**21
                ):
                    leaves = lookup.descend(vectors[chunk], reach, comparisons)
                    row, position = np.nonzero(leaves >= 0)
                    visit_chunks.append(
                        np.int32(
                            [chunk.start + row, leaves[row, position], position + 1]
                        )
                    )
                visits = np.hstack(visit_chunks)
                for region, visit_indices in _group_indices_by_value(
                    lookup.regions[visits[1]]
                ):
                    query_rows, visit_queries = np.unique(
                        visits[0, visit_indices], return_inverse=True
                    )
                    yield pa.record_batch(
                        {
                            "id": ids[query_rows[:1]],
                            "cell": [region],
                            "ids": [ids[query_rows].tobytes()],
                            "vectors": [pack(vectors[query_rows])],
                            "visits": [
                                _pack_visits(
                                    np.int32(
                                        [visit_queries, *visits[1:, visit_indices]]
                                    )
                                )
                            ],
                        }
                    )

        def search_region(query_batches: pa.Table, leaves: pa.Table) -> pa.Table:
            return _search_region(query_batches, leaves, k, slack, comparisons)

        repartitioned = queries.select("id", "vector").repartition(
            get_partition_count(queries.sparkSession), "id"
        )
        query_batches = checkpoint(
            repartitioned.mapInArrow(route_queries, _QUERY_BATCH_SCHEMA)
        )
        return meet(
            query_batches,
            self._leaves,
            self._count,
            search_region,
            HIT_SCHEMA,
            min(self._count + 1, _BATCHES_PER_SHARD),
        )
