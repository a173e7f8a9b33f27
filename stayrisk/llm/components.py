"""Distributed connected components, computed without collecting the graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.arrays import Batches
from stayrisk.llm.corpus import materialize
from stayrisk.operators.joins import salted_lookup

EDGE_SCHEMA = "node long, parent long"


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set that links each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in ``edges``; a root is the smallest node in its component.

    ``edges`` has the columns ``node`` and ``parent``. Each iteration contracts every partition's edges to stars,
    then applies pointer jumping, so the iteration count is logarithmic in the component diameter.
    Edges are partitioned by their larger endpoint, which keeps a huge component's star spread across all tasks.
    """
    while True:
        stars = edges.repartition("node").mapInArrow(
            _contract_edges, f"{EDGE_SCHEMA}, at_home boolean"
        )
        forest = materialize(
            stars.groupBy("node", "parent").agg(F.bool_or("at_home").alias("at_home"))
        )
        if _is_star_forest(forest):
            return forest.select("node", F.col("parent").alias("root"))
        lookup_df = forest.where("at_home").select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        with_grandparents = salted_lookup(forest, lookup_df, "parent", "node")
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _contract_edges(batches: Batches) -> Batches:
    """Contract a partition's edges to stars. ``at_home`` flags the single row emitted by a node's own partition."""
    if partition_batches := list(batches):
        nodes, parents = (
            column.to_numpy()
            for column in pa.Table.from_batches(partition_batches).columns
        )
        leaves, roots = to_star_edges(nodes, parents)
        yield pa.record_batch(
            {"node": leaves, "parent": roots, "at_home": np.isin(leaves, nodes)}
        )


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (end, parents, has_child)"
    )
    return (
        endpoints.groupBy("end")
        .agg(F.expr("sum(parents) + max(has_child) AS roles"))
        .where("roles > 1")
        .count()
        == 0
    )
