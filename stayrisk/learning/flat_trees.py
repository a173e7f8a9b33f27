"""Vectorised scoring of a saved Spark ML forest, with its trees stored as flat arrays.

Spark's own model uses several objects per node, which costs deserialisation in every task and pointer chasing for
every row. In flat arrays a node takes 20 bytes, and a whole batch of rows traverses a tree while it is in CPU cache.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.operators.matrices import as_matrix

# Per node: the split feature (-1 for a leaf), the threshold (positive-class probability for a leaf), and the
# right and left child.
FlatTree = tuple[np.ndarray, np.ndarray, np.ndarray]

# Number of levels to traverse before filtering out rows that have reached a leaf.
_STRIDE = 4


def flatten(nodes: DataFrame) -> list[FlatTree]:
    """Collect a saved forest's node table as flat trees. A leaf's child pointers refer to the leaf itself."""
    table = (
        nodes.selectExpr("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "IF(leftChild < 0, -1, split.featureIndex) AS tested",
            "IF(leftChild < 0, coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0), "
            "split.leftCategoriesOrThreshold[0]) AS value",
            "greatest(rightChild, id) AS above",
            "greatest(leftChild, id) AS below",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    _, ids, split_features, values, right, left = (
        column.to_numpy() for column in table.columns
    )
    return [
        (
            split_features[start:stop],
            values[start:stop],
            np.column_stack([right[start:stop], left[start:stop]]).ravel(),
        )
        for start, stop in pairwise([*np.flatnonzero(ids == 0), len(ids)])
    ]


def _predict_tree(tree: FlatTree, columns: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row of a (feature, row) matrix."""
    (split_features, values, children), n_rows = tree, columns.shape[1]
    offsets = split_features.clip(0).astype(np.intp) * n_rows
    children = children.astype(np.intp)
    flat_inputs = columns.ravel()
    rows = np.arange(n_rows)
    nodes = np.zeros(n_rows, np.intp)
    leaf_ids = np.empty(n_rows, np.intp)
    while len(rows):
        for _ in range(_STRIDE):
            nodes = children[
                2 * nodes + (flat_inputs[offsets[nodes] + rows] <= values[nodes])
            ]
        leaf_ids[rows] = nodes
        active = np.flatnonzero(split_features[nodes] >= 0)
        rows, nodes = rows[active], nodes[active]
    return values[leaf_ids]


def mean_votes(trees: Broadcast, columns: np.ndarray) -> np.ndarray:
    """Average the positive-class probability over the broadcast trees for each row of a (feature, row) matrix."""
    return sum(_predict_tree(tree, columns) for tree in trees.value) / len(trees.value)


def mean_vote(trees: Broadcast, features_col: str) -> Column:
    """Apply :func:`mean_votes` to a column of feature vectors."""

    @F.arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(mean_votes(trees, np.ascontiguousarray(as_matrix(vectors).T)))

    return predict(features_col)
