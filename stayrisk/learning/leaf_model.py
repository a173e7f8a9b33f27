"""A boosted tree model stored as a table with one row per leaf, including the leaf's decision path."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayrisk.columns import FEATURES
from stayrisk.functions.numeric import sigmoid
from stayrisk.functions.sql import with_expressions, double_array, literal, quote, total
from stayrisk.operators.matrices import as_matrix
from stayrisk.runtime import collect_bounded
from stayrisk.sources.folders import Folder

MAX_LEAVES = 500_000
MAX_COMPILED_LEAVES = 256


class Branch(NamedTuple):
    """A branch taken when ``(value > cut) == above``. ``fraction`` is its share of the parent's training rows."""

    feature: str
    cut: float
    above: bool
    fraction: float


class Leaf(NamedTuple):
    value: float
    path: tuple[Branch, ...]


@dataclass(frozen=True)
class LeafModel:
    """Predicts log-odds by summing the values of the leaves a row reaches. A null never exceeds a threshold.

    The model reads the array column ``inputs``, which holds the values of :attr:`features` in order.
    """

    leaves: list[Leaf]

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load (leaf_id, leaf_value, tests) rows, skipping leaves with an incomplete split condition."""
        rows = sorted(
            collect_bounded(table, MAX_LEAVES, "leaves"), key=lambda row: row.leaf_id
        )
        return cls(
            [
                Leaf(
                    row.leaf_value, tuple(Branch(*condition) for condition in row.tests)
                )
                for row in rows
                if all(
                    condition is not None and None not in tuple(condition)
                    for condition in row.tests
                )
            ]
        )

    @classmethod
    def from_saved_boosting(cls, folder: Folder, column_names: Sequence[str]) -> Self:
        """Load a saved Spark ML GBT classifier. Its margin is half the log-odds, so leaf values are doubled."""
        weights = {
            tree_id: weight
            for tree_id, _, weight in folder.read_table("treesMetadata").collect()
        }
        node_rows = collect_bounded(
            folder.read_table("data").select("treeID", "nodeData.*"),
            2 * MAX_LEAVES,
            "nodes",
        )
        nodes = {(node.treeID, node.id): node for node in node_rows}

        def iter_leaves(node: Row, path: tuple[Branch, ...]) -> Iterator[Leaf]:
            if node.leftChild < 0:
                yield Leaf(2 * weights[node.treeID] * node.prediction, path)
                return
            feature = column_names[node.split.featureIndex]
            threshold = node.split.leftCategoriesOrThreshold[0]
            for above, child_id in ((False, node.leftChild), (True, node.rightChild)):
                child = nodes[node.treeID, child_id]
                yield from iter_leaves(
                    child,
                    (
                        *path,
                        Branch(
                            feature, threshold, above, child.rawCount / node.rawCount
                        ),
                    ),
                )

        return cls(
            [
                leaf
                for tree_id in sorted(weights)
                for leaf in iter_leaves(nodes[tree_id, 0], ())
            ]
        )

    @property
    def features(self) -> list[str]:
        return sorted({branch.feature for leaf in self.leaves for branch in leaf.path})

    def with_inputs(
        self, df: DataFrame, allowed_columns: Collection[str] = FEATURES.quantitative
    ) -> DataFrame:
        """Assemble ``inputs`` from the feature columns. Features not in ``allowed_columns`` are null."""
        return with_expressions(
            df,
            {
                "inputs": double_array(
                    quote(name) if name in allowed_columns else "NULL"
                    for name in self.features
                )
            },
        )

    def with_encoded_inputs(
        self, encoded_df: DataFrame, column_names: Sequence[str]
    ) -> DataFrame:
        """Assemble ``inputs`` from a ``features`` vector whose entries correspond to ``column_names``."""
        return with_expressions(
            encoded_df,
            {
                "inputs": double_array(
                    f"features[{column_names.index(name)}]" for name in self.features
                )
            },
        )

    def score(
        self, df: DataFrame, max_compiled_leaves: int = MAX_COMPILED_LEAVES
    ) -> DataFrame:
        """Add ``n_leaves``, ``log_odds`` and ``score`` to rows with ``inputs``.

        A small model is compiled to one SQL expression. A large one would take longer to compile than to run, so it
        is evaluated on Arrow batches.
        """
        log_odds_df = (
            self._compiled(df)
            if len(self.leaves) <= max_compiled_leaves
            else self._batched(df)
        )
        return with_expressions(log_odds_df, {"score": sigmoid("log_odds")})

    def matrix_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a NumPy version of :meth:`score` for use in tasks. It scores a (feature, row) matrix with NaN for null."""
        feature_idx = {name: idx for idx, name in enumerate(self.features)}
        splits = {
            (branch.feature, branch.cut) for leaf in self.leaves for branch in leaf.path
        }
        trees = [
            (
                np.array([0, *(leaf.value for leaf in tree)]),
                [[branch[:3] for branch in leaf.path] for leaf in tree],
            )
            for tree in _group_exclusive_leaves(self.leaves)
        ]

        def score(values: np.ndarray) -> np.ndarray:
            masks = {
                (name, threshold, True): values[feature_idx[name]] > threshold
                for name, threshold in splits
            }
            masks |= {
                (name, threshold, False): ~masks[name, threshold, True]
                for name, threshold in splits
            }
            log_odds = np.zeros(values.shape[1])
            for leaf_values, paths in trees:
                leaf_ids = np.zeros(len(log_odds), np.uint8)
                for leaf_id, path in enumerate(paths, 1):
                    leaf_ids += (
                        leaf_id
                        * reduce(np.logical_and, map(masks.get, path)).view(np.uint8)
                        if path
                        else leaf_id
                    )
                log_odds += leaf_values.take(leaf_ids)
            return 1 / (1 + np.exp(-log_odds))

        return score

    def _compiled(self, df: DataFrame) -> DataFrame:
        input_columns = {
            name: f"_input_{idx}" for idx, name in enumerate(self.features)
        }
        unpacked_df = with_expressions(
            df,
            {
                column: f"coalesce(inputs[{idx}], double('-inf'))"
                for idx, column in enumerate(input_columns.values())
            },
        )
        return with_expressions(
            unpacked_df,
            {
                "n_leaves": f"int({_leaf_sum_expression(self.leaves, lambda leaf: 1.0, input_columns)})",
                "log_odds": _leaf_sum_expression(
                    self.leaves, lambda leaf: leaf.value, input_columns
                ),
            },
        ).drop(*input_columns.values())

    def _batched(self, df: DataFrame) -> DataFrame:
        feature_idx = {name: idx for idx, name in enumerate(self.features)}
        leaves = [
            (leaf.value, [(feature_idx[b.feature], b.cut, b.above) for b in leaf.path])
            for leaf in self.leaves
        ]
        conditions = {condition for _, path in leaves for condition in path}

        @F.arrow_udf("n_leaves int, log_odds double")
        def score_batch(inputs: pa.Array) -> pa.Array:
            values = np.ascontiguousarray(as_matrix(inputs).T)
            masks = {
                (idx, threshold, above): (values[idx] > threshold) == above
                for idx, threshold, above in conditions
            }
            n_leaves = np.zeros(len(inputs), np.int32)
            log_odds = np.zeros(len(inputs))
            for value, path in leaves:
                in_leaf = reduce(np.logical_and, map(masks.get, path), True)
                n_leaves += in_leaf
                log_odds += value * in_leaf
            return pa.StructArray.from_arrays(
                [n_leaves, log_odds], ["n_leaves", "log_odds"]
            )

        return (
            df.withColumn("_walked", score_batch("inputs"))
            .select("*", "_walked.*")
            .drop("_walked")
        )


def _group_exclusive_leaves(leaves: Sequence[Leaf]) -> list[list[Leaf]]:
    """Group consecutive, mutually exclusive leaves, with at most 255 per group so that leaf IDs fit in a byte."""
    groups = []
    for leaf in leaves:
        negations = {
            (branch.feature, branch.cut, not branch.above) for branch in leaf.path
        }
        if (
            groups
            and len(groups[-1]) < 255
            and all(any(b[:3] in negations for b in other.path) for other in groups[-1])
        ):
            groups[-1].append(leaf)
        else:
            groups.append([leaf])
    return groups


def _leaf_sum_expression(
    leaves: Sequence[Leaf],
    value_fn: Callable[[Leaf], float],
    input_columns: dict[str, str],
    depth: int = 0,
) -> str:
    """Build nested SQL IFs that sum ``value_fn`` over the leaves reached, evaluating common path prefixes once."""
    terms = []
    leaves_by_split = defaultdict(lambda: ([], []))
    for leaf in leaves:
        if len(leaf.path) == depth:
            terms.append(literal(value_fn(leaf)))
        else:
            branch = leaf.path[depth]
            leaves_by_split[branch.feature, branch.cut][branch.above].append(leaf)
    for (feature, threshold), subtrees in leaves_by_split.items():
        left, right = (
            _leaf_sum_expression(subtree, value_fn, input_columns, depth + 1)
            for subtree in subtrees
        )
        terms.append(
            f"IF({input_columns[feature]} > {literal(threshold)}, {right}, {left})"
        )
    return total(terms)
