"""Distributed gradient-boosted trees for datasets too large for a single task.

Spark ML re-bins the data for every fit, then scans every feature of every row at each tree level. Here all fits reuse
the stored bins, each pass aggregates eight binary features at once, and only the smaller of two sibling nodes is
aggregated (histogram subtraction). Boosters on the same data share passes. Loss, gains and leaf values match Spark ML.
"""

import math
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stayrisk.learning.binning import Bins
from stayrisk.learning.ensemble_files import NODE_SCHEMA, write_metadata
from stayrisk.operators.matrices import as_matrix
from stayrisk.runtime import create_small_dataframe
from stayrisk.sources.folders import Folder

# Boosting rounds between refreshes of the cached margins. In between, each pass adds the newer trees' predictions.
_STORED_EVERY = 20
# Above this many tasks, partial histograms are merged in a shuffle before being collected.
_MAX_COLLECT_TASKS = 64
# Smaller gains are rounding errors.
_MIN_GAIN = 1e-15

# Each internal node's threshold index and each leaf's margin contribution, keyed by node index. The root has
# index 1, and the children of node i are 2i and 2i + 1.
TreeRules = tuple[dict[int, int], dict[int, float]]
# One partition: a unique ID, the labels, the packed bins as a (byte, row) matrix, and each booster's margins.
PartitionData = tuple[int, np.ndarray, np.ndarray, dict[int, np.ndarray]]
# A booster's input to a pass: trees added since margins were cached, seed, subsampling rate, and nodes to aggregate.
HistogramRequest = tuple[list[TreeRules], tuple[int, ...], float, TreeRules]


def _traverse_tree(
    tests: Mapping[int, int],
    leaf_values: Mapping[int, float],
    exceeds: Callable[[int], np.ndarray],
) -> np.ndarray:
    """Return each row's leaf value. ``exceeds`` maps a threshold index to a mask of the rows above that threshold."""
    leaf_indices = dict(
        zip(
            leaf_values,
            np.arange(len(leaf_values), dtype=np.min_scalar_type(len(leaf_values))),
            strict=True,
        )
    )
    for node in sorted(tests, reverse=True):
        left = leaf_indices.pop(2 * node)
        right = leaf_indices.pop(2 * node + 1)
        leaf_indices[node] = left ^ (
            exceeds(tests[node]).view(np.uint8) * (left ^ right)
        )
    return np.array(list(leaf_values.values())).take(leaf_indices[1])


def _exceeds_threshold(packed: np.ndarray, layout: np.ndarray, cut: int) -> np.ndarray:
    byte_offset, mask, max_left_bin = layout[:, cut].tolist()
    return (packed[byte_offset] & mask) > max_left_bin


def _load_partition(
    layout: np.ndarray, rules: Broadcast, blocks: Iterable[Row]
) -> Iterator[PartitionData]:
    if blocks := list(blocks):
        labels = np.frombuffer(b"".join(block.labels for block in blocks), np.uint8)
        packed = (
            np.frombuffer(b"".join(block.packed for block in blocks), np.uint8)
            .reshape(len(labels), -1)
            .T.copy()
        )
        exceeds = partial(_exceeds_threshold, packed, layout)
        zeros = np.zeros(len(labels))
        margins = {
            key: sum((_traverse_tree(*rule, exceeds) for rule in booster_rules), zeros)
            for key, booster_rules in rules.value.items()
        }
        yield blocks[0].number, labels, packed, margins


def _compute_left_sums(
    layout: np.ndarray, part: PartitionData, booster_id: int, request: HistogramRequest
) -> np.ndarray:
    """Aggregate the sampled rows left of each threshold, indexed by node, (count, residual sum), label and threshold.

    An extra final threshold covers all sampled rows. Leaves of ``slots`` hold each node's output index, or -1 to skip it.
    """
    (partition_id, labels, packed, margins), (
        recent_rules,
        seed,
        subsampling_rate,
        slots,
    ) = (part, request)
    exceeds = partial(_exceeds_threshold, packed, layout)
    num_nodes = max(slots[1].values()) + 1
    row_slots = np.broadcast_to(_traverse_tree(*slots, exceeds), len(labels))
    sampled_rows = np.flatnonzero(
        (row_slots >= 0)
        & (
            np.random.default_rng([*seed, partition_id]).random(len(labels))
            < subsampling_rate
        )
    )
    labels, packed = labels[sampled_rows], packed.take(sampled_rows, axis=1)
    margins = sum(
        (
            _traverse_tree(*rule, partial(_exceeds_threshold, packed, layout))
            for rule in recent_rules
        ),
        margins[booster_id][sampled_rows],
    )
    signs = 2.0 * labels - 1
    group_ids = 2 * row_slots[sampled_rows] + labels
    residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
    group_offsets = 256 * group_ids

    sums = np.empty((2, 2 * num_nodes, layout.shape[1] + 1))
    sums[..., -1] = [
        np.bincount(group_ids, weights, 2 * num_nodes) for weights in (None, residuals)
    ]
    goes_left = (np.arange(256, dtype=np.uint8)[:, None] & layout[1]) <= layout[2]
    for byte_offset in np.unique(layout[0]):
        buckets, threshold_indices = group_offsets + packed[
            byte_offset
        ], np.flatnonzero(layout[0] == byte_offset)
        histogram = np.array(
            [
                np.bincount(buckets, weights, 512 * num_nodes)
                for weights in (None, residuals)
            ]
        )
        sums[..., threshold_indices] = (
            histogram.reshape(2, -1, 256) @ goes_left[:, threshold_indices]
        )
    return sums.reshape(2, num_nodes, 2, -1).swapaxes(0, 1)


def _compute_histograms(
    layout: np.ndarray, requests: Mapping[int, HistogramRequest], part: PartitionData
) -> dict[int, np.ndarray]:
    return {
        booster_id: _compute_left_sums(layout, part, booster_id, request)
        for booster_id, request in requests.items()
    }


def _merge_histograms(
    left: Mapping[int, np.ndarray], right: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {booster_id: sums + right[booster_id] for booster_id, sums in left.items()}


@dataclass(frozen=True)
class Tree:
    """A regression tree: sampled row count, weight and weighted residual sum per node; threshold index and gain per split."""

    weight: float
    totals: dict[int, list[float]]
    tests: dict[int, int]
    gains: dict[int, float]

    @property
    def rule(self) -> TreeRules:
        values = {
            node: self.weight * (residual_sum / weight)
            for node, (_, weight, residual_sum) in self.totals.items()
            if weight
        }
        return self.tests, {
            node: values.get(node, 0.0)
            for node in self.totals
            if node not in self.tests
        }


@dataclass(frozen=True)
class BoostingConfig:
    """Settings for growing trees on subsampled rows, splitting by variance reduction over ``columns`` random features per node."""

    bins: Bins
    columns: int
    depth: int
    leaf_rows: int
    leaf_weight: float
    row_share: float
    label_weights: tuple[float, float]
    step: float
    seed: int

    def extend(
        self, trees: list[Tree], total: int
    ) -> Generator[HistogramRequest | None, np.ndarray, None]:
        """Extend ``trees`` to length ``total``. Yields a request per pass, receives its histograms, and yields None when done."""
        recent_rules = []
        for tree_index in range(len(trees), total):
            trees.append(
                (
                    yield from self._grow_tree(
                        tree_index, partial(self._measure, recent_rules, tree_index)
                    )
                )
            )
            recent_rules.append(trees[-1].rule)
        yield None

    def _measure(
        self, recent_rules: list[TreeRules], number: int, slots: TreeRules
    ) -> Generator[HistogramRequest, np.ndarray, np.ndarray]:
        """Request one pass and return, per node, the row count, weight and weighted residual sum left of each threshold."""
        sums = yield recent_rules, (self.seed % 2**64, number, 1), self.row_share, slots
        (counts, residuals), weights = sums.swapaxes(0, 1), np.array(self.label_weights)
        return np.stack(
            [counts.sum(axis=1), weights @ counts, weights @ residuals], axis=1
        )

    def _grow_tree(
        self, number: int, measure: Callable[[TreeRules], Generator]
    ) -> Generator[HistogramRequest, np.ndarray, Tree]:
        rng = np.random.default_rng([self.seed % 2**64, number, 2])
        num_features = len(self.bins.cuts)
        level_sums, (feature_indices, _) = {
            1: (yield from measure(({}, {1: 0})))[0]
        }, self.bins.numbered_cuts()
        tree = Tree(
            self.step if number else 1.0, {1: level_sums[1][:, -1].tolist()}, {}, {}
        )
        for depth in range(1, self.depth + 1):
            smaller_children = []
            for node, sums in level_sums.items():
                gains = self._gains(
                    sums,
                    (rng.permutation(num_features) < self.columns)[feature_indices],
                )
                if gains.max(initial=0) > _MIN_GAIN:
                    tree.tests[node], tree.gains[node] = int(gains.argmax()), float(
                        gains.max()
                    )
                    left = sums[:, gains.argmax()]
                    right = sums[:, -1] - sums[:, gains.argmax()]
                    tree.totals.update(
                        {2 * node: left.tolist(), 2 * node + 1: right.tolist()}
                    )
                    smaller_children.append(2 * node + int(right[0] < left[0]))
            if depth == self.depth or not smaller_children:
                break
            slots = dict.fromkeys(tree.rule[1], -1) | {
                node: slot for slot, node in enumerate(smaller_children)
            }
            child_sums = dict(
                zip(
                    smaller_children,
                    (yield from measure((tree.tests, slots))),
                    strict=True,
                )
            )
            level_sums = child_sums | {
                node ^ 1: level_sums[node // 2] - sums
                for node, sums in child_sums.items()
            }
        if number:
            return tree
        # The first tree fits the signed labels (-1 or +1), which are half the initial residuals.
        totals = {
            node: [count, weight, residual_sum / 2]
            for node, (count, weight, residual_sum) in tree.totals.items()
        }
        return Tree(
            tree.weight,
            totals,
            tree.tests,
            {node: gain / 4 for node, gain in tree.gains.items()},
        )

    def _gains(self, sums: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
        """Return each split's variance reduction, or 0 if it is not a candidate or a child has too few rows or too little weight."""
        child_sums = np.stack([sums[:, :-1], sums[:, -1:] - sums[:, :-1]], axis=1)
        gains = np.zeros(len(is_candidate))
        is_valid = is_candidate & (
            (child_sums[0] >= self.leaf_rows) & (child_sums[1] >= self.leaf_weight)
        ).all(axis=0)
        _, weights, residuals = child_sums[..., is_valid]
        gains[is_valid] = (
            weights.prod(axis=0)
            * (np.subtract(*(residuals / weights)) / sums[1, -1]) ** 2
        )
        return gains


def train_boosters(
    blocks: DataFrame, boosters: Sequence[BoostingConfig], rounds: Sequence[int]
) -> list[list[Tree]]:
    """Train each booster for its number of ``rounds`` on binned ``blocks``. One pass aggregates a tree level for all boosters."""
    layout = boosters[0].bins.layout()
    ensembles = [[] for _ in boosters]
    reduce_depth = max(
        math.ceil(math.log(blocks.rdd.getNumPartitions(), _MAX_COLLECT_TASKS)), 1
    )
    for start_round in range(0, max(rounds), _STORED_EVERY):
        end_rounds = {
            key: min(start_round + _STORED_EVERY, num_rounds)
            for key, num_rounds in enumerate(rounds)
            if num_rounds > start_round
        }
        trainers = {
            key: boosters[key].extend(ensembles[key], end_round)
            for key, end_round in end_rounds.items()
        }
        broadcast_rules = blocks.sparkSession.sparkContext.broadcast(
            {key: [tree.rule for tree in ensembles[key]] for key in trainers}
        )
        partitions_rdd, histograms = blocks.rdd.mapPartitions(
            partial(_load_partition, layout, broadcast_rules)
        ).cache(), dict.fromkeys(trainers)
        try:
            while requests := {
                key: request
                for key, sums in histograms.items()
                if (request := trainers[key].send(sums))
            }:
                histograms = partitions_rdd.map(
                    partial(_compute_histograms, layout, requests)
                ).treeReduce(_merge_histograms, reduce_depth)
        finally:
            partitions_rdd.unpersist()
            broadcast_rules.unpersist()
    return ensembles


def probabilities(
    rules: Broadcast, cuts: tuple[np.ndarray, np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Predict the probability of label 1 for a (feature, row) matrix. The broadcast trees' outputs sum to half the log-odds."""
    feature_indices, thresholds = cuts
    get_feature = cache(
        lambda feature_index: np.ascontiguousarray(matrix[feature_index])
    )
    exceeds = cache(lambda cut: ~(get_feature(feature_indices[cut]) <= thresholds[cut]))
    margins = sum(
        (_traverse_tree(*rule, exceeds) for rule in rules.value),
        np.zeros(matrix.shape[1]),
    )
    return 1 / (1 + np.exp(-2 * margins))


def probability(rules: Broadcast, bins: Bins, features: str) -> Column:
    """Apply :func:`probabilities` to a column of feature vectors."""
    cuts = bins.numbered_cuts()

    @F.arrow_udf("double")
    def predict_probability(vectors: pa.Array) -> pa.Array:
        return pa.array(probabilities(rules, cuts, as_matrix(vectors).T))

    return predict_probability(features)


def save_boosted_model(
    trees: Sequence[Tree], bins: Bins, settings: Mapping[str, str], model_dir: Folder
) -> None:
    """Save the trees in Spark ML's model format. Node impurity (variance) is not tracked, so it is written as NaN."""
    (feature_indices, thresholds), node_rows = (
        array.tolist() for array in bins.numbered_cuts()
    ), []
    for tree_index, tree in enumerate(trees):
        node_ids = {node: node_id for node_id, node in enumerate(sorted(tree.totals))}
        for node, (count, weight, residual_sum) in tree.totals.items():
            node_fields = (
                node_ids[node],
                residual_sum / weight if weight else 0.0,
                math.nan,
                [weight, residual_sum, math.nan],
                round(count),
            )
            split_fields = (-1.0, -1, -1, (-1, [], -1))
            if (cut := tree.tests.get(node)) is not None:
                split_fields = (
                    tree.gains[node],
                    node_ids[2 * node],
                    node_ids[2 * node + 1],
                    (feature_indices[cut], [thresholds[cut]], -1),
                )
            node_rows.append((tree_index, node_fields + split_fields))
    model_dir.write_table(
        "data",
        create_small_dataframe(model_dir.spark, node_rows, NODE_SCHEMA).coalesce(1),
    )
    write_metadata(
        model_dir,
        (
            "classification.GBTClassificationModel",
            "regression.DecisionTreeRegressionModel",
        ),
        [tree.weight for tree in trees],
        len(bins.cuts),
        {"impurity": "variance"},
        settings,
    )
