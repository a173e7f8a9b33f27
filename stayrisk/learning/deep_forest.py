"""Distributed random forest training for datasets too large for a single task.

Spark ML scans all rows for every tree level and shuffles a histogram for every node, even though nearly all nodes
of a deep tree are tiny. Here only the large nodes near the root are split that way. A single shuffle then groups
the rows of each remaining node, and its subtree is built locally within one task.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayrisk.functions.numeric import safe_divide
from stayrisk.functions.sql import with_expressions, literal
from stayrisk.learning.binning import Bins
from stayrisk.learning.ensemble_files import write_metadata
from stayrisk.operators.matrices import sum_over_batches
from stayrisk.runtime import get_partition_count
from stayrisk.sources.folders import Folder

# `place` is the node ID: the root is 1, and the children of node p are 2p and 2p + 1. Leaves have `tested` = -1.
_NODES_SCHEMA = "tree bigint, place bigint, negatives double, positives double, tested bigint, cut double, gain double"
_NODE_ROWS_SCHEMA = (
    "tree bigint, place bigint, labels binary, packed binary, draws binary"
)
# Gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-15

# Maps a node ID to its split: the feature index and the last bin routed to the left child.
Tests = Mapping[int, tuple[int, int]]


def _count_bits(
    packed: np.ndarray, cum_weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return weighted set-bit counts for each bit position and each segment of rows delimited by ``bounds``.

    ``cum_weights`` holds the total sample weight before each row. Each 64-bit word is used as eight one-byte
    counters, so segments are summed in chunks with a total weight below 256 to avoid overflow.
    """
    padded = np.zeros((len(packed), -(-packed.shape[1] // 8) * 8), np.uint8)
    weights = np.diff(cum_weights).astype(np.uint64)
    padded[:, : packed.shape[1]] = packed
    edges = np.union1d(
        bounds,
        cum_weights.searchsorted(
            np.arange(0, cum_weights[-1], 256 - int(weights.max(initial=0)))
        ),
    )
    counters = np.zeros((len(edges), 8, padded.shape[1] // 8), np.uint64)
    for word_idx, word in enumerate(padded.view(np.uint64).T.copy()):
        for bit in range(8):
            lanes = word >> (7 - bit)
            lanes &= 0x0101010101010101
            lanes *= weights
            counters[1:, bit, word_idx] = np.add.reduceat(lanes, edges[:-1])
    chunk_counts = (
        counters.view(np.uint8).swapaxes(1, 2).reshape(len(edges), 8 * padded.shape[1])
    )
    return np.diff(
        chunk_counts.cumsum(axis=0, dtype=np.int32)[edges.searchsorted(bounds)], axis=0
    )


class BinnedBatch(NamedTuple):
    """A batch of rows: labels, packed bin indices, and the same indices unpacked as a (feature, row) matrix."""

    labels: np.ndarray
    packed: np.ndarray
    binned: np.ndarray

    @classmethod
    def of(cls, block: Mapping, bins: Bins) -> Self:
        labels = np.frombuffer(block["labels"], np.uint8)
        packed = np.frombuffer(block["packed"], np.uint8).reshape(len(labels), -1)
        return cls(labels, packed, bins.unpack(packed))

    def by_node(
        self, splits: Tests, row_idx: np.ndarray, node_id: int = 1
    ) -> dict[int, np.ndarray]:
        """Group ``row_idx`` by the pending node each row reaches. Rows that reach a finalised leaf are dropped."""
        if node_id not in splits:
            return {node_id: row_idx}
        feature, last_bin = splits[node_id]
        if feature < 0:
            return {}
        goes_right = self.binned[feature][row_idx] > last_bin
        return self.by_node(splits, row_idx[~goes_right], 2 * node_id) | self.by_node(
            splits, row_idx[goes_right], 2 * node_id + 1
        )


class Level(NamedTuple):
    """Nodes of one tree with their splits and a (label, node) matrix of bootstrap sample ``counts``."""

    places: np.ndarray
    counts: np.ndarray
    tested: np.ndarray
    last_bins: np.ndarray
    left_rows: np.ndarray
    gains: np.ndarray

    def children(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the node IDs and sample counts of the next level."""
        sizes = np.column_stack(
            [self.left_rows, self.counts.sum(axis=0) - self.left_rows]
        )
        return (2 * self.places[self.tested >= 0, None] + [0, 1]).ravel(), sizes[
            self.tested >= 0
        ].ravel()

    def table(self, tree_id: int, bins: Bins) -> pa.Table:
        offsets = np.append(0, (bins.sizes - 1).cumsum())
        thresholds = np.concatenate([*bins.cuts, [0.0]])[
            offsets[self.tested] + self.last_bins
        ]
        return pa.table(
            [
                np.full(len(thresholds), tree_id),
                self.places,
                *self.counts,
                self.tested,
                thresholds,
                self.gains,
            ],
            [field.split()[0] for field in _NODES_SCHEMA.split(",")],
        )


@dataclass(frozen=True)
class ForestConfig:
    """Training settings. Trees use bootstrap samples and split by Gini gain over ``columns`` random features per node."""

    bins: Bins
    columns: int
    depth: int
    leaf_rows: int
    row_share: float
    label_weights: tuple[float, float]
    seed: int

    def random(self, *spawn_key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed % 2**64, spawn_key=spawn_key)
        )

    def draws(self, tree_id: int, block: Mapping) -> np.ndarray:
        """Return the tree's Poisson bootstrap weight for each row of a block."""
        return (
            self.random(tree_id, 0, block["number"])
            .poisson(self.row_share, len(block["labels"]))
            .astype(np.uint8)
        )

    def candidates(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample the candidate split features for each node, as a (candidate, node) matrix."""
        n_features = len(self.bins.cuts)
        if self.columns >= n_features:
            return np.repeat(np.arange(n_features)[:, None], len(node_ids), axis=1)
        random_keys = self.random(tree_id, int(node_ids[0])).random(
            (len(node_ids), n_features)
        )
        return np.sort(
            random_keys.argpartition(self.columns, axis=1)[:, : self.columns]
        ).T.copy()

    def histograms(
        self,
        batch: BinnedBatch,
        sample_weights: np.ndarray,
        row_idx: np.ndarray,
        row_nodes: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Sum sample weights by candidate, node, bin and label. ``row_nodes`` gives the node of each row in ``row_idx``.

        Rows are sorted into one segment per (node, label). Most features are binary and are counted in a single pass.
        """
        segment_ids = 2 * row_nodes + batch.labels.take(row_idx)
        n_segments = 2 * candidates.shape[1]
        row_idx = row_idx.take(
            segment_ids.astype(np.min_scalar_type(n_segments)).argsort(kind="stable")
        )
        bounds = np.append(0, np.bincount(segment_ids, minlength=n_segments).cumsum())
        weights = sample_weights.take(row_idx)
        sizes = self.bins.sizes
        cum_weights = np.append(0, weights.cumsum(dtype=np.int64))
        widths = sizes[candidates]
        is_multi_bin = sizes > 2
        offsets = widths.cumsum().reshape(widths.shape) - widths
        counts = np.empty((widths.sum(), 2))

        candidate, node = np.nonzero(widths <= 2)
        set_bits = _count_bits(
            batch.packed.take(row_idx, axis=0)[:, is_multi_bin.sum() :],
            cum_weights,
            bounds,
        )
        first_bins = offsets[candidate, node]
        bits = ((~is_multi_bin).cumsum() - 1)[candidates[candidate, node]]
        for label in (0, 1):
            ones = set_bits[2 * node + label, bits]
            counts[first_bins + widths[candidate, node] - 1, label] = ones
            counts[first_bins, label] = (
                np.diff(cum_weights[bounds])[2 * node + label] - ones
            )

        node, candidate = np.nonzero(widths.T > 2)
        features = candidates[candidate, node]
        weights = weights.astype(float)
        for feature in np.unique(features):
            pair_idx = np.flatnonzero(features == feature)
            n_bins = sizes[feature]
            selected = slice(None)
            segments = (2 * node[pair_idx, None] + [0, 1]).ravel()
            lengths = bounds[segments + 1] - bounds[segments]
            if len(segments) < n_segments:
                selected = np.arange(lengths.sum()) + (
                    bounds[segments + 1] - lengths.cumsum()
                ).repeat(lengths)
            bin_idx = (n_bins * np.arange(len(segments))).repeat(
                lengths
            ) + batch.binned[feature].take(row_idx[selected])
            sums = np.bincount(
                bin_idx, weights[selected], n_bins * len(segments)
            ).reshape(-1, 2, n_bins)
            counts[
                offsets[candidate[pair_idx], node[pair_idx], None] + np.arange(n_bins)
            ] = sums.swapaxes(1, 2)
        return counts.ravel()

    def _mixing(self, counts: np.ndarray) -> np.ndarray:
        """Return each node's Gini impurity multiplied by its total weight, given (label, node) counts."""
        negative, positive = counts * np.array(self.label_weights)[:, None]
        return 2 * negative * positive / (negative + positive)

    def split(
        self, node_ids: np.ndarray, candidates: np.ndarray, histograms: np.ndarray
    ) -> Level:
        """Find each node's best split, if any, within the gain, leaf size and depth limits. Ties go to the first."""
        sizes = self.bins.sizes[candidates].ravel()
        offsets = np.append(0, sizes.cumsum())
        by_label = histograms.reshape(-1, 2).T
        cum_counts = np.hstack([np.zeros((2, 1)), by_label]).cumsum(axis=1)
        counts = np.diff(cum_counts[:, offsets[: len(node_ids) + 1]])

        bin_idx = np.flatnonzero(by_label[0] + by_label[1])
        pair_idx = np.repeat(np.arange(len(sizes)), sizes)[bin_idx]
        node_idx, cum_rows = pair_idx % len(node_ids), cum_counts[0] + cum_counts[1]
        left_rows = cum_rows[bin_idx + 1] - cum_rows[offsets[pair_idx]]
        max_left_rows = np.where(
            node_ids < 2**self.depth, counts.sum(axis=0) - self.leaf_rows, 0
        )
        valid = np.flatnonzero(
            (left_rows >= self.leaf_rows) & (left_rows <= max_left_rows[node_idx])
        )
        bin_idx, pair_idx, node_idx, left_rows = (
            values[valid] for values in (bin_idx, pair_idx, node_idx, left_rows)
        )

        total = counts.take(node_idx, axis=1)
        left = cum_counts.take(bin_idx + 1, axis=1) - cum_counts.take(
            offsets[pair_idx], axis=1
        )
        gains = (
            self._mixing(total) - self._mixing(left) - self._mixing(total - left)
        ) / (self.label_weights @ total)
        level = Level(
            node_ids,
            counts,
            np.full_like(node_ids, -1),
            np.zeros_like(node_ids),
            *np.zeros((2, len(node_ids))),
        )
        np.maximum.at(level.gains, node_idx, gains)
        best = np.flatnonzero((gains == level.gains[node_idx]) & (gains > _MIN_GAIN))
        parents, first = np.unique(node_idx[best], return_index=True)
        best = best[first]
        level.tested[parents] = candidates.ravel()[pair_idx[best]]
        level.last_bins[parents], level.left_rows[parents] = (
            bin_idx[best] - offsets[pair_idx[best]],
            left_rows[best],
        )
        return level


def _split_large_nodes(
    blocks: DataFrame,
    config: ForestConfig,
    splits: list[Tests],
    large_nodes: Mapping[int, np.ndarray],
) -> dict[int, Level]:
    """Split the ``large_nodes`` of every tree in a single pass over all rows."""
    candidates = {
        tree_id: config.candidates(tree_id, node_ids)
        for tree_id, node_ids in large_nodes.items()
    }

    def compute_histograms(block: Mapping) -> Iterator[np.ndarray]:
        binned_batch = BinnedBatch.of(block, config.bins)
        for tree_id, node_ids in large_nodes.items():
            weights = config.draws(tree_id, block)
            rows_by_node = list(
                map(
                    binned_batch.by_node(splits[tree_id], np.flatnonzero(weights)).get,
                    node_ids,
                )
            )
            row_nodes = np.repeat(
                np.arange(len(node_ids)), list(map(len, rows_by_node))
            )
            yield config.histograms(
                binned_batch,
                weights,
                np.concatenate(rows_by_node),
                row_nodes,
                candidates[tree_id],
            )

    def sum_histograms(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.concatenate(list(compute_histograms(block)))
            for block in batch.to_pylist()
        )

    *ends, size = np.cumsum(
        [2 * config.bins.sizes[features].sum() for features in candidates.values()]
    )
    histograms = dict(
        zip(
            large_nodes,
            np.split(sum_over_batches(blocks, sum_histograms, size), ends),
            strict=True,
        )
    )
    return {
        tree_id: config.split(node_ids, candidates[tree_id], histograms[tree_id])
        for tree_id, node_ids in large_nodes.items()
    }


def _build_subtrees(
    blocks: DataFrame, config: ForestConfig, splits: list[Tests]
) -> DataFrame:
    """Build the subtree rooted at each pending node below ``splits`` and return all of their nodes."""

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            binned_batch = BinnedBatch.of(block, config.bins)
            for tree_id, tree_splits in enumerate(splits):
                arrays = {
                    "labels": binned_batch.labels,
                    "packed": binned_batch.packed,
                    "draws": config.draws(tree_id, block),
                }
                chunks = [
                    {"tree": tree_id, "place": node_id}
                    | {name: array[row_idx].tobytes() for name, array in arrays.items()}
                    for node_id, row_idx in binned_batch.by_node(
                        tree_splits, np.flatnonzero(arrays["draws"])
                    ).items()
                    if len(row_idx)
                ]
                if chunks:
                    yield pa.RecordBatch.from_pylist(chunks)

    def build_subtree(chunks: pa.Table) -> pa.Table:
        block = {
            name: b"".join(chunks[name].to_pylist())
            for name in ("labels", "packed", "draws")
        }
        batch = BinnedBatch.of(block, config.bins)
        weights = np.frombuffer(block["draws"], np.uint8)
        tree_id = chunks["tree"][0].as_py()
        node_ids = chunks["place"][:1].to_numpy()
        levels = []
        row_idx = np.arange(len(weights))
        row_nodes = np.zeros(len(weights), np.intp)
        while len(node_ids):
            candidates = config.candidates(tree_id, node_ids)
            level = config.split(
                node_ids,
                candidates,
                config.histograms(batch, weights, row_idx, row_nodes, candidates),
            )
            levels.append(level)
            is_parent, (node_ids, _) = level.tested >= 0, level.children()
            active = np.flatnonzero(is_parent[row_nodes])
            row_idx = row_idx[active]
            row_nodes = row_nodes[active]
            goes_right = (
                batch.binned.take(level.tested[row_nodes] * len(weights) + row_idx)
                > level.last_bins[row_nodes]
            )
            row_nodes = (2 * is_parent.cumsum() - 2)[row_nodes] + goes_right
        return Level(*map(np.hstack, zip(*levels, strict=True))).table(
            tree_id, config.bins
        )

    n_subtrees = sum(len(tree_splits) + 1 for tree_splits in splits)
    chunks_df = blocks.mapInArrow(route_rows, _NODE_ROWS_SCHEMA)
    partitioned_df = chunks_df.repartition(
        min(get_partition_count(blocks.sparkSession), n_subtrees // 4 + 1),
        "tree",
        "place",
    )
    return partitioned_df.groupBy("tree", "place").applyInArrow(
        build_subtree, _NODES_SCHEMA
    )


def train_forest(
    blocks: DataFrame, config: ForestConfig, n_trees: int, max_task_rows: int
) -> DataFrame:
    """Train ``n_trees`` trees on binned ``blocks`` and return their nodes.

    A subtree is built within a single task only once it has at most ``max_task_rows`` rows.
    """
    splits = [{} for _ in range(n_trees)]
    top_levels = []
    large_nodes = dict.fromkeys(range(n_trees), np.array([1]))
    while large_nodes:
        levels = _split_large_nodes(blocks, config, splits, large_nodes)
        large_nodes = {}
        for tree_id, level in levels.items():
            top_levels.append(level.table(tree_id, config.bins))
            splits[tree_id] |= zip(
                level.places.tolist(),
                zip(level.tested, level.last_bins, strict=True),
                strict=True,
            )
            node_ids, sizes = level.children()
            if (sizes > max_task_rows).any():
                large_nodes[tree_id] = node_ids[sizes > max_task_rows]
    return _build_subtrees(blocks, config, splits).union(
        blocks.sparkSession.createDataFrame(
            pa.concat_tables(top_levels).combine_chunks()
        ).coalesce(1)
    )


def save_forest(
    nodes: DataFrame, config: ForestConfig, n_trees: int, folder: Folder
) -> None:
    """Save the nodes returned by :func:`train_forest` as a model that Spark ML can load."""
    negative_weight, positive_weight = map(literal, config.label_weights)
    window = "OVER (PARTITION BY tree ORDER BY place ROWS UNBOUNDED PRECEDING)"
    numbered_df = with_expressions(
        nodes,
        {
            "id": f"row_number() {window} - 1",
            "parents": f"int(count_if(tested >= 0) {window})",
            "low": f"negatives * {negative_weight}",
            "high": f"positives * {positive_weight}",
        },
    )
    folder.write_table(
        "data",
        numbered_df.selectExpr(
            "int(tree) AS treeID",
            f"""struct(
        id,
        double(high > low) AS prediction,
        {safe_divide('2 * low * high', 'pow(low + high, 2)', 0.0)} AS impurity,
        array(low, high) AS impurityStats,
        bigint(negatives + positives) AS rawCount,
        IF(tested < 0, -1D, gain) AS gain,
        IF(tested < 0, -1, 2 * parents - 1) AS leftChild,
        IF(tested < 0, -1, 2 * parents) AS rightChild,
        struct(
            int(tested) AS featureIndex,
            IF(tested < 0, array(), array(cut)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData""",
        ),
    )
    write_metadata(
        folder,
        (
            "classification.RandomForestClassificationModel",
            "classification.DecisionTreeClassificationModel",
        ),
        [1.0] * n_trees,
        len(config.bins.cuts),
        {
            "impurity": "gini",
            "maxDepth": config.depth,
            "minInstancesPerNode": config.leaf_rows,
        },
        {"numTrees": n_trees},
    )
