"""Tests for subtree-by-subtree random forest training on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.learning import trees
from stayrisk.learning.binning import MAX_BINS, Bins
from stayrisk.learning.deep_forest import ForestConfig, BinnedBatch, train_forest
from stayrisk.learning.training_set import TrainingSet
from stayrisk.operators.matrices import as_vectors

POINTS = (
    np.random.default_rng(0).integers(0, [2, 9, 1, 500, 2, 3], (1500, 6)).astype(float)
)
LABELS = (
    np.random.default_rng(1).random(1500) < POINTS[:, 0] / 4 + POINTS[:, 1] / 20
).astype(np.int32)


@pytest.fixture(scope="module")
def train(spark) -> TrainingSet:
    columns = {
        "encounter_id": np.arange(len(POINTS)),
        "label": LABELS,
        "features": as_vectors(POINTS),
    }
    return TrainingSet.of(spark.createDataFrame(pa.table(columns)).coalesce(2))


def best_gain(binned: np.ndarray, labels: np.ndarray, config: ForestConfig) -> float:
    def weighted_gini(node_labels: np.ndarray) -> float:
        weights = np.bincount(node_labels, minlength=2) * config.label_weights
        return weights.sum() - (weights**2).sum() / weights.sum()

    splits = [
        (labels[column <= threshold], labels[column > threshold])
        for column in binned
        for threshold in np.unique(column)
    ]
    impurities = [
        weighted_gini(left) + weighted_gini(right)
        for left, right in splits
        if min(len(left), len(right)) >= config.leaf_rows
    ]
    return (
        weighted_gini(labels) - min(impurities, default=weighted_gini(labels))
    ) / np.take(config.label_weights, labels).sum()


def test_binning_preserves_low_cardinality_values_and_uses_quantiles_otherwise(train):
    bins = Bins.fit(train.rows)
    binned = bins.unpack(bins.pack(POINTS))
    assert list(bins.sizes) == [2, 9, 1, MAX_BINS, 2, 3]
    assert (np.delete(binned, 3, axis=0) == np.delete(POINTS.T, 3, axis=0)).all()
    assert np.bincount(binned[3]) == pytest.approx(len(POINTS) / MAX_BINS, abs=8)


@pytest.mark.parametrize(("task_rows", "depth"), [(600, 30), (1, 3)])
def test_every_node_uses_best_split_for_its_bootstrap_sample(train, task_rows, depth):
    binned_data = train.binned(train.counts)
    blocks_df = binned_data.blocks.union(
        binned_data.blocks.selectExpr("number + 1", "labels", "packed")
    )
    config = ForestConfig(
        binned_data.bins, 6, depth, 25, 0.8, train.counts.balanced_weights, seed=3
    )
    node_rows = train_forest(blocks_df, config, 2, task_rows).collect()
    nodes = {(node.tree, node.place): node for node in node_rows}
    blocks = blocks_df.toArrow().to_pylist()
    assert len(nodes) == len(node_rows)

    def check_subtree(
        tree: int, node_id: int, binned: np.ndarray, labels: np.ndarray
    ) -> None:
        node = nodes.pop((tree, node_id))
        assert [node.negatives, node.positives] == list(
            np.bincount(labels, minlength=2)
        )
        assert node.gain == pytest.approx(
            best_gain(binned, labels, config) if node_id < 2**depth else 0, abs=1e-12
        )
        assert (node.tested >= 0) == (node.gain > 1e-12)
        if node.tested >= 0:
            right_mask = binned[node.tested] > list(
                binned_data.bins.cuts[node.tested]
            ).index(node.cut)
            assert best_gain(right_mask[None], labels, config) == pytest.approx(
                node.gain, abs=1e-12
            )
            check_subtree(
                tree, 2 * node_id, binned[:, ~right_mask], labels[~right_mask]
            )
            check_subtree(
                tree, 2 * node_id + 1, binned[:, right_mask], labels[right_mask]
            )

    for tree in range(2):
        sample_counts = np.hstack([config.draws(tree, block) for block in blocks])
        labels, _, binned = zip(
            *(BinnedBatch.of(block, binned_data.bins) for block in blocks), strict=True
        )
        assert sample_counts.mean() == pytest.approx(0.8, abs=0.06)
        check_subtree(
            tree,
            1,
            np.hstack(binned).repeat(sample_counts, axis=1),
            np.hstack(labels).repeat(sample_counts),
        )
    assert not nodes


@pytest.mark.parametrize(
    ("sizes", "count"),
    [([2] * 70 + [1, 5], 900), ([2, 4], 0), ([3, 4], 50), ([2, 2], 50)],
)
def test_histograms_are_exact_for_bit_packed_binary_features(sizes, count):
    rng = np.random.default_rng(2)
    bins = Bins([np.arange(size - 1) + 0.5 for size in sizes])
    points = rng.integers(0, sizes, (900, len(sizes)))
    labels = LABELS[:900].astype(np.uint8)
    sample_counts = rng.choice(np.uint8([1, 2, 3, 200]), 900)
    nodes = rng.choice([0, 2], count)
    config = ForestConfig(bins, 40, 30, 1, 1.0, (1, 1), 0)
    candidates = config.candidates(0, np.arange(4, 7))
    batch = BinnedBatch(
        labels, bins.pack(points), (points * (bins.sizes > 2)).T.astype(np.uint8)
    )
    expected = [
        np.bincount(
            2 * points[:count, column] + labels[:count],
            sample_counts[:count] * (nodes == node),
            2 * sizes[column],
        )
        for (_, node), column in np.ndenumerate(candidates)
    ]
    assert list(
        config.histograms(batch, sample_counts, np.arange(count), nodes, candidates)
    ) == list(np.concatenate(expected))


@pytest.mark.parametrize(
    ("columns", "expected"),
    [("sqrt", 13), ("log2", 8), ("all", 150), (0.3, 45), (1.0, 150)],
)
def test_each_node_samples_features_without_replacement(columns, expected):
    count = trees.Forest(columns=columns).column_count(150)
    candidates = ForestConfig(
        Bins([np.zeros(1)] * 150), count, 30, 1, 1.0, (1, 1), 0
    ).candidates(0, np.arange(512, 1024))
    assert {len(set(node)) for node in candidates.T} == {expected} and set(
        candidates.ravel()
    ) == set(range(150))
