"""Decision tree, random forest and gradient-boosted tree configs for distributed training of Spark ML models."""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from stayrisk.columns import LABEL
from stayrisk.functions.sql import aggregate_by
from stayrisk.learning.binning import Bins
from stayrisk.learning.boosting import (
    BoostingConfig,
    Tree,
    train_boosters,
    probabilities,
    probability,
    save_boosted_model,
)
from stayrisk.learning.deep_forest import ForestConfig, train_forest, save_forest
from stayrisk.learning.flat_trees import flatten, mean_vote, mean_votes
from stayrisk.learning.training_set import SHARED_TASK_ROWS, ClassCounts, TrainingSet
from stayrisk.policy import SEED
from stayrisk.runtime import (
    run_concurrently,
    run_concurrently_by_key,
    create_scratch_folder,
)
from stayrisk.sources.folders import Folder

# The maximum tree depth supported by Spark ML.
UNLIMITED_DEPTH = 30
# Each tree level requires a pass over the data, and forest size grows with the row count, so training defaults to
# a stratified sample of at most this many labelled rows. Preprocessing and scoring use all rows.
MAX_FIT_ROWS = 250_000

# Much of Spark's forest training is single-threaded bookkeeping, so a forest is split into parts trained concurrently.
_PARALLEL_PARTS = 8
_MIN_TREES_PER_PART = 15
# Trees stay in a single process's memory until their part is saved, so the number of leaves per part is capped.
LEAVES_PER_PART = 2**18
_SPARK_MODELS = {
    "tree": DecisionTreeClassificationModel,
    "boosted": GBTClassificationModel,
}
_MODEL_COLUMNS = {
    "featuresCol": "_vector",
    "probabilityCol": "_probability",
    "rawPredictionCol": "",
    "predictionCol": "",
}


def _homes(folder: Folder, kind: str, num_parts: int) -> list[Folder]:
    return [
        folder / (f"{kind}-{part_index}" if part_index else kind)
        for part_index in range(num_parts)
    ]


def _write_tree_stats(
    folder: Folder, kind: str, part_folders: Sequence[Folder]
) -> None:
    """Write the tree count, maximum leaves per tree and minimum rows per leaf to ``shape``."""
    nodes = folder.spark.read.parquet(
        *((part_folder / "data").path for part_folder in part_folders)
    )
    node_cols = ("0 AS treeID", "*") if kind == "tree" else ("treeID", "nodeData.*")
    leaves = nodes.selectExpr(
        "split_part(_metadata.file_path, '/', -3) AS part", *node_cols
    ).where("leftChild < 0")
    tree_stats = aggregate_by(
        leaves, ["part", "treeID"], {"leaves": "count(*)", "rows": "min(rawCount)"}
    )
    summary_exprs = {
        "trees": "count(*)",
        "most_leaves": "max(leaves)",
        "fewest_leaf_rows": "min(rows)",
    }
    folder.write_json(
        "shape", aggregate_by(tree_stats, [], summary_exprs).first().asDict()
    )


class ForestModel:
    """Averages the trees of saved Spark ML forests, which stay on disk because they can have millions of nodes."""

    kind = "forest"

    def __init__(self, part_folders: Sequence[Folder]):
        self._homes = part_folders
        self._spark = part_folders[0].spark
        self._trees: Broadcast | None = None
        self._lock = threading.Lock()

    @property
    def parts(self) -> list[RandomForestClassificationModel]:
        """Load the forests as native Spark ML models for inspection."""
        loaders = [
            partial(RandomForestClassificationModel.load, folder.path)
            for folder in self._homes
        ]
        return run_concurrently(self._spark, loaders)

    def _flat_trees(self) -> Broadcast:
        with self._lock:
            if self._trees is None:
                parts = run_concurrently_by_key(
                    self._spark,
                    lambda folder: flatten(folder.read_table("data")),
                    self._homes,
                )
                self._trees = self._spark.sparkContext.broadcast(
                    [tree for part in parts.values() for tree in part]
                )
            return self._trees

    def predict(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the positive-class probability predicted from ``features``."""
        return encoded_df.withColumn(
            output_col, mean_vote(self._flat_trees(), "features")
        )

    def matrix_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores a (feature, row) matrix like :meth:`predict`, for use inside tasks."""
        return partial(mean_votes, self._flat_trees())

    def save(self, folder: Folder) -> None:
        part_folders = _homes(folder, self.kind, len(self._homes))
        for source, destination in zip(self._homes, part_folders, strict=True):
            source.copy_to(destination)
        _write_tree_stats(folder, self.kind, part_folders)


@dataclass(frozen=True)
class BoostedModel:
    """Boosted trees that score rows in batches using broadcast ``rules`` and are saved in Spark ML format."""

    trees: list[Tree]
    bins: Bins
    rules: Broadcast

    kind = "boosted"

    def predict(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the positive-class probability predicted from ``features``."""
        return encoded_df.withColumn(
            output_col, probability(self.rules, self.bins, "features")
        )

    def matrix_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that scores a (feature, row) matrix like :meth:`predict`, for use inside tasks."""
        return partial(probabilities, self.rules, self.bins.numbered_cuts())

    def save(self, folder: Folder) -> None:
        save_boosted_model(self.trees, self.bins, _MODEL_COLUMNS, folder / self.kind)
        _write_tree_stats(folder, self.kind, [folder / self.kind])


@dataclass(frozen=True)
class TreeModel:
    """Wraps a Spark ML decision tree or GBT model, stored as the only element of ``parts``."""

    kind: str
    parts: list[DecisionTreeClassificationModel | GBTClassificationModel]

    def predict(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the positive-class probability predicted from ``features``."""
        scored = self.parts[0].transform(
            encoded_df.withColumn("_vector", array_to_vector("features"))
        )
        return scored.withColumn(output_col, vector_to_array("_probability")[1]).drop(
            "_vector", "_probability"
        )

    def save(self, folder: Folder) -> None:
        self.parts[0].save((folder / self.kind).path)
        _write_tree_stats(folder, self.kind, [folder / self.kind])

    @classmethod
    def load(cls, folder: Folder, kind: str) -> Self | ForestModel:
        if kind == ForestModel.kind:
            return ForestModel(
                _homes(
                    folder, kind, sum(name.startswith(kind) for name in folder.names())
                )
            )
        return cls(kind, [_SPARK_MODELS[kind].load((folder / kind).path)])


@dataclass(frozen=True)
class EnsembleSize:
    """Scale factor for an ensemble's tree count, and its maximum number of training rows (0 for no limit)."""

    tree_scale: float = 1.0
    max_fit_rows: int = MAX_FIT_ROWS

    def trees(self, base_count: int) -> int:
        return max(1, round(base_count * self.tree_scale))


FULL_SIZE = EnsembleSize()


def _fit(estimator: Estimator, rows: DataFrame, weight: str) -> Model:
    weighted_df = rows.selectExpr("vector AS _vector", LABEL, f"{weight} AS weight")
    model = estimator.setParams(
        featuresCol="_vector", labelCol=LABEL, weightCol="weight"
    ).fit(weighted_df)
    return (
        model.setProbabilityCol("_probability")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )


@dataclass(frozen=True)
class DecisionTree:
    """A shallow decision tree with balanced class weights."""

    depth: int = 6
    leaf_rows: int = 50
    impurity: str = "gini"
    max_fit_rows: int = MAX_FIT_ROWS
    seed: int = SEED

    def resized(self, size: EnsembleSize) -> Self:
        return replace(self, max_fit_rows=size.max_fit_rows)

    def fit(self, train: TrainingSet) -> TreeModel:
        counts = train.counts.at_most(self.max_fit_rows)
        estimator = DecisionTreeClassifier(
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_rows,
            impurity=self.impurity,
            seed=self.seed,
        )
        return TreeModel(
            "tree", [_fit(estimator, train.vectors(counts), counts.balanced_weight)]
        )


@dataclass(frozen=True)
class Forest:
    """A random forest of deep trees trained on bootstrap samples with balanced class weights.

    ``columns`` sets the features considered per split: 'sqrt', 'log2', 'all' or a fraction. ``depth=None`` is unlimited.
    """

    trees: int = 600
    depth: int | None = None
    leaf_rows: int = 10
    columns: str | float = "sqrt"
    row_share: float = 1.0
    max_fit_rows: int = MAX_FIT_ROWS
    seed: int = SEED

    def resized(self, size: EnsembleSize) -> Self:
        return replace(
            self, trees=size.trees(self.trees), max_fit_rows=size.max_fit_rows
        )

    def part_count(self, rows: int) -> int:
        """Return the number of parts to split the forest into, given the training row count."""
        leaves_per_tree = min(
            rows * self.row_share / self.leaf_rows, 2 ** (self.depth or UNLIMITED_DEPTH)
        )
        parallel_parts = min(
            math.ceil(self.trees / _MIN_TREES_PER_PART), _PARALLEL_PARTS
        )
        return min(
            max(
                parallel_parts,
                math.ceil(self.trees * leaves_per_tree / LEAVES_PER_PART),
            ),
            self.trees,
        )

    def column_count(self, width: int) -> int:
        """Return how many of ``width`` features each split considers, as in Spark ML's ``featureSubsetStrategy``."""
        subset_sizes = {
            "all": width,
            "sqrt": math.sqrt(width),
            "log2": max(math.log2(width), 1),
        }
        if isinstance(self.columns, str):
            return math.ceil(subset_sizes[self.columns])
        return (
            math.ceil(self.columns * width)
            if isinstance(self.columns, float)
            else self.columns
        )

    def fit(self, train: TrainingSet) -> ForestModel:
        """Train with Spark ML if the rows fit in a single task; otherwise train subtree by subtree."""
        counts = train.counts.at_most(self.max_fit_rows)
        spark = train.rows.sparkSession
        folders = _homes(
            create_scratch_folder(spark),
            ForestModel.kind,
            self.part_count(counts.total),
        )
        train_fn = (
            Forest._grow_by_subtrees
            if counts.total > SHARED_TASK_ROWS
            else Forest._grow_by_levels
        )

        def train_part(index: int) -> None:
            part = replace(
                self,
                trees=len(range(index, self.trees, len(folders))),
                seed=self.seed + (index << 32),
            )
            train_fn(part, train, counts, folders[index])

        run_concurrently_by_key(spark, train_part, range(len(folders)))
        return ForestModel(folders)

    def _grow_by_levels(
        self, train: TrainingSet, counts: ClassCounts, folder: Folder
    ) -> None:
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth or UNLIMITED_DEPTH,
            minInstancesPerNode=self.leaf_rows,
            featureSubsetStrategy=str(self.columns),
            subsamplingRate=self.row_share,
            cacheNodeIds=True,
            maxMemoryInMB=64,
            seed=self.seed,
        )
        _fit(
            estimator, train.vectors(counts, SHARED_TASK_ROWS), counts.balanced_weight
        ).save(folder.path)

    def _grow_by_subtrees(
        self, train: TrainingSet, counts: ClassCounts, folder: Folder
    ) -> None:
        binned = train.binned(counts)
        config = ForestConfig(
            bins=binned.bins,
            columns=self.column_count(len(binned.bins.cuts)),
            depth=self.depth or UNLIMITED_DEPTH,
            leaf_rows=self.leaf_rows,
            row_share=self.row_share,
            label_weights=counts.balanced_weights,
            seed=self.seed,
        )
        save_forest(
            train_forest(binned.blocks, config, self.trees, SHARED_TASK_ROWS),
            config,
            self.trees,
            folder,
        )


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with log loss, with positives upweighted to balance the negatives.

    Following boosting convention, ``rate`` is the learning rate for a Newton step on the log-odds, and ``leaf_weight``
    is the minimum Hessian sum per leaf. Both are converted for Spark: at p = 0.5, its gradient step equals two Newton
    steps and a row's Hessian is a quarter of its weight. Spark grows trees level-wise, so the ``leaves`` limit is
    enforced through the largest depth that cannot exceed it: a limit of 31 gives at most 16 leaves.
    """

    trees: int = 500
    rate: float = 0.05
    depth: int = 5
    leaves: int | None = None
    leaf_rows: int = 1
    leaf_weight: float = 0.0
    row_share: float = 0.8
    column_share: float = 0.8
    max_fit_rows: int = MAX_FIT_ROWS
    seed: int = SEED

    def resized(self, size: EnsembleSize) -> Self:
        return replace(
            self, trees=size.trees(self.trees), max_fit_rows=size.max_fit_rows
        )

    def fit(self, train: TrainingSet) -> TreeModel | BoostedModel:
        """Train with Spark ML if the rows fit in a single task; otherwise train on the stored binned features."""
        return self.fit_together([self], train)[0]

    @staticmethod
    def fit_together(
        learners: Sequence["Boosted"], train: TrainingSet
    ) -> list[TreeModel | BoostedModel]:
        """Fit each learner as :meth:`fit` would, sharing passes over the binned data. ``max_fit_rows`` must match."""
        (counts,) = {train.counts.at_most(learner.max_fit_rows) for learner in learners}
        if counts.total <= SHARED_TASK_ROWS:
            return [learner._grow_on_vectors(train, counts) for learner in learners]
        binned = train.binned(counts)
        sc = train.rows.sparkSession.sparkContext
        configs = [learner._on_bins(binned.bins, counts) for learner in learners]
        ensembles = train_boosters(
            binned.blocks, configs, [learner.trees for learner in learners]
        )
        return [
            BoostedModel(
                trees, binned.bins, sc.broadcast([tree.rule for tree in trees])
            )
            for trees in ensembles
        ]

    @property
    def _grown_depth(self) -> int:
        return int(math.log2(self.leaves)) if self.leaves else self.depth

    def _leaf_share(self, counts: ClassCounts) -> float:
        return min(4 * self.leaf_weight / (2 * counts.negatives), 0.49)

    def _on_bins(self, bins: Bins, counts: ClassCounts) -> BoostingConfig:
        return BoostingConfig(
            bins=bins,
            columns=math.ceil(self.column_share * len(bins.cuts)),
            depth=self._grown_depth,
            leaf_rows=self.leaf_rows,
            leaf_weight=self._leaf_share(counts) * 2 * counts.negatives,
            row_share=self.row_share,
            label_weights=counts.boost_weights,
            step=self.rate / 2,
            seed=self.seed,
        )

    def _grow_on_vectors(self, train: TrainingSet, counts: ClassCounts) -> TreeModel:
        estimator = GBTClassifier(
            maxIter=self.trees,
            stepSize=self.rate / 2,
            maxDepth=self._grown_depth,
            minInstancesPerNode=self.leaf_rows,
            minWeightFractionPerNode=self._leaf_share(counts),
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            seed=self.seed,
        )
        return TreeModel(
            "boosted", [_fit(estimator, train.vectors(counts), counts.boost_weight)]
        )
