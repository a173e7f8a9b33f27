"""Out-of-fold scoring, shared by stacking and hyperparameter tuning."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Self

from pyspark.sql import DataFrame

from stayrisk.columns import FEATURES, LABEL, ENCOUNTER_ID, FeatureRoles
from stayrisk.functions.sql import literal
from stayrisk.learning.models import Learner, RiskModel, fit_all, predict_stored
from stayrisk.learning.preprocessing import Preprocessor
from stayrisk.learning.stored_features import StoredFeatures
from stayrisk.learning.training_set import (
    SHARED_TASK_ROWS,
    VECTOR_COLUMN,
    ClassCounts,
    StoredTrainingSet,
    TrainingSet,
)
from stayrisk.learning.trees import Boosted
from stayrisk.operators.splitting import FOLDS, stratified_folds
from stayrisk.runtime import run_concurrently, create_scratch_folder

# Reading a held-out row costs more than scoring it with a few trees, so small models share one pass over the data.
_TREES_PER_PASS = 48
# Boosted trees are shallow, so this many count as one tree. Up to _BOOSTERS_PER_PASS boosters are fitted and scored together.
_SHALLOW_TREES = 24
_BOOSTERS_PER_PASS = 8


@dataclass(frozen=True)
class PreparedTrainingData:
    """A training set and the preprocessor fitted on it, reusable across learners."""

    preprocessor: Preprocessor
    train: TrainingSet

    @classmethod
    def of(
        cls,
        train: DataFrame,
        roles: FeatureRoles = FEATURES,
        imputation: str = "median",
    ) -> Self:
        if imputation == "median":
            return cls.of_stored(StoredFeatures.of(train, roles))
        preprocessor, class_counts = run_concurrently(
            train.sparkSession,
            [
                partial(Preprocessor.fit, train, roles, imputation),
                partial(ClassCounts.of, train),
            ],
        )
        num_features = len(preprocessor.column_names)
        return cls(
            preprocessor,
            TrainingSet.of(
                preprocessor.encode(train), counts=class_counts, width=num_features
            ),
        )

    @classmethod
    def of_stored(cls, train: StoredFeatures) -> Self:
        """Prepare training data from stored features, imputing missing values with the median."""
        preprocessor, class_counts = run_concurrently(
            train.sparkSession,
            [
                partial(Preprocessor.fit, train, train.roles),
                partial(ClassCounts.of, train.kept_rows()),
            ],
        )
        num_features = len(preprocessor.column_names)
        return cls(
            preprocessor,
            StoredTrainingSet(
                train, preprocessor.encoder(), class_counts, num_features
            ),
        )

    def fit(self, name: str, learner: Learner) -> RiskModel:
        return RiskModel(self.preprocessor, {name: learner.fit(self.train)})


def _batch_learners(learners: Mapping[str, Learner]) -> list[list[str]]:
    """Group learner names into batches within the per-pass tree limit. A large ensemble gets its own batch."""
    batches, remaining_capacity = [], 0
    for name, learner in learners.items():
        effective_trees = getattr(learner, "trees", 1)
        if isinstance(learner, Boosted):
            effective_trees = max(
                effective_trees / _SHALLOW_TREES, _TREES_PER_PASS / _BOOSTERS_PER_PASS
            )
        if effective_trees > remaining_capacity:
            batches.append([])
            remaining_capacity = _TREES_PER_PASS
        batches[-1].append(name)
        remaining_capacity -= effective_trees
    return batches


class StratifiedFolds:
    """Stratified cross-validation folds, each encoded by a preprocessor fitted on the other folds.

    Features are read and counted once, then shared by all folds and the full training set (``whole``).
    """

    def __init__(
        self, train: DataFrame, roles: FeatureRoles = FEATURES, folds: int = FOLDS
    ):
        self._spark = train.sparkSession
        stored = StoredFeatures.of(stratified_folds(train, folds), roles, part="fold")
        train_splits = [
            stored,
            *(stored.where(f"part != {fold}") for fold in range(folds)),
        ]
        self.whole, *self._rests = run_concurrently(
            self._spark,
            [partial(PreparedTrainingData.of_stored, split) for split in train_splits],
        )
        self._held_out = [stored.where(f"part = {fold}") for fold in range(folds)]
        for training_data in self._rests:
            training_data.train.task_rows = SHARED_TASK_ROWS

    @property
    def _folds(self) -> list[tuple[TrainingSet, DataFrame]]:
        """Return each fold's training set and its held-out rows with encoded ``features``, for inspection."""
        return [
            (
                training_data.train,
                held_out.encoded_rows(
                    training_data.preprocessor.encoder(), VECTOR_COLUMN
                ),
            )
            for training_data, held_out in zip(self._rests, self._held_out, strict=True)
        ]

    def scores(self, learners: Mapping[str, Learner]) -> DataFrame:
        """Return out-of-fold scores for every row and learner as (encounter_id, label, score, model, fold).

        Scores are written and models released after each batch, so memory use does not grow with the number of fits.
        """
        scratch_dir = create_scratch_folder(self._spark)
        batches = _batch_learners(learners)

        def fit_and_score(batch_index: int, fold: int) -> None:
            training_data = self._rests[fold]
            classifiers = fit_all(
                [learners[name] for name in batches[batch_index]], training_data.train
            )
            classifiers_by_column = {
                f"_score_{i}": classifier for i, classifier in enumerate(classifiers)
            }
            scored_df = predict_stored(
                self._held_out[fold], training_data.preprocessor, classifiers_by_column
            )
            stack_args = ", ".join(
                f"_score_{i}, {literal(name)}"
                for i, name in enumerate(batches[batch_index])
            )
            unpivoted_df = scored_df.selectExpr(
                ENCOUNTER_ID,
                LABEL,
                f"stack({len(batches[batch_index])}, {stack_args}) AS (score, model)",
            )
            unpivoted_df.write.parquet(
                (scratch_dir / f"fold={fold}" / f"run={batch_index}").path
            )

        jobs = product(range(len(batches)), range(len(self._rests)))
        run_concurrently(
            self._spark,
            [partial(fit_and_score, batch_index, fold) for batch_index, fold in jobs],
        )
        schema = (
            f"{ENCOUNTER_ID} bigint, {LABEL} int, score double, model string, fold int"
        )
        return self._spark.read.schema(schema).parquet(scratch_dir.path).drop("run")
