"""The learner registry, and fitted models packaged with their preprocessor."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from stayrisk.functions.sql import with_expressions, total
from stayrisk.learning.logistic import Logistic, LogisticModel
from stayrisk.learning.preprocessing import Preprocessor
from stayrisk.learning.stored_features import StoredFeatures
from stayrisk.learning.training_set import VECTOR_COLUMN, TrainingSet
from stayrisk.learning.trees import (
    Boosted,
    BoostedModel,
    DecisionTree,
    Forest,
    ForestModel,
    TreeModel,
)
from stayrisk.policy import SEED
from stayrisk.runtime import run_concurrently_by_key
from stayrisk.sources.folders import Folder

type Learner = Logistic | DecisionTree | Forest | Boosted
type Classifier = LogisticModel | TreeModel | ForestModel | BoostedModel

# The full-size configuration of each learner.
LEARNERS: dict[str, Learner] = {
    "logistic": Logistic(),
    "decision_tree": DecisionTree(),
    "bagged_trees": Forest(trees=200, leaf_rows=5, columns="all", row_share=0.8),
    "random_forest": Forest(),
    "boosted_depthwise": Boosted(leaf_weight=5),
    # Boosting round n samples with seed + n, so the boosters' seeds must differ by more than the number of rounds.
    "boosted_leafwise": Boosted(trees=600, leaves=31, leaf_rows=40, seed=SEED + 10_000),
}


def fit_all(learners: Sequence[Learner], train: TrainingSet) -> list[Classifier]:
    """Fit each learner. Boosters that train on the same rows are fitted together to share passes over the data."""
    boosters, boosted_models = [
        learner for learner in learners if isinstance(learner, Boosted)
    ], {}
    for row_limit in {booster.max_fit_rows for booster in boosters}:
        booster_group = [
            booster for booster in boosters if booster.max_fit_rows == row_limit
        ]
        boosted_models |= zip(
            booster_group, Boosted.fit_together(booster_group, train), strict=True
        )
    return [
        boosted_models[learner] if learner in boosters else learner.fit(train)
        for learner in learners
    ]


def predict_stored(
    stored_features: StoredFeatures,
    preprocessor: Preprocessor,
    classifiers: Mapping[str, Classifier],
) -> DataFrame:
    """Return the passthrough columns and one probability column per classifier key, building vectors only if needed."""
    matrix_scorers = {
        column: ("double", classifier.matrix_scorer())
        for column, classifier in classifiers.items()
        if isinstance(classifier, ForestModel | BoostedModel)
    }
    vector_scored_cols = [
        column for column in classifiers if column not in matrix_scorers
    ]
    scored_df = stored_features.encoded_rows(
        preprocessor.encoder(),
        matrix_scorers | (VECTOR_COLUMN if vector_scored_cols else {}),
    )
    for column in vector_scored_cols:
        scored_df = classifiers[column].predict(scored_df, column)
    return scored_df.drop("features")


@dataclass(frozen=True)
class RiskModel:
    """An ensemble sharing one preprocessor. Member probabilities are stacked by ``meta`` if set, otherwise averaged."""

    preprocessor: Preprocessor
    members: Mapping[str, Classifier]
    meta: LogisticModel | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add each member's probability as ``p_<name>`` and the ensemble's as ``score`` to a DataFrame of features."""
        return self.score_encoded(self.preprocessor.encode(df)).drop("features")

    def score_stored(self, stored_features: StoredFeatures) -> DataFrame:
        """Score stored features, returning their passthrough columns and the columns that :meth:`score` adds."""
        members = {f"p_{name}": classifier for name, classifier in self.members.items()}
        return with_expressions(
            predict_stored(stored_features, self.preprocessor, members),
            {"score": self.blend(list(members))},
        )

    def score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        for name, classifier in self.members.items():
            encoded_df = classifier.predict(encoded_df, f"p_{name}")
        return with_expressions(
            encoded_df, {"score": self.blend([f"p_{name}" for name in self.members])}
        )

    def blend(self, probabilities: list[str]) -> str:
        """Return a SQL expression for the ensemble score. ``probabilities`` must be in member order."""
        return (
            self.meta.probability(probabilities)
            if self.meta
            else f"{total(probabilities)} / {len(probabilities)}"
        )

    def save(self, folder: Folder) -> None:
        self.preprocessor.save(folder / "preprocessor")
        run_concurrently_by_key(
            folder.spark,
            lambda name: self.members[name].save(folder / "members" / name),
            self.members,
        )
        if self.meta:
            self.meta.save(folder / "meta")
        folder.write_json(
            "members",
            {name: classifier.kind for name, classifier in self.members.items()},
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        member_kinds = folder.read_json("members")

        def load_member(name: str) -> Classifier:
            member_folder = folder / "members" / name
            kind = member_kinds[name]
            return (
                LogisticModel.load(member_folder)
                if kind == LogisticModel.kind
                else TreeModel.load(member_folder, kind)
            )

        return cls(
            preprocessor=Preprocessor.load(folder / "preprocessor"),
            members=run_concurrently_by_key(folder.spark, load_member, member_kinds),
            meta=LogisticModel.load(folder / "meta") if folder.has("meta") else None,
        )


def score_models(
    models: Mapping[str, RiskModel], df: DataFrame | StoredFeatures
) -> DataFrame:
    """Add one score column per model, named by its key, in a single pass.

    The models must share the same preprocessor instance. A classifier used by several models is evaluated once.
    """
    preprocessor, *other_preprocessors = (
        model.preprocessor for model in models.values()
    )
    if any(other is not preprocessor for other in other_preprocessors):
        raise ValueError("the models must share one preprocessor")
    members = {
        id(member): member
        for model in models.values()
        for member in model.members.values()
    }
    member_cols = {member_id: f"_member_{i}" for i, member_id in enumerate(members)}
    if isinstance(df, StoredFeatures):
        scored_df = predict_stored(
            df,
            preprocessor,
            {member_cols[member_id]: member for member_id, member in members.items()},
        )
    else:
        scored_df = preprocessor.encode(df)
        for member_id, member in members.items():
            scored_df = member.predict(scored_df, member_cols[member_id])
    score_exprs = {
        name: model.blend(
            [member_cols[id(member)] for member in model.members.values()]
        )
        for name, model in models.items()
    }
    return with_expressions(scored_df, score_exprs).drop(
        "features", *member_cols.values()
    )
