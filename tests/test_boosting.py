"""Test boosted trees trained on materialised feature bins, using synthetic data."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.learning import boosting, models, training_set, trees
from stayrisk.learning.leaf_model import LeafModel
from stayrisk.learning.training_set import TrainingSet
from stayrisk.operators.matrices import as_vectors
from stayrisk.sources.folders import Folder

POINTS = (
    np.random.default_rng(0)
    .integers(0, [2, 9, 1, 20, *[2] * 9], (1500, 13))
    .astype(float)
)
RISKS = POINTS[:, 0] / 5 + POINTS[:, 1] / 30 + POINTS[:, 12] / 5
LABELS = (np.random.default_rng(1).random(1500) < RISKS).astype(np.int32)


@pytest.fixture(scope="module")
def train(spark) -> TrainingSet:
    columns = {
        "encounter_id": np.arange(len(POINTS)),
        "label": LABELS,
        "features": as_vectors(POINTS),
    }
    return TrainingSet.of(spark.createDataFrame(pa.table(columns)).coalesce(2))


def fit_in_three_tasks(
    learner: trees.Boosted, train: TrainingSet
) -> trees.BoostedModel:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "SHARED_TASK_ROWS", 500)
        patch.setattr(training_set, "MAX_TASK_ROWS", 500)
        patch.setattr(boosting, "_STORED_EVERY", 2)
        return learner.fit(train)


def scores(model, train: TrainingSet) -> list[float]:
    return [
        row.p
        for row in sorted(
            model.predict(train.rows, "p").select("encounter_id", "p").collect()
        )
    ]


def test_fitted_and_saved_models_match_spark_ml_without_subsampling(
    spark, train, tmp_path
):
    learner = trees.Boosted(
        trees=4,
        rate=0.5,
        depth=3,
        leaf_rows=60,
        leaf_weight=25,
        row_share=1.0,
        column_share=1.0,
    )
    model = fit_in_three_tasks(learner, train)
    model_dir = Folder(spark, str(tmp_path))
    expected = pytest.approx(scores(learner.fit(train), train), abs=1e-12)
    assert isinstance(model, trees.BoostedModel) and scores(model, train) == expected

    model.save(model_dir)
    assert scores(trees.TreeModel.load(model_dir, "boosted"), train) == expected
    feature_names = [f"x{i}" for i in range(POINTS.shape[1])]
    leaf_model = LeafModel.from_saved_boosting(model_dir / "boosted", feature_names)
    rescored_df = leaf_model.score(
        leaf_model.with_encoded_inputs(train.rows, feature_names)
    ).select("encounter_id", "score")
    assert [row.score for row in sorted(rescored_df.collect())] == expected


def test_row_and_column_subsampling_varies_by_round_and_is_deterministic(train):
    learner = trees.Boosted(
        trees=4, rate=0.001, leaves=5, leaf_rows=40, column_share=0.2
    )
    fitted_trees = fit_in_three_tasks(learner, train).trees
    sample_sizes = [tree.totals[1][0] for tree in fitted_trees]
    assert len(set(sample_sizes)) > 1 and sample_sizes == pytest.approx(
        [0.8 * len(POINTS)] * 4, abs=60
    )
    assert (
        len({tree.tests[1] for tree in fitted_trees}) > 1
        and max(len(tree.rule[1]) for tree in fitted_trees) == 4
    )
    assert (
        min(n_rows for tree in fitted_trees for n_rows, *_ in tree.totals.values())
        >= 40
    )
    assert fit_in_three_tasks(learner, train).trees == fitted_trees
    assert (
        fit_in_three_tasks(replace(learner, trees=1, seed=1), train).trees
        != fitted_trees[:1]
    )


def test_predicts_one_half_when_no_split_is_possible(train):
    model = fit_in_three_tasks(
        trees.Boosted(trees=2, leaf_rows=len(POINTS), row_share=1.0), train
    )
    assert scores(model, train) == pytest.approx([0.5] * len(POINTS))


def test_fit_all_shares_spark_jobs_and_matches_individual_fits(
    spark, train, monkeypatch
):
    learners = [
        trees.Boosted(trees=1, depth=1),
        trees.Boosted(trees=3, depth=2),
        trees.Boosted(3, 0.5, 1, seed=1),
    ]
    expected = [fit_in_three_tasks(learner, train).trees for learner in learners]
    monkeypatch.setattr(trees, "SHARED_TASK_ROWS", 500)
    monkeypatch.setattr(boosting, "_STORED_EVERY", 2)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "three boosters")
    try:
        assert [model.trees for model in models.fit_all(learners, train)] == expected
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("three boosters"))
        == 3 * 2
    )
