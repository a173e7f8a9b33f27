from stayrisk.columns import FeatureRoles
from stayrisk.learning.cross_validation import StratifiedFolds, _batch_learners
from stayrisk.learning.trees import Boosted, DecisionTree, Forest


def test_small_models_score_fold_in_one_pass_and_match_individual_scoring(spark):
    df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS encounter_id", "int(id % 9 > id % 7) AS label", "id % 9 AS x"
    )
    folds = StratifiedFolds(df, FeatureRoles(numeric=("x",)), folds=2)
    learners = {
        "a tree": DecisionTree(2, 5),
        "score": Forest(trees=2, depth=2),
        "it's": Boosted(trees=2, depth=1),
    }
    scores_df = folds.scores(learners)
    assert len(scores_df.inputFiles()) == 2 and scores_df.columns == [
        "encounter_id",
        "label",
        "score",
        "model",
        "fold",
    ]

    train, held_out = folds._folds[1]
    individual_scores = [
        (*row, name, 1)
        for name, learner in learners.items()
        for row in learner.fit(train)
        .predict(held_out, "score")
        .drop("features")
        .collect()
    ]
    assert sorted(map(tuple, scores_df.where("fold = 1").collect())) == sorted(
        individual_scores
    )


def test_large_ensemble_gets_its_own_batch():
    learners = {
        "a": DecisionTree(),
        "b": Boosted(trees=5),
        "c": Forest(),
        "d": Forest(trees=5),
    }
    assert _batch_learners(learners) == [["a", "b"], ["c"], ["d"]]
