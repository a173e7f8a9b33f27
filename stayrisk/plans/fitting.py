"""Jobs for training individual models, tuning hyperparameters and running training experiments.

``tree_scale`` is the fraction of an ensemble's trees to fit (all by default). Tree models train on a random
sample of at most ``max_fit_rows`` training patients (0 for no limit), stratified by label. Preprocessing and
scoring are never sampled.
"""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import FEATURES, LABEL, PATIENT_ID, ENCOUNTER_ID
from stayrisk.learning import experiments, tuning
from stayrisk.learning.cross_validation import StratifiedFolds, PreparedTrainingData
from stayrisk.learning.logistic import Logistic
from stayrisk.learning.models import LEARNERS
from stayrisk.learning.preprocessing import Preprocessor
from stayrisk.learning.stacking import base_score_vectors, fit_stack, reliance
from stayrisk.learning.stored_features import StoredFeatures
from stayrisk.learning.training_set import ClassCounts, TrainingSet
from stayrisk.learning.trees import FULL_SIZE, MAX_FIT_ROWS, EnsembleSize
from stayrisk.operators.features import with_features
from stayrisk.plans.inputs import Inputs
from stayrisk.policy import BASE_LEARNERS
from stayrisk.runtime import (
    checkpoint,
    run_concurrently,
    run_concurrently_by_key,
    materialise,
    create_small_dataframe,
)
from stayrisk.sources.versions import publish


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output: str | None,
    size: EnsembleSize = FULL_SIZE,
) -> DataFrame:
    patients = StoredFeatures.of(
        Inputs(spark, data_dir).modelling_rows(),
        FEATURES,
        "is_held_out",
        also_keep=["split"],
    )
    train = patients.where("part = 0")
    holdout = patients.where("part = 1")
    model = PreparedTrainingData.of_stored(train).fit(
        name, LEARNERS[name].resized(size)
    )
    with publish(spark, output) as version:
        scores, _ = run_concurrently(
            spark,
            [
                lambda: checkpoint(
                    model.score_stored(holdout).select(
                        ENCOUNTER_ID, "split", LABEL, "score"
                    )
                ),
                lambda: model.save(version / "model"),
            ],
        )
    return scores


def fit_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the class-balanced logistic regression baseline, and score the holdout set."""
    return _fit_and_score(spark, data_dir, "logistic", output)


def fit_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit and save the decision tree baseline, and score the holdout set."""
    return _fit_and_score(
        spark,
        data_dir,
        "decision_tree",
        output,
        EnsembleSize(max_fit_rows=max_fit_rows),
    )


def fit_bagged_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tree_scale: float = 1.0,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit and save bagged deep trees without feature subsampling, and score the holdout set."""
    return _fit_and_score(
        spark, data_dir, "bagged_trees", output, EnsembleSize(tree_scale, max_fit_rows)
    )


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tree_scale: float = 1.0,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit and save a class-balanced random forest, and score the holdout set."""
    return _fit_and_score(
        spark, data_dir, "random_forest", output, EnsembleSize(tree_scale, max_fit_rows)
    )


def fit_boosted_depthwise(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tree_scale: float = 1.0,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit and save depth-limited boosted trees, and score the holdout set."""
    return _fit_and_score(
        spark,
        data_dir,
        "boosted_depthwise",
        output,
        EnsembleSize(tree_scale, max_fit_rows),
    )


def fit_boosted_leafwise(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tree_scale: float = 1.0,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit and save leaf-limited boosted trees, and score the holdout set."""
    return _fit_and_score(
        spark,
        data_dir,
        "boosted_leafwise",
        output,
        EnsembleSize(tree_scale, max_fit_rows),
    )


def fit_stacking(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tree_scale: float = 1.0,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit a stacking ensemble on the out-of-fold scores of four base learners, and score the holdout set.

    Writes the model and the meta-learner's weight for each base learner.
    """
    patients = Inputs(spark, data_dir).modelling_table()
    folds = StratifiedFolds(patients.where("NOT is_held_out"))
    size = EnsembleSize(tree_scale, max_fit_rows)
    model = fit_stack(
        folds.whole,
        folds,
        {name: LEARNERS[name].resized(size) for name in BASE_LEARNERS},
    )
    with publish(spark, output) as version:
        model.save(version / "model")
        version.write_json("meta_weights", reliance(model.meta, BASE_LEARNERS))
    return model.score(patients.where("is_held_out")).selectExpr(
        ENCOUNTER_ID,
        "split",
        LABEL,
        "p_logistic",
        "p_random_forest AS p_forest",
        "p_boosted_depthwise AS p_depthwise",
        "p_boosted_leafwise AS p_leafwise",
        "score",
    )


def meta_learner_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a meta-learner on the recorded validation scores and return its weight for each base learner."""
    vectors = checkpoint(
        base_score_vectors(
            Inputs(spark, data_dir).cases("val", BASE_LEARNERS), BASE_LEARNERS
        )
    )
    counts = ClassCounts.of(vectors)
    weights = (
        reliance(Logistic().fit(TrainingSet(vectors, counts)), BASE_LEARNERS)
        if counts.has_both
        else []
    )
    return create_small_dataframe(
        spark,
        [
            (
                row["base_learner"],
                counts.total,
                row["meta_coefficient"],
                row["relative_weight"],
            )
            for row in weights
        ],
        "base_learner string, n bigint, meta_coefficient double, relative_weight double",
    )


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tree_scale: float = 1.0,
    max_fit_rows: int = MAX_FIT_ROWS,
    draws: int = tuning.DRAWS,
    models: str = ",".join(tuning.TUNED_MODELS),
) -> DataFrame:
    """Tune the three tree ensembles with random search, ranking trials by five-fold cross-validated AUC.

    ``models`` is a comma-separated list and may also include logistic and decision_tree. The ``params`` column
    reports unscaled tree counts. Writes each model's best hyperparameters and its refit on the training set.
    """
    folds = StratifiedFolds(
        Inputs(spark, data_dir).modelling_table().where("NOT is_held_out")
    )
    prepared = folds.whole
    size = EnsembleSize(tree_scale, max_fit_rows)
    trials = tuning.random_search(folds, models.split(","), draws, size)
    best = tuning.winners(trials)
    with publish(spark, output) as version:
        version.write_json(
            "tuned_params", {name: trial.settings for name, trial in best.items()}
        )
        run_concurrently_by_key(
            spark,
            lambda name: prepared.fit(name, best[name].learner(size)).save(
                version / "models" / name
            ),
            best,
        )
    return tuning.results_table(spark, trials).selectExpr(
        "model",
        "draw_no",
        f"{prepared.train.counts.total}L AS n_train",
        "params",
        "mean_auc",
        "std_auc",
        "is_best",
    )


def imputer_ablation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare three imputers at increasing validation missingness rates. Also writes the AUCs pivoted by imputer."""
    patients = Inputs(spark, data_dir).modelling_table()
    train = patients.where("NOT is_held_out")
    val = patients.where("split = 'val'")
    ablation = checkpoint(experiments.imputer_ablation(train, val))
    with publish(spark, output) as version:
        version.write_csv("auc_by_imputer", experiments.auc_by_imputer(ablation))
    return ablation


def imbalance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no rebalancing, class weights and synthetic oversampling using validation ranking metrics."""
    patients = Inputs(spark, data_dir).modelling_table()
    encoded = Preprocessor.fit(patients.where("NOT is_held_out")).encode(patients)
    return experiments.imbalance_comparison(
        encoded.where("NOT is_held_out"), encoded.where("split = 'val'")
    )


def leakage_sensitivity(
    spark: SparkSession,
    data_dir: str,
    tree_scale: float = 1.0,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Measure the bias in test AUC caused by splitting by stay instead of by patient."""
    stays = with_features(Inputs(spark, data_dir).clean_stays()).select(
        ENCOUNTER_ID, PATIENT_ID, LABEL, *FEATURES.names
    )
    forest = experiments.LEAKAGE_FOREST.resized(EnsembleSize(tree_scale, max_fit_rows))
    return experiments.leakage_sensitivity(materialise(stays), forest)
