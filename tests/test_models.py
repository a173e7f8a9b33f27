import inspect
import json
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors

from stayrisk import cli
from stayrisk.columns import FeatureRoles
from stayrisk.functions.sql import with_expressions
from stayrisk.learning.cross_validation import StratifiedFolds, PreparedTrainingData
from stayrisk.learning.encoding import ValueCounts, fit_scales
from stayrisk.learning.imputation import MedianImputer
from stayrisk.learning.leaf_model import LeafModel
from stayrisk.learning.logistic import Logistic
from stayrisk.learning.models import LEARNERS, RiskModel
from stayrisk.learning.preprocessing import Preprocessor
from stayrisk.learning.training_set import ClassCounts, TrainingSet
from stayrisk.learning.trees import DecisionTree, Forest, EnsembleSize, TreeModel
from stayrisk.plans import fitting
from stayrisk.plans.inputs import Inputs
from stayrisk.policy import BASE_LEARNERS
from stayrisk.runtime import run_concurrently_by_key
from stayrisk.sources.folders import Folder
from stayrisk.sources.versions import get_latest_version
from tests.support import pairwise_auc, collect_sorted_rows

ENCODED_SCHEMA = "encounter_id bigint, label int, features array<double>"


def objective_gradient(
    x: np.ndarray, y: np.ndarray, intercept: float, coefficients, balanced: bool = True
) -> np.ndarray:
    """Return the gradient of the summed weighted log loss plus ``0.5 * ||coefficients||^2`` (zero only at the optimum)."""
    weights = len(y) / (2 * np.bincount(y))[y] if balanced else 1
    residuals = weights * (np.exp(-np.logaddexp(0, -intercept - x @ coefficients)) - y)
    return np.append(residuals.sum(), residuals @ x + coefficients)


@pytest.mark.parametrize("imputation", ["median", "nearest", "chained"])
def test_preprocessor_save_load_round_trip(spark, frame, tmp_path, imputation):
    schema = "encounter_id bigint, x int, y int, flat int, on int, kind string, pair string, same string"
    roles = FeatureRoles(
        numeric=("x", "y", "flat"), flags=("on",), nominal=("kind", "pair", "same")
    )
    kinds = ["rare", "1%", "1%"] + ["it's", None] * 98 + [None]
    train_df = frame(
        schema,
        [
            (n, n or None, n % 7, 5, n % 2, kind, "ab"[n % 2], "s")
            for n, kind in enumerate(kinds)
        ],
    )
    test_df = frame(
        schema,
        [
            (1, None, None, 9, 1, "unseen", "unseen", "t"),
            (2, 10**6, 3, 5, 0, None, "a", "s"),
        ],
    )
    preprocessor = Preprocessor.fit(train_df, roles, imputation)
    preprocessor.save(Folder(spark, str(tmp_path)))

    assert preprocessor.column_names == [
        "kind_1%",
        "kind_Unknown",
        "kind_infrequent",
        "kind_it's",
        "missingindicator_x",
        "on",
        "pair_a",
        "pair_b",
        "x",
        "y",
    ]
    encoded = collect_sorted_rows(
        preprocessor.encode(test_df).select("encounter_id", "features")
    )
    assert encoded[0][1][:4] + encoded[0][1][5:8] == [0, 0, 1, 0, 1, 0, 0]
    assert encoded[1][1][8] == pytest.approx(3**0.5, abs=0.05)
    reloaded = Preprocessor.load(Folder(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(reloaded.encode(test_df).select("encounter_id", "features"))
        == encoded
    )


@pytest.mark.parametrize("balanced", [True, False])
def test_logistic_converges_on_separable_collinear_data(frame, balanced):
    feature = np.append(np.random.default_rng(0).normal(size=199), 300)
    x = np.column_stack([feature, 2 * feature, np.ones(200)])
    y = (feature > 1).astype(int)
    train = TrainingSet.of(
        frame(ENCODED_SCHEMA, zip(range(200), y.tolist(), x.tolist(), strict=True))
    )
    model = Logistic(balanced=balanced).fit(train)
    assert (
        np.abs(
            objective_gradient(x, y, model.intercept, model.coefficients, balanced)
        ).max()
        < 1e-6
    )


def test_scales_from_value_counts_match_scales_fitted_on_imputed_data(frame):
    rng = np.random.default_rng(0)
    names = [f"c{i}" for i in range(12)]
    values = rng.integers(0, [2, 5, 1000] * 4, (40, 12)).astype(object)
    values[rng.random((40, 12)) < np.repeat([0.1, 0.3, 0.6, 0.9], 3)] = None
    df = frame(", ".join(f"{name} int" for name in names), values.tolist())
    indicators = {f"missingindicator_{name}": f"int({name} IS NULL)" for name in names}
    imputed_df = MedianImputer.fit(df, names).fill(with_expressions(df, indicators))
    for tail in (Fraction(1, 200), Fraction(3, 10), Fraction(49, 100)):
        actual = ValueCounts(df, names).scales_after_median_fill(tail)
        expected = fit_scales(imputed_df, [*names, *indicators], tail)
        assert {name: vars(scale) for name, scale in actual.items()} == {
            name: pytest.approx(vars(scale)) for name, scale in expected.items()
        }


@pytest.fixture(scope="module")
def noise(spark) -> TrainingSet:
    features = ", ".join(
        f"double(pmod(xxhash64({column}, id), 30))" for column in range(6)
    )
    columns = (
        "id AS encounter_id",
        "int(id % 4 = 0) AS label",
        f"array({features}) AS features",
    )
    return TrainingSet.of(spark.range(30_000).selectExpr(*columns))


def test_forest_trained_in_parts_averages_all_trees_after_reload(
    spark, noise, tmp_path
):
    model = Forest(trees=31, depth=3).fit(noise)
    folder = Folder(spark, str(tmp_path))
    df = noise.rows.limit(1)
    model.save(folder)
    vector = Vectors.dense(df.first().features)
    tree_scores = [
        tree.predictProbability(vector)[1]
        for part in model.parts
        for tree in part.trees
    ]
    assert len(model.parts) == 3 and len(set(tree_scores)) == 31
    assert TreeModel.load(folder, "forest").predict(df, "p").first().p == pytest.approx(
        np.mean(tree_scores)
    )


def test_trees_train_on_stratified_sample_of_requested_size(noise):
    counts = noise.counts.at_most(2000)
    assert ClassCounts.of(noise.vectors(counts)) == counts == ClassCounts(1500, 500)
    assert noise.counts.at_most(0) == noise.counts.at_most(10**6) == noise.counts
    tree = (
        DecisionTree(depth=30, leaf_rows=500)
        .resized(EnsembleSize(max_fit_rows=2000))
        .fit(noise)
    )
    assert tree.parts[0].numNodes <= 7


def test_jobs_train_full_size_ensembles_by_default(spark, small_dir, tmp_path):
    job_params = {
        job: inspect.signature(job).parameters for job in cli.get_jobs().values()
    }
    assert {
        params[name].default
        for params in job_params.values()
        for name in params
        if name.endswith("tree_scale")
    } == {1.0}
    assert [
        getattr(learner.resized(EnsembleSize()), "trees", 1)
        for learner in LEARNERS.values()
    ] == [1, 1, 200, 600, 500, 600]
    fitting.fit_random_forest(spark, small_dir, str(tmp_path))
    metadata = (
        get_latest_version(spark, str(tmp_path)) / "model" / "members" / "random_forest"
    ).read_json("shape")
    assert (metadata["trees"], metadata["fewest_leaf_rows"]) == (600, 10)


def test_training_set_requires_both_classes(frame):
    with pytest.raises(ValueError, match="both labels"):
        TrainingSet.of(frame(ENCODED_SCHEMA, [(1, 0, [1.0]), (2, 0, [2.0])]))


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("fits")


@pytest.fixture(scope="module")
def held_out_scores(spark, medium_dir, outputs) -> dict[str, pd.DataFrame]:
    jobs = {
        "logistic": fitting.fit_logistic,
        "decision_tree": fitting.fit_decision_tree,
        "bagged_trees": partial(fitting.fit_bagged_trees, tree_scale=0.05),
        "random_forest": partial(fitting.fit_random_forest, tree_scale=0.05),
        "boosted_depthwise": partial(fitting.fit_boosted_depthwise, tree_scale=0.05),
        "boosted_leafwise": partial(fitting.fit_boosted_leafwise, tree_scale=0.05),
    }
    return run_concurrently_by_key(
        spark,
        lambda name: jobs[name](spark, medium_dir, str(outputs / name)).toPandas(),
        jobs,
    )


def test_every_learner_has_holdout_auc_comparable_to_baseline(held_out_scores):
    test_scores = {
        name: scores[scores.split == "test"] for name, scores in held_out_scores.items()
    }
    aucs = {
        name: pairwise_auc(scores.label, scores.score)
        for name, scores in test_scores.items()
    }
    assert all(
        max(0.55, aucs["logistic"] - 0.08) < auc < 0.85 for auc in aucs.values()
    ), aucs
    assert held_out_scores["decision_tree"].score.nunique() <= 64


def test_leaf_model_scores_match_saved_boosted_model(
    spark, small_dir, held_out_scores, outputs
):
    folder = get_latest_version(spark, str(outputs / "boosted_leafwise")) / "model"
    model = RiskModel.load(folder)
    assert all(
        tree.numNodes < 2 * 31
        for tree in model.members["boosted_leafwise"].parts[0].trees
    )

    names = model.preprocessor.column_names
    leaf_model = LeafModel.from_saved_boosting(
        folder / "members" / "boosted_leafwise" / "boosted", names
    )
    scored_df = model.score_encoded(
        model.preprocessor.encode(Inputs(spark, small_dir).modelling_table())
    )
    rescored_df = leaf_model.score(
        leaf_model.with_encoded_inputs(
            scored_df.withColumnRenamed("score", "expected"), names
        )
    )
    assert rescored_df.selectExpr("max(abs(score - expected))").first()[0] < 1e-12


def test_out_of_fold_scores_do_not_leak_labels(spark):
    noise_df = spark.range(1000).selectExpr(
        "id AS encounter_id", "int(xxhash64(id) > 0) AS label"
    )
    noise_df = with_expressions(
        noise_df,
        {name: f"pmod(xxhash64('{name}', encounter_id), 20)" for name in "abc"},
    )
    roles = FeatureRoles(numeric=tuple("abc"))
    overfit_tree = DecisionTree(depth=20, leaf_rows=1)
    in_sample = (
        PreparedTrainingData.of(noise_df, roles)
        .fit("tree", overfit_tree)
        .score(noise_df)
        .toPandas()
    )
    out_of_fold = (
        StratifiedFolds(noise_df, roles).scores({"tree": overfit_tree}).toPandas()
    )
    assert sorted(out_of_fold.encounter_id) == list(range(1000))
    assert pairwise_auc(in_sample.label, in_sample.score) > 0.95
    assert pairwise_auc(out_of_fold.label, out_of_fold.score) == pytest.approx(
        0.5, abs=0.06
    )


def test_stacking_model_is_linear_in_base_scores_and_reloads(
    spark, small_dir, tmp_path
):
    def index_by_encounter(df) -> pd.DataFrame:
        return df.toPandas().set_index("encounter_id").sort_index()

    stacked = index_by_encounter(
        fitting.fit_stacking(spark, small_dir, str(tmp_path), tree_scale=0.005)
    )
    base_scores = stacked[["p_logistic", "p_forest", "p_depthwise", "p_leafwise"]]
    weights = [
        row["meta_coefficient"]
        for row in get_latest_version(spark, str(tmp_path)).read_json("meta_weights")
    ]
    assert (
        np.ptp(np.log(stacked.score / (1 - stacked.score)) - base_scores @ weights)
        < 1e-9
    )
    np.testing.assert_allclose(
        stacked.p_logistic,
        index_by_encounter(fitting.fit_logistic(spark, small_dir)).score,
        atol=1e-9,
    )

    reloaded = RiskModel.load(get_latest_version(spark, str(tmp_path)) / "model")
    rescored = index_by_encounter(
        reloaded.score(Inputs(spark, small_dir).feature_table()).select(
            "encounter_id", "score"
        )
    )
    np.testing.assert_allclose(rescored.score[stacked.index], stacked.score, atol=1e-12)


def test_meta_learner_weights_are_optimal_for_stored_scores(spark, small_dir):
    val_pdf = Inputs(spark, small_dir).cases("val").toPandas()
    wide_pdf = val_pdf.pivot(
        index=["encounter_id", "label"], columns="model", values="score"
    )[list(BASE_LEARNERS)].dropna()
    x = wide_pdf.to_numpy()
    y = wide_pdf.index.get_level_values("label").to_numpy()
    weights_pdf = fitting.meta_learner_weights(spark, small_dir).toPandas()
    coefficients = weights_pdf.meta_coefficient.to_numpy()
    intercept = 0.0
    for _ in range(200):
        intercept -= 4 * objective_gradient(x, y, intercept, coefficients)[0] / len(y)
    assert np.abs(objective_gradient(x, y, intercept, coefficients)).max() < 1e-6
    assert set(weights_pdf.n) == {
        len(y)
    } and weights_pdf.relative_weight.sum() == pytest.approx(1)


def test_rebalancing_changes_training_set_but_not_validation_set(spark, small_dir):
    results = {
        row.strategy: row
        for row in fitting.imbalance_comparison(spark, small_dir).collect()
    }
    val_pdf = fitting.fit_logistic(spark, small_dir).where("split = 'val'").toPandas()
    assert {row.n_val for row in results.values()} == {len(val_pdf)}
    assert (
        results["none"].n_fit_rows
        == results["balanced"].n_fit_rows
        < results["oversampled"].n_fit_rows
    )
    assert results["balanced"].val_roc_auc == pytest.approx(
        pairwise_auc(val_pdf.label, val_pdf.score)
    )


def test_imputer_ablation_reproduces_baseline_and_handles_dirty_data(
    spark, messy_dir, tmp_path
):
    results = (
        fitting.imputer_ablation(spark, messy_dir, str(tmp_path))
        .toPandas()
        .set_index(["missing_pct", "imputer"])
    )
    val_pdf = fitting.fit_logistic(spark, messy_dir).where("split = 'val'").toPandas()
    assert len(results.dropna()) == 12 and set(results.n_val) == {len(val_pdf)}
    assert results.val_roc_auc[0, "median"] == pytest.approx(
        pairwise_auc(val_pdf.label, val_pdf.score)
    )
    assert get_latest_version(spark, str(tmp_path)).has("auc_by_imputer.csv")
