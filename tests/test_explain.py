"""Test feature attribution methods against brute-force implementations on small synthetic models."""

import math
from collections.abc import Callable
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.columns import FEATURES
from stayrisk.explain import shapley, summaries
from stayrisk.explain.surrogate import local_surrogates
from stayrisk.learning.leaf_model import Branch, Leaf, LeafModel
from stayrisk.operators.matrices import as_vectors
from stayrisk.plans import explanation, serving
from stayrisk.plans.inputs import Inputs
from tests.support import assert_same_rows, collect_sorted_rows

MODEL = LeafModel(
    [
        Leaf(0.1, ()),
        Leaf(-0.4, (Branch("a", 1, False, 0.6),)),
        Leaf(0.3, (Branch("a", 1, True, 0.4), Branch("b", 0, False, 0.5))),
        Leaf(
            0.8,
            (
                Branch("a", 1, True, 0.4),
                Branch("b", 0, True, 0.5),
                Branch("a", 2, True, 0.3),
            ),
        ),
        Leaf(
            0.5,
            (
                Branch("c", 1, False, 0.0),
                Branch("b", 1, True, 0.2),
                Branch("a", 0, True, 1.0),
            ),
        ),
    ]
)
POPULATION = np.array(
    list(product([0, 1, 2, 3, np.nan], [0, 1, 2, 2], [1, 2, np.nan])) * 5
)


@pytest.fixture(scope="module")
def population(spark):
    df = spark.createDataFrame(
        pa.table(
            {
                "encounter_id": np.arange(len(POPULATION)),
                "inputs": as_vectors(POPULATION),
            }
        )
    )
    return MODEL.score(df).select("encounter_id", "inputs", "score")


def matches_branch(branch: Branch, rows: np.ndarray, features: list[str]) -> np.ndarray:
    return (rows[..., features.index(branch.feature)] > branch.cut) == branch.above


def predict_scores(rows: np.ndarray) -> np.ndarray:
    log_odds = sum(
        leaf.value
        * math.prod(matches_branch(b, rows, MODEL.features) for b in leaf.path)
        for leaf in MODEL.leaves
    )
    return 1 / (1 + np.exp(-log_odds))


def shapley_by_permutations(
    value_fn: Callable[[tuple[int, ...]], float], num_features: int
) -> np.ndarray:
    values = np.zeros(num_features)
    for order in permutations(range(num_features)):
        values[list(order)] += np.diff(
            [value_fn(order[:size]) for size in range(num_features + 1)]
        )
    return values / math.factorial(num_features)


def pivot_to_matrix(df, column: str) -> np.ndarray:
    return (
        df.toPandas()
        .pivot(index="encounter_id", columns="feature", values=column)
        .to_numpy()
    )


def test_tree_shap_values_are_exact(population):
    def compute_exact_shapley(row: np.ndarray) -> np.ndarray:
        def get_branch_weight(branch: Branch, coalition: tuple[int, ...]) -> float:
            in_coalition = MODEL.features.index(branch.feature) in coalition
            return (
                matches_branch(branch, row, MODEL.features)
                if in_coalition
                else branch.fraction
            )

        return shapley_by_permutations(
            lambda coalition: sum(
                leaf.value
                * math.prod(get_branch_weight(b, coalition) for b in leaf.path)
                for leaf in MODEL.leaves
            ),
            3,
        )

    actual = pivot_to_matrix(
        shapley.compute_tree_shap(MODEL, population), "contribution"
    )
    np.testing.assert_allclose(
        actual, [compute_exact_shapley(row) for row in POPULATION], atol=1e-12
    )


def test_tree_shap_values_are_additive_for_deep_tree(frame):
    deep_model = LeafModel(
        [Leaf(2.0, tuple(Branch(f"f{n}", 0, True, 0.5 + n / 20) for n in range(9)))]
    )
    df = frame(
        "encounter_id int, inputs array<double>",
        [(0, [1.0] * 9), (1, [1.0] * 7 + [0.0, None])],
    )
    shap_df = shapley.compute_tree_shap(deep_model, df)
    log_odds = (
        pivot_to_matrix(shap_df, "contribution").sum(axis=1)
        + shap_df.first().base_value
    )
    assert log_odds == pytest.approx([2, 0], abs=1e-12)


def test_sampled_shapley_values_are_accurate_and_additive(population):
    def compute_exact_shapley(row: np.ndarray) -> np.ndarray:
        return shapley_by_permutations(
            lambda coalition: predict_scores(
                np.where(np.isin(range(3), coalition), row, POPULATION)
            ).mean(),
            3,
        )

    shap_df = shapley.sampled_shapley(
        MODEL.score, MODEL.features, population, population.where("encounter_id < 60")
    )
    actual = pivot_to_matrix(shap_df, "contribution")
    assert (
        np.sqrt(
            np.mean(
                (actual - [compute_exact_shapley(row) for row in POPULATION[:60]]) ** 2
            )
        )
        < 0.01
    )
    np.testing.assert_allclose(
        actual.sum(axis=1) + predict_scores(POPULATION).mean(),
        predict_scores(POPULATION[:60]),
        atol=1e-12,
    )


def test_local_surrogates_approximate_full_population_fit(population):
    quartiles = np.nanquantile(POPULATION, [0.25, 0.5, 0.75], axis=0)
    bins = np.where(
        np.isnan(POPULATION), -1, (POPULATION[:, None] > quartiles).sum(axis=1)
    )

    def fit_exact_surrogate(row_bins: np.ndarray) -> np.ndarray:
        sqrt_weights = np.sqrt(np.exp(-(bins != row_bins).sum(axis=1) / (1.125 * 3)))
        design = np.column_stack([bins == row_bins, np.ones(len(bins))])
        return np.linalg.lstsq(
            design * sqrt_weights[:, None], predict_scores(POPULATION) * sqrt_weights
        )[0][:3]

    surrogates_df = local_surrogates(
        MODEL.score, MODEL.features, population, population.where("encounter_id < 60")
    )
    assert (pivot_to_matrix(surrogates_df, "bin_no") == bins[:60]).all()
    assert (
        np.sqrt(
            np.mean(
                (
                    pivot_to_matrix(surrogates_df, "coefficient")
                    - [fit_exact_surrogate(row_bins) for row_bins in bins[:60]]
                )
                ** 2
            )
        )
        < 0.005
    )


def test_explanations_are_empty_without_features_or_rows(population):
    constant_model = LeafModel([Leaf(1.0, ())])
    scored_df = constant_model.score(constant_model.with_inputs(population))
    assert shapley.compute_tree_shap(constant_model, scored_df).isEmpty()
    for explainer in (shapley.sampled_shapley, local_surrogates):
        assert explainer(
            constant_model.score, constant_model.features, scored_df, scored_df
        ).isEmpty()
        assert explainer(
            MODEL.score, MODEL.features, population, population.where("score > 1")
        ).isEmpty()


def test_rank_agreement_aggregates_terms_by_longest_feature_prefix(frame):
    features = ["a", "a_b", "c", "d", "e"]
    terms = [
        ("a_x", 3),
        ("a_y", 3),
        ("a_b_x", 5),
        ("c", 4),
        ("d", 2),
        ("e", 2),
        ("ab", 9),
    ]
    attribution_df = frame("term string, mean_abs_contribution double", terms)
    permutation_df = frame(
        "feature string, auc_drop double", zip(features, [5, 4, 3, 1, 2], strict=True)
    )
    assert collect_sorted_rows(
        summaries.compute_rank_agreement(
            attribution_df, permutation_df, features, top=3
        )
    ) == [
        (
            ["ab", "a", "a_b"],
            ["a", "a_b", "c"],
            ["a", "a_b"],
            2,
            66.7,
            pytest.approx(math.sqrt(0.95)),
        )
    ]
    assert (
        summaries.compute_rank_agreement(
            attribution_df, permutation_df.limit(4), features
        )
        .first()
        .spearman_rho
        is None
    )


def test_compiled_and_batched_tree_scores_match(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    model = inputs.boosted_model()
    df = model.with_inputs(inputs.feature_table()).select("encounter_id", "inputs")
    batched_df, compiled_df = (
        model.score(df, max_compiled_leaves=limit).drop("inputs")
        for limit in (0, 10**6)
    )
    assert_same_rows(batched_df, compiled_df.toArrow())


def test_rank_agreement_uses_permutation_importance_of_saved_model(spark, messy_dir):
    auc_drops = (
        explanation.permutation_importance(spark, messy_dir)
        .toPandas()
        .set_index("feature")
        .auc_drop
    )
    assert list(auc_drops.index) == list(FEATURES.names) and auc_drops["acarbose"] == 0
    agreement = explanation.importance_rank_agreement(spark, messy_dir).first()
    assert agreement.permutation_top == list(auc_drops.nlargest(15).index)
    assert agreement.shared_features == sorted(
        set(agreement.permutation_top) & set(agreement.attribution_top)
    )


def test_every_flagged_patient_has_shapley_and_surrogate_explanations(spark, messy_dir):
    scores = (
        serving.score_tree_ensemble(spark, messy_dir)
        .toPandas()
        .set_index("encounter_id")
        .score.sort_index()
    )
    flagged_scores = scores[scores >= 0.655]
    shap_pdf = explanation.sampled_shapley_values(spark, messy_dir).toPandas()
    np.testing.assert_allclose(
        shap_pdf.groupby("encounter_id").contribution.sum() + scores.mean(),
        flagged_scores,
    )
    surrogates_pdf = explanation.local_surrogate(spark, messy_dir).toPandas()
    assert len(surrogates_pdf) == len(shap_pdf) and set(
        surrogates_pdf.encounter_id
    ) == set(flagged_scores.index)
