import numpy as np
import pyarrow as pa

from stayrisk.explain.shapley import sampled_shapley
from stayrisk.learning.leaf_model import Branch, Leaf, LeafModel
from stayrisk.operators.matrices import as_vectors
from tests.support import assert_same_rows
from tests.test_explain import MODEL, POPULATION, predict_scores


def test_matrix_scorer_matches_reference_for_overlapping_leaves_and_wide_tree():
    np.testing.assert_allclose(
        MODEL.matrix_scorer()(POPULATION.T), predict_scores(POPULATION)
    )
    wide_model = LeafModel(
        [
            Leaf(n / 300, (Branch("a", n, True, 1), Branch("a", n + 1, False, 1)))
            for n in range(300)
        ]
    )
    leaf_ids = np.arange(300)
    np.testing.assert_allclose(
        wide_model.matrix_scorer()(leaf_ids[None] + 0.5),
        1 / (1 + np.exp(-leaf_ids / 300)),
    )


def test_sampled_shapley_values_match_for_matrix_and_dataframe_scoring(spark):
    columns = {
        "encounter_id": np.arange(len(POPULATION)),
        "inputs": as_vectors(POPULATION),
    }
    df = spark.createDataFrame(
        pa.table(columns | {"score": predict_scores(POPULATION)})
    )
    matrix_shap_df = sampled_shapley(
        MODEL.score, MODEL.features, df, df, matrix_scorer=MODEL.matrix_scorer()
    )
    assert_same_rows(
        matrix_shap_df, sampled_shapley(MODEL.score, MODEL.features, df, df).toArrow()
    )
