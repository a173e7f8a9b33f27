"""Global and local explanations of the saved models' predictions."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import FEATURES, LABEL, ENCOUNTER_ID
from stayrisk.explain import linear, shapley, summaries
from stayrisk.explain.permutation import additive_permutation_importance
from stayrisk.explain.surrogate import local_surrogates
from stayrisk.functions.decisions import flagged
from stayrisk.learning.leaf_model import LeafModel
from stayrisk.learning.linear_terms import LinearTerms
from stayrisk.operators.ranking import case_studies
from stayrisk.operators.serving import build_record_features
from stayrisk.plans.ingestion import align_discharge_records
from stayrisk.plans.inputs import Inputs
from stayrisk.policy import SERVING_MODEL, SERVING_THRESHOLD
from stayrisk.runtime import checkpoint, materialise


def pick_case_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the serving model's most confident prediction in each confusion matrix cell for review."""
    return case_studies(
        Inputs(spark, data_dir).cases("test", (SERVING_MODEL,)), SERVING_THRESHOLD
    )


def global_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the linear model's top terms by mean absolute contribution, with their effect direction."""
    inputs = Inputs(spark, data_dir)
    return summaries.rank_top_terms(
        linear.compute_term_effects(inputs.linear_model(), inputs.feature_table()), top
    )


def translate_features(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Annotate the most important terms with their clinical meaning and whether they are actionable."""
    importance = global_importance(spark, data_dir, top).drop("direction")
    return summaries.add_clinical_annotations(
        importance, Inputs(spark, data_dir).registry()
    )


def local_explanation(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the largest term contributions to each discharge message's score."""
    inputs = Inputs(spark, data_dir)
    records = build_record_features(
        align_discharge_records(spark, data_dir), inputs.codes()
    )
    return linear.get_top_contributions(
        inputs.linear_model(), inputs.feature_table(), records, ["message_id"], top
    )


def _permutation_importance(model: LinearTerms, patients: DataFrame) -> DataFrame:
    return additive_permutation_importance(
        model.score(patients), model.effects(), FEATURES.names
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the linear model's AUC when each feature is permuted across patients."""
    inputs = Inputs(spark, data_dir)
    return _permutation_importance(inputs.linear_model(), inputs.feature_table())


def importance_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the feature rankings from attribution and permutation importance."""
    inputs = Inputs(spark, data_dir)
    model = inputs.linear_model()
    patients = materialise(
        inputs.feature_table().select(ENCOUNTER_ID, LABEL, *FEATURES.names)
    )
    importance = summaries.rank_top_terms(linear.compute_term_effects(model, patients))
    return summaries.compute_rank_agreement(
        importance, _permutation_importance(model, patients), FEATURES.names
    )


def _tree_contributions(inputs: Inputs) -> DataFrame:
    model = inputs.boosted_model()
    return shapley.compute_tree_shap(
        model, model.with_inputs(inputs.feature_table()).select(ENCOUNTER_ID, "inputs")
    )


def tree_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each patient's boosted-tree log-odds into exact per-feature Shapley values."""
    return _tree_contributions(Inputs(spark, data_dir)).select(
        ENCOUNTER_ID, "feature", "contribution", "base_value"
    )


def expected_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feature's effect in the boosted model against the clinically expected direction."""
    inputs = Inputs(spark, data_dir)
    effects = summaries.compute_feature_effects(_tree_contributions(inputs))
    return summaries.check_effect_directions(effects, inputs.registry())


def _load_cohort_and_flagged(
    spark: SparkSession, data_dir: str
) -> tuple[LeafModel, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    model = inputs.boosted_model()
    cohort = checkpoint(
        model.score(model.with_inputs(inputs.feature_table())).select(
            ENCOUNTER_ID, "inputs", "score"
        )
    )
    return model, cohort, cohort.where(flagged("score"))


def sampled_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model-agnostic Shapley values on the probability scale for each flagged patient."""
    model, cohort, flagged_patients = _load_cohort_and_flagged(spark, data_dir)
    explanations = shapley.sampled_shapley(
        model.score,
        model.features,
        cohort,
        flagged_patients,
        matrix_scorer=model.matrix_scorer(),
    )
    return explanations.select(
        ENCOUNTER_ID, "feature", "contribution", "score", "base_value"
    )


def local_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weighted linear surrogate of the boosted model around each flagged patient as a cross-check."""
    model, cohort, flagged_patients = _load_cohort_and_flagged(spark, data_dir)
    explanations = local_surrogates(
        model.score, model.features, cohort, flagged_patients
    )
    return explanations.select(ENCOUNTER_ID, "feature", "bin_no", "coefficient")
