"""Explainability report for a training run's best ensemble."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.columns import FEATURES, LABEL, ENCOUNTER_ID
from stayrisk.explain import summaries
from stayrisk.explain.permutation import permutation_importance
from stayrisk.explain.shapley import compute_tree_shap
from stayrisk.explain.surrogate import local_surrogates
from stayrisk.functions.sql import with_expressions
from stayrisk.learning.leaf_model import LeafModel
from stayrisk.learning.models import RiskModel
from stayrisk.operators.association import agreement
from stayrisk.operators.ordering import top_per_key
from stayrisk.operators.ranking import case_studies
from stayrisk.plans.inputs import Inputs
from stayrisk.plans.run_lookup import load_or_train
from stayrisk.runtime import (
    checkpoint,
    run_concurrently,
    materialise,
    create_small_dataframe,
)
from stayrisk.sources.folders import Folder
from stayrisk.sources.versions import publish

REASONS_PER_PATIENT = 12


def explain_trained_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
    tree_scale: float = 1.0,
) -> DataFrame:
    """Load a training run's best ensemble and explain its predictions on the run's full test set.

    ``run`` is the training job's output folder. If it contains no run, a fast run is trained first, with tree counts
    scaled by ``tree_scale``. A stacking ensemble has no trees of its own, so exact attributions are computed on the
    run's boosted surrogate, and the report includes the surrogate's fidelity to the ensemble. As a cross-check,
    permutation importance is computed on the ensemble itself.

    Returns the most important encoded columns, with their clinical descriptions and both cross-checks.
    """
    inputs = Inputs(spark, data_dir)
    saved_run = load_or_train(inputs, run, tree_scale)
    registry = inputs.registry()
    test_set = (
        inputs.feature_table()
        .join(saved_run.test_patients(), ENCOUNTER_ID, "left_semi")
        .select(ENCOUNTER_ID, LABEL, *FEATURES.names)
    )
    ensemble, surrogate, patients = run_concurrently(
        spark,
        [
            lambda: saved_run.model("ensemble"),
            saved_run.surrogate_leaves,
            lambda: materialise(test_set),
        ],
    )
    scored = checkpoint(_score_ensemble_and_surrogate(ensemble, surrogate, patients))

    with publish(spark, output) as report:
        perm_importance, shap_importance, fidelity, _ = run_concurrently(
            spark,
            [
                lambda: permutation_importance(
                    patients, ensemble.score, FEATURES.names
                ),
                lambda: _write_attributions(report, surrogate, scored, registry),
                lambda: agreement(scored, ["ensemble_score", "score"])
                .drop("a", "b")
                .first()
                .asDict(),
                lambda: _write_case_studies(
                    report, surrogate, scored, saved_run.threshold("ensemble")
                ),
            ],
        )
        model_names = {role: saved_run.name(role) for role in ("ensemble", "surrogate")}
        report.write_json("surrogate_fidelity", model_names | fidelity)
        report.write_json(
            "sources",
            {"feature_registry": "site" if inputs.has_registry() else "built-in"},
        )
        report.write_csv("permutation_importance", perm_importance)
        rank_agreement = summaries.compute_rank_agreement(
            shap_importance, perm_importance, FEATURES.names
        )
        report.write_json("rank_agreement", rank_agreement.first().asDict())

        term_feature_pairs = [
            (term, summaries.get_source_feature(term, FEATURES.names))
            for term in surrogate.features
        ]
        overview = (
            summaries.add_clinical_annotations(shap_importance, registry)
            .join(
                create_small_dataframe(
                    spark, term_feature_pairs, "term string, feature string"
                ),
                "term",
            )
            .join(perm_importance.select("feature", "auc_drop"), "feature", "left")
            .withColumns({role: F.lit(name) for role, name in model_names.items()})
            .withColumn("surrogate_rho", F.lit(fidelity["spearman_rho"]).cast("double"))
        )
        return report.write_table("overview", overview)


def _score_ensemble_and_surrogate(
    ensemble: RiskModel, surrogate: LeafModel, patients: DataFrame
) -> DataFrame:
    """Compute ``ensemble_score`` and the surrogate's ``inputs`` and ``score`` using the run's shared preprocessor."""
    scored = ensemble.score_encoded(
        ensemble.preprocessor.encode(patients)
    ).withColumnRenamed("score", "ensemble_score")
    with_inputs = surrogate.with_encoded_inputs(
        scored, ensemble.preprocessor.column_names
    )
    return surrogate.score(with_inputs).select(
        ENCOUNTER_ID, LABEL, "ensemble_score", "inputs", "score"
    )


def _write_attributions(
    report: Folder, surrogate: LeafModel, scored: DataFrame, registry: DataFrame
) -> DataFrame:
    """Write the top SHAP values per patient, global importance and the sign check; return global importance."""
    contributions = materialise(
        compute_tree_shap(surrogate, scored.select(ENCOUNTER_ID, "inputs"))
    )
    order_by = [F.abs("contribution").desc(), "feature"]
    report.write_table(
        "local_attributions",
        top_per_key(contributions, [ENCOUNTER_ID], order_by, REASONS_PER_PATIENT),
    )
    effects = checkpoint(summaries.compute_feature_effects(contributions))
    report.write_csv(
        "expected_signs", summaries.check_effect_directions(effects, registry)
    )
    importance = checkpoint(
        summaries.rank_top_terms(effects.withColumnRenamed("feature", "term"))
    )
    report.write_csv(
        "global_importance", summaries.add_clinical_annotations(importance, registry)
    )
    return importance


def _write_case_studies(
    report: Folder, surrogate: LeafModel, scored: DataFrame, threshold: float
) -> None:
    """Write the ensemble's four case studies, with a local linear surrogate for each as a cross-check."""
    studies = checkpoint(
        case_studies(with_expressions(scored, {"score": "ensemble_score"}), threshold)
    )
    report.write_csv("case_studies", studies)
    points = scored.select(ENCOUNTER_ID, "inputs")
    coefficients = local_surrogates(
        surrogate.score, surrogate.features, points, points.join(studies, ENCOUNTER_ID)
    )
    report.write_csv(
        "case_study_surrogates",
        coefficients.select(
            "case_type", ENCOUNTER_ID, "feature", "bin_no", "coefficient"
        ),
    )
