"""Evaluate and compare models using their recorded held-out scores."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from stayrisk.functions.decisions import is_probability
from stayrisk.operators import calibration, ranking, scores, significance, thresholds
from stayrisk.plans.inputs import Inputs
from stayrisk.plans.reports import write_comparison
from stayrisk.policy import BASE_LEARNERS, BASELINE_MODEL, CAPACITY, SERVING_MODEL
from stayrisk.runtime import checkpoint, create_small_dataframe
from stayrisk.sources.versions import publish

_COMPARED_MODELS = (SERVING_MODEL, BASELINE_MODEL)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision and Brier score per model and split."""
    return ranking.ranking_metrics(Inputs(spark, data_dir).cases(), ["model", "split"])


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC within 0.001 and average precision within 0.005, using histograms to avoid a sort."""
    estimates = ranking.binned_ranking_metrics(
        Inputs(spark, data_dir).cases(), ["model", "split"]
    )
    return estimates.withColumnsRenamed(
        {"roc_auc": "approx_roc_auc", "pr_auc": "approx_pr_auc"}
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves on the test set."""
    return ranking.curves(Inputs(spark, data_dir).cases("test"), ["model"])


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk by score decile for each model."""
    return calibration.calibration_curve(
        Inputs(spark, data_dir).cases("test"), ["model"]
    )


def capacity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmissions reached per 1,000 discharges by calling each model's top 10% of patients."""
    calls_per_1000 = float(1000 * CAPACITY)
    return ranking.capacity_metrics(
        Inputs(spark, data_dir).cases("test"), ["model"]
    ).selectExpr(
        "model",
        "n",
        "n_called",
        "base_rate",
        "precision_at_10pct",
        "lift_at_10pct",
        f"{calls_per_1000} * precision_at_10pct AS reached_per_1000",
        f"{calls_per_1000} * base_rate AS random_per_1000",
        "reached_per_1000 - random_per_1000 AS additional_per_1000",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cost, flagged rate and classification metrics at 393 thresholds on the validation set."""
    return thresholds.cost_sweep(Inputs(spark, data_dir).cases("val"), ["model"])


def threshold_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's minimum-cost thresholds with and without the capacity limit, plus the 0.5 default."""
    cases = checkpoint(
        Inputs(spark, data_dir).cases("val").select("model", "score", "label")
    )
    best_model = thresholds.best_model(ranking.ranking_metrics(cases, ["model"]))
    sweep = thresholds.cost_sweep(
        cases.join(best_model, "model", "left_semi"), ["model"]
    )
    return thresholds.choose_thresholds(sweep, ["model"]).select(
        "regime",
        "model",
        "threshold",
        "flagged_rate",
        "recall",
        "precision",
        "expected_cost",
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select each model's threshold and the best model on the validation set, then compare all on the test set.

    Writes one table per regime, and the best model's name and threshold.
    """
    comparison = checkpoint(thresholds.compare_models(Inputs(spark, data_dir).cases()))
    with publish(spark, output) as version:
        write_comparison(version, comparison)
    return comparison.select(
        "model",
        "regime",
        "threshold",
        *thresholds.CONFUSION,
        "expected_cost",
        "precision",
        "recall",
        "specificity",
        "f1",
        "roc_auc",
        "pr_auc",
        "brier",
        "precision_at_10pct",
        "lift_at_10pct",
        "is_best",
    )


def bootstrap_auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a paired bootstrap confidence interval for the serving model's AUC gain over the baseline."""
    pairs = significance.paired_scores(
        Inputs(spark, data_dir).cases("test", _COMPARED_MODELS), *_COMPARED_MODELS
    )
    return significance.bootstrap_auc_difference(pairs)


def mcnemar_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the serving and baseline models with McNemar's test, each at its own threshold."""
    cases = checkpoint(
        Inputs(spark, data_dir)
        .cases(models=_COMPARED_MODELS)
        .select(*thresholds.CASE_COLUMNS)
    )
    sweep = thresholds.cost_sweep(cases, ["model", "split"])
    selected = thresholds.choose_thresholds(
        sweep, ["model", "split"], ["capacity"]
    ).where("split IN ('val', 'test')")
    threshold_lookup = {
        (row.model, row.split): row.threshold for row in selected.collect()
    }
    if set(threshold_lookup) != set(product(_COMPARED_MODELS, ["val", "test"])):
        return create_small_dataframe(spark, [], significance.MCNEMAR_SCHEMA)
    pairs = significance.paired_scores(cases.where("split = 'test'"), *_COMPARED_MODELS)
    return significance.mcnemar_test(
        pairs, *(threshold_lookup[model, "val"] for model in _COMPARED_MODELS)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement on the test set to assess ensemble diversity and interchangeability."""
    test_scores = (
        Inputs(spark, data_dir)
        .table("model_scores")
        .where(f"split = 'test' AND {is_probability('score')}")
    )
    return scores.model_agreement(test_scores)


def soft_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the four base models' scores for each encounter scored by all of them."""
    return scores.soft_vote(
        Inputs(spark, data_dir).table("model_scores"), dict.fromkeys(BASE_LEARNERS, 1.0)
    )
