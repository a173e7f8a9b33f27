"""Fairness audits of the serving model by race, gender, age band and payer group."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import LABEL, PATIENT_ID
from stayrisk.functions.sql import with_expressions, to_aliased_columns
from stayrisk.operators import fairness
from stayrisk.operators.calibration import calibration_by_group
from stayrisk.operators.scores import get_valid_scores, with_outcomes
from stayrisk.plans.inputs import Inputs
from stayrisk.plans.reports import write_fairness
from stayrisk.plans.saved_run import threshold_in_service
from stayrisk.policy import SERVING_MODEL, SERVING_THRESHOLD
from stayrisk.runtime import checkpoint, run_concurrently
from stayrisk.sources.versions import publish


def _load_test_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).cases("test", (SERVING_MODEL,))


def sensitive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the IDs and sensitive attributes of test set patients for an auditor."""
    inputs = Inputs(spark, data_dir)
    return (
        inputs.with_split(inputs.first_stays())
        .where("split = 'test'")
        .select(PATIENT_ID, *to_aliased_columns(fairness.SENSITIVE_ATTRIBUTES))
    )


def fairness_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute group disparities and check the four-fifths rule for each sensitive attribute.

    Also writes the per-group table, per-race thresholds and calibration, and the list of failing attributes.
    """
    with publish(spark, output) as version:
        return write_fairness(
            version, _load_test_cases(spark, data_dir), SERVING_THRESHOLD
        )


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selection rate, error rates and AUC for each sensitive group."""
    return fairness.subgroup_metrics(
        _load_test_cases(spark, data_dir), SERVING_THRESHOLD
    ).drop("mean_score")


def group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-race thresholds that equalise recall. Intended for diagnosing disparity, not for deployment."""
    return fairness.equal_recall_thresholds(_load_test_cases(spark, data_dir), "race")


def calibration_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk by score bin for each race group."""
    return calibration_by_group(
        checkpoint(_load_test_cases(spark, data_dir).select("race", "score", LABEL)),
        "race",
    )


def quarterly_drift_audit(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Compare subgroup metrics on each quarter's live scores with the test set baseline.

    If ``run`` (a training job's output directory) is given, both are evaluated at that run's threshold.
    """
    inputs = Inputs(spark, data_dir)
    threshold = threshold_in_service(spark, run)
    live_scores = get_valid_scores(
        inputs.table("live_scores")
        .dropna(subset="scored_at")
        .drop(PATIENT_ID, "logged_at")
    )
    scores_with_quarter = with_expressions(
        live_scores, {"quarter_start": "trunc(date(scored_at), 'quarter')"}
    )
    cases = with_outcomes(scores_with_quarter, inputs.table("encounters"))
    quarterly_metrics, baseline_metrics = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                fairness.subgroup_metrics(cases, threshold, within=["quarter_start"])
            ),
            lambda: fairness.subgroup_metrics(
                _load_test_cases(spark, data_dir), threshold
            ),
        ],
    )
    return fairness.subgroup_drift(
        quarterly_metrics.drop("fpr", "ppv"), baseline_metrics, "quarter_start"
    )
