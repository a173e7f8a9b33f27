"""Score records with saved models and validate the models against their recorded metrics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.columns import (
    FEATURES,
    LABEL,
    PATIENT_ID,
    ENCOUNTER_ID,
    validate_no_leakage,
)
from stayrisk.functions.decisions import route
from stayrisk.functions.sql import with_expressions, literal, aggregate_by
from stayrisk.operators import checks
from stayrisk.operators.features import DEPENDENT_FEATURES, with_features
from stayrisk.operators.monitoring import DECISION_COUNTS, feature_drift
from stayrisk.operators.ordering import first_per_key
from stayrisk.operators.ranking import capacity_metrics
from stayrisk.operators.scores import build_call_list, get_valid_scores
from stayrisk.operators.serving import build_record_features, route_messages
from stayrisk.operators.thresholds import (
    CONFUSION,
    confusion_counts,
    with_decision_metrics,
)
from stayrisk.plans.ingestion import align_discharge_records
from stayrisk.plans.inputs import Inputs
from stayrisk.plans.saved_run import model_in_service, threshold_in_service
from stayrisk.policy import BASELINE_MODEL, SERVING_MODEL, SERVING_THRESHOLD
from stayrisk.runtime import (
    checkpoint,
    run_concurrently,
    run_concurrently_by_key,
    materialise,
    create_small_dataframe,
)
from stayrisk.sources.messages import filter_readable_records
from stayrisk.sources.versions import publish

VALIDATED_METRICS = (
    "roc_auc",
    "pr_auc",
    "f1",
    "precision",
    "recall",
    "specificity",
    "precision_at_10pct",
    "lift_at_10pct",
    *CONFUSION,
)
# What-if values that a clinician may want to try for each record field.
SCENARIOS = {
    "age": [f"[{low}-{low + 10})" for low in range(0, 100, 10)],
    "a1cresult": ["None", "Norm", ">7", ">8"],
    "discharge_disposition_id": [1, 3, 6],
    "time_in_hospital": range(1, 15),
    "number_diagnoses": range(1, 17),
    "num_medications": range(1, 61),
    "number_inpatient": range(11),
    "number_emergency": range(11),
    "number_outpatient": range(16),
}


def score_discharges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Score discharge messages and route each to review, a follow-up call or routine discharge.

    Uses the saved linear model by default. If ``run`` points to a training run's output folder, uses that run's
    best model and threshold. Writes the worklist and a separate table of unreadable messages.
    """
    inputs = Inputs(spark, data_dir)
    model, threshold = model_in_service(inputs, run)
    routed, unreadable = route_messages(
        inputs.table("discharge_feed"), inputs.codes(), model.score, threshold
    )
    worklist = routed.select(
        "message_id", ENCOUNTER_ID, PATIENT_ID, "score", "decision"
    )
    with publish(spark, output) as version:
        version.write_table("unreadable", unreadable.distinct())
        return version.write_table("worklist", worklist.distinct())


def score_tree_ensemble(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the whole cohort with the saved boosted model, and write the scores."""
    inputs = Inputs(spark, data_dir)
    model = inputs.boosted_model()
    scored = model.score(model.with_inputs(inputs.feature_table()))
    with publish(spark, output) as version:
        return version.write_table(
            "scores", scored.select(ENCOUNTER_ID, "n_leaves", "log_odds", "score")
        )


def what_if_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the risk scores and routing of incoming records change when one field is overridden.

    Each scenario in ``SCENARIOS`` overrides its field in every record and recomputes the features. Records are parsed
    and scored once, and Spark prunes features that do not depend on the field. Scenarios are aggregated map-side,
    so the exploded rows are never materialised or shuffled.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.linear_model()
    codes = checkpoint(inputs.codes())
    records = align_discharge_records(spark, data_dir)
    scored = model.score(
        build_record_features(records.selectExpr("*", "struct(*) AS record"), codes)
    )
    contributions = (
        f"{model.log_odds(DEPENDENT_FEATURES[field])} AS part_{field}"
        for field in SCENARIOS
    )
    baseline = materialise(
        scored.selectExpr(
            "record.*",
            "score AS actual",
            f"{model.log_odds()} AS log_odds",
            *contributions,
        )
    )

    def summarise_scenarios(field: str) -> DataFrame:
        values_sql = f"CAST(array({', '.join(map(literal, SCENARIOS[field]))}) AS array<{dict(records.dtypes)[field]}>)"
        scenarios = baseline.selectExpr("*", f"explode({values_sql}) AS field_value")
        scenario_features = build_record_features(
            with_expressions(scenarios, {field: "field_value"}), codes
        )
        rescored = model.rescore(
            scenario_features, DEPENDENT_FEATURES[field], "log_odds", f"part_{field}"
        )
        summary = aggregate_by(
            with_expressions(rescored, {"decision": route("score")}),
            ["field_value"],
            {
                "n": "count(*)",
                "mean_score": "avg(score)",
                "mean_actual_score": "avg(actual)",
                **DECISION_COUNTS,
                "n_rerouted": f"count_if(decision != {route('actual')})",
            },
        )
        return with_expressions(
            summary, {"field_value": "string(field_value)"}
        ).selectExpr(f"{literal(field)} AS field_name", "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently_by_key(spark, summarise_scenarios, SCENARIOS).values(),
    )


def quarterly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's quarterly drift from the training set, without requiring outcome labels.

    Messages are deduplicated to the latest readable one per encounter.
    """
    inputs = Inputs(spark, data_dir)
    newest_first = [F.desc("received_at"), F.desc("message_id")]
    latest = first_per_key(
        filter_readable_records(inputs.table("discharge_feed")),
        [ENCOUNTER_ID],
        newest_first,
    )
    features = build_record_features(
        latest.dropna(subset="discharged_at"), inputs.codes()
    )
    quarterly_features = features.selectExpr(
        "trunc(date(discharged_at), 'quarter') AS quarter_start", *FEATURES.names
    )
    records, patients = run_concurrently(
        spark, [lambda: materialise(quarterly_features), inputs.modelling_table]
    )
    return feature_drift(
        records, patients.where("NOT is_held_out"), "quarter_start", FEATURES
    )


def daily_worklist(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Build a ranked call list for each day, capped at one tenth of that day's discharges.

    If ``run`` points to a training run's output folder, decisions use that run's threshold.
    """
    score_log = Inputs(spark, data_dir).table("live_scores")
    threshold = threshold_in_service(spark, run)
    daily_scores = score_log.selectExpr(
        ENCOUNTER_ID, PATIENT_ID, "score", "date(scored_at) AS call_date"
    )
    return build_call_list(
        get_valid_scores(daily_scores.dropna(subset="call_date")),
        "call_date",
        threshold,
    ).select(
        "call_date",
        "call_rank",
        "n_discharges",
        ENCOUNTER_ID,
        PATIENT_ID,
        "score",
        "decision",
    )


def routing_summary(
    spark: SparkSession, data_dir: str, run: str | None = None
) -> DataFrame:
    """Return the count, share and readmission rate for each routing decision on the test set.

    If ``run`` points to a training run's output folder, decisions use that run's threshold.
    """
    predictions = Inputs(spark, data_dir).cases("test", (SERVING_MODEL,))
    routed = with_expressions(
        predictions, {"decision": route("score", threshold_in_service(spark, run))}
    )
    per_decision = aggregate_by(
        routed, ["decision"], {"n": "count(*)", "readmit_rate": f"avg({LABEL})"}
    )
    return with_expressions(per_decision, {"share": "n / sum(n) OVER ()"})


def _compute_test_metrics(predictions: DataFrame) -> DataFrame:
    """Compute one model's metrics, check their consistency and return them as (check_name, value) rows."""
    predictions = checkpoint(predictions.select(ENCOUNTER_ID, "score", LABEL))
    metrics = {"n": 0}
    if not predictions.isEmpty():
        decision_metrics = with_decision_metrics(
            aggregate_by(predictions, [], confusion_counts(literal(SERVING_THRESHOLD)))
        )
        metrics = (
            decision_metrics.first().asDict()
            | capacity_metrics(predictions, []).first().asDict()
        )
        checks.require_consistent_metrics(metrics)
    values = {
        "n_test": metrics["n"],
        **{name: metrics.get(name) for name in VALIDATED_METRICS},
    }
    return create_small_dataframe(
        predictions.sparkSession, values.items(), "check_name string, value double"
    )


def validate_saved_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the test patients from raw data with the saved linear model, and compare with the recorded metrics."""
    inputs = Inputs(spark, data_dir)
    model = inputs.linear_model()
    validate_no_leakage(term.feature for term in model.terms)
    reported, recomputed = run_concurrently(
        spark,
        [
            lambda: _compute_test_metrics(inputs.cases("test", (BASELINE_MODEL,))),
            lambda: _compute_test_metrics(
                model.score(
                    with_features(
                        inputs.with_split(inputs.cohort()).where("split = 'test'")
                    )
                )
            ),
        ],
    )
    return checks.with_plausibility(checks.reconcile(reported, recomputed))
