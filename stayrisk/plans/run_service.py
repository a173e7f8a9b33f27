"""Serving jobs for a training run: triage new discharges and monitor logged ones.

``run`` is a training job's output folder. If it contains no run yet, a fast run is trained first, with tree counts
scaled by ``tree_scale``. If ``run`` is omitted, this training happens once per application.
"""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import LABEL, PATIENT_ID, ENCOUNTER_ID
from stayrisk.explain.shapley import get_top_tree_contributions
from stayrisk.functions.decisions import route
from stayrisk.functions.sql import with_expressions, literal, aggregate_by
from stayrisk.operators import fairness
from stayrisk.operators.checks import PLAUSIBLE_AUC
from stayrisk.operators.features import with_features
from stayrisk.operators.monitoring import (
    DECISION_COUNTS,
    daily_flag_counts,
    weekly_flag_rates,
)
from stayrisk.operators.ordering import first_per_key
from stayrisk.operators.ranking import ranking_metrics
from stayrisk.operators.scores import build_call_list
from stayrisk.operators.serving import build_record_features
from stayrisk.plans.inputs import Inputs
from stayrisk.plans.run_lookup import load_or_train
from stayrisk.plans.saved_run import SavedRun
from stayrisk.runtime import checkpoint, run_concurrently, get_partition_count
from stayrisk.sources.folders import Folder
from stayrisk.sources.messages import parse_messages
from stayrisk.sources.versions import publish

_QUARTER = "quarter_start"


def triage_discharges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
    reasons: int = 10,
    tree_scale: float = 1.0,
) -> DataFrame:
    """Score each discharge message, assign a decision at the run's threshold and list the top feature contributions.

    Contributions are exact Shapley values of the run's boosted surrogate, in log-odds. With ``other_contributions``
    and ``base_value`` they add up to ``surrogate_score``. Writes the worklist and a table of malformed messages.
    """
    inputs = Inputs(spark, data_dir)
    saved_run = load_or_train(inputs, run, tree_scale)
    model, surrogate = run_concurrently(
        spark, [lambda: saved_run.model("best"), saved_run.surrogate_leaves]
    )
    threshold = saved_run.threshold("best")
    terms = model.preprocessor.column_names

    messages = first_per_key(
        inputs.table("discharge_feed"), ["message_id"], [ENCOUNTER_ID]
    )
    parsed = checkpoint(
        parse_messages(messages.repartition(get_partition_count(spark), "message_id"))
    )
    encoded = model.preprocessor.encode(
        build_record_features(parsed.where("is_readable"), inputs.codes())
    )
    scored = model.score_encoded(encoded).selectExpr(
        "message_id", ENCOUNTER_ID, PATIENT_ID, "features", "score AS risk"
    )
    surrogate_scored = surrogate.score(surrogate.with_encoded_inputs(scored, terms))
    worklist = get_top_tree_contributions(
        surrogate, surrogate_scored, terms, reasons
    ).selectExpr(
        "message_id",
        "reason_rank",
        ENCOUNTER_ID,
        PATIENT_ID,
        f"{literal(saved_run.name('best'))} AS model",
        f"{literal(threshold)} AS threshold",
        "risk AS score",
        f"{route('risk', threshold)} AS decision",
        f"{literal(saved_run.name('surrogate'))} AS surrogate",
        "score AS surrogate_score",
        "term",
        "encoded_value",
        "contribution",
        "other_contributions",
        "base_value",
    )
    with publish(spark, output) as version:
        version.write_table(
            "unreadable", parsed.where("NOT is_readable").select(*messages.columns)
        )
        return version.write_table("worklist", worklist)


def monitor_trained_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
    withdraw_at: float = PLAUSIBLE_AUC[0],
    tree_scale: float = 1.0,
) -> DataFrame:
    """Replay logged discharges with a run's model and threshold, and aggregate monitoring metrics by quarter.

    Workload metrics include all stays. The AUC and fairness audit exclude stays used for training or model
    selection. An AUC at or below ``withdraw_at`` flags the model for withdrawal. Writes the daily call lists, the
    subgroup audit alongside the run's test metrics, and the seven-day flag rates by race.
    """
    inputs = Inputs(spark, data_dir)
    saved_run = load_or_train(inputs, run, tree_scale)
    threshold = saved_run.threshold("best")
    stays = _replay_logged_stays(inputs, saved_run)
    with publish(spark, output) as version:
        call_counts, audits, _ = run_concurrently(
            spark,
            [
                lambda: _write_call_lists(version, stays, threshold),
                lambda: _write_audit(version, stays.where("is_audited"), saved_run),
                lambda: version.write_table(
                    "flag_rates", weekly_flag_rates(daily_flag_counts(stays, threshold))
                ),
            ],
        )
    workload = aggregate_by(
        stays,
        [_QUARTER],
        {
            "n": "count(*)",
            "positives": f"sum({LABEL})",
            **DECISION_COUNTS,
            "n_audited": "count_if(is_audited)",
        },
    )
    return (
        workload.join(call_counts, _QUARTER)
        .join(audits, _QUARTER, "left")
        .selectExpr(
            _QUARTER,
            f"{literal(saved_run.name('best'))} AS model",
            f"{literal(threshold)} AS threshold",
            "n",
            "positives",
            *DECISION_COUNTS,
            "n_called",
            "n_reached",
            "n_audited",
            "roc_auc",
            "coalesce(failed_attributes, array()) AS failed_attributes",
            f"coalesce(roc_auc <= {literal(withdraw_at)}, false) AS withdraw",
        )
    )


def _replay_logged_stays(inputs: Inputs, saved_run: SavedRun) -> DataFrame:
    """Rescore the logged stays and return them as labelled cases with ``day``, quarter and ``decision``."""
    score_dates = (
        inputs.table("live_scores")
        .selectExpr(ENCOUNTER_ID, "date(scored_at) AS day")
        .dropna()
        .distinct()
    )
    stays = (
        with_features(inputs.clean_stays())
        .join(score_dates, ENCOUNTER_ID)
        .join(saved_run.splits(), ENCOUNTER_ID, "left")
    )
    scored = with_expressions(
        saved_run.model("best").score(stays),
        {
            "age_band": fairness.SENSITIVE_ATTRIBUTES["age_band"],
            "decision": route("score", saved_run.threshold("best")),
            "is_audited": "coalesce(split, 'test') = 'test'",
            _QUARTER: "trunc(day, 'quarter')",
        },
    )
    stay_columns = (
        ENCOUNTER_ID,
        PATIENT_ID,
        LABEL,
        *fairness.SENSITIVE_ATTRIBUTES,
        "day",
        _QUARTER,
        "is_audited",
    )
    return checkpoint(scored.select(*stay_columns, "score", "decision"))


def _write_call_lists(folder: Folder, stays: DataFrame, threshold: float) -> DataFrame:
    """Write the daily call lists and return quarterly counts of calls and of readmissions among those called."""
    call_list = build_call_list(
        stays.select(_QUARTER, "day", ENCOUNTER_ID, PATIENT_ID, "score", LABEL),
        "day",
        threshold,
    )
    calls = folder.write_table(
        "call_lists", call_list.withColumnRenamed("day", "call_date")
    )
    return aggregate_by(
        calls, [_QUARTER], {"n_called": "count(*)", "n_reached": f"sum({LABEL})"}
    )


def _write_audit(folder: Folder, cases: DataFrame, saved_run: SavedRun) -> DataFrame:
    """Write the subgroup audit and return each quarter's AUC and the attributes that fail the four-fifths rule."""
    subgroups = checkpoint(
        fairness.subgroup_metrics(cases, saved_run.threshold("best"), within=[_QUARTER])
    )
    folder.write_csv(
        "subgroup_audit",
        fairness.subgroup_drift(
            subgroups, saved_run.folder.read_table("subgroups"), _QUARTER
        ),
    )
    failures = aggregate_by(
        fairness.fairness_gaps(subgroups, [_QUARTER]).where(
            "NOT passes_four_fifths_rule"
        ),
        [_QUARTER],
        {"failed_attributes": "sort_array(collect_list(attribute))"},
    )
    return (
        ranking_metrics(cases, [_QUARTER])
        .select(_QUARTER, "roc_auc")
        .join(failures, _QUARTER, "left")
    )
