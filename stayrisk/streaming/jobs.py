"""Incremental jobs. Each call processes the files added since the last call with the same ``output``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.columns import LABEL, PATIENT_ID, ENCOUNTER_ID
from stayrisk.functions.decisions import is_probability
from stayrisk.functions.parsing import UNKNOWN
from stayrisk.operators.cleaning import drop_excluded, type_columns, add_label
from stayrisk.operators.fairness import SENSITIVE_ATTRIBUTES
from stayrisk.operators.monitoring import daily_flag_counts, weekly_flag_rates
from stayrisk.operators.serving import route_messages
from stayrisk.plans.inputs import Inputs
from stayrisk.plans.saved_run import model_in_service, threshold_in_service
from stayrisk.runtime import checkpoint, collect_bounded
from stayrisk.sources.folders import Folder
from stayrisk.sources.keyed_table import KeyedTable
from stayrisk.sources.tables import stream_table
from stayrisk.sources.versions import new_version, resolve_output_folder
from stayrisk.streaming.upserts import process_available_batches

MAX_LOGGING_DELAY = "48 hours"

_DAILY_STAYS_SCHEMA = f"{ENCOUNTER_ID} bigint, score double, race string, day date"
_DAILY_COUNTS_SCHEMA = (
    "day date, race string, n bigint, n_flagged bigint, n_escalated bigint"
)
_MAX_BROADCAST_IDS = 5_000_000
_MAX_DAYS = date.max.toordinal()


def stream_score_route(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Score and route incoming discharge messages, upserting the latest per encounter into the worklist.

    Uses the saved linear model, or the best model of the training run whose output folder is ``run``.
    Malformed messages go to a dead-letter table and never overwrite worklist rows. Late messages are never dropped.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    model, threshold = model_in_service(inputs, run)
    feed_df = stream_table(spark, data_dir, "discharge_feed")
    worklist = KeyedTable(
        folder / "worklist",
        f"{ENCOUNTER_ID} bigint, message_id bigint, {PATIENT_ID} bigint, score double, decision string, received_at timestamp_ntz",
        key=[ENCOUNTER_ID],
        order=[F.desc("received_at"), F.desc("message_id")],
    )
    dead_letters = KeyedTable(
        folder / "unreadable",
        feed_df.schema.toDDL(),
        key=["message_id"],
        order=[ENCOUNTER_ID],
    )

    def route_batch(messages_df: DataFrame) -> None:
        routed_df, malformed_df = route_messages(
            messages_df, inputs.codes(), model.score, threshold
        )
        worklist.upsert(routed_df)
        dead_letters.upsert(malformed_df)

    process_available_batches(feed_df, folder, route_batch)
    return worklist.read().drop("received_at")


def stream_cohort_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep each patient's first eligible stay as stays arrive in any order."""
    folder = resolve_output_folder(spark, output)
    encounters_df = add_label(
        type_columns(drop_excluded(stream_table(spark, data_dir, "encounters")))
    )
    encounters_df = encounters_df.select(
        PATIENT_ID, ENCOUNTER_ID, "gender", "age", LABEL
    )
    cohort = KeyedTable(
        folder / "cohort",
        encounters_df.schema.toDDL(),
        key=[PATIENT_ID],
        order=[ENCOUNTER_ID],
    )
    process_available_batches(encounters_df, folder, cohort.upsert)
    return cohort.read()


def stream_flag_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Monitor the patient flag rate by race over sliding seven-day windows of the live score log.

    Lateness is based on each score's own timestamps, so the result does not depend on file arrival time. The stream
    is stateless: encounters are stored partitioned by day, and each batch re-aggregates only the affected days. If
    ``run`` (a training job's output folder) is given, its threshold is used. A new threshold replays the log.
    """
    threshold = threshold_in_service(spark, run)
    folder = resolve_output_folder(spark, output) / f"threshold-{threshold}"
    on_time_df = stream_table(spark, data_dir, "live_scores").where(
        f"{is_probability('score')} AND logged_at <= scored_at + INTERVAL {MAX_LOGGING_DELAY}"
    )
    # Counts never decrease, so the row with the highest count is the latest for its key.
    daily_counts = KeyedTable(
        folder / "days", _DAILY_COUNTS_SCHEMA, key=["day", "race"], order=[F.desc("n")]
    )

    def update_daily_counts(scores_df: DataFrame) -> None:
        scores_df = checkpoint(scores_df.distinct())
        days = [
            row.day
            for row in collect_bounded(
                scores_df.select("day").distinct(), _MAX_DAYS, "days"
            )
        ]
        new_scores_df = scores_df.join(
            _read_stays_for_days(folder / "stays", days), ENCOUNTER_ID, "left_anti"
        )
        enriched_df = _with_race(
            checkpoint(new_scores_df),
            Inputs(scores_df.sparkSession, data_dir).table("encounters"),
        )
        enriched_df.hint("rebalance", "day").write.parquet(
            (folder / "stays").path, mode="append", partitionBy="day"
        )
        daily_counts.upsert(
            daily_flag_counts(_read_stays_for_days(folder / "stays", days), threshold)
        )

    process_available_batches(
        on_time_df.selectExpr(ENCOUNTER_ID, "score", "date(scored_at) AS day"),
        folder,
        update_daily_counts,
    )
    with new_version(folder / "windows") as version:
        return version.write_table("rates", weekly_flag_rates(daily_counts.read()))


def _read_stays_for_days(folder: Folder, days: Sequence[date]) -> DataFrame:
    """Read the encounter partitions for ``days`` without listing files in other partitions."""
    paths = [
        (folder / name).path
        for name in {f"day={day}" for day in days} & set(folder.names())
    ]
    reader = folder.spark.read.schema(_DAILY_STAYS_SCHEMA)
    return (reader.option("basePath", folder.path) if paths else reader).parquet(*paths)


def _with_race(scores_df: DataFrame, encounters_df: DataFrame) -> DataFrame:
    """Join race onto each score, pre-filtering ``encounters_df`` by the batch's IDs before any shuffle."""
    row_count, min_id, max_id = scores_df.selectExpr(
        "count(*)", f"min({ENCOUNTER_ID})", f"max({ENCOUNTER_ID})"
    ).first()
    filtered_df = encounters_df.where(F.col(ENCOUNTER_ID).between(min_id, max_id))
    if row_count <= _MAX_BROADCAST_IDS:
        filtered_df = filtered_df.join(
            F.broadcast(scores_df.select(ENCOUNTER_ID)), ENCOUNTER_ID, "left_semi"
        )
    race_lookup_df = filtered_df.selectExpr(
        ENCOUNTER_ID, f"{SENSITIVE_ATTRIBUTES['race']} AS race"
    ).distinct()
    return scores_df.join(race_lookup_df, ENCOUNTER_ID, "left").fillna(
        {"race": UNKNOWN}
    )
