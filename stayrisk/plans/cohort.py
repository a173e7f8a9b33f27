"""Building, auditing and refreshing the cohort, which holds the first encounter of each patient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.columns import (
    DISPOSITION,
    LABEL,
    PATIENT_ID,
    ENCOUNTER_ID,
    ENCOUNTER_COLUMNS,
)
from stayrisk.functions.sql import case_when
from stayrisk.operators import cleaning, profiling
from stayrisk.operators.ordering import first_per_key
from stayrisk.plans.inputs import Inputs
from stayrisk.runtime import run_concurrently, materialise, create_small_dataframe
from stayrisk.sources.csv_files import filter_accepted_lines, parse_csv_files
from stayrisk.sources.keyed_table import KeyedTable
from stayrisk.sources.versions import resolve_output_folder, publish


def build_cohort(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the delivered stays into a cohort with one first eligible stay per patient.

    Writes the cohort without its constant columns, the rows lost at each step, and why each column was dropped.
    """
    with publish(spark, output) as version:
        cohort, _ = run_concurrently(
            spark,
            [
                lambda: materialise(Inputs(spark, data_dir).cohort()),
                lambda: version.write_csv(
                    "cleaning_audit", cleaning_audit(spark, data_dir)
                ),
            ],
        )
        constant_cols = [
            row.column_name
            for row in profiling.constant_columns(cohort).where("is_constant").collect()
        ]
        drop_reasons = {
            "weight": "Too rarely recorded to use; weight_recorded keeps whether it was.",
            **{
                name: "The same for every patient."
                for name in constant_cols
                if name not in (ENCOUNTER_ID, PATIENT_ID)
            },
        }
        version.write_table("cohort", cohort.drop(*drop_reasons))
        version.write_csv(
            "dropped_columns",
            create_small_dataframe(
                spark, drop_reasons.items(), "column_name string, reason string"
            ),
        )
    return cohort


def clean_all_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eligible encounters, cleaned with the cohort's rules, for encounter-level analysis."""
    return Inputs(spark, data_dir).clean_stays()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows dropped at each cleaning step."""
    return cleaning.audit_cleaning(Inputs(spark, data_dir).typed_stays())


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cohort columns that are constant and therefore carry no information."""
    return profiling.constant_columns(Inputs(spark, data_dir).cohort())


def exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the description and excluded row count for each death or hospice discharge code."""
    inputs = Inputs(spark, data_dir)
    return cleaning.exclusion_counts(
        inputs.typed_stays(), inputs.codes(), DISPOSITION, cleaning.END_OF_LIFE_CODES
    )


def merge_files_into_cohort(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming encounters into the stored cohort and report the merge action for each patient.

    The first run creates the cohort table. An incoming encounter replaces a stored one only if it is earlier,
    so the merge is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    first_encounters = inputs.first_stays()
    table = KeyedTable(
        resolve_output_folder(spark, output) / "cohort",
        first_encounters.schema.toDDL(),
        [PATIENT_ID],
        [ENCOUNTER_ID],
    )
    if not table.exists():
        table.upsert(first_encounters)
    existing = table.read().selectExpr(PATIENT_ID, f"{ENCOUNTER_ID} AS stored_id")

    incoming = cleaning.type_columns(
        filter_accepted_lines(parse_csv_files(inputs.table("csv_files")))
    )
    eligible = cleaning.add_label(
        cleaning.drop_excluded(incoming.dropna(subset=[ENCOUNTER_ID, PATIENT_ID]))
    )
    earliest = first_per_key(
        eligible,
        [PATIENT_ID],
        [ENCOUNTER_ID, F.desc(LABEL), F.xxhash64(*ENCOUNTER_COLUMNS)],
    )
    table.upsert(
        earliest.join(existing, PATIENT_ID, "left").where(
            f"stored_id IS NULL OR {ENCOUNTER_ID} < stored_id"
        )
    )

    action = case_when(
        [
            ("stored_id IS NULL", "'inserted'"),
            (f"{ENCOUNTER_ID} < stored_id", "'replaced'"),
        ],
        "'kept'",
    )
    return (
        table.read()
        .join(existing, PATIENT_ID, "left")
        .selectExpr(
            PATIENT_ID,
            ENCOUNTER_ID,
            LABEL,
            f"{action} AS merge_action",
            f"nullif(stored_id, {ENCOUNTER_ID}) AS previous_encounter_id",
        )
    )
