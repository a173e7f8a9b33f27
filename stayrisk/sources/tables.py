"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import PATIENT_ID, ENCOUNTER_ID, ENCOUNTER_COLUMNS

SCHEMAS = {
    "encounters": ", ".join(
        f"{name} {'bigint' if name in (ENCOUNTER_ID, PATIENT_ID) else 'string'}"
        for name in ENCOUNTER_COLUMNS
    ),
    "code_lines": "line_no bigint, line_text string",
    "csv_files": "file_id bigint, file_name string, csv_text string",
    "zip_deliveries": "delivery_id bigint, zip_bytes binary, pinned_sha256 string, announced_rows bigint",
    "discharge_feed": (
        "message_id bigint, encounter_id bigint, patient_nbr bigint, discharged_at timestamp_ntz, "
        "received_at timestamp_ntz, record_json string"
    ),
    "holdout_patients": "patient_nbr bigint, split string",
    "model_scores": "encounter_id bigint, model string, split string, score double",
    "live_scores": (
        "encounter_id bigint, patient_nbr bigint, scored_at timestamp_ntz, logged_at timestamp_ntz, score double"
    ),
    "model_terms": (
        "term string, feature string, category string, coefficient double, fill_value double, "
        "clip_low double, clip_high double, center double, spread double"
    ),
    "tree_leaves": (
        "leaf_id bigint, tree_id bigint, leaf_value double, "
        "tests array<struct<feature: string, cut: double, above: boolean, fraction: double>>"
    ),
    "feature_registry": "feature string, clinical_rationale string, expected_effect string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added to it."""
    # The file source requires a directory or a glob. A glob matching only this table also works for a single file.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
