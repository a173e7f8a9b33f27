"""Jobs that ingest source archives, files and messages into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import PATIENT_ID, ENCOUNTER_ID, ENCOUNTER_COLUMNS
from stayrisk.functions.sql import with_expressions, aggregate_by
from stayrisk.operators.checks import CheckFailed
from stayrisk.operators.cleaning import type_columns
from stayrisk.operators.ordering import first_per_key
from stayrisk.plans.inputs import Inputs
from stayrisk.sources.archives import (
    CODE_FILE,
    DATA_FILE,
    read_archive_folder,
    read_unpacked_stays,
    unpack_deliveries,
)
from stayrisk.sources.code_lists import read_code_file
from stayrisk.sources.csv_files import (
    filter_accepted_lines,
    parse_csv_files,
    read_csv_folder,
    scan_csv,
)
from stayrisk.sources.folders import Folder
from stayrisk.sources.messages import filter_readable_records
from stayrisk.sources.versions import new_version, resolve_output_folder, publish

_MANIFEST_SCHEMA = (
    "delivery_id bigint, file_name string, pinned_sha256 string, announced_rows bigint"
)


def ingest_archives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    force: bool = False,
    manifest: str | None = None,
) -> DataFrame:
    """Verify and extract delivered archives of stays, and validate the shape of the data.

    Files are written to ``raw/<delivery_id>/`` under ``output``. Deliveries extracted by an earlier run, even an
    interrupted one, are skipped unless ``force`` is set; those without data are retried. If ``manifest`` is given (a
    CSV file of delivery_id, file_name, pinned_sha256 and announced_rows), zip files are read from ``data_dir``.
    """
    if manifest:
        deliveries = read_archive_folder(
            spark, data_dir, spark.read.csv(manifest, _MANIFEST_SCHEMA, header=True)
        )
    else:
        deliveries = Inputs(spark, data_dir).table("zip_deliveries")
    root = resolve_output_folder(spark, output)
    with new_version(root) as version:
        return version.write_table(
            "deliveries", unpack_deliveries(deliveries, root / "raw", force)
        )


def load_archived_stays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the delivered archives and load typed stays from those that pass shape validation.

    Columns are matched by name. Stays are written to ``stays/is_known=true``; deliveries with a mismatched
    header are quarantined in a sibling partition.
    """
    root = resolve_output_folder(spark, output)
    accepted = ingest_archives(spark, data_dir, root.path).where("status = 'ok'")
    with new_version(root / "loaded") as version:
        stays = version.write_table(
            "stays",
            type_columns(read_unpacked_stays(accepted, root / "raw")),
            "is_known",
        )
    return stays.where("is_known").drop("is_known")


def load_encounter_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loose_files: bool = False,
) -> DataFrame:
    """Load source CSV files into a typed table of stays, quarantining rejected files and lines.

    A single pass writes valid stays to ``stays/status=accepted`` and rejects to one partition per error type. If
    ``loose_files`` is set, ``data_dir`` contains CSV files instead of the input tables.
    """
    files = (
        read_csv_folder(spark, data_dir)
        if loose_files
        else Inputs(spark, data_dir).table("csv_files")
    )
    with publish(spark, output) as version:
        typed_lines = type_columns(parse_csv_files(files), ENCOUNTER_COLUMNS)
        return filter_accepted_lines(
            version.write_table("stays", typed_lines, partition_by="status")
        )


def import_extract(
    spark: SparkSession, data_dir: str, stays: str = DATA_FILE, codes: str = CODE_FILE
) -> DataFrame:
    """Initialise ``data_dir`` from a CSV extract of stays and its code file, the only inputs training requires.

    Downstream jobs assume rows sharing an ID are exact duplicates, so an extract with conflicting rows is rejected.
    """
    data_folder = Folder(spark, data_dir)
    encounters = type_columns(
        scan_csv(spark, [stays]).drop("file_name"), [ENCOUNTER_ID, PATIENT_ID]
    )
    row_hashes = encounters.selectExpr(
        ENCOUNTER_ID, "xxhash64(to_json(struct(*))) AS content"
    )
    if (
        n_conflicts := aggregate_by(
            row_hashes, [ENCOUNTER_ID], {"differs": "min(content) < max(content)"}
        )
        .where("differs")
        .count()
    ):
        raise CheckFailed(
            f"{n_conflicts} ids are shared by rows that are not copies of each other"
        )
    data_folder.write_table("code_lines.parquet", read_code_file(spark, codes))
    id_checks = {
        name: f"coalesce({name}, raise_error('a stay has no readable {name}'))"
        for name in (ENCOUNTER_ID, PATIENT_ID)
    }
    return data_folder.write_table(
        "encounters.parquet", with_expressions(encounters, id_checks)
    )


def type_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace '?' with null and cast codes and counts to integers for all input stays; other text is unchanged."""
    return Inputs(spark, data_dir).typed_stays()


def parse_code_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the concatenated code lists into a single lookup table."""
    return Inputs(spark, data_dir).codes()


def align_discharge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate discharge messages, drop malformed ones and conform the rest to the model's input schema."""
    messages = (
        Inputs(spark, data_dir)
        .table("discharge_feed")
        .select("message_id", ENCOUNTER_ID, PATIENT_ID, "record_json")
    )
    return type_columns(
        filter_readable_records(first_per_key(messages, ["message_id"], [ENCOUNTER_ID]))
    )
