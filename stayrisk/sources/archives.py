"""Ingest zip archives of encounters: verify checksums, extract to a raw folder and validate row and column counts."""

import csv
import io
import json
import lzma
import posixpath
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from stayrisk.columns import OUTCOME, PATIENT_ID, ENCOUNTER_COLUMNS
from stayrisk.functions.clinical import EARLY_READMISSION
from stayrisk.functions.sql import case_when
from stayrisk.runtime import get_partition_count
from stayrisk.sources.folders import Folder

DATA_FILE = "encounters.csv"
CODE_FILE = "codes.csv"
_COMPLETION_MARKER = "_receipt.json"

_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_UNPACK_REPORT_SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()),
        ("is_readable", pa.bool_()),
        ("n_rows", pa.int64()),
        ("n_columns", pa.int32()),
        ("n_patients", pa.int64()),
        ("n_early", pa.int64()),
        ("checksum_ok", pa.bool_()),
        ("announced_rows", pa.int64()),
    ]
)
_PARSED_STAYS_SCHEMA = pa.schema(
    {
        "delivery_id": pa.int64(),
        **dict.fromkeys(ENCOUNTER_COLUMNS, pa.string()),
        "is_known": pa.bool_(),
    }
)


def read_archive_folder(
    spark: SparkSession, path: str, manifest: DataFrame
) -> DataFrame:
    """Read the zip files under ``path`` and join them to the manifest on ``file_name``, their relative path.

    The manifest also has ``delivery_id``, ``pinned_sha256`` and ``announced_rows``. A file that is listed but
    missing has null ``zip_bytes``.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    root = Folder(spark, path).qualified_path.rstrip("/")
    contents = files.selectExpr(
        f"substring(path, {len(root) + 2}) AS file_name", "content AS zip_bytes"
    )
    return manifest.join(contents, "file_name", "left").drop("file_name")


def _read_required_members(content: bytes) -> dict[str, bytes]:
    """Read the data and code files from the archive, or its first nested zip, using the last match by basename."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    nested_zip = next(
        (
            member
            for member in archive.infolist()
            if member.filename.lower().endswith(".zip")
        ),
        None,
    )
    if nested_zip is not None:
        archive = zipfile.ZipFile(io.BytesIO(archive.read(nested_zip)))
    members_by_name = {
        posixpath.basename(member.filename): member for member in archive.infolist()
    }
    return {
        name: archive.read(members_by_name[name])
        for name in (DATA_FILE, CODE_FILE)
        if name in members_by_name
    }


def _iter_csv_records(data: bytes, errors: str) -> Iterator[list[str]]:
    """Iterate over non-empty CSV records as lists of fields. ``errors`` is the UTF-8 decoding error handler."""
    csv.field_size_limit(sys.maxsize)
    return filter(
        None,
        csv.reader(io.TextIOWrapper(io.BytesIO(data), "utf-8-sig", errors, newline="")),
    )


def _measure(data: bytes) -> dict[str, int]:
    reader = _iter_csv_records(data, "surrogateescape")
    header = next(reader, [])
    n_rows, n_early, patient_ids = 0, 0, set()
    for fields in reader:
        record = dict(zip(header, fields, strict=False))
        n_rows += 1
        n_early += record.get(OUTCOME) == EARLY_READMISSION
        patient_ids.add(record.get(PATIENT_ID))
    return {
        "n_rows": n_rows,
        "n_columns": len(header),
        "n_patients": len(patient_ids - {None}),
        "n_early": n_early,
    }


class _RawFolder:
    """Raw storage with one subfolder per delivery. A completion marker, written last, signals a full extraction."""

    def __init__(self, uri: str):
        self._files, self._root = FileSystem.from_uri(uri)

    def read(self, delivery_id: int, name: str) -> bytes:
        with self._files.open_input_stream(
            f"{self._root}/{delivery_id}/{name}"
        ) as stream:
            return stream.read()

    def receipt(self, delivery_id: int) -> dict | None:
        try:
            return json.loads(self.read(delivery_id, _COMPLETION_MARKER))
        except FileNotFoundError:
            return None

    def extract(self, delivery_id: int, content: bytes | None) -> dict:
        """Extract the required members and return a summary, saved as the completion marker if a data file exists."""
        try:
            members = _read_required_members(content or b"")
        except _ARCHIVE_ERRORS:
            return {"is_readable": False}
        summary = {
            "is_readable": True,
            **(_measure(members[DATA_FILE]) if DATA_FILE in members else {}),
        }
        for name, data in members.items():
            self._write(delivery_id, name, data)
        if DATA_FILE in members:
            self._write(delivery_id, _COMPLETION_MARKER, json.dumps(summary).encode())
        return summary

    def _write(self, delivery_id: int, name: str, data: bytes) -> None:
        """Write a file atomically, even when two task attempts write it concurrently."""
        folder = f"{self._root}/{delivery_id}"
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self._files.create_dir(folder)
        with self._files.open_output_stream(temp_path) as stream:
            stream.write(data)
        self._files.move(temp_path, f"{folder}/{name}")


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], raw_uri: str, force: bool
) -> Iterator[pa.RecordBatch]:
    raw_folder = _RawFolder(raw_uri)
    for batch in batches:
        reports = batch.drop_columns("zip_bytes").to_pylist()
        for report, content in zip(reports, batch["zip_bytes"], strict=True):
            cached_summary = (
                None if force else raw_folder.receipt(report["delivery_id"])
            )
            report.update(
                cached_summary
                or raw_folder.extract(report["delivery_id"], content.as_py())
            )
        yield pa.RecordBatch.from_pylist(reports, _UNPACK_REPORT_SCHEMA)


def unpack_deliveries(
    deliveries: DataFrame, raw_folder: Folder, force: bool = False
) -> DataFrame:
    """Extract each archive into ``raw_folder/<delivery_id>/``, unless already extracted, and report its status.

    A checksum mismatch is reported but does not block extraction. Files are written when the result is evaluated.
    """
    verified = deliveries.selectExpr(
        "delivery_id",
        "zip_bytes",
        "announced_rows",
        "sha2(zip_bytes, 256) = pinned_sha256 AS checksum_ok",
    )
    unpacked = verified.mapInArrow(
        partial(_unpack_batches, raw_uri=raw_folder.uri, force=force),
        from_arrow_schema(_UNPACK_REPORT_SCHEMA),
    )
    status = case_when(
        [
            ("NOT is_readable", "'unreadable'"),
            ("n_rows IS NULL", "'no_data'"),
            (
                f"n_columns != {len(ENCOUNTER_COLUMNS)} OR n_rows != announced_rows",
                "'bad_shape'",
            ),
        ],
        "'ok'",
    )
    return unpacked.selectExpr(
        "delivery_id",
        "checksum_ok",
        f"{status} AS status",
        "n_rows",
        "n_columns",
        "n_patients",
        "n_early",
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], raw_uri: str
) -> Iterator[pa.RecordBatch]:
    raw_folder = _RawFolder(raw_uri)

    def iter_records(delivery_id: int) -> Iterator[dict]:
        reader = _iter_csv_records(raw_folder.read(delivery_id, DATA_FILE), "replace")
        header = next(reader, [])
        has_valid_header = sorted(header) == sorted(ENCOUNTER_COLUMNS)
        for fields in reader if has_valid_header else [[]]:
            yield dict(
                zip(header, fields, strict=False),
                delivery_id=delivery_id,
                is_known=has_valid_header,
            )

    delivery_ids = (
        delivery_id
        for batch in batches
        for delivery_id in batch["delivery_id"].to_pylist()
    )
    for rows in batched(chain.from_iterable(map(iter_records, delivery_ids)), 10_000):
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PARSED_STAYS_SCHEMA))
        )


def read_unpacked_stays(deliveries: DataFrame, raw_folder: Folder) -> DataFrame:
    """Read encounters from the given extracted deliveries as strings, matching columns by name in any order.

    A file whose header does not have exactly the expected names yields one row with ``is_known`` set to false.
    Missing trailing fields are null. Each task opens its own files, which avoids listing the whole folder.
    """
    repartitioned = deliveries.select("delivery_id").repartition(
        get_partition_count(deliveries.sparkSession), "delivery_id"
    )
    return repartitioned.mapInArrow(
        partial(_parse_batches, raw_uri=raw_folder.uri),
        from_arrow_schema(_PARSED_STAYS_SCHEMA),
    )
