"""Parse discharge messages. Each holds one encounter as a JSON record, sent before the outcome is known."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.columns import OUTCOME, PATIENT_ID, ENCOUNTER_ID, ENCOUNTER_COLUMNS
from stayrisk.functions.sql import with_expressions, with_non_inlined_column

RECORD_FIELDS = tuple(
    name
    for name in ENCOUNTER_COLUMNS
    if name not in (ENCOUNTER_ID, PATIENT_ID, "weight", OUTCOME)
)

_RECORD_SCHEMA = ", ".join(f"{name}: string" for name in RECORD_FIELDS)
_ENVELOPE_SCHEMA = f"records array<struct<{_RECORD_SCHEMA}>>, seal bigint, error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``is_readable`` and one string column per known field, keeping ``record_json`` only for malformed rows.

    A message is readable if its payload is exactly one valid JSON object. Missing fields are null, unknown fields
    are dropped, and duplicate keys take the last value.
    """
    # Spark's parser ignores trailing content after a complete value. To detect it, wrap the payload in an envelope
    # that ends with the payload's checksum (``seal``), which the parser only reaches if there is no trailing content.
    checksum_expr = "xxhash64(record_json)"
    envelope = F.expr(
        f"""'{{"records":[' || record_json || '],"seal":' || {checksum_expr} || '}}'"""
    )
    parsed_df = with_non_inlined_column(
        messages_df,
        "envelope",
        F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    is_valid = f"envelope.error IS NULL AND envelope.seal = {checksum_expr} AND size(envelope.records) = 1"
    unwrapped_df = with_expressions(
        parsed_df, {"record": f"IF({is_valid}, get(envelope.records, 0), NULL)"}
    )
    flagged_df = with_expressions(
        unwrapped_df,
        {
            "is_readable": "record IS NOT NULL",
            "record_json": "IF(record IS NULL, record_json, NULL)",
        },
    )
    return flagged_df.select(*messages_df.columns, "is_readable", "record.*")


def filter_readable_records(messages_df: DataFrame) -> DataFrame:
    """Return the readable messages, with parsed fields in place of the raw JSON."""
    return (
        parse_messages(messages_df)
        .where("is_readable")
        .drop("is_readable", "record_json")
    )
