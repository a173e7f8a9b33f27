"""Discharge message scoring shared by batch and streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stayrisk.columns import ENCOUNTER_COLUMNS
from stayrisk.functions.decisions import route
from stayrisk.functions.sql import with_expressions
from stayrisk.operators.cleaning import (
    align_columns,
    decode_codes,
    mark_missing_values,
    type_columns,
)
from stayrisk.operators.features import with_features
from stayrisk.policy import SERVING_THRESHOLD
from stayrisk.runtime import checkpoint
from stayrisk.sources.messages import parse_messages


def build_record_features(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Build features from raw records using the training transformations. Missing fields are null; no rows are dropped."""
    aligned = align_columns(
        records, {**dict.fromkeys(ENCOUNTER_COLUMNS, "string"), **dict(records.dtypes)}
    )
    return with_features(
        mark_missing_values(
            decode_codes(type_columns(aligned, ENCOUNTER_COLUMNS), codes)
        )
    )


def route_messages(
    messages: DataFrame,
    codes: DataFrame,
    scorer: Callable[[DataFrame], DataFrame],
    threshold: float = SERVING_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return parseable messages with ``score`` and ``decision`` in place of their JSON, and malformed ones unchanged.

    Each message is parsed once, and duplicates are preserved.
    """
    scored = scorer(build_record_features(parse_messages(messages), codes))
    checkpointed = checkpoint(scored.select(*messages.columns, "is_readable", "score"))
    routed = with_expressions(
        checkpointed.where("is_readable"), {"decision": route("score", threshold)}
    )
    return routed.drop("is_readable", "record_json"), checkpointed.where(
        "NOT is_readable"
    ).select(*messages.columns)
