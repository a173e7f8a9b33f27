"""Ingest CSV files of encounters. Malformed files and lines are rejected with a reason and never fail the load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayrisk.columns import ENCOUNTER_COLUMNS
from stayrisk.functions.sql import (
    case_when,
    with_expressions,
    with_non_inlined_column,
    literal,
)

# A cell is either quoted, with embedded quotes doubled, or ends at the next comma.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = literal(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z")
_CELL_AND_COMMA_PATTERN = literal(f"({_CELL_PATTERN}),")
_LINE_BREAK_PATTERN = literal(r"\r?\n")
_IS_ACCEPTED = "(status = 'accepted')"


def scan_csv(
    spark: SparkSession, paths: list[str], columns: Sequence[str] = ENCOUNTER_COLUMNS
) -> DataFrame:
    """Read trusted CSV files of any size as string columns, matched by position, plus ``file_name``.

    Values are not converted: an empty cell is '', and 'None' or 'NA' remain strings. Large files are split across
    tasks, so cells must not contain line breaks.
    """
    schema = ", ".join(f"{name} string" for name in columns)
    raw_df = spark.read.csv(paths, schema, header=True, escape='"')
    column_exprs = (f"coalesce({name}, '') AS {name}" for name in columns)
    return raw_df.selectExpr(*column_exprs, "_metadata.file_path AS file_name")


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read small CSV files under ``path`` as (file_id, file_name, csv_text). The ID is a hash of the file path."""
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_path AS file_name",
        "value AS csv_text",
    )


def parse_csv_files(
    files: DataFrame, columns: Sequence[str] = ENCOUNTER_COLUMNS
) -> DataFrame:
    """Validate (file_id, csv_text) rows against the expected ``columns`` and split them into one row per line.

    Valid lines have ``status`` 'accepted' and keep their cells as raw strings. Otherwise, ``status`` is the reason for
    rejection, cells are null, and ``line_no`` and ``line`` identify the line. A rejected file yields one row with no line.
    """
    columns_pattern = ",".join(f'(?:{name}|"{name}")' for name in columns)
    header_pattern = literal(rf"\A((?:\r?\n)*+){columns_pattern}(?=\r?\n|\z)")
    file_error = case_when(
        [
            ("coalesce(csv_text, '') = ''", "'empty_file'"),
            (f"csv_text NOT RLIKE {header_pattern}", "'wrong_header'"),
        ]
    )
    body = f"IF(file_fault IS NULL, regexp_replace(csv_text, {header_pattern}, '$1'), NULL)"
    lines = with_expressions(files, {"file_fault": file_error}).selectExpr(
        "file_id",
        "file_fault",
        f"posexplode_outer(split({body}, {_LINE_BREAK_PATTERN})) AS (lines_before, line)",
    )
    status = case_when(
        [
            ("file_fault IS NOT NULL", "file_fault"),
            ("cells IS NULL", "'unclosed_quote'"),
            (f"size(cells) != {len(columns)}", "'wrong_field_count'"),
        ],
        "'accepted'",
    )
    validated = with_expressions(
        with_non_inlined_column(
            lines.where("NOT line <=> ''"), "cells", _split_cells_sql("line")
        ),
        {"status": status},
    )
    return validated.selectExpr(
        "file_id",
        *(
            f"IF({_IS_ACCEPTED}, cells[{index}], NULL) AS {name}"
            for index, name in enumerate(columns)
        ),
        f"IF({_IS_ACCEPTED}, NULL, lines_before + 1) AS line_no",
        f"IF({_IS_ACCEPTED}, NULL, line) AS line",
        "status",
    )


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(_IS_ACCEPTED).drop("line_no", "line", "status")


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(f"NOT {_IS_ACCEPTED}").select(
        "file_id", "line_no", "line", "status"
    )


def _split_cells_sql(line: str) -> str:
    """Build SQL that splits a line into unquoted cells, or returns null if its quoting is malformed."""
    unquoted = """IF(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    raw_cells = f"regexp_extract_all({line} || ',', {_CELL_AND_COMMA_PATTERN})"
    return case_when(
        [
            (f"""NOT contains({line}, '"')""", f"split({line}, ',')"),
            (
                f"{line} RLIKE {_VALID_LINE_PATTERN}",
                f"transform({raw_cells}, cell -> {unquoted})",
            ),
        ]
    )
