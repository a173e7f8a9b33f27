"""Parse a text file containing several code lists, each under a ``<column>,description`` header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrisk.functions.parsing import MISSING_MARKER, UNKNOWN, parse_integer, strip
from stayrisk.functions.sql import with_expressions, literal, is_in, aggregate_by


def read_code_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one code file as (line_no, line_text) rows."""
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", "\n"))
    )
    return lines.selectExpr("bigint(pos + 1) AS line_no", "col AS line_text")


def parse_code_lists(lines: DataFrame) -> DataFrame:
    """Parse (line_no, line_text) rows into (column_name, code, description).

    A header starts a section and a blank line ends it. A repeated header replaces the earlier list, a duplicate
    code keeps its last description, and lines that are not valid entries within a section are skipped.

    The file is a lookup table whose size does not depend on the number of encounters, so it is processed in one
    sorted partition, without a shuffle.
    """
    trimmed = lines.coalesce(1).selectExpr(
        "line_no", f"coalesce({strip('line_text')}, '') AS line"
    )
    first_field = "substring_index(line, ',', 1)"
    remainder = "substring(line, instr(line || ',', ',') + 1)"
    fields = with_expressions(
        trimmed,
        {"head": strip(first_field), "tail": f"""btrim({strip(remainder)}, '"')"""},
    )
    is_header = "endswith(head, '_id') AND lower(tail) = 'description'"
    boundary = f"IF({is_header} OR line IN ('', ','), struct(line_no AS start, IF({is_header}, head, NULL) AS name), NULL)"
    lines_with_section = fields.selectExpr(
        "line_no",
        f"{parse_integer('head')} AS code",
        f"IF({is_in('tail', ['', MISSING_MARKER])}, {literal(UNKNOWN)}, tail) AS description",
        f"last({boundary}, true) OVER (ORDER BY line_no) AS section",
    )
    entries = with_expressions(
        lines_with_section,
        {
            "column_name": "section.name",
            "is_current": "section.start = max(section.start) OVER (PARTITION BY section.name)",
        },
    ).where("is_current AND column_name IS NOT NULL AND code IS NOT NULL")
    return aggregate_by(
        entries,
        ["column_name", "code"],
        {"description": "max_by(description, line_no)"},
    )
