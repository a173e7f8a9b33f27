"""Strict parsing of raw string columns. Malformed values become null instead of failing the job."""

from stayrisk.functions.sql import literal

MISSING_MARKER = "?"
UNKNOWN = "Unknown"

_WHITE_SPACE = literal(
    "".join(char for char in map(chr, range(0x3001)) if char.isspace())
)
_INTEGER_PATTERN = literal(r"\A *[+-]?[0-9]+ *\z")
_DECIMAL_PATTERN = literal(r"\A[0-9]+(\.[0-9]+)?\z")


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {_WHITE_SPACE})"


def null_if_missing(text: str, marker: str = MISSING_MARKER) -> str:
    """Replace values that exactly match the missing-value marker with null."""
    return f"IF({text} = {literal(marker)}, NULL, {text})"


def fill_unknown(text: str) -> str:
    return f"coalesce({text}, {literal(UNKNOWN)})"


def parse_integer(text: str, sql_type: str = "int") -> str:
    """Parse ASCII digits with an optional sign and space padding as ``sql_type``. Out-of-range values become null."""
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS {sql_type}), NULL)"


def parse_unsigned_decimal(text: str) -> str:
    """Parse ASCII digits with an optional fractional part as a double."""
    return f"IF({text} RLIKE {_DECIMAL_PATTERN}, try_cast({text} AS double), NULL)"
