"""Helpers for safely building Spark SQL expression strings."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[\w <>=?,./()\[\]+-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | bool | None) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, and unsafe strings are hex-encoded to prevent injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def is_in(value: str, options: Iterable) -> str:
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from ordered (condition, result) pairs."""
    clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {clauses} ELSE {otherwise} END" if clauses else otherwise


def lookup(key: str, mapping: Mapping, default=None) -> str:
    """Build a lookup in a small map literal, falling back to ``default`` for a null or missing key."""
    if not mapping:
        return literal(default)
    entries = ", ".join(f"{literal(k)}, {literal(v)}" for k, v in mapping.items())
    return f"coalesce(try_element_at(map({entries}), {key}), {literal(default)})"


def total(terms: Sequence[str], empty: str = "0D") -> str:
    """Build a sum as a balanced expression tree to avoid deep nesting with hundreds of terms."""
    if len(terms) < 2:
        return f"({terms[0]})" if terms else empty
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def string_array(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def double_array(values: Iterable[str]) -> str:
    """Build an ``array<double>`` from the given SQL expressions."""
    return f"CAST(array({', '.join(f'double({value})' for value in values)}) AS array<double>)"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_non_inlined_column(
    df: DataFrame, name: str, expression: Column | str
) -> DataFrame:
    """Add a column whose expression the optimiser will not inline into downstream filters.

    An inlined parser runs twice, and an inlined predicate over many derived columns takes exponential time to plan.
    """
    return df.withColumn(
        name,
        F.explode(
            F.array(F.expr(expression) if isinstance(expression, str) else expression)
        ),
    )


def aggregate_by(
    df: DataFrame, group_columns: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_columns`` and compute the named aggregates."""
    return df.groupBy(*group_columns).agg(*to_aliased_columns(aggregates))
