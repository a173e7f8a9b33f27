"""Arithmetic expressions with explicit handling of nulls, zero denominators and rounding."""

from collections.abc import Iterable
from fractions import Fraction

from stayrisk.functions.sql import literal, total


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def count_true(conditions: Iterable[str]) -> str:
    return total([flag(condition) for condition in conditions], empty="0")


def bigint_sum(values: Iterable[str]) -> str:
    """Sum 32-bit integers as bigint to avoid overflow. The result is null if any operand is null."""
    return total([f"bigint({value})" for value in values])


def safe_divide(numerator: str, denominator: str, default: float | None = None) -> str:
    """Divide as doubles, returning ``default`` if the denominator is zero or either operand is null."""
    quotient = f"try_divide(double({numerator}), double({denominator}))"
    return quotient if default is None else f"coalesce({quotient}, {literal(default)})"


def clip(value: str, low: str, high: str) -> str:
    """Clamp a value to a range, preserving nulls."""
    return f"IF({value} IS NULL, NULL, least(greatest({value}, {low}), {high}))"


def sigmoid(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"


def fraction_to_count(count: str, fraction: Fraction) -> str:
    """Multiply ``count`` by ``fraction`` and round half to even, with a minimum of 1."""
    return f"greatest(1L, bigint(bround({count} * {fraction.numerator} / {fraction.denominator})))"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs. It is null if either column is constant over them."""
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    return safe_divide(
        f"covar_pop({x}, {y})",
        f"stddev_pop({x}) {non_null_filter} * stddev_pop({y}) {non_null_filter}",
    )
