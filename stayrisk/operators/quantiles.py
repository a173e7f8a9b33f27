"""Exact and approximate quantiles of numeric columns.

Exact quantiles are computed from a sorted table of distinct values and their counts that stays distributed,
unlike the built-in ``percentile``, which collects all distinct values of a column in one task.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.numeric import count_true, safe_divide
from stayrisk.functions.sql import with_expressions, literal, quote, aggregate_by
from stayrisk.operators.ordering import running_totals

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
UPPER_TAIL = {
    "p50": Fraction(1, 2),
    "p95": Fraction(95, 100),
    "p99": Fraction(99, 100),
    "p995": Fraction(995, 1000),
}


def unpivot_as_double(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and a double ``value``, retaining the ``keep`` columns."""
    wide = df.selectExpr(
        *keep, *(f"double({quote(name)}) AS {quote(name)}" for name in columns)
    )
    return wide.unpivot(list(keep), None, "feature", "value")


def distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n``, ``n_running`` and ``n_total`` for each ``feature`` and distinct non-null ``value``."""
    counts = aggregate_by(
        unpivot_as_double(df, columns).where("value IS NOT NULL"),
        ["feature", "value"],
        {"n": "count(*)"},
    )
    return running_totals(counts, ["feature"], ["value"], ["n"])


def quantile_bounds(q: Fraction, value: str = "value") -> tuple[str, str, str]:
    """Build aggregate expressions that locate sorted position ``(n - 1) * q`` in a distribution.

    They return the value at or before that position, the value at or after it, and the interpolation offset
    between the two, in units of ``1 / q.denominator``.
    """
    scaled_position = f"(n_total - 1) * {q.numerator}"
    lower = (
        f"min({value}) FILTER (WHERE n_running * {q.denominator} > {scaled_position})"
    )
    upper = f"min({value}) FILTER (WHERE (n_running - 1) * {q.denominator} >= {scaled_position})"
    return lower, upper, f"max({scaled_position} % {q.denominator})"


def quantiles(value_counts: DataFrame, levels: Mapping[str, Fraction]) -> DataFrame:
    """Return one row per feature of a :func:`distribution`, with a linearly interpolated quantile per level."""

    def build_quantile_expr(q: Fraction) -> str:
        lower, upper, offset = quantile_bounds(q)
        return f"{lower} + ({upper} - {lower}) * ({offset} / {q.denominator})"

    return aggregate_by(
        value_counts,
        ["feature"],
        {name: build_quantile_expr(q) for name, q in levels.items()},
    )


def with_quantiles(
    value_counts: DataFrame, levels: Mapping[str, Fraction]
) -> DataFrame:
    """Join each feature's quantiles onto its distribution. The broadcast side has one row per feature."""
    return value_counts.join(F.broadcast(quantiles(value_counts, levels)), "feature")


def quantile_bin(bins: int) -> str:
    """Build an expression counting how many of the ``bins - 1`` inner quantiles are below a distribution row's value.

    A quantile is strictly below a value exactly when its position precedes the value's first occurrence, so the
    comparison needs only integer arithmetic.
    """
    return count_true(
        f"(n_total - 1) * {edge} < (n_running - n) * {bins}" for edge in range(1, bins)
    )


def moments(value: str, origin: str) -> dict[str, str]:
    """Build ``mean`` and ``squared_deviations`` aggregates over a distribution, using sums centred on ``origin``."""
    centred = f"({value} - {origin})"
    return {
        "mean": f"first({origin}) + sum(n * {centred}) / sum(n)",
        "squared_deviations": f"greatest(0D, sum(n * {centred} * {centred}) - pow(sum(n * {centred}), 2) / sum(n))",
    }


def describe(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, Fraction] = UPPER_TAIL
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quantiles, omitting all-null columns."""
    summary = aggregate_by(
        with_quantiles(
            distribution(df, columns), {**levels, "_origin": Fraction(1, 2)}
        ),
        ["feature", *levels],
        {
            "minimum": "min(value)",
            "maximum": "max(value)",
            **moments("value", "_origin"),
            "n": "sum(n)",
        },
    )
    summary = with_expressions(
        summary, {"std": f"sqrt({safe_divide('squared_deviations', 'n - 1')})"}
    )
    return summary.select("feature", "n", "mean", "std", "minimum", *levels, "maximum")


def boxplots(df: DataFrame, columns: Sequence[str], reach: float = 1.5) -> DataFrame:
    """Compute quartiles, whiskers and the number of outliers more than ``reach`` interquartile ranges from the box."""
    margin = f"{literal(reach)} * (q3 - q1)"
    is_low_outlier = f"value < q1 - {margin}"
    is_high_outlier = f"value > q3 + {margin}"
    return aggregate_by(
        with_quantiles(distribution(df, columns), QUARTILES),
        ["feature", *QUARTILES],
        {
            "whisker_low": f"least(q1, min(value) FILTER (WHERE NOT {is_low_outlier}))",
            "whisker_high": f"greatest(q3, max(value) FILTER (WHERE NOT {is_high_outlier}))",
            "n_outliers": f"sum(IF({is_low_outlier} OR {is_high_outlier}, n, 0))",
        },
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    permilles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles in one pass using mergeable sketches, with relative rank error up to about ``1 / accuracy``."""
    levels = ", ".join(literal(permille / 1000) for permille in permilles)
    sketches = aggregate_by(
        unpivot_as_double(df, columns).where("value IS NOT NULL"),
        ["feature"],
        {
            "n": "count(*)",
            "estimates": f"approx_percentile(value, array({levels}), {accuracy})",
        },
    )
    by_permille = f"map_from_arrays(array({', '.join(map(str, permilles))}), estimates)"
    estimates = sketches.selectExpr(
        "feature", "n", f"explode({by_permille}) AS (permille, estimate)"
    )
    return estimates.select("feature", "permille", "n", "estimate")
