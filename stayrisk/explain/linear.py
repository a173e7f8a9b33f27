"""Exact attributions for linear models: each term contributes its coefficient times its deviation from the mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.sql import (
    with_expressions,
    double_array,
    literal,
    aggregate_by,
    string_array,
    total,
)
from stayrisk.learning.linear_terms import LinearTerms

# Weighted mean. Constant terms are special-cased to avoid rounding error.
_BASELINE = "IF(min(z) = max(z), min(z), sum(n * z) / sum(n))"


def _encode_terms(
    model: LinearTerms, df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Select ``keys`` and an array column ``z`` with each term's encoded value."""
    return df.selectExpr(
        *keys, f"{double_array(term.encoded(model.roles) for term in model.terms)} AS z"
    )


def _count_encoded_values(model: LinearTerms, population_df: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each term index ``place`` and encoded value ``z``."""
    exploded_df = (
        _encode_terms(model, population_df)
        .selectExpr("posexplode_outer(z) AS (place, z)")
        .where("place IS NOT NULL")
    )
    return aggregate_by(exploded_df, ["place", "z"], {"n": "count(*)"})


def compute_term_effects(model: LinearTerms, population_df: DataFrame) -> DataFrame:
    """Compute ``mean_abs_contribution`` and ``direction`` (the value-contribution correlation) per ``term``."""
    counts_df = _count_encoded_values(model, population_df)
    baselines_df = aggregate_by(counts_df, ["place"], {"baseline": _BASELINE})
    coefficient_expr = (
        f"{double_array(literal(term.coefficient) for term in model.terms)}[place]"
    )
    return aggregate_by(
        counts_df.join(F.broadcast(baselines_df), "place"),
        ["place"],
        {
            "term": f"{string_array(term.term for term in model.terms)}[place]",
            "mean_abs_contribution": f"abs({coefficient_expr}) * sum(n * abs(z - baseline)) / sum(n)",
            "direction": f"IF(count(*) > 1, signum({coefficient_expr}), 0D)",
        },
    ).drop("place")


def get_top_contributions(
    model: LinearTerms,
    population_df: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    top: int = 10,
) -> DataFrame:
    """Return each row's ``top`` terms by absolute contribution, using the ``population_df`` mean as the baseline."""
    means = dict(
        aggregate_by(
            _count_encoded_values(model, population_df),
            ["place"],
            {"baseline": _BASELINE},
        ).collect()
    )
    baselines = [literal(means.get(index)) for index in range(len(model.terms))]
    coefficients = [literal(term.coefficient) for term in model.terms]

    contributions_df = with_expressions(
        _encode_terms(model, df, keys),
        {
            "contributions": f"transform(z, (value, i) -> {double_array(coefficients)}[i] * (value - {double_array(baselines)}[i]))",
            "base_value": f"double({total([f'{c} * {b}' for c, b in zip(coefficients, baselines, strict=True)])})",
        },
    )
    # Terms are sorted by name, so the term index breaks ties alphabetically.
    sort_expr = (
        "sort_array(transform(contributions, (c, i) -> struct(-abs(c), i AS place)))"
    )
    scored_df = with_expressions(
        contributions_df,
        {"log_odds": "aggregate(contributions, base_value, (sum, c) -> sum + c)"},
    )
    return scored_df.selectExpr(
        "*", f"posexplode(slice({sort_expr}, 1, {top}).place) AS (earlier, place)"
    ).selectExpr(
        *keys,
        "earlier + 1 AS reason_rank",
        f"{string_array(term.term for term in model.terms)}[place] AS term",
        "z[place] AS encoded_value",
        "contributions[place] AS contribution",
        "base_value",
        "log_odds",
    )
