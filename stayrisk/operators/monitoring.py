"""Production model monitoring: flag rates by group and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.columns import FeatureRoles
from stayrisk.functions.decisions import flagged, needs_review
from stayrisk.functions.numeric import safe_divide
from stayrisk.functions.parsing import UNKNOWN, fill_unknown
from stayrisk.functions.sql import with_expressions, literal, aggregate_by
from stayrisk.operators.ordering import running_totals
from stayrisk.operators.profiling import unpivot_as_text
from stayrisk.operators.quantiles import unpivot_as_double
from stayrisk.runtime import checkpoint, collect_bounded, run_concurrently

WINDOW_DAYS = 7
# Aggregate expressions that count rows for each ``decision`` value.
DECISION_COUNTS = {
    f"n_{decision.lower()}": f"count_if(decision = '{decision}')"
    for decision in ("FLAG", "ESCALATE", "ROUTINE")
}

_MAX_PERIODS = 100_000


def daily_flag_counts(scores_df: DataFrame, threshold: float) -> DataFrame:
    """Count all scores, those that reach ``threshold`` and those in the review band, per ``day`` and ``race``."""
    return aggregate_by(
        scores_df,
        ["day", "race"],
        {
            "n": "count(*)",
            "n_flagged": f"count_if({flagged('score', threshold)})",
            "n_escalated": f"count_if({needs_review('score')})",
        },
    )


def weekly_flag_rates(daily_df: DataFrame) -> DataFrame:
    """Aggregate :func:`daily_flag_counts` into counts and flag rates over seven-day windows that slide by one day."""
    windowed_df = daily_df.selectExpr(
        "*", f"explode(sequence(day - {WINDOW_DAYS - 1}, day)) AS window_start"
    )
    sum_exprs = {name: f"sum({name})" for name in ("n", "n_flagged", "n_escalated")}
    return aggregate_by(
        windowed_df,
        ["window_start", "race"],
        {**sum_exprs, "flag_rate": "sum(n_flagged) / sum(n)"},
    )


def feature_drift(
    current_df: DataFrame, train_df: DataFrame, period_col: str, roles: FeatureRoles
) -> DataFrame:
    """Measure the drift of ``current_df`` from ``train_df`` per period and feature. Both are read several times.

    For categorical features, nulls count as 'Unknown', ``distance`` is the total variation distance and ``n_unseen``
    counts values whose category is absent from training. For numeric features, they are the Kolmogorov-Smirnov distance
    and the number of values outside the training range. Both metrics are exact, and null if either side has no values.
    """
    categorical_df, numeric_df = run_concurrently(
        current_df.sparkSession,
        [
            lambda: _categorical_drift(current_df, train_df, period_col, roles.nominal),
            lambda: _numeric_drift(
                current_df, train_df, period_col, roles.quantitative
            ),
        ],
    )
    return categorical_df.unionByName(numeric_df)


def _categorical_drift(
    current_df: DataFrame, train_df: DataFrame, period_col: str, features: Sequence[str]
) -> DataFrame:
    def count_levels(df: DataFrame, group_cols: list[str], count_col: str) -> DataFrame:
        unpivoted_df = with_expressions(
            unpivot_as_text(df, features, "feature", "level", keep=group_cols),
            {"level": fill_unknown("level")},
        )
        return checkpoint(
            aggregate_by(
                unpivoted_df, [*group_cols, "feature", "level"], {count_col: "count(*)"}
            )
        )

    def missing_rate_expr(count_col: str) -> str:
        return f"sum(IF(level = {literal(UNKNOWN)}, {count_col}, 0)) / sum({count_col})"

    current_counts_df = count_levels(current_df, [period_col], "now")
    train_counts_df = count_levels(train_df, [], "before")
    totals_df = aggregate_by(
        current_counts_df,
        [period_col, "feature"],
        {"n": "sum(now)", "missing_rate": missing_rate_expr("now")},
    ).join(
        aggregate_by(
            train_counts_df,
            ["feature"],
            {
                "n_train": "sum(before)",
                "train_missing_rate": missing_rate_expr("before"),
            },
        ),
        "feature",
        "left",
    )
    levels_df = current_counts_df.join(
        train_counts_df, ["feature", "level"], "left"
    ).join(totals_df, [period_col, "feature"])
    # Both distributions sum to one, so the positive differences add up to half the L1 distance.
    return aggregate_by(
        levels_df,
        [period_col, "feature", "n", "missing_rate", "train_missing_rate"],
        {
            "n_unseen": "sum(IF(before IS NULL, now, 0)) FILTER (WHERE n_train > 0)",
            "distance": "sum(greatest(now / n - coalesce(before, 0) / n_train, 0)) FILTER (WHERE n_train > 0)",
        },
    )


def _numeric_drift(
    current_df: DataFrame, train_df: DataFrame, period_col: str, features: Sequence[str]
) -> DataFrame:
    periods = [
        row[0]
        for row in collect_bounded(
            current_df.select(period_col).distinct(), _MAX_PERIODS, "periods"
        )
    ]
    exploded_periods = F.explode(
        F.lit(periods).cast(f"array<{dict(current_df.dtypes)[period_col]}>")
    )
    train_counts_df = aggregate_by(
        unpivot_as_double(train_df, features),
        ["feature", "value"],
        {"before": "count(*)", "now": "0"},
    )
    current_values_df = with_expressions(
        unpivot_as_double(current_df, features, keep=[period_col]),
        {"before": "0L", "now": "1"},
    )
    counts_df = aggregate_by(
        current_values_df.unionByName(
            train_counts_df.withColumn(period_col, exploded_periods)
        ),
        [period_col, "feature", "value"],
        {
            **{
                side: f"sum(IF(value IS NULL, 0, {side}))" for side in ("now", "before")
            },
            **{f"rows_{side}": f"sum({side})" for side in ("now", "before")},
        },
    )
    non_empty_filter = "FILTER (WHERE now_total > 0 AND before_total > 0)"
    cdf_diff = f"abs({safe_divide('now_running', 'now_total')} - {safe_divide('before_running', 'before_total')})"
    return aggregate_by(
        running_totals(
            counts_df, [period_col, "feature"], ["value"], ["now", "before"]
        ),
        [period_col, "feature"],
        {
            "n": "sum(rows_now)",
            "missing_rate": safe_divide("sum(rows_now - now)", "sum(rows_now)"),
            "train_missing_rate": safe_divide(
                "sum(rows_before - before)", "sum(rows_before)"
            ),
            "n_unseen": f"sum(IF(before_running = 0 OR before_running - before = before_total, now, 0)) {non_empty_filter}",
            "distance": f"max({cdf_diff}) {non_empty_filter}",
        },
    )
