"""Fairness metrics: selection rates, error rates and ranking quality across sensitive groups."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.functions.clinical import payer_group
from stayrisk.functions.decisions import flagged
from stayrisk.functions.numeric import safe_divide
from stayrisk.functions.parsing import fill_unknown, null_if_missing
from stayrisk.functions.sql import with_expressions, literal, aggregate_by
from stayrisk.operators.ordering import first_per_key
from stayrisk.operators.profiling import unpivot_as_text
from stayrisk.operators.ranking import RANKING_METRICS, cumulative_counts_by_score
from stayrisk.operators.thresholds import Grid, confusion_sweep

# SQL expressions that derive the audited attributes from raw or cleaned stays.
SENSITIVE_ATTRIBUTES = {
    "race": fill_unknown(null_if_missing("race")),
    "gender": null_if_missing("gender"),
    "age_band": null_if_missing("age"),
    "payer_group": payer_group(null_if_missing("payer_code")),
}

MIN_GROUP_CASES = 100
MIN_GROUP_POSITIVES = 10
FOUR_FIFTHS = 0.8
TARGET_RECALL = Fraction(55, 100)
RECALL_GRID = Grid(4, 180, 200)


def subgroup_metrics(
    scored_df: DataFrame,
    threshold: float,
    attributes: Sequence[str] = tuple(SENSITIVE_ATTRIBUTES),
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute selection rate, error rates and AUC per subgroup, split by ``within`` (e.g. period or model).

    A group is ``reliable`` if it has enough cases and both classes; otherwise these metrics are null. A row
    with a null attribute is excluded for that attribute only.
    """
    group_cols = [*within, "attribute", "group_name"]
    unpivoted_df = unpivot_as_text(
        scored_df,
        attributes,
        "attribute",
        "group_name",
        keep=[*within, "score", "label"],
    )
    tp, fp = (
        f"sum(IF({flagged('score', threshold)}, {count_col}, 0))"
        for count_col in ("pos", "neg")
    )
    n = RANKING_METRICS["n"]
    is_reliable = f"{n} >= {MIN_GROUP_CASES} AND sum(pos) > 0 AND sum(neg) > 0"
    rates = {
        "selection_rate": safe_divide(f"{tp} + {fp}", n),
        "tpr": safe_divide(tp, "sum(pos)"),
        "fpr": safe_divide(fp, "sum(neg)"),
        "ppv": safe_divide(tp, f"{tp} + {fp}"),
        "roc_auc": RANKING_METRICS["roc_auc"],
    }
    return aggregate_by(
        cumulative_counts_by_score(
            unpivoted_df.where("group_name IS NOT NULL"), group_cols
        ),
        group_cols,
        {
            "n": n,
            "positive_rate": safe_divide("sum(pos)", n),
            "mean_score": safe_divide("sum((pos + neg) * score)", n),
            "reliable": is_reliable,
            **{
                name: f"IF({is_reliable}, {rate}, NULL)" for name, rate in rates.items()
            },
        },
    )


def fairness_gaps(subgroups_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the largest disparities between reliable groups for each attribute that has at least two."""

    def range_expr(metric: str) -> str:
        return f"max({metric}) - min({metric})"

    impact_ratio = safe_divide("min(selection_rate)", "max(selection_rate)")
    return aggregate_by(
        subgroups_df.where("reliable"),
        [*within, "attribute"],
        {
            "n_groups": "count(*)",
            "demographic_parity_difference": range_expr("selection_rate"),
            "disparate_impact_ratio": impact_ratio,
            "passes_four_fifths_rule": f"coalesce({impact_ratio} >= {literal(FOUR_FIFTHS)}, false)",
            "equal_opportunity_difference": range_expr("tpr"),
            "equalised_odds_difference": f"greatest({range_expr('tpr')}, {range_expr('fpr')})",
            "auc_gap": range_expr("roc_auc"),
            "best_group": "min_by(group_name, struct(-roc_auc, -n, group_name))",
            "worst_group": "min_by(group_name, struct(roc_auc, -n, group_name))",
        },
    ).where("n_groups >= 2")


def subgroup_drift(
    current_df: DataFrame, baseline_df: DataFrame, period_col: str
) -> DataFrame:
    """Add baseline metrics and each subgroup's impact ratio against its attribute's top selection rate per period."""
    max_rates_df = aggregate_by(
        current_df, [period_col, "attribute"], {"highest_rate": "max(selection_rate)"}
    )
    baseline_metrics_df = baseline_df.selectExpr(
        "attribute",
        "group_name",
        "selection_rate AS baseline_selection_rate",
        "roc_auc AS baseline_auc",
    )
    joined_df = current_df.join(max_rates_df, [period_col, "attribute"]).join(
        baseline_metrics_df, ["attribute", "group_name"], "left"
    )
    return joined_df.selectExpr(
        *current_df.columns,
        f"{safe_divide('selection_rate', 'highest_rate')} AS impact_ratio",
        "baseline_selection_rate",
        "baseline_auc",
    )


def equal_recall_thresholds(
    scored_df: DataFrame,
    group_col: str,
    target: Fraction = TARGET_RECALL,
    grid: Grid = RECALL_GRID,
) -> DataFrame:
    """Find the threshold with recall closest to ``target`` for each large enough group; ties use the lowest."""
    sweep_df = with_expressions(
        confusion_sweep(scored_df, [group_col], grid), {"n": "tp + fp + fn + tn"}
    )
    candidates_df = sweep_df.where(
        f"n >= {MIN_GROUP_CASES} AND tp + fn >= {MIN_GROUP_POSITIVES}"
    )
    recall_error = F.expr(
        f"abs(tp * {target.denominator} - (tp + fn) * {target.numerator})"
    )
    return first_per_key(
        candidates_df, [group_col], [recall_error, "grid_no"]
    ).selectExpr(
        group_col,
        "n",
        "threshold AS group_threshold",
        "tp / (tp + fn) AS achieved_tpr",
        "(tp + fp) / n AS selection_rate",
        f"{safe_divide('tp', 'tp + fp')} AS ppv",
    )
