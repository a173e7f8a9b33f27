"""Exact, tie-aware ranking metrics, computed for any number of models or groups at once.

*Predictions* are rows with a ``score``, a 0/1 ``label`` and the grouping columns. *Score counts* have one row per
distinct score, with the counts ``pos`` and ``neg`` and their running totals in descending score order.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.columns import LABEL, ENCOUNTER_ID
from stayrisk.functions.decisions import flagged
from stayrisk.functions.numeric import safe_divide, fraction_to_count
from stayrisk.functions.sql import with_expressions, literal, aggregate_by
from stayrisk.operators.ordering import running_totals
from stayrisk.policy import CAPACITY
from stayrisk.runtime import checkpoint

OUTCOME_COUNTS = {"pos": f"sum({LABEL})", "neg": f"sum(1 - {LABEL})"}

_PAIRS = "double(sum(pos)) * sum(neg)"
# Aggregate expressions over the score counts of one group.
RANKING_METRICS = {
    "n": "sum(pos + neg)",
    "positives": "sum(pos)",
    "roc_auc": safe_divide("sum(neg * (pos_running - pos / 2))", _PAIRS),
    "pr_auc": safe_divide(
        "sum(pos * (pos_running / (pos_running + neg_running)))", "sum(pos)"
    ),
    "brier": "sum(pos * pow(1 - score, 2) + neg * pow(score, 2)) / sum(pos + neg)",
}


def cumulative_counts_by_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    return running_totals(
        aggregate_by(predictions, [*by, "score"], OUTCOME_COUNTS),
        by,
        [F.desc("score")],
        ["pos", "neg"],
    )


def ranking_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC (null without both classes), average precision (null without positives) and Brier score."""
    return aggregate_by(
        cumulative_counts_by_score(predictions, by), by, RANKING_METRICS
    )


def curves(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every point of the ROC and precision-recall curves; tied scores form a single point."""
    counts = aggregate_by(predictions, [*by, "score"], OUTCOME_COUNTS).withColumn(
        "point", F.lit(1)
    )
    return running_totals(
        counts, by, [F.desc("score")], ["pos", "neg", "point"]
    ).selectExpr(
        *by,
        "point_running AS point_no",
        "score AS threshold",
        "pos_running AS tp",
        "neg_running AS fp",
        f"{safe_divide('pos_running', 'pos_total')} AS tpr",
        f"{safe_divide('neg_running', 'neg_total')} AS fpr",
        "pos_running / (pos_running + neg_running) AS precision",
    )


def capacity_metrics(
    predictions: DataFrame, by: Sequence[str], capacity: Fraction = CAPACITY
) -> DataFrame:
    """Compute the ranking metrics plus precision and lift in the top ``capacity`` fraction, using a single sort.

    Ties at the cutoff are broken in favour of higher encounter IDs.
    """
    outcomes = predictions.selectExpr(
        *by, ENCOUNTER_ID, "score", f"{LABEL} AS pos", f"1 - {LABEL} AS neg"
    )
    ranked = running_totals(
        outcomes, by, [F.desc("score"), F.desc(ENCOUNTER_ID)], ["pos", "neg"]
    )
    is_called = f"pos_running + neg_running <= {fraction_to_count('(pos_total + neg_total)', capacity)}"
    score_counts = aggregate_by(
        with_expressions(ranked, {"called": f"int({is_called})"}),
        [*by, "score"],
        {
            "n_called": "sum(called)",
            "reached": "sum(called * pos)",
            **{count: f"sum({count})" for count in ("pos", "neg")},
            **{count: f"max({count})" for count in ("pos_running", "neg_running")},
        },
    )
    metrics = aggregate_by(
        score_counts,
        by,
        {
            **RANKING_METRICS,
            "n_called": "sum(n_called)",
            "base_rate": "sum(pos) / sum(pos + neg)",
            "precision_at_10pct": "sum(reached) / sum(n_called)",
        },
    )
    return with_expressions(
        metrics, {"lift_at_10pct": safe_divide("precision_at_10pct", "base_rate")}
    )


def binned_ranking_metrics(
    predictions: DataFrame,
    by: Sequence[str],
    roc_tolerance: float = 0.001,
    pr_tolerance: float = 0.005,
    bins: int = 2**14,
) -> DataFrame:
    """Estimate ROC AUC and average precision within the given tolerances from a histogram of scores in [0, 1].

    The order within a bin is unknown, so the best- and worst-case orderings bound the error. Only groups whose
    scores are concentrated in too few bins to meet the tolerances fall back to an exact, sort-based computation.
    """
    histogram = aggregate_by(
        with_expressions(predictions, {"bin": f"floor(score * {bins})"}),
        [*by, "bin"],
        {
            **OUTCOME_COUNTS,
            "mixed": "int(min(score) < max(score))",
        },
    )
    window = f"OVER (PARTITION BY {', '.join(by)} ORDER BY bin DESC)"
    bin_counts = with_expressions(
        histogram,
        {f"{count}_running": f"sum({count}) {window}" for count in OUTCOME_COUNTS},
    )
    best_precision = safe_divide("pos_running", "pos_running + neg_running - neg")
    worst_precision = "(pos_running - pos + 1) / (pos_running - pos + 1 + neg_running)"
    roc_bound = safe_divide("sum(mixed * (pos / 2) * neg)", _PAIRS, 0.0)
    pr_bound = safe_divide(
        f"sum(mixed * pos * ({best_precision} - {worst_precision}))", "sum(pos)", 0.0
    )
    metric_exprs = {
        name: metric for name, metric in RANKING_METRICS.items() if name != "brier"
    }
    estimates = checkpoint(
        aggregate_by(
            bin_counts,
            by,
            {
                **metric_exprs,
                "is_close": f"{roc_bound} <= {literal(roc_tolerance)} AND {pr_bound} <= {literal(pr_tolerance)}",
            },
        )
    )

    accepted = estimates.where("is_close").drop("is_close")
    rejected = estimates.where("NOT is_close")
    if rejected.isEmpty():
        return accepted
    return accepted.unionByName(
        aggregate_by(
            cumulative_counts_by_score(
                predictions.join(rejected, list(by), "left_semi"), by
            ),
            by,
            metric_exprs,
        )
    )


def case_studies(predictions: DataFrame, threshold: float) -> DataFrame:
    """Return the most confident true positive, false positive, false negative and true negative."""
    is_flagged = flagged("score", threshold)
    correctness_prefix = f"IF({is_flagged} = ({LABEL} = 1), 'true_', 'false_')"
    classified = with_expressions(
        predictions,
        {
            "case_type": f"{correctness_prefix} || IF({is_flagged}, 'positive', 'negative')"
        },
    )
    most_confident = f"IF(endswith(case_type, 'positive'), max(struct(score, {ENCOUNTER_ID})), min(struct(score, {ENCOUNTER_ID})))"
    return aggregate_by(classified, ["case_type"], {"pick": most_confident}).select(
        "case_type", f"pick.{ENCOUNTER_ID}", "pick.score"
    )
