"""Preparing logged scores for evaluation, ensembling them, and building call lists."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.columns import LABEL, OUTCOME, ENCOUNTER_ID
from stayrisk.functions.clinical import readmission_label
from stayrisk.functions.decisions import is_probability, route
from stayrisk.functions.numeric import fraction_to_count
from stayrisk.functions.sql import (
    with_expressions,
    literal,
    to_aliased_columns,
    is_in,
    aggregate_by,
    total,
)
from stayrisk.operators.association import agreement
from stayrisk.operators.fairness import SENSITIVE_ATTRIBUTES
from stayrisk.operators.ordering import row_numbers
from stayrisk.policy import CAPACITY, SERVING_THRESHOLD
from stayrisk.runtime import checkpoint, collect_bounded

MAX_MODELS = 1000


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Filter logged scores to valid probabilities and remove duplicate rows."""
    return scores.where(is_probability("score")).distinct()


def with_outcomes(scores: DataFrame, raw_encounters: DataFrame) -> DataFrame:
    """Join each encounter's label and sensitive attributes onto its scores. Unmatched scores are dropped."""
    outcomes = raw_encounters.select(
        ENCOUNTER_ID,
        *to_aliased_columns(
            {LABEL: readmission_label(OUTCOME), **SENSITIVE_ATTRIBUTES}
        ),
    )
    # Force a sort-merge join: both sides grow with the encounters, but compress well enough to trigger a broadcast.
    return scores.join(
        outcomes.dropDuplicates([ENCOUNTER_ID]).hint("merge"), ENCOUNTER_ID
    )


def model_score_expr(model: str) -> str:
    """Build an aggregate expression that selects the given model's score."""
    return f"max(score) FILTER (WHERE model = {literal(model)})"


def soft_vote(
    scores: DataFrame,
    weights: Mapping[str, float],
    by: Sequence[str] = (ENCOUNTER_ID, "split"),
) -> DataFrame:
    """Compute the weighted mean score of each encounter scored by all the given models. Duplicates have no effect."""
    weighted_sum = total(
        [
            f"{literal(float(weight))} * {model_score_expr(model)}"
            for model, weight in weights.items()
        ]
    )
    votes = scores.where(f"{is_in('model', weights)} AND {is_probability('score')}")
    return aggregate_by(
        votes,
        by,
        {"score": f"{weighted_sum} / {literal(float(sum(weights.values())))}"},
    ).dropna(subset="score")


def model_agreement(scores: DataFrame) -> DataFrame:
    """Measure pairwise model agreement on the encounters that both models scored. Duplicates have no effect."""
    models = sorted(
        row.model
        for row in collect_bounded(
            scores.select("model").distinct(), MAX_MODELS, "models"
        )
    )
    model_by_column = {f"model_{index}": model for index, model in enumerate(models)}
    score_exprs = {
        column: model_score_expr(model) for column, model in model_by_column.items()
    }
    wide = aggregate_by(scores, [ENCOUNTER_ID], {"n": "count(*)", **score_exprs})
    pairs = agreement(checkpoint(wide), list(model_by_column)).replace(
        model_by_column, subset=["a", "b"]
    )
    return pairs.withColumnsRenamed({"a": "model_a", "b": "model_b"})


def build_call_list(
    scores: DataFrame,
    day_col: str,
    threshold: float = SERVING_THRESHOLD,
    capacity: Fraction = CAPACITY,
) -> DataFrame:
    """Select each day's top ``capacity`` fraction of encounters by score, with a call rank and routing decision."""
    ranked = row_numbers(scores, [day_col], [F.desc("score"), F.desc(ENCOUNTER_ID)])
    selected = ranked.where(f"position <= {fraction_to_count('group_size', capacity)}")
    return with_expressions(
        selected, {"decision": route("score", threshold)}
    ).withColumnsRenamed({"position": "call_rank", "group_size": "n_discharges"})
