"""SQL expressions that map scores to routing decisions and measured effects to labels."""

from stayrisk.functions.sql import case_when, literal
from stayrisk.policy import REVIEW_BAND, SERVING_THRESHOLD

DIRECTION_THRESHOLD = 0.05


def is_probability(score: str) -> str:
    """Check that a score is in [0, 1]. Scoring failures are logged as null or as an out-of-range value."""
    return f"({score} >= 0D AND {score} <= 1D)"


def flagged(score: str, threshold: float = SERVING_THRESHOLD) -> str:
    return f"({score} >= {literal(threshold)})"


def needs_review(score: str, review_band: tuple[float, float] = REVIEW_BAND) -> str:
    return f"({score} >= {literal(review_band[0])} AND {score} <= {literal(review_band[1])})"


def route(
    score: str,
    threshold: float = SERVING_THRESHOLD,
    review_band: tuple[float, float] = REVIEW_BAND,
    review_first: bool = True,
) -> str:
    """Map a score to ESCALATE, FLAG or ROUTINE. When both rules match, ``review_first`` gives ESCALATE precedence."""
    rules = [
        (needs_review(score, review_band), "'ESCALATE'"),
        (flagged(score, threshold), "'FLAG'"),
    ]
    return case_when(rules if review_first else reversed(rules), "'ROUTINE'")


def effect_label(
    direction: str,
    positive_label: str = "increases risk",
    negative_label: str = "decreases risk",
) -> str:
    """Label a correlation by its sign. Values near zero map to 'mixed', and nulls are preserved."""
    return case_when(
        [
            (f"{direction} > {literal(DIRECTION_THRESHOLD)}", literal(positive_label)),
            (f"{direction} < {literal(-DIRECTION_THRESHOLD)}", literal(negative_label)),
            (f"{direction} IS NOT NULL", "'mixed'"),
        ]
    )
