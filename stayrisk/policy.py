"""Default clinical and operational settings for the jobs."""

from dataclasses import dataclass
from fractions import Fraction

SEED = 42

SERVING_MODEL = "stacking"
BASELINE_MODEL = "logistic"
BASE_LEARNERS = ("logistic", "random_forest", "boosted_depthwise", "boosted_leafwise")

# Scores at or above the threshold trigger a follow-up call; scores within the review band go to a clinician instead.
SERVING_THRESHOLD = 0.655
REVIEW_BAND = (0.40, 0.60)

# Fraction of discharges that the follow-up team can call.
CAPACITY = Fraction(1, 10)


@dataclass(frozen=True)
class Costs:
    """Cost per confusion matrix outcome: 75 for a call and 15,000 for a missed readmission."""

    tp: float = 75.0
    fp: float = 75.0
    fn: float = 15000.0
    tn: float = 0.0


COSTS = Costs()
