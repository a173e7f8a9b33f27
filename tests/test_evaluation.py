import math

import numpy as np
import pytest

from stayrisk.operators import fairness, ranking, scores
from stayrisk.plans import evaluation
from stayrisk.plans.fairness import fairness_audit
from stayrisk.sources.versions import get_latest_version
from tests.support import collect_sorted_rows

SCORE_PAIRS_SCHEMA = "label int, score_a double, score_b double"


@pytest.fixture
def cases(frame):
    """Return a DataFrame factory, ``cases(g=(labels, scores), ...)``. Encounter IDs start at 0 in each group."""

    def build(**groups):
        rows = [
            (name, encounter_id, int(label), float(score))
            for name, columns in groups.items()
            for encounter_id, (label, score) in enumerate(zip(*columns, strict=True))
        ]
        return frame("g string, encounter_id bigint, label int, score double", rows)

    return build


def test_ranking_metrics_with_ties_and_single_class_groups(cases):
    df = cases(
        mixed=([1, 0, 1, 0], [0.9, 0.5, 0.5, 0.1]),
        negative=([0], [0.5]),
        positive=([1], [1]),
    )
    assert collect_sorted_rows(ranking.ranking_metrics(df, ["g"])) == [
        ("mixed", 4, 2, 0.875, pytest.approx((1 + 2 / 3) / 2), pytest.approx(0.13)),
        ("negative", 1, 0, None, None, 0.25),
        ("positive", 1, 1, None, 1.0, 0.0),
    ]


def test_binned_metrics_approximate_exact_metrics_when_scores_fall_in_one_bin(cases):
    rng = np.random.default_rng(0)
    uniform_scores = rng.random(3000)
    labels = rng.random(3000) < uniform_scores
    df = cases(
        crowded=(labels, 0.5 + uniform_scores * 1e-9),
        negative=([0, 0], [0, 1]),
        spread=(labels, uniform_scores),
    )
    exact = collect_sorted_rows(ranking.ranking_metrics(df, ["g"]).drop("brier"))
    for estimate, expected in zip(
        collect_sorted_rows(ranking.binned_ranking_metrics(df, ["g"])),
        exact,
        strict=True,
    ):
        assert estimate == pytest.approx(expected, abs=0.001)


def test_approximate_auc_matches_exact_auc_on_stored_scores(spark, messy_dir):
    exact = collect_sorted_rows(
        evaluation.ranking_metrics(spark, messy_dir).drop("brier")
    )
    for estimate, expected in zip(
        collect_sorted_rows(evaluation.approx_auc(spark, messy_dir)), exact, strict=True
    ):
        assert estimate == pytest.approx(expected, abs=0.001)


def test_capacity_rounds_half_to_even_and_breaks_ties_by_descending_id(cases):
    df = cases(
        a=([0] * 23 + [1, 1], [0.5] * 25),
        b=([1] + [0] * 34, [0.5] * 35),
        c=([0, 0], [0.1, 0.2]),
    )
    metrics_df = ranking.capacity_metrics(df, ["g"]).select(
        "g", "n_called", "precision_at_10pct", "lift_at_10pct"
    )
    assert collect_sorted_rows(metrics_df) == [
        ("a", 2, 1.0, 12.5),
        ("b", 4, 0.0, 0.0),
        ("c", 1, 0.0, None),
    ]


def test_subgroup_metrics_require_100_rows_and_both_classes(cases):
    alternating = np.arange(100) % 2
    df = cases(
        a=(alternating, alternating),
        b=(alternating, [0.9] * 40 + [0.1] * 60),
        c=(alternating[1:], [1] * 99),
        d=([0] * 200, [1] * 200),
    )
    metrics_df = fairness.subgroup_metrics(df, 0.9, ["g"])
    assert collect_sorted_rows(
        metrics_df.select("group_name", "reliable", "selection_rate")
    ) == [("a", True, 0.5), ("b", True, 0.4), ("c", False, None), ("d", False, None)]
    gaps = fairness.fairness_gaps(metrics_df).first()
    assert (
        gaps.n_groups,
        gaps.passes_four_fifths_rule,
        gaps.best_group,
        gaps.worst_group,
    ) == (2, True, "a", "b")


def test_soft_vote_requires_valid_score_from_every_model(frame):
    scores_df = frame(
        "encounter_id int, model string, score double",
        [(1, "a", 0.2), (1, "a", 0.2), (1, "b", 0.6), (2, "a", 0.3), (2, "b", -1)],
    )
    assert collect_sorted_rows(
        scores.soft_vote(scores_df, {"a": 3, "b": 1}, ["encounter_id"])
    ) == [(1, pytest.approx(0.3))]


def test_bootstrap_confidence_interval_contains_observed_auc_difference(
    spark, messy_dir
):
    result = evaluation.bootstrap_auc_difference(spark, messy_dir).first()
    assert result.ci_low < result.auc_a - result.auc_b < result.ci_high


def test_model_comparison_and_fairness_audit_write_reports(spark, medium_dir, tmp_path):
    comparison_df = evaluation.model_comparison(spark, medium_dir, str(tmp_path))
    best = comparison_df.where("is_best AND regime = 'capacity'").first()
    assert get_latest_version(spark, str(tmp_path)).read_json("threshold") == {
        "model": best.model,
        "threshold": best.threshold,
    }
    failing = (
        fairness_audit(spark, medium_dir, str(tmp_path))
        .where("NOT passes_four_fifths_rule")
        .collect()
    )
    assert get_latest_version(spark, str(tmp_path)).read_json(
        "failing_four_fifths_rule"
    ) == sorted(row.attribute for row in failing)
