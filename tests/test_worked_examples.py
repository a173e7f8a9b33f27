"""Test tie-breaking, null handling and edge cases of the queries against small, hand-computed examples."""

import json
from datetime import date, datetime

import pytest

from stayrisk.plans import (
    cohort,
    evaluation,
    explanation,
    exploration,
    fairness,
    features,
    sampling,
    serving,
)
from stayrisk.sources.tables import SCHEMAS
from tests.support import append_parquet_file, make_stay, make_arrow_table

READMITTED = {"readmitted": "<30"}


@pytest.fixture
def check(spark, tmp_path_factory):
    """``check(query, expected, **tables)`` compares rows ignoring order; omitted tables default to empty."""

    def assert_query_result(query, expected: list[tuple], **tables: list[dict]) -> None:
        data_dir = tmp_path_factory.mktemp("tables")
        for name in SCHEMAS:
            append_parquet_file(
                data_dir, name, make_arrow_table(name, tables.get(name, []))
            )
        actual = list(map(tuple, query(spark, str(data_dir)).collect()))
        assert sorted(actual, key=repr) == [
            pytest.approx(row) for row in sorted(expected, key=repr)
        ]

    return assert_query_result


def cases(rows: list[tuple], **overrides) -> dict[str, list[dict]]:
    """Build encounters and the production model's test-split scores from (score, label) or (score, label, race)."""
    return {
        "encounters": [
            make_stay(
                n,
                readmitted="<30" if label else "NO",
                race=race[0] if race else "?",
                **overrides,
            )
            for n, (_, label, *race) in enumerate(rows, 1)
        ],
        "model_scores": [
            {"encounter_id": n, "model": "stacking", "split": "test", "score": row[0]}
            for n, row in enumerate(rows, 1)
        ],
    }


def make_score_log_record(
    encounter_id: int, scored_at: datetime | None, score: float | None
) -> dict:
    logged_at = datetime(2030, 1, 1)
    return {
        "encounter_id": encounter_id,
        "patient_nbr": 7,
        "scored_at": scored_at,
        "logged_at": logged_at,
        "score": score,
    }


def term(
    name: str, feature: str | None, coefficient: float, category: str | None = None
) -> dict:
    encoding = {
        "fill_value": 1.0,
        "clip_low": 0.0,
        "clip_high": 5.0,
        "center": 0.0,
        "spread": 1.0,
    }
    return {
        "term": name,
        "feature": feature,
        "category": category,
        "coefficient": coefficient,
        **encoding,
    }


def test_exclusion_report_counts_duplicates_and_lists_unused_codes(check):
    codes = [(1, "11"), (1, "11"), (2, " 013"), (3, "?")]
    lines = ["discharge_disposition_id,description", "11,Expired"]
    check(
        cohort.exclusion_report,
        [
            (11, "Expired", 2, 3, 75),
            (13, "?", 1, 3, 75),
            *((code, "?", 0, 3, 75) for code in (14, 19, 20, 21)),
        ],
        encounters=[make_stay(n, discharge_disposition_id=code) for n, code in codes],
        code_lines=[{"line_no": n, "line_text": text} for n, text in enumerate(lines)],
    )


def test_medication_features_use_exact_string_matching(check):
    nonstandard_stay = make_stay(
        1,
        metformin="no",
        insulin="UP",
        glipizide="Down",
        acarbose="?",
        a1cresult="none",
        max_glu_serum=">200",
    )
    standard_stay = make_stay(2, insulin=None, a1cresult=">8", max_glu_serum="None")
    check(
        features.medication_features,
        [(1, 3, 1, 1, 0, 1, 2), (2, 0, 0, 1, 3, 0, 0)],
        encounters=[nonstandard_stay, standard_stay],
    )


def test_missing_values_exclude_empty_strings_and_break_ties_by_name(check):
    non_missing_defaults = {
        name: "" for name, value in make_stay(0).items() if value == "?"
    }
    stay_overrides = [
        {"weight": "?", "race": None, **READMITTED},
        {"weight": "?", "num_procedures": "two"},
        {"race": "Unknown"},
        {},
    ]
    stays = [
        make_stay(n, **non_missing_defaults | overrides)
        for n, overrides in enumerate(stay_overrides, 1)
    ]
    expected = [("weight", 2, 50, 1), ("num_procedures", 1, 25, 2), ("race", 1, 25, 3)]
    check(exploration.missing_profile, expected, encounters=stays)
    check(
        exploration.missing_vs_outcome,
        [("weight", 50, 0, 0.5, 0.5), ("race", 25, 0, 1, 1)],
        encounters=stays,
    )


def test_value_frequencies_normalize_codes_but_not_text(check):
    stays = [
        make_stay(1, discharge_disposition_id="01", gender="female"),
        make_stay(2, discharge_disposition_id=" 1 ", readmitted="?"),
    ]
    expected = [
        ("gender", "Female", 1, 0.5),
        ("gender", "female", 1, 0.5),
        ("readmitted", "NO", 1, 1),
    ]
    check(
        exploration.value_frequencies,
        [*expected, ("discharge_disposition_id", "1", 2, 1)],
        encounters=stays,
    )


def test_duplicates_are_not_repeat_stays_and_cohort_keeps_first_eligible_stay(check):
    stays = [
        make_stay(1, 9, gender=None),
        make_stay(2, 9, **READMITTED),
        make_stay(3, 9),
        *[make_stay(4, readmitted="<30 ")] * 2,
    ]
    check(exploration.duplicate_profile, [(5, 1, 1, 2, 1, 3)], encounters=stays)
    check(exploration.encounters_per_patient, [(1, 1), (3, 1)], encounters=stays)
    check(
        exploration.class_balance,
        [("raw", 5, 1, 0.2), ("cohort", 2, 1, 0.5)],
        encounters=stays,
    )
    check(exploration.class_balance, [("raw", 0, 0, None), ("cohort", 0, 0, None)])


def test_boxplot_includes_fence_values_in_whiskers_and_counts_each_outlier(check):
    missing_fields = dict.fromkeys(
        [
            "number_outpatient",
            "number_emergency",
            "number_inpatient",
            "num_lab_procedures",
        ],
        "?",
    )
    values = [3, 9, 10, 11, 12, 13, 14, 20, 21, "?"]
    stays = [
        make_stay(n, num_medications=str(value), **missing_fields)
        for n, value in enumerate(values, 1)
    ]
    check(
        exploration.boxplot_stats,
        [("num_medications", 10, 12, 14, 9, 20, 2)],
        encounters=stays,
    )


def test_rate_by_category_requires_100_patients_and_breaks_ties_by_name(check):
    rows = [
        (0, n < 10, race)
        for race, size in (("a", 100), ("B", 100), ("small", 99))
        for n in range(size)
    ]
    check(
        lambda spark, data_dir: exploration.rate_by_category(spark, data_dir).where(
            "attribute IN ('race', 'age')"
        ),
        [("race", "B", 100, 0.1, 1, 30 / 299), ("race", "a", 100, 0.1, 2, 30 / 299)],
        **cases(rows),
    )


def test_prior_inpatient_visits_are_clipped_at_upper_bound_only(check):
    stays = [make_stay(1, number_inpatient="9", **READMITTED)]
    stays += [
        make_stay(n, number_inpatient=visits)
        for n, visits in enumerate(["5", "-1", "?"], 2)
    ]
    check(
        exploration.prior_inpatient_gradient,
        [(-1, 1, 0), (5, 2, 0.5)],
        encounters=stays,
    )


def test_diagnosis_groups_break_ties_by_name_and_count_untrimmed_codes(check):
    singleton_groups = {
        "Blood": "280",
        "Diabetes": "250.1",
        "Injury": "800",
        "Missing": "?",
        "Other": "V58",
        "Skin": "680",
    }
    stays = [
        make_stay(1, diag_1="425", a1cresult="none", **READMITTED),
        make_stay(2, diag_1=" 425", a1cresult="None"),
    ]
    stays += [
        make_stay(n, diag_1=code) for n, code in enumerate(singleton_groups.values(), 3)
    ]
    pivot_rows = [(name, 1, 0, 0, None) for name in singleton_groups if name != "Skin"]
    check(
        exploration.a1c_rate_pivot,
        [("All", 7, 1, 0, 1), ("Circulatory", 1, 1, 0, 1), *pivot_rows],
        encounters=stays,
    )
    summary_rows = [(name, 1, 0, int(name != "Missing")) for name in singleton_groups]
    check(
        exploration.diagnosis_group_summary,
        [("Circulatory", 2, 0.5, 2), *summary_rows],
        encounters=stays,
    )


def test_class_weights_exclude_holdout_and_sensitive_extract_keeps_only_test_split(
    check,
):
    tables = {
        "encounters": [
            make_stay(1, **READMITTED),
            make_stay(2),
            make_stay(3),
            make_stay(4),
            make_stay(5, **READMITTED),
            make_stay(6, payer_code="MC", **READMITTED),
        ],
        "holdout_patients": [
            {"patient_nbr": 5, "split": "val"},
            {"patient_nbr": 6, "split": "test"},
        ],
    }
    check(
        sampling.class_weights,
        [(1, 1, 2, 3), *((n, 0, 2 / 3, 1) for n in (2, 3, 4))],
        **tables,
    )
    check(
        fairness.sensitive_extract,
        [(6, "Unknown", "Female", None, "Government")],
        **tables,
    )


def test_roc_pr_curves_group_tied_scores_and_exclude_failed_scores(check):
    expected = [
        (1, 0.9, 1, 0, 0.5, 0, 1),
        (2, 0.5, 2, 1, 1, 0.5, 2 / 3),
        (3, 0, 2, 2, 1, 1, 0.5),
    ]
    tables = cases([(0.9, 1), (0.5, 1), (0.5, 0), (0.0, 0), (-1.0, 1), (None, 1)])
    check(
        evaluation.roc_pr_curves, [("stacking", *point) for point in expected], **tables
    )
    check(
        evaluation.roc_pr_curves,
        [("stacking", 1, 0.3, 0, 1, None, 1, 0)],
        **cases([(0.3, 0)]),
    )


def test_score_on_decile_boundary_falls_in_lower_bin(check):
    expected = [
        ("stacking", 0, 6, 0.1, 1 / 6),
        ("stacking", 5, 4, 0.5, 0.5),
        ("stacking", 9, 1, 0.9, 1),
    ]
    tables = cases([(0.1, 1), *[(0.1, 0)] * 5, *[(0.5, 0), (0.5, 1)] * 2, (0.9, 1)])
    check(evaluation.calibration_curve, expected, **tables)


def test_group_thresholds_pick_lower_threshold_for_equidistant_recalls(check):
    eligible_group = [
        *[(0.8, 1)] * 5,
        (0.5, 1),
        *[(0.2, 1)] * 4,
        *[(0.3, 0)] * 6,
        *[(0.1, 0)] * 84,
    ]
    too_few_positives = [(0.5, n < 9, "Other") for n in range(100)]
    check(
        fairness.group_thresholds,
        [("Unknown", 100, 0.205, 0.6, 0.12, 0.5)],
        **cases(eligible_group + too_few_positives),
    )


def test_drift_audit_splits_quarters_at_midnight_and_reports_only_means_for_small_groups(
    check,
):
    tables = cases([(0.7 if n < 50 else 0.1, n < 10) for n in range(101)])
    quarter_end = datetime(2025, 3, 31, 23, 59, 59)
    score_log = [
        make_score_log_record(n, quarter_end, 0.655 if n <= 20 else 0.155)
        for n in range(1, 101)
    ]
    baseline = (50 / 101, 71 / 91)
    check(
        lambda spark, data_dir: fairness.quarterly_drift_audit(spark, data_dir).where(
            "attribute = 'gender'"
        ),
        [
            (
                date(2025, 1, 1),
                "gender",
                "Female",
                100,
                0.1,
                0.255,
                True,
                0.2,
                1,
                85 / 90,
                1,
                *baseline,
            ),
            (
                date(2025, 4, 1),
                "gender",
                "Female",
                1,
                0,
                0.3,
                False,
                None,
                None,
                None,
                None,
                *baseline,
            ),
        ],
        live_scores=[
            *score_log,
            score_log[0],
            make_score_log_record(101, datetime(2025, 4, 1), 0.3),
            make_score_log_record(999, quarter_end, 0.9),
        ],
        **tables,
    )


def test_daily_worklist_rounds_capacity_half_to_even_and_breaks_ties_by_highest_id(
    check,
):
    first_day = datetime(2025, 1, 1, 12)
    second_day = datetime(2025, 1, 2)
    score_log = [make_score_log_record(n, first_day, 0.655) for n in [*range(1, 26), 1]]
    score_log += [
        make_score_log_record(30, second_day, 0.6),
        make_score_log_record(31, second_day, -1.0),
        make_score_log_record(32, None, 0.9),
    ]
    expected = [
        (first_day.date(), rank, 25, 26 - rank, 7, 0.655, "FLAG") for rank in (1, 2)
    ]
    check(
        serving.daily_worklist,
        [*expected, (second_day.date(), 1, 1, 30, 7, 0.6, "ESCALATE")],
        live_scores=score_log,
    )


def test_review_band_is_inclusive_and_scores_between_band_and_threshold_are_routine(
    check,
):
    tables = cases([(0.4, 0), (0.6, 1), (0.63, 0), (0.39, 0), (0.655, 1)])
    check(
        serving.routing_summary,
        [("ESCALATE", 2, 0.5, 0.4), ("FLAG", 1, 1, 0.2), ("ROUTINE", 2, 0, 0.4)],
        **tables,
    )


def test_linear_contributions_are_centered_on_cohort_mean_and_break_ties_by_name(check):
    message = {
        "message_id": 5,
        "encounter_id": 9,
        "patient_nbr": 9,
        "received_at": datetime(2025, 1, 1),
    }
    tables = {
        "encounters": [
            make_stay(1, num_procedures="9", number_inpatient="3", race="Asian"),
            make_stay(2, num_procedures="?"),
        ],
        "model_terms": [
            term("num_procedures", "num_procedures", 0.5),
            term("number_inpatient", "number_inpatient", -1.0),
            term("race_Asian", "race", 1.0, "Asian"),
            term("intercept", None, -3.0),
        ],
        "feature_registry": [
            {
                "feature": "num_procedures",
                "clinical_rationale": "",
                "expected_effect": "up",
            },
            {
                "feature": "number_inpatient",
                "clinical_rationale": "earlier stays",
                "expected_effect": "up",
            },
        ],
        "discharge_feed": [
            message
            | {
                "record_json": json.dumps(
                    {"num_procedures": 5, "number_inpatient": "3"}
                )
            }
        ]
        * 2,
    }
    check(
        explanation.global_importance,
        [
            ("num_procedures", 1, 1, 1, "increases risk"),
            ("number_inpatient", 2, 1, -1, "decreases risk"),
            ("race_Asian", 3, 0.5, 1, "increases risk"),
            ("intercept", 4, 0, 0, "mixed"),
        ],
        **tables,
    )
    check(
        explanation.translate_features,
        [
            (
                "num_procedures",
                1,
                1,
                "increases risk",
                "actionable",
                "raw clinical field",
            ),
            (
                "number_inpatient",
                2,
                1,
                "decreases risk",
                "descriptive",
                "earlier stays",
            ),
            (
                "race_Asian",
                3,
                0.5,
                "increases risk",
                "descriptive",
                "raw clinical field",
            ),
            ("intercept", 4, 0, "mixed", "descriptive", "raw clinical field"),
        ],
        **tables,
    )
    contributions = [
        ("num_procedures", 5, 1),
        ("number_inpatient", 3, -1),
        ("race_Asian", 0, -0.5),
        ("intercept", 1, 0),
    ]
    check(
        explanation.local_explanation,
        [
            (5, n, *contribution, -3, -3.5)
            for n, contribution in enumerate(contributions, 1)
        ],
        **tables,
    )


def test_expected_sign_check_compares_only_features_in_both_registry_and_trees(check):
    trees = [
        ("long_stay", 0.5, 1.0),
        ("time_in_hospital", 5.0, -1.0),
        ("num_procedures", 5.0, 1.0),
    ]
    expected_signs = dict.fromkeys(["long_stay", "time_in_hospital", "unused"], "up")
    leaves = [
        {
            "leaf_id": 2 * n + is_above,
            "tree_id": n,
            "leaf_value": effect * is_above,
            "tests": [(name, threshold, is_above, 0.5)],
        }
        for n, (name, threshold, effect) in enumerate(trees)
        for is_above in (False, True)
    ]
    check(
        explanation.expected_sign_check,
        [
            ("long_stay", "up", 0.5, 1, "up", True),
            ("time_in_hospital", "up", 0.5, -1, "down", False),
            ("num_procedures", None, 0.5, 0, "mixed", None),
            ("unused", "up", None, None, None, None),
        ],
        encounters=[make_stay(1), make_stay(2, time_in_hospital="9")],
        tree_leaves=leaves,
        feature_registry=[
            {"feature": name, "expected_effect": sign}
            for name, sign in expected_signs.items()
        ],
    )
