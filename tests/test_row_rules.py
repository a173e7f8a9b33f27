"""Tests for row-level rules: type casting, cleaning, feature derivation and routing."""

import pytest

from stayrisk.columns import FEATURES, validate_no_leakage
from stayrisk.functions.decisions import route
from stayrisk.functions.sql import literal
from stayrisk.operators import cleaning, features
from stayrisk.operators.serving import build_record_features
from stayrisk.plans.inputs import Inputs
from tests.support import collect_sorted_rows, make_stay, make_arrow_table

CODES_SCHEMA = "column_name string, code int, description string"


@pytest.fixture
def stays(spark):
    return lambda *rows: spark.createDataFrame(
        make_arrow_table("encounters", list(rows))
    )


def test_sql_literals_round_trip_special_characters_and_doubles(spark):
    values = [
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "a\nb",
        "😀",
        0.1,
        -1e-300,
        float("inf"),
        -5,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_type_columns_casts_only_plain_integers(stays):
    expected = {
        " 7 ": 7,
        "07": 7,
        "+3": 3,
        "-1": -1,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["", "?", "4x", "2.5", "7.", "1e2", "\t7", "7\n", "- 1", "2147483648", "٣"]
        ),
    }
    typed_df = cleaning.type_columns(
        stays(
            *(
                make_stay(n, race=text, num_procedures=text)
                for n, text in enumerate(expected)
            )
        )
    )
    assert [row.num_procedures for row in typed_df.collect()] == list(expected.values())
    assert [row.race for row in typed_df.collect()] == [
        None if text == "?" else text for text in expected
    ]


def test_exclusions_apply_before_first_stay_selection(stays):
    raw_df = stays(
        make_stay(1, 100, discharge_disposition_id=" 011", gender="?"),
        make_stay(3, 100),
        make_stay(2, 100, discharge_disposition_id="junk", readmitted="<30"),
        make_stay(2, 100, discharge_disposition_id="junk", readmitted="<30"),
        make_stay(4, 200, gender="Unknown/Invalid"),
        make_stay(5, 300, readmitted=None),
    )
    assert collect_sorted_rows(
        cleaning.first_eligible_stays(raw_df).select("encounter_id", "label")
    ) == [(2, 1), (5, 0)]
    audit_df = cleaning.audit_cleaning(cleaning.type_columns(raw_df))
    assert collect_sorted_rows(
        audit_df.select("step_no", "rows_after", "pct_dropped")
    ) == [(1, 6, 0), (2, 5, 16.67), (3, 4, 20), (4, 2, 50)]
    empty_audit_df = cleaning.audit_cleaning(cleaning.type_columns(stays()))
    assert (
        collect_sorted_rows(empty_audit_df.select("rows_after", "pct_dropped"))
        == [(0, 0)] * 4
    )


@pytest.mark.parametrize("max_inline", [0, 100])
def test_decode_codes_gives_same_result_for_inline_lookup_and_join(frame, max_inline):
    codes_df = frame(
        CODES_SCHEMA,
        [("a", 1, "it's one"), ("a", 2, "Not Mapped"), ("b", 3, "other list")],
    )
    decoded_df = cleaning.decode_codes(
        frame("id int, a int", enumerate([1, 2, 3, None])), codes_df, ["a"], max_inline
    )
    assert [row[2] for row in collect_sorted_rows(decoded_df)] == [
        "it's one",
        "Unknown",
        "Unknown",
        "Unknown",
    ]


@pytest.mark.parametrize(
    ("integer_part", "between_ranges"), [(False, "Other"), (True, "Circulatory")]
)
def test_diagnosis_codes_map_to_chapters(stays, integer_part, between_ranges):
    expected = {
        "?": "Missing",
        " \t": "Missing",
        " 250.83 ": "Diabetes",
        "251": "Endocrine/Metabolic",
        "786.5": "Respiratory",
        "459": "Circulatory",
        "459.81": between_ranges,
        "001": "Infectious",
        "999": "Injury",
        **dict.fromkeys(
            ["0", "789", "1000", "V57", "e885", "-5", "1e2", "NaN", "9" * 400], "Other"
        ),
    }
    typed_df = cleaning.type_columns(
        stays(*(make_stay(n, diag_1=code) for n, code in enumerate(expected)))
    )
    diagnoses_df = features.with_diagnoses(typed_df, integer_part)
    assert [row.diag_1_group for row in diagnoses_df.collect()] == list(
        expected.values()
    )


def test_record_with_missing_columns_gets_all_features(frame):
    record_df = frame("time_in_hospital string, num_medications string", [("0", "6")])
    row = (
        build_record_features(record_df, frame(CODES_SCHEMA, []))
        .select(*FEATURES.names)
        .first()
    )
    assert (row.meds_per_day, row.labs_per_day, row.prior_emergency_ratio) == (
        6.0,
        None,
        0.0,
    )
    assert (row.race, row.payer_group, row.n_distinct_diag_groups) == (
        "Unknown",
        "Unknown/Unrecorded",
        0,
    )


def test_feature_plan_has_no_aggregates_windows_or_joins(spark, small_dir):
    features_df = features.with_features(Inputs(spark, small_dir).typed_stays())
    plan = features_df._jdf.queryExecution().optimizedPlan().toString()
    assert not any(operator in plan for operator in ("Aggregate", "Window", "Join"))


def test_feature_roles_are_an_allow_list(spark, small_dir):
    columns = Inputs(spark, small_dir).feature_table().columns
    assert (
        len(FEATURES.numeric),
        len(FEATURES.quantitative),
        len(FEATURES.nominal),
    ) == (19, 33, 35)
    assert FEATURES.unclaimed([*columns, "cluster_no"]) == ["cluster_no"]
    with pytest.raises(ValueError, match="readmitted"):
        validate_no_leakage(["age", "readmitted"])


def test_routing_band_bounds_and_threshold_are_inclusive(frame):
    scores_df = frame("score double", zip([0.3999, 0.4, 0.6, 0.63, 0.655]))
    routed_rows = scores_df.selectExpr(
        route("score"), route("score", 0.5, review_first=False)
    ).collect()
    assert [row[0] for row in routed_rows] == [
        "ROUTINE",
        "ESCALATE",
        "ESCALATE",
        "ROUTINE",
        "FLAG",
    ]
    assert [row[1] for row in routed_rows] == [
        "ROUTINE",
        "ESCALATE",
        "FLAG",
        "FLAG",
        "FLAG",
    ]
