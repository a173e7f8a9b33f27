from stayrisk.columns import FEATURES
from stayrisk.operators.features import DEPENDENT_FEATURES
from stayrisk.operators.serving import build_record_features
from stayrisk.plans.inputs import Inputs
from stayrisk.plans.serving import SCENARIOS, what_if_rescoring
from tests.support import make_stay, make_arrow_table
from tests.test_plan_shapes import get_final_plan


def test_scenario_field_changes_exactly_its_dependent_features(spark, small_dir):
    rows = [
        make_stay(encounter_id, **{field: str(value)})
        for encounter_id, field in enumerate(SCENARIOS, 1)
        for value in SCENARIOS[field]
    ]
    records_df = spark.createDataFrame(make_arrow_table("encounters", rows))
    features_pdf = (
        build_record_features(records_df, Inputs(spark, small_dir).codes())
        .toArrow()
        .to_pandas()
    )
    distinct_counts = features_pdf.groupby("encounter_id")[
        list(FEATURES.names)
    ].nunique()
    for encounter_id, field in enumerate(SCENARIOS, 1):
        assert set(
            distinct_counts.columns[distinct_counts.loc[encounter_id] > 1]
        ) == set(DEPENDENT_FEATURES[field]), field


def test_scenarios_do_not_recompute_unaffected_features(spark, small_dir):
    assert "diag_1" not in get_final_plan(what_if_rescoring(spark, small_dir))
