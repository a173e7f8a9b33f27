"""Check that wide rows pass through few projections, since each copies the full row outside whole-stage codegen."""

import pytest

from stayrisk.columns import PATIENT_ID, ENCOUNTER_ID
from stayrisk.operators import cleaning
from stayrisk.operators.features import with_diagnoses
from stayrisk.plans.inputs import Inputs
from stayrisk.sources.tables import read_table
from tests.support import (
    append_parquet_file,
    collect_sorted_rows,
    make_stay,
    make_arrow_table,
)


@pytest.fixture
def stays(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "encounters",
        make_arrow_table("encounters", [make_stay(1), make_stay(2)]),
    )
    return read_table(spark, str(tmp_path), "encounters")


def get_projection_columns(df) -> list[set[str]]:
    """Return the output columns of each projection in the optimized plan, in reverse execution order."""
    node = df._jdf.queryExecution().optimizedPlan()
    projections = []
    while node.children().nonEmpty():
        if node.nodeName() == "Project":
            projections.append(set(node.schema().fieldNames()))
        node = node.children().head()
    return projections


@pytest.mark.parametrize(
    "clean", [cleaning.first_eligible_stays, cleaning.all_eligible_stays]
)
def test_first_projection_after_scan_is_narrow(stays, clean):
    first_projection = get_projection_columns(clean(stays))[-1]
    assert {ENCOUNTER_ID, PATIENT_ID} <= first_projection and len(
        first_projection
    ) <= 10


def test_with_diagnoses_uses_two_projections(stays):
    assert len(get_projection_columns(with_diagnoses(stays))) == 2


def test_stored_split_is_joined_to_narrow_rows_and_preserved(spark, stays, tmp_path):
    append_parquet_file(
        tmp_path,
        "holdout_patients",
        make_arrow_table("holdout_patients", [{"patient_nbr": 2, "split": "?"}]),
    )
    append_parquet_file(tmp_path, "code_lines", make_arrow_table("code_lines", []))
    inputs = Inputs(spark, str(tmp_path))
    patients_df = inputs.modelling_rows()
    assert collect_sorted_rows(patients_df) == collect_sorted_rows(
        inputs.with_split(inputs.feature_table()).select(patients_df.columns)
    )
    node = patients_df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    assert node.left().schema().size() <= 10
