"""Test that stay records are packed into a few columns for the shuffle and unpacked losslessly."""

import re

import pytest

from stayrisk.columns import PATIENT_ID, ENCOUNTER_ID
from stayrisk.functions.sql import with_expressions
from stayrisk.operators import cleaning
from stayrisk.operators.ordering import first_per_key
from tests.support import collect_sorted_rows, make_stay, make_arrow_table


def get_shuffled_columns(df) -> set[str]:
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "WindowGroupLimit":
        node = node.children().head()
    return set(node.schema().fieldNames())


@pytest.mark.parametrize(
    "clean", [cleaning.first_eligible_stays, cleaning.all_eligible_stays]
)
def test_shuffles_few_columns_and_prunes_unused_packed_columns(spark, clean):
    cleaned_df = clean(
        spark.createDataFrame(
            make_arrow_table("encounters", [make_stay(1), make_stay(2)])
        )
    )
    assert len(get_shuffled_columns(cleaned_df)) <= 10
    assert not re.search(
        "_joined|_listed", " ".join(get_shuffled_columns(cleaned_df.select("label")))
    )


def test_column_packing_preserves_edge_case_values(spark):
    # Synthetic malformed values, including the packing delimiter and invalid UTF-8 bytes.
    edge_cases = [None, "", "?", "\x1f", "a\x1fb", " 7", "😀", "No"]
    columns = (
        "race",
        "diabetesmed",
        "metformin",
        "metformin_pioglitazone",
        "number_diagnoses",
    )
    rows = [
        make_stay(encounter_id, **dict.fromkeys(columns, value))
        for encounter_id, value in enumerate(edge_cases, 1)
    ] * 2
    raw_df = with_expressions(
        spark.createDataFrame(make_arrow_table("encounters", rows)),
        {"age": f"IF({ENCOUNTER_ID} = 8, string(X'FF'), age)"},
    )
    expected_df = cleaning.add_label(
        cleaning.type_columns(first_per_key(raw_df, [PATIENT_ID], [ENCOUNTER_ID]))
    )
    result_df = cleaning.first_eligible_stays(raw_df)
    assert result_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(
        with_expressions(result_df, {"age": "hex(age)"})
    ) == collect_sorted_rows(with_expressions(expected_df, {"age": "hex(age)"}))
