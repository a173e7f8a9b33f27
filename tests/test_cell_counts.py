import re
from collections import Counter

import pytest

from stayrisk.operators.profiling import cell_counts
from stayrisk.runtime import materialise
from tests.test_plan_shapes import get_final_plan


@pytest.mark.parametrize(
    ("kind", "values"),
    [("double", [None, 0.0, -0.0, 2.5]), ("string", [None, "", "é", "No"])],
)
def test_wide_table_value_counts_are_exact_and_use_whole_stage_codegen(
    frame, kind, values
):
    column_names = [f"c{i}" for i in range(35)]
    rows = [
        [values[row * column % 7 % 4] for column in range(len(column_names))]
        for row in range(20)
    ]
    counts_df = cell_counts(
        materialise(frame(", ".join(f"{name} {kind}" for name in column_names), rows)),
        column_names,
        kind,
    )
    codegen_markers = re.findall(
        r"(\*\(\d+\) )?(?:Expand|ColumnarToRow|HashAggregate)",
        get_final_plan(counts_df),
    )
    assert codegen_markers and all(codegen_markers)
    expected = Counter(
        cell for row in rows for cell in zip(column_names, row, strict=True)
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (*cell, count) for cell, count in expected.items()
    )
