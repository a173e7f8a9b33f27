"""Test data builders and simple, unoptimised reference implementations."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayrisk.columns import CODE_COLUMNS, COUNT_COLUMNS, DRUGS, ENCOUNTER_COLUMNS
from stayrisk.sources.tables import SCHEMAS


def make_stay(encounter_id: int, patient_nbr: int | None = None, **overrides) -> dict:
    """Build a synthetic raw stay record whose defaults pass every cleaning rule."""
    defaults = {
        **dict.fromkeys(ENCOUNTER_COLUMNS, "?"),
        **dict.fromkeys(CODE_COLUMNS + COUNT_COLUMNS, "1"),
        **dict.fromkeys(DRUGS, "No"),
        "gender": "Female",
        "readmitted": "NO",
    }
    return {
        **defaults,
        "encounter_id": encounter_id,
        "patient_nbr": patient_nbr or encounter_id,
        **overrides,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def append_parquet_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a part file to the table's Parquet directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys),
        expected.sort_by(sort_keys),
        strict=True,
    ):
        if pa.types.is_list(expected_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
                err_msg=name,
            )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by the first column."""
    return sorted(map(tuple, df.collect()), key=lambda row: (row[0], str(row)))


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def rms_distances(query: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each point's RMS distance to the query over dimensions present in both, or infinity if there are none."""
    squared_diffs = np.ma.masked_invalid((points - query) ** 2)
    return np.sqrt(squared_diffs.mean(axis=1).filled(np.inf))
