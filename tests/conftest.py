import contextlib
import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from stayrisk.columns import CODE_COLUMNS, COUNT_COLUMNS, ENCOUNTER_COLUMNS
from stayrisk.runtime import create_small_dataframe
from stayrisk.session import build_session
from stayrisk.sources.tables import SCHEMAS
from tests.support import append_parquet_file, make_arrow_table

# Synthetic dirty values that ``messy_dir`` injects, by table and column.
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "?",
    "+3",
    "-2",
    " 07 ",
    "2.5",
    "\t4",
    "2147483647",
    "2147483648",
    "٣",
]
_EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "?",
    " ?",
    "Unknown",
    "infrequent",
    "it's ${x} \\ `odd`",
    "é",
    "é",
    "😀",
    " 250.1\t",
]
_DIRTY_VALUES_BY_TABLE = {
    "encounters": {
        name: (
            _EDGE_CASE_NUMBERS
            if name in CODE_COLUMNS + COUNT_COLUMNS
            else _EDGE_CASE_TEXTS
        )
        for name in ENCOUNTER_COLUMNS[2:]
    },
    "model_scores": {"score": [None, -1.0, 0.0, 1.0, 1.5, 0.5, 0.655, float("nan")]},
    "live_scores": {"score": [None, 0.4, 0.6, 0.655, 2.0], "scored_at": [None]},
    "discharge_feed": {
        "record_json": [
            None,
            "{}",
            "[1]",
            '{"race": 1} trailing',
            '{"time_in_hospital": " 9"}',
        ]
    },
    "model_terms": {
        "feature": [None, "race", "long_stay", "absent"],
        "category": [None, "No"],
        "spread": [0.0],
    },
    "tree_leaves": {
        "tests": [
            [],
            [None],
            [{"feature": "race", "cut": 0.0, "above": False, "fraction": 0.0}],
        ]
    },
}
_TABLES_ALLOWING_DUPLICATES = (
    "encounters",
    "model_scores",
    "live_scores",
    "discharge_feed",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a cluster-like session: failed tasks are retried, and tasks cannot import the package from the cwd."""
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(
            "local[*,2]",
            {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """``frame(schema, rows)`` builds a small DataFrame."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, small_dir, tmp_path_factory) -> str:
    """Copy the small tables with dirty values injected and rows split randomly across several files.

    Tables that allow duplicates are also skewed: copies of a single row make up about a third of the data.
    """
    data_dir = tmp_path_factory.mktemp("messy")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        rows = pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for column, values in _DIRTY_VALUES_BY_TABLE.get(name, {}).items():
            for index in np.flatnonzero(rng.random(len(rows)) < 0.05):
                rows[index][column] = values[rng.integers(len(values))]
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows = list(
                {
                    (next(iter(row.values())), row.get("model")): row for row in rows
                }.values()
            )
            rows += rows[:20] + [rows[0]] * (len(rows) // 2)
        for row_indices in np.array_split(rng.permutation(len(rows)), 3):
            append_parquet_file(
                data_dir,
                name,
                make_arrow_table(name, [rows[index] for index in row_indices]),
            )
    return str(data_dir)
