from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayrisk.operators.ordering import first_per_key
from stayrisk.plans.cohort import build_cohort, merge_files_into_cohort
from stayrisk.runtime import (
    RowLimitExceededError,
    collect_bounded,
    create_scratch_folder,
)
from stayrisk.sources.folders import Folder
from stayrisk.sources.keyed_table import KeyedTable
from stayrisk.sources.versions import get_latest_version, publish
from tests.support import collect_sorted_rows


def test_publish_updates_latest_version_only_on_success(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_version(spark, str(tmp_path))
    with publish(spark, str(tmp_path)) as version:
        version.write_json("result", "first")
    with pytest.raises(RuntimeError), publish(spark, str(tmp_path)) as version:
        version.write_json("result", "half done")
        raise RuntimeError
    assert get_latest_version(spark, str(tmp_path)).read_json("result") == "first"
    with publish(spark, str(tmp_path)) as version:
        version.write_json("result", {"é": 2})
    assert get_latest_version(spark, str(tmp_path)).read_json("result") == {"é": 2}


def test_array_round_trip_preserves_shapes_and_dtypes(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    arrays = {
        "matrix": np.eye(3, dtype=np.float32),
        "key": np.array([2**64 - 1], np.uint64),
        "none": np.zeros(0, bool),
    }
    folder.write_arrays("model", **arrays)
    for name, array in arrays.items():
        np.testing.assert_array_equal(
            folder.read_arrays("model")[name], array, strict=True
        )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark).path.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(RowLimitExceededError):
        collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_keyed_table_upsert_handles_out_of_order_rows_duplicates_and_snapshots(
    spark, frame, tmp_path, max_broadcast_keys
):
    schema = "k int, version int"
    table = KeyedTable(
        Folder(spark, str(tmp_path)),
        schema,
        ["k"],
        [F.desc("version")],
        2,
        max_broadcast_keys,
    )
    assert collect_sorted_rows(table.read()) == []
    for batch in (
        [(1, 2), (2, 1), (2, 1)],
        [(1, 1), (3, 5)],
        [(1, 1), (3, 5)],
        [],
        [(2, 9)],
    ):
        table.upsert(frame(schema, batch))
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 9), (3, 5)]
    assert list(tmp_path.glob("*/snapshot"))


def test_keyed_table_read_deduplicates_only_changed_keys(
    spark, frame, tmp_path, monkeypatch
):
    schema = "k int, part string, version int"
    dedup_input_counts = []
    table = KeyedTable(
        Folder(spark, str(tmp_path)), schema, ["k", "part"], [F.desc("version")]
    )
    table.upsert(frame(schema, [(k, None, 5) for k in range(100)]))
    table.upsert(frame(schema, [(0, None, 6), (1, None, 4), (1, "new", 1)]))

    def spy_first_per_key(df, *args):
        dedup_input_counts.append(df.count())
        return first_per_key(df, *args)

    monkeypatch.setattr("stayrisk.sources.keyed_table.first_per_key", spy_first_per_key)
    expected = [(0, None, 6), (1, "new", 1), *((k, None, 5) for k in range(1, 100))]
    assert Counter(map(tuple, table.read().collect())) == Counter(
        expected
    ) and dedup_input_counts == [5]


def test_stored_cohort_excludes_constant_columns(spark, small_dir, tmp_path):
    cohort_df = build_cohort(spark, small_dir, str(tmp_path))
    version = get_latest_version(spark, str(tmp_path))
    dropped_columns = {
        row.column_name
        for row in spark.read.csv(
            (version / "dropped_columns.csv").path, header=True
        ).collect()
    }
    assert {"weight", "examide"} <= dropped_columns
    assert version.read_table("cohort").columns == [
        name for name in cohort_df.columns if name not in dropped_columns
    ]
    assert version.has("cleaning_audit.csv")


def test_merge_files_into_cohort_is_idempotent(spark, small_dir, tmp_path):
    first_run = collect_sorted_rows(
        merge_files_into_cohort(spark, small_dir, str(tmp_path))
    )
    second_run = collect_sorted_rows(
        merge_files_into_cohort(spark, small_dir, str(tmp_path))
    )
    assert {row[3] for row in first_run} == {"inserted", "replaced", "kept"}
    assert second_run == [(*row[:3], "kept", None) for row in first_run]
