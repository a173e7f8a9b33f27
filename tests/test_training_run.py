"""End-to-end tests for a small training run and its downstream consumers."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from stayrisk.operators.features import with_features
from stayrisk.plans.fairness import quarterly_drift_audit
from stayrisk.plans.fitting import leakage_sensitivity
from stayrisk.plans.sampling import patient_group_split, stratified_split
from stayrisk.plans.serving import daily_worklist, routing_summary, score_discharges
from stayrisk.sources.folders import Folder
from stayrisk.sources.versions import publish
from stayrisk.streaming.jobs import stream_flag_rate, stream_score_route


def read_report(folder: Folder, name: str) -> pd.DataFrame:
    return folder.spark.read.csv(
        (folder / f"{name}.csv").path, header=True, inferSchema=True, escape='"'
    ).toPandas()


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("run"))


def test_leakage_sensitivity_matches_patient_group_split(spark, messy_dir):
    result = (
        leakage_sensitivity(spark, messy_dir, tree_scale=0.01)
        .where("strategy = 'patient_split'")
        .first()
    )
    split_counts = dict(
        patient_group_split(spark, messy_dir).groupBy("split").count().collect()
    )
    assert (result.train_rows, result.test_rows, result.patients_in_both) == (
        split_counts["train"],
        split_counts["test"],
        0,
    )


def reference_decisions(scores: pd.Series, threshold: float) -> np.ndarray:
    return np.where(
        scores.between(0.4, 0.6),
        "ESCALATE",
        np.where(scores >= threshold, "FLAG", "ROUTINE"),
    )


def tamper_with_file(path: Path, text: str) -> None:
    """Overwrite a file and delete its Spark .crc checksum file."""
    path.write_text(text)
    path.with_name(f".{path.name}.crc").unlink()


def test_worklists_and_monitors_use_published_run_threshold(
    spark, medium_dir, tmp_path
):
    with publish(spark, run_dir := str(tmp_path)) as version:
        version.write_json(
            "run_metadata",
            {"roles": {"best": "m"}, "test_metrics": {"m": {"threshold": 0.0}}},
        )
    assert (
        daily_worklist(spark, medium_dir, run_dir)
        .where("decision = 'ROUTINE'")
        .isEmpty()
    )
    assert {
        row.decision for row in routing_summary(spark, medium_dir, run_dir).collect()
    } == {"FLAG", "ESCALATE"}
    audit_df = (
        quarterly_drift_audit(spark, medium_dir, run_dir)
        .select("selection_rate", "baseline_selection_rate")
        .dropna()
    )
    assert set(audit_df.collect()) == {(1.0, 1.0)}
    assert {
        row.flag_rate
        for row in stream_flag_rate(spark, medium_dir, run=run_dir).collect()
    } == {1.0}
