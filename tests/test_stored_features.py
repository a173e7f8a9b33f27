"""Tests for features that are stored once and reused across fits, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from stayrisk.columns import FeatureRoles
from stayrisk.learning import stored_features, training_set, trees
from stayrisk.learning.cross_validation import StratifiedFolds, PreparedTrainingData
from stayrisk.learning.logistic import Logistic
from stayrisk.learning.models import score_models
from stayrisk.learning.preprocessing import Preprocessor
from stayrisk.learning.training_set import TrainingSet
from stayrisk.plans import fitting, inputs
from tests.support import (
    append_parquet_file,
    collect_sorted_rows,
    make_stay,
    make_arrow_table,
)

ROLES = FeatureRoles(numeric=("x", "flat"), flags=("flag",), nominal=("a", "a_b"))


def test_stored_features_match_dataframe_fitting_encoding_and_sampling(
    spark, monkeypatch
):
    monkeypatch.setattr(stored_features, "BUNDLE_ROWS", 300)
    # Synthetic edge cases: nulls, invalid UTF-8 bytes, and categories whose encoded column names collide.
    df = spark.range(0, 1500, 1, 2).selectExpr(
        "id AS encounter_id",
        "int(id % 4 = 0) AS label",
        "IF(id % 11 = 0, NULL, id * id / 7) AS x",
        "5 AS flat",
        "int(id % 2) AS flag",
        "IF(id < 5, string(X'FF'), array('b_c', 'é', NULL, 'Unknown', 'infrequent')[int(id % 5)]) AS a",
        "IF(id % 7 = 0, 'c', '') AS a_b",
    )
    prepared = PreparedTrainingData.of_stored(
        stored_features.StoredFeatures.of(df, ROLES, "encounter_id % 3").where(
            "part > 0"
        )
    )
    train_df = df.where("encounter_id % 3 > 0")
    assert prepared.preprocessor == Preprocessor.fit(train_df, ROLES)

    expected = TrainingSet.of(prepared.preprocessor.encode(train_df))
    assert prepared.train.counts == expected.counts and collect_sorted_rows(
        prepared.train.rows
    ) == collect_sorted_rows(expected.rows)
    sample_counts = expected.counts.at_most(100)
    assert (
        prepared.train.vectors(sample_counts).collect()
        == expected.vectors(sample_counts).collect()
    )
    assert Logistic().fit(prepared.train).coefficients == pytest.approx(
        Logistic().fit(expected).coefficients, abs=1e-9
    )


@pytest.fixture
def watched(spark):
    """Return 200 stays with a single feature ``x`` and an accumulator that counts reads of that feature."""
    read_counter = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def compute_feature(encounter_id):
        read_counter.add(1)
        return encounter_id % 9

    df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS encounter_id", "id div 2 AS patient_nbr", "int(id % 2) AS label"
    )
    return df.withColumn("x", compute_feature("encounter_id")), read_counter


def test_folds_read_features_once_per_row(watched):
    df, read_counter = watched
    folds = StratifiedFolds(df, ROLES.only(["x"]), folds=2)
    assert folds.scores({"logistic": Logistic()}).count() == read_counter.value == 200


def test_direct_binning_skips_vectors_and_matches_vector_binning(watched, monkeypatch):
    monkeypatch.setattr(training_set, "MAX_TASK_ROWS", 60)
    train = PreparedTrainingData.of(watched[0], ROLES.only(["x"])).train
    sample_counts = train.counts.at_most(150)
    actual = train.binned(sample_counts)
    expected = TrainingSet.of(train.rows).binned(sample_counts)
    assert not train._vectors and list(map(list, actual.bins.cuts)) == list(
        map(list, expected.bins.cuts)
    )
    assert (
        actual.blocks.count() == 3
        and actual.blocks.collect() == expected.blocks.collect()
    )


def test_ensembles_score_stored_features_without_vectors_and_match_dataframe_scores(
    watched, monkeypatch
):
    monkeypatch.setattr(trees, "SHARED_TASK_ROWS", 150)
    df = watched[0].withColumn("note", F.expr("IF(label = 1, 'é', NULL)"))
    stored = stored_features.StoredFeatures.of(
        df, ROLES.only(["x"]), also_keep=["note", "x"]
    )
    prepared = PreparedTrainingData.of_stored(stored)
    learners = {
        "forest": trees.Forest(trees=2, depth=2),
        "boosted": trees.Boosted(trees=2, depth=2),
    }
    models = {name: prepared.fit(name, learner) for name, learner in learners.items()}
    scored_df = score_models(models, stored)
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        score_models(models, df).select(scored_df.columns)
    )
    assert "features" not in scored_df._jdf.queryExecution().optimizedPlan().toString()


def test_single_fit_does_not_materialise_or_encode_wide_rows(
    spark, tmp_path, monkeypatch
):
    stays = [
        make_stay(n, insulin=("No", "Up")[n % 2], readmitted=("NO", "<30")[n % 2])
        for n in range(1, 201)
    ]
    held_out = [{"patient_nbr": 1, "split": "val"}, {"patient_nbr": 2, "split": "test"}]
    for name, rows in {
        "encounters": stays,
        "holdout_patients": held_out,
        "code_lines": [],
    }.items():
        append_parquet_file(tmp_path, name, make_arrow_table(name, rows))
    monkeypatch.delattr(inputs, "materialise")
    monkeypatch.delattr(Preprocessor, "encode")
    positive_row, negative_row = collect_sorted_rows(
        fitting.fit_boosted_leafwise(spark, str(tmp_path), tree_scale=0.002)
    )
    assert (positive_row[:3], negative_row[:3]) == (
        (1, "val", 1),
        (2, "test", 0),
    ) and negative_row[3] < 0.5 < positive_row[3]
