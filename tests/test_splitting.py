import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stayrisk.columns import FEATURES
from stayrisk.operators import splitting
from stayrisk.plans import explanation, sampling
from stayrisk.plans.inputs import Inputs
from tests.support import collect_sorted_rows


def make_patients(spark, n: int, positives: int):
    return spark.range(n).selectExpr(
        "id AS encounter_id", "id AS patient_nbr", f"int(id < {positives}) AS label"
    )


def test_split_sizes_are_exact_and_independent_of_partitioning(spark):
    cohort_df = make_patients(spark, 69_987, 6_285)
    split_df = splitting.stratified_split(cohort_df)
    assert collect_sorted_rows(
        splitting.split_summary(split_df).select("split", "n_rows", "positives")
    ) == [("test", 13_998, 1_257), ("train", 41_991, 3_771), ("val", 13_998, 1_257)]
    assert (
        splitting.stratified_split(cohort_df.repartition(3))
        .exceptAll(split_df)
        .isEmpty()
    )
    assert (
        abs(split_df.selectExpr("corr(encounter_id, int(split = 'test'))").first()[0])
        < 0.02
    )
    assert (
        not splitting.stratified_split(cohort_df, seed=1).exceptAll(split_df).isEmpty()
    )


def test_splitter_sizes_are_exact_when_multiple_passes_are_needed(spark):
    df = spark.range(3_000_000)
    split_expr = splitting.StratifiedSplitter(df, "id", "test").deal(
        {0: {"a": 1, "b": 1_234_567, "c": 0}}
    )
    assert dict(
        df.selectExpr(f"{split_expr} AS hand").groupBy("hand").count().collect()
    ) == {"a": 1, "b": 1_234_567, None: 1_765_432}


@pytest.mark.parametrize(
    ("n", "positives", "sizes"),
    [(0, 0, {}), (1, 1, {"test": 1}), (7, 0, {"test": 2, "val": 2, "train": 3})],
)
def test_stratified_split_handles_tiny_cohorts(spark, n, positives, sizes):
    assert (
        Counter(
            row.split
            for row in splitting.stratified_split(
                make_patients(spark, n, positives)
            ).collect()
        )
        == sizes
    )


def test_folds_are_balanced_overall_and_per_label(spark):
    fold_rows = splitting.stratified_folds(make_patients(spark, 107, 13)).collect()
    for labels in ({0}, {1}, {0, 1}):
        sizes = Counter(row.fold for row in fold_rows if row.label in labels)
        assert (
            set(sizes) == set(range(5))
            and max(sizes.values()) - min(sizes.values()) <= 1
        )


def test_split_covers_cohort_and_folds_cover_training_rows(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    cohort_rows = (
        inputs.with_split(inputs.first_stays())
        .select("encounter_id", "is_held_out")
        .collect()
    )
    split_rows = sampling.stratified_split(spark, messy_dir).collect()
    fold_rows = sampling.stratified_folds(spark, messy_dir).collect()
    assert sorted(row.encounter_id for row in split_rows) == sorted(
        row.encounter_id for row in cohort_rows
    )
    assert sum(row.split == "test" for row in split_rows) == math.ceil(
        len(cohort_rows) / 5
    )
    assert sorted(row.encounter_id for row in fold_rows) == sorted(
        row.encounter_id for row in cohort_rows if not row.is_held_out
    )


def test_group_split_assigns_each_patient_to_one_split(spark, messy_dir):
    stays_pdf = sampling.patient_group_split(spark, messy_dir).toPandas()
    assert (
        stays_pdf.encounter_id.is_unique
        and stays_pdf.groupby("patient_nbr").split.nunique().max() == 1
    )
    assert stays_pdf[stays_pdf.split == "test"].patient_nbr.nunique() == math.ceil(
        stays_pdf.patient_nbr.nunique() / 5
    )


@pytest.mark.parametrize(("size", "expected"), [(10, 10), (500, 100)])
def test_sample_lists_pinned_ids_first_and_ignores_missing_ids(spark, size, expected):
    sample = collect_sorted_rows(
        splitting.sample_with_pins(
            make_patients(spark, 100, 0).select("encounter_id"), [70, 5, 999], size
        )
    )
    assert sample[:2] == [(1, 5, True), (2, 70, True)]
    assert [row[0] for row in sample] == list(range(1, expected + 1))
    assert len({row[1] for row in sample}) == expected and not any(
        row[2] for row in sample[2:]
    )


def test_review_sample_pins_case_studies(spark, small_dir):
    case_study_ids = {
        row.encounter_id
        for row in explanation.pick_case_studies(spark, small_dir).collect()
    }
    sample = sampling.sample_with_pins(spark, small_dir, size=50).collect()
    assert (
        len(sample) == 50
        and {row.encounter_id for row in sample if row.pinned} == case_study_ids
    )


def test_injected_nulls_are_independent_and_other_values_are_unchanged(
    spark, medium_dir
):
    numeric_columns = list(FEATURES.numeric)
    original_pdf = (
        Inputs(spark, medium_dir)
        .feature_table()
        .select("encounter_id", *numeric_columns)
        .toArrow()
        .to_pandas()
    )
    injected_pdf = (
        sampling.inject_missing_values(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .set_index("encounter_id")
    )
    assert set(injected_pdf.missing_pct) == {10, 20, 30}
    for missing_pct, after in injected_pdf.groupby("missing_pct"):
        before = original_pdf.set_index("encounter_id").loc[after.index]
        after = after[numeric_columns]
        assert (after.isna() | (after == before)).all(axis=None)
        for subset in (*zip(numeric_columns), *combinations(numeric_columns, 2)):
            all_null = (
                after.loc[before[list(subset)].dropna().index, list(subset)]
                .isna()
                .all(axis=1)
            )
            null_prob = (missing_pct / 100) ** len(subset)
            assert (
                abs(all_null.sum() - len(all_null) * null_prob)
                <= 5 * np.sqrt(len(all_null) * null_prob * (1 - null_prob)) + 1
            )
