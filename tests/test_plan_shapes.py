"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrisk.operators.joins import salted_lookup
from stayrisk.plans import cohort, evaluation, explanation, exploration, features


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query", [features.context_features, features.diagnosis_features]
)
def test_feature_queries_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_final_plan(query(spark, small_dir))
    )


def test_cohort_applies_partial_window_group_limit_before_single_shuffle(
    spark, small_dir
):
    _, map_side_plan = get_final_plan(
        features.build_feature_table(spark, small_dir)
    ).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", map_side_plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_final_plan(evaluation.threshold_sweep(spark, small_dir))
    assert (
        "EqualTo(split,val)" in plan
        and "ReadSchema: struct<encounter_id:bigint,readmitted:string>" in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        cohort.cleaning_audit,
        exploration.value_frequencies,
        exploration.rate_by_category,
        exploration.a1c_rate_pivot,
        explanation.global_importance,
    ],
)
def test_encounters_are_scanned_once(spark, small_dir, as_if_large, query):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1 and not re.search("Cartesian|NestedLoop", plan)


def test_salted_lookup_distributes_skewed_key_and_preserves_all_rows(
    spark, as_if_large
):
    skewed_df = spark.range(6000).selectExpr(
        "id", "IF(id < 5000, 0, nullif(id, 5001)) AS k"
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS k", "-id AS found")
    joined_df = salted_lookup(skewed_df, lookup_df, "k", "id")
    assert sorted(joined_df.collect(), key=lambda r: r.id) == sorted(
        skewed_df.join(lookup_df, "k", "left").collect(), key=lambda r: r.id
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("found").alias("n"))
        .collect()
    )
    assert max(row.n for row in partition_counts) < 2000
