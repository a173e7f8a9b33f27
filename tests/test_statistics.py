"""Tests for ordering, quantiles and sketches, using NumPy and pandas as references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayrisk.operators import ordering, profiling, quantiles
from stayrisk.operators.features import with_utilisation
from stayrisk.plans import exploration
from stayrisk.plans.inputs import Inputs
from tests.support import collect_sorted_rows


@pytest.fixture(params=["one block", "many blocks"])
def any_layout(request):
    if request.param == "many blocks":
        request.getfixturevalue("as_if_large")


def test_running_totals_cross_block_boundaries(frame, any_layout):
    rng = np.random.default_rng(0)
    groups = rng.choice(np.array(["hot", "cold", None]), 900, p=[0.8, 0.1, 0.1])
    rows = list(
        zip(
            range(900),
            groups,
            rng.integers(0, 3, 900).tolist(),
            rng.integers(-5, 9, 900).tolist(),
            strict=True,
        )
    )
    totals_df = ordering.running_totals(
        frame("id int, g string, tie int, w int", rows),
        ["g"],
        [F.desc("tie"), "id"],
        ["w"],
    )
    expected = [
        (
            row[0],
            sum(
                w
                for id_, g, tie, w in rows
                if g == row[1] and (-tie, id_) <= (-row[2], row[0])
            ),
            sum(w for _, g, _, w in rows if g == row[1]),
        )
        for row in rows
    ]
    assert (
        collect_sorted_rows(totals_df.select("id", "w_running", "w_total")) == expected
    )


def test_skewed_group_is_spread_across_partitions(spark, as_if_large):
    numbered_df = ordering.row_numbers(
        spark.range(4000).selectExpr("id", "'hot' AS g"), ["g"], ["id"]
    )
    assert numbered_df.where("position != id + 1 OR group_size != 4000").isEmpty()
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_quantiles_and_moments_match_numpy(frame, any_layout):
    values = (
        np.append(np.random.default_rng(1).lognormal(0, 2, 700), np.zeros(300)) + 1e6
    )
    df = frame(
        "x double, single int, empty int",
        [(x, None if n else 4, None) for n, x in enumerate(values)],
    )
    single_stats, x_stats = collect_sorted_rows(quantiles.describe(df, df.columns))
    assert single_stats == ("single", 1, 4, None, 4, 4, 4, 4, 4, 4)
    expected = (
        1000,
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.5, 0.95, 0.99, 0.995, 1]),
    )
    assert x_stats[1:] == pytest.approx(expected, rel=1e-11)


def test_approx_quantiles_are_within_rank_error_bound(spark, messy_dir):
    stays_pdf = with_utilisation(Inputs(spark, messy_dir).typed_stays()).toPandas()
    estimates = exploration.approx_count_quantiles(spark, messy_dir).collect()
    assert len(estimates) == 11 * 7
    for feature, permille, n, estimate in estimates:
        values = stays_pdf[feature].dropna()
        assert n == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (permille + 1) / 1000 * n + 1
        assert (values <= estimate).sum() >= (permille - 1) / 1000 * n - 1


def test_estimated_cardinalities_are_within_tolerance(spark, medium_dir):
    stays_pdf = Inputs(spark, medium_dir).typed_stays().toArrow().to_pandas()
    estimates = exploration.approx_cardinalities(spark, medium_dir).collect()
    assert [row.column_name for row in estimates] == list(stays_pdf)
    for name, non_null_count, distinct_count in estimates:
        assert non_null_count == stays_pdf[name].count()
        assert distinct_count == pytest.approx(stays_pdf[name].nunique(), rel=0.03)


def test_estimated_cardinalities_are_independent_of_duplicates_order_and_partitioning(
    spark,
):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "id", "id % 1600 AS few", "id % 5000 AS more", "'' AS blank"
    )
    variants = [
        df,
        df.sortWithinPartitions(F.desc("id")),
        df.union(df.limit(999)).repartition(7),
    ]
    baseline, *others = (
        collect_sorted_rows(
            profiling.estimated_cardinalities(variant_df).drop("n_filled")
        )
        for variant_df in variants
    )
    assert others == [baseline, baseline] and baseline[0] == ("blank", 1)
