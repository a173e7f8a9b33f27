"""Test nearest-neighbour search and imputers against brute-force implementations."""

import numpy as np
import pyarrow as pa
import pytest

from stayrisk.columns import COUNT_COLUMNS
from stayrisk.learning.imputation import (
    ChainedImputer,
    MedianImputer,
    ModeImputer,
    KNNImputer,
)
from stayrisk.operators import cells
from stayrisk.operators.matrices import as_vectors
from stayrisk.operators.neighbours import NO_GAP, NeighbourIndex
from stayrisk.plans.inputs import Inputs
from tests.support import rms_distances, collect_sorted_rows


def vectors(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": as_vectors(matrix)})
    )


def load_cohort_counts(
    spark, data_dir: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return encounter IDs, count features (columns sorted by name) and the training row mask."""
    inputs = Inputs(spark, data_dir)
    cohort = (
        inputs.with_split(inputs.first_stays())
        .toArrow()
        .to_pandas()
        .sort_values("encounter_id")
    )
    return (
        cohort.encounter_id.to_numpy(),
        cohort[sorted(COUNT_COLUMNS)].to_numpy(float),
        ~cohort.is_held_out.to_numpy(),
    )


def reference_chained_imputation(
    matrix: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    missing = np.isnan(matrix)
    imputed = np.where(missing, np.nanmean(matrix[train_mask], axis=0), matrix)
    for target in np.tile(
        np.argsort(missing[train_mask].sum(axis=0), kind="stable"), 10
    ):
        observed = train_mask & ~missing[:, target]
        predictors = np.delete(imputed, target, axis=1)
        predictors = predictors - predictors[observed].mean(axis=0)
        y = imputed[observed, target]
        coefficients = np.linalg.lstsq(predictors[observed], y - y.mean(), rcond=1e-11)[
            0
        ]
        imputed[missing[:, target], target] = (
            y.mean() + predictors[missing[:, target]] @ coefficients
        )
    return imputed


def test_exact_search_handles_missing_values_duplicates_small_cells_and_shards(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    points = rng.poisson([3, 40, 15, 1], (1500, 4)).astype(float)
    queries = rng.poisson([3, 40, 15, 1], (300, 4)).astype(float)
    points[rng.random(points.shape) < 0.05] = queries[
        rng.random(queries.shape) < 0.3
    ] = np.nan
    points[:500], queries[:100], queries[-1], queries[-2] = (
        [3, 40, 15, 1],
        [3, 40, np.nan, 1],
        np.nan,
        1e6,
    )
    index = NeighbourIndex(vectors(spark, points), 5, cell_rows=32, shard_rows=20)
    actual = index.exact(vectors(spark, queries)).toPandas()

    expected = {}
    for query_id, query in enumerate(queries):
        for missing_col in np.flatnonzero(np.isnan(query)).tolist() or [NO_GAP]:
            candidates = (
                points
                if missing_col == NO_GAP
                else points[~np.isnan(points[:, missing_col])]
            )
            if not np.isnan(query).all():
                expected[query_id, missing_col] = pytest.approx(
                    np.sort(rms_distances(query, candidates))[:5] ** 2, abs=1e-3
                )
    assert {
        key: sorted(hits.distance) for key, hits in actual.groupby(["id", "gap"])
    } == expected
    assert not actual.duplicated(["id", "gap", "point_id"]).any()


def test_approximate_search_expands_until_accuracy_target_is_met(spark):
    points = np.random.default_rng(1).normal(size=(2500, 12))
    actual = (
        NeighbourIndex(vectors(spark, points), 6, cell_rows=48)
        .approximate(vectors(spark, points))
        .toPandas()
    )
    kth_distances = np.array(
        [np.sort(((points - point) ** 2).mean(axis=1))[5] for point in points]
    )
    assert len(actual) == 6 * len(points)
    assert (actual.distance <= 1.1**2 * kth_distances[actual.id]).mean() > 0.96


def test_oversized_cells_are_split_recursively(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CHILDREN", 6)
    points = np.random.default_rng(2).normal(size=(3000, 3))
    tree = cells.CellTree.build(
        vectors(spark, points), 3000, cell_rows=16, shard_rows=500
    )
    sizes = [row["count"] for row in tree.points.groupBy("cell").count().collect()]
    assert (
        len(tree.levels) >= 3
        and sum(sizes) == 3000
        and max(sizes) <= cells.MAX_SKEW_FACTOR * 16
    )

    index = NeighbourIndex(vectors(spark, points), 1, cell_rows=16)
    queries = points[:200] + 0.1
    expected = [
        (query_id, rms_distances(query, points).argmin())
        for query_id, query in enumerate(queries)
    ]
    assert (
        collect_sorted_rows(
            index.exact(vectors(spark, queries)).select("id", "point_id")
        )
        == expected
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    index.approximate(vectors(spark, queries)).select("id", "point_id")
                )
            )
            & set(expected)
        )
        > 190
    )


def test_comparison_count_scales_roughly_linearly_with_row_count(spark):
    def count_comparisons(num_rows: int) -> int:
        rng = np.random.default_rng(num_rows)
        points = rng.poisson(
            rng.gamma(4, 0.25, (num_rows, 8)) * [4, 43, 1, 16, 0.4, 0.2, 0.6, 7]
        ).astype(float)
        queries, points = points[: num_rows // 5], points[num_rows // 5 :]
        queries[np.arange(len(queries)), rng.integers(0, 8, len(queries))] = np.nan
        index = NeighbourIndex(vectors(spark, points), 5)
        actual = (
            index.approximate(vectors(spark, queries), tolerance=1, coverage=0.95)
            .where("id < 100")
            .toPandas()
        )
        kth_distances = np.array(
            [np.sort(rms_distances(query, points))[4] for query in queries[:100]]
        )
        assert (
            len(actual) == 500
            and (actual.distance <= kth_distances[actual.id] ** 2 + 1e-9).mean() >= 0.9
        )
        return index.comparisons.value

    assert count_comparisons(100_000) <= 12 * count_comparisons(10_000)


def test_knn_imputer_falls_back_to_mean_without_donors(frame):
    schema = "encounter_id bigint, a int, b int, never int"
    train_df = frame(schema, [(1, 1, 10, None), (2, 3, 20, None), (3, None, 60, None)])
    test_df = frame(schema, [(7, 1, None, 5), (8, None, None, None), (9, 1, 2, 3)])
    imputer = KNNImputer.fit(train_df, ["a", "b", "never"])
    assert collect_sorted_rows(imputer.filled_cells(test_df)) == [
        (7, "b", [1, 2], 15),
        (8, "a", [], 2),
        (8, "b", [], 30),
        (8, "never", [], None),
    ]
    assert collect_sorted_rows(imputer.fill(test_df)) == [
        (7, 1, 15, 5),
        (8, 2, 30, None),
        (9, 1, 2, 3),
    ]
    assert collect_sorted_rows(
        KNNImputer.fit(train_df.limit(0), ["a", "b"]).filled_cells(train_df)
    ) == [(3, "a", [], None)]


def test_chained_imputer_uses_minimum_norm_solution_for_collinear_columns(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(0, 20, 60).astype(float)
    matrix = np.column_stack([a, 3 * a, np.full(60, 0.1), a + rng.integers(0, 5, 60)])
    matrix[::7, 3], matrix[-2], matrix[-1] = np.nan, [4, 0, 9, np.nan], np.nan
    df = spark.createDataFrame(
        pa.table(
            [np.arange(60), *(pa.array(c, from_pandas=True) for c in matrix.T)],
            list("iabcd"),
        )
    )
    imputed_df = ChainedImputer.fit(df.where("i < 50"), list("abcd")).fill(df)
    np.testing.assert_allclose(
        np.array(collect_sorted_rows(imputed_df))[:, 1:],
        reference_chained_imputation(matrix, np.arange(60) < 50),
        atol=1e-8,
    )


def test_median_averages_middle_values_and_mode_breaks_ties_by_smallest_value(frame):
    df = frame(
        "x int, s string, never int",
        [
            (1, "b", None),
            (2, "b", None),
            (3, "B", None),
            (9, "B", None),
            (None, None, None),
        ],
    )
    imputed_df = ModeImputer.fit(df, ["s"]).fill(
        MedianImputer.fit(df, ["x", "never"]).fill(df)
    )
    assert tuple(imputed_df.collect()[-1]) == (2.5, "B", None)
