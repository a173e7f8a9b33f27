import numpy as np
import pytest

from stayrisk.operators import neighbours, regions
from stayrisk.operators.matrices import pack, unpack
from tests.test_imputation import vectors


@pytest.mark.parametrize(
    "matrix",
    [[[0, 1], [1, 1]], [[0.5, np.nan]], [[1, 2, 0], [0, np.nan, 1], [1, 3, 1]]],
)
def test_pack_unpack_round_trip(matrix):
    np.testing.assert_array_equal(unpack(pack(np.array(matrix, float))), matrix)


def test_region_search_matches_cell_search_with_fewer_candidates(spark, monkeypatch):
    monkeypatch.setattr("stayrisk.operators.cells.MAX_CHILDREN", 12)
    monkeypatch.setattr(regions, "REGION_ROWS", 1200)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 5))
    queries = rng.normal(size=(300, 5))
    points[rng.random(points.shape) < 0.02] = queries[
        rng.random(queries.shape) < 0.2
    ] = np.nan
    index = neighbours.NeighbourIndex(vectors(spark, points), 3, cell_rows=32)
    queries_df = vectors(spark, queries)
    by_region = index._search_nearest(queries_df, 8).toArrow().to_pandas()
    by_cell = (
        index._search(queries_df, neighbours._centroid_distances, 8)
        .toArrow()
        .to_pandas()
    )

    def get_top_k(hits):
        return (
            hits.sort_values(["id", "gap", "distance"])
            .groupby(["id", "gap"])
            .head(3)
            .drop(columns="visit_no")
        )

    assert len(index._tree.levels) > 1 and len(by_region) < len(by_cell) / 2
    np.testing.assert_allclose(get_top_k(by_region), get_top_k(by_cell), atol=1e-12)
