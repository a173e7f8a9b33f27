import numpy as np
import pytest

from stayrisk.learning.clustering import _nearest


@pytest.mark.parametrize(("k", "label_bytes"), [(1, 1), (6, 1), (300, 2)])
def test_nearest_centroid_breaks_ties_by_lowest_index_and_uses_smallest_dtype(
    k, label_bytes
):
    rng = np.random.default_rng(k)
    points = rng.integers(0, 5, (2000, 4)).astype(float)
    centroids = rng.integers(0, 5, (k, 4)).astype(float)
    labels = _nearest(points, centroids)
    np.testing.assert_array_equal(
        labels, ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert labels.itemsize == label_bytes
