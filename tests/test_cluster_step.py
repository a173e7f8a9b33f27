from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from stayrisk.learning import clustering


def test_step_searches_each_centroid_set_once(monkeypatch):
    nearest_spy = Mock(wraps=clustering._nearest)
    monkeypatch.setattr(clustering, "_nearest", nearest_spy)
    batch = pa.record_batch(
        {"weight": [1.0, 2.0, 3.0], "vector": [[0.0], [4.0], [10.0]]}
    )
    sums = clustering._step_sums(
        batch, [(np.array([[0.0], [10.0]]), np.array([[0.0], [5.0]]))]
    )
    assert sums.tolist() == [[8, 3, 2], [30, 3, 0]] and nearest_spy.call_count == 2
