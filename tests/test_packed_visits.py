import numpy as np

from stayrisk.operators.regions import _pack_visits, _unpack_visits


def test_visits_compress_losslessly_to_under_a_quarter_of_original_size():
    leaf_ids = np.append(np.random.default_rng(0).integers(0, 5000, 29_999), 2**31 - 1)
    visits = np.int32([np.arange(30_000) // 30, leaf_ids, np.arange(30_000) % 30 + 1])
    assert len(_pack_visits(visits)) < visits.nbytes / 4
    for batch in (visits, visits[:, -1:]):
        np.testing.assert_array_equal(_unpack_visits(_pack_visits(batch)), batch)
