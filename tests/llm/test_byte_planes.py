import numpy as np

from stayrisk.llm.byte_planes import pack_runs, unpack_runs


def test_pack_runs_round_trips_across_bit_widths_and_run_lengths():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 5000]
    arrays = [
        rng.integers(2**bits, size=sum(lengths))
        for bits in (0, 8, 9, 24, 25, 32, 33, 63)
    ]
    np.testing.assert_array_equal(
        unpack_runs(pack_runs(arrays, lengths)), arrays, strict=True
    )
