"""Pack equal-length arrays of non-negative integers into a compressed blob, omitting unused high bytes."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import zstandard

# Minimum size at which a byte plane benefits from its own Zstandard block and entropy coding table.
_OWN_BLOCK_BYTES = 2**10


def pack_runs(arrays: Sequence[np.ndarray], lengths: Sequence[int]) -> pa.Array:
    """Return one compressed blob per run, containing that run's slice of every array."""
    widths = [
        max(1, (int(values.max(initial=0)).bit_length() + 7) // 8) for values in arrays
    ]
    planes = np.stack(
        [
            (values >> 8 * byte if byte else values).astype(np.uint8)
            for values, width in zip(arrays, widths, strict=True)
            for byte in reversed(range(width))
        ]
    )
    header = bytes([len(widths), *widths])
    compressor = zstandard.ZstdCompressor(1)

    def compress_run(run: np.ndarray) -> bytes:
        stream = compressor.compressobj(run.size)
        chunks = run if run.shape[1] >= _OWN_BLOCK_BYTES else [run.tobytes()]
        blocks = [
            stream.compress(chunk) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for chunk in chunks
        ]
        return b"".join([header, *blocks, stream.flush()])

    runs = np.split(planes, np.cumsum(lengths, dtype=np.int64), axis=1)[:-1]
    return pa.array([compress_run(run) for run in runs], pa.binary())


def pack(*arrays: np.ndarray) -> bytes:
    return pack_runs(arrays, [len(arrays[0])])[0].as_py()


def unpack_runs(blobs: Iterable[pa.BinaryScalar]) -> list[np.ndarray]:
    """Unpack one or more blobs and concatenate the corresponding arrays as int64."""
    return [
        np.concatenate(runs, dtype=np.int64)
        for runs in zip(*map(unpack, blobs), strict=True)
    ]


def unpack(cell: pa.BinaryScalar) -> list[np.ndarray]:
    """Unpack the arrays in a blob, as int32 for widths under four bytes and int64 otherwise."""
    content = cell.as_py()
    widths = content[1 : 1 + content[0]]
    planes = np.frombuffer(zstandard.decompress(content[1 + len(widths) :]), np.uint8)
    planes = iter(planes.reshape(sum(widths), -1))
    arrays = []
    for width in widths:
        values = next(planes).astype(np.int32 if width < 4 else np.int64)
        for _ in range(1, width):
            values <<= 8
            values |= next(planes)
        arrays.append(values)
    return arrays
