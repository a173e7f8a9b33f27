"""Linear algebra on Arrow batches inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix, with NaN for null entries."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`as_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def pack(matrix: np.ndarray) -> bytes:
    """A matrix of doubles, in which a column that holds only 0 and 1 takes one bit per row."""
    is_bit = ((matrix == 0) | (matrix == 1)).all(axis=0)
    parts = (
        np.int64(matrix.shape),
        is_bit,
        matrix[:, ~is_bit].T.astype(float),
        np.packbits(matrix[:, is_bit] == 1),
    )
    return b"".join(part.tobytes() for part in parts)


def unpack(packed: bytes) -> np.ndarray:
    """The inverse of :func:`pack`."""
    rows, width = np.frombuffer(packed, np.int64, 2)
    is_bit = np.frombuffer(packed, bool, width, 16)
    numbers = np.frombuffer(packed, float, rows * (~is_bit).sum(), 16 + width)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=16 + width + numbers.nbytes),
        count=rows * is_bit.sum(),
    )
    matrix = np.empty((rows, width))
    matrix[:, ~is_bit], matrix[:, is_bit] = numbers.reshape(-1, rows).T, bits.reshape(
        rows, -1
    )
    return matrix


def squeeze(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, two bits an entry that tell 0, 1 and other numbers apart; and all the other numbers, row by row."""
    is_one = matrix == 1
    is_other = (matrix != 0) & ~is_one
    return np.packbits(np.hstack([is_one, is_other]), axis=1), matrix[is_other]


def unpack_matrix(marks: np.ndarray, numbers: np.ndarray, width: int) -> np.ndarray:
    """The inverse of :func:`squeeze`."""
    is_one, is_other = np.hsplit(np.unpackbits(marks, axis=1, count=2 * width), 2)
    matrix = is_one.astype(float)
    matrix[is_other.view(bool)] = numbers
    return matrix


def smallest_k(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the k lowest entries in each row."""
    columns = distances.argpartition(min(k, distances.shape[1]) - 1, axis=1)[:, :k]
    return columns, np.take_along_axis(distances, columns, axis=1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of two complete matrices."""
    distances = left @ (-2 * right.T)
    distances += (left**2).sum(axis=1, keepdims=True)
    distances += (right**2).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def mean_squared_differences(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Pairwise, over the entries that both rows have; infinite where they share none."""
    has_query = ~np.isnan(queries)
    has_point = ~np.isnan(points)
    q, p = (
        matrix if np.isfinite(matrix).all() else np.nan_to_num(matrix)
        for matrix in (queries, points)
    )
    if has_query.all() and has_point.all():
        squares = squared_distances(q, p)
    else:
        squares = np.maximum(
            np.hstack([q * q, -2 * q, has_query]) @ np.hstack([has_point, p, p * p]).T,
            0,
        )
    # Multiplying out the squares loses small differences between huge values, so such rows are done directly.
    for row in np.flatnonzero((q * q).sum(axis=1) > 2**32):
        squares[row] = np.nansum((points - queries[row]) ** 2, axis=1)
    shared = (
        has_query.sum(axis=1, keepdims=True)
        if has_point.all()
        else has_query @ has_point.T.astype(float)
    )
    if shared.all():
        return np.divide(squares, shared, out=squares)
    return np.divide(
        squares, shared, out=np.full_like(squares, np.inf), where=shared > 0
    )


def row_chunks(rows: int, width: int, entries: int = 2**18) -> Iterator[slice]:
    """Slices of rows such that a work array of ``width`` columns stays near ``entries`` numbers."""
    step = max(entries // max(width, 1), 1)
    return (slice(start, start + step) for start in range(0, rows, step))


def serialize_batches(df: DataFrame) -> DataFrame:
    """One row per Arrow batch of ``df``. Stored, these reach Python again without any work per original row."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts = {"layout": batch.schema, "content": batch}
            yield pa.record_batch(
                {name: [part.serialize().to_pybytes()] for name, part in parts.items()}
            )

    return df.mapInArrow(bundle, "layout binary, content binary")


def deserialize_batches(bundles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batches that some rows of :func:`bundled` stand for."""
    for layout, content in zip(*bundles.to_pydict().values(), strict=True):
        yield pa.ipc.read_record_batch(
            pa.py_buffer(content), pa.ipc.read_schema(pa.py_buffer(layout))
        )


def sum_over_batches(
    df: DataFrame, summand: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Add up a vector of ``size`` numbers that is computed from each batch of rows.

    Tasks add up their own batches and a shuffle adds up the tasks, so exactly ``size`` numbers are fetched.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (summand(batch).ravel() for batch in batches if batch.num_rows),
            np.zeros(size),
        )
        slots = np.flatnonzero(partial_sum)
        yield pa.record_batch({"slot": slots, "value": partial_sum[slots]})

    slots, values = (
        df.mapInArrow(per_task, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(size)
    result[slots.to_numpy()] = values.to_numpy()
    return result
