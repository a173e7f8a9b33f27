"""Array helpers for executor-side code. A ragged array is stored as flat values plus the length of each run."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.typing import DTypeLike

Batches = Iterator[pa.RecordBatch]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def run_starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each run, or zero for an empty run."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_starts(lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def run_windows(
    lengths: np.ndarray, size: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Split long runs every ``size`` values, yielding each window's start, stop and value count per run.

    Split points are relative to the start of each run, so they do not depend on adjacent runs.
    """
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    splits = (
        pos
        for i in np.flatnonzero(lengths > size)
        for pos in range(offsets[i] + size, offsets[i + 1], size)
    )
    for start, stop in pairwise([0, *splits, int(offsets[-1])]):
        yield start, stop, np.diff(np.clip(offsets, start, stop))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each run as one binary value, so Spark can transfer it without per-element processing."""
    offsets = pa.array(
        np.append(0, np.cumsum(lengths, dtype=np.int64)) * values.itemsize, pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def from_binary(
    blobs: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_binary` into values and run lengths."""
    values = np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(blobs).to_numpy().astype(np.int64) // values.itemsize,
    )


def compress_integers(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, which reduces small values to roughly their entropy."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def decompress_integers(
    blob: pa.BinaryScalar, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Decompress the output of :func:`compress_integers`."""
    planes = np.frombuffer(zstandard.decompress(blob.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return np.stack(planes, axis=1).view(dtype).ravel()


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total weight of at most ``limit`` excluding its first item."""
    splits = np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(weights)])
        if stop > start
    ]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**22
) -> Batches:
    """Split batches on row boundaries into chunks with about ``target_bytes`` of ``text``, to bound memory usage."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]
        # Workers are reused across tasks and would otherwise retain the previous operator's peak memory.
        pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """Tokenized texts: ``ids`` index into ``vocabulary``, and ``lengths`` holds the word count of each text."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        lengths = run_sums(non_empty, word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), lengths
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
