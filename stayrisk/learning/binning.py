"""Feature binning for tree training, which needs only the bin index of each value."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayrisk.columns import LABEL, ENCOUNTER_ID
from stayrisk.functions.sql import aggregate_by
from stayrisk.learning.stored_features import Encoder, StoredFeatures
from stayrisk.operators.matrices import as_matrix
from stayrisk.runtime import checkpoint

# Matches the default maxBins of Spark ML's trees.
MAX_BINS = 32

_COUNTS_SCHEMA = "place bigint, value double, n bigint"


def _count_columns(matrix: np.ndarray) -> pa.RecordBatch:
    values, counts = zip(*map(np.unique_counts, matrix), strict=True)
    feature_indices = np.repeat(np.arange(len(values)), list(map(len, values)))
    return pa.record_batch(
        {
            "place": feature_indices,
            "value": np.concatenate(values),
            "n": np.concatenate(counts),
        }
    )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield _count_columns(as_matrix(batch["features"]).T)


def _compute_column_thresholds(counts: pa.Table) -> pa.Table:
    """Place thresholds midway between a feature's distinct values, or at evenly spaced quantiles if there are too many."""
    feature_indices, values, frequencies = (
        column.to_numpy() for column in counts.sort_by("value").columns
    )
    thresholds = (values[:-1] + values[1:]) / 2
    if len(values) > MAX_BINS:
        upper_indices = np.searchsorted(
            frequencies.cumsum() - frequencies / 2,
            frequencies.sum() * np.arange(1, MAX_BINS) / MAX_BINS,
        )
        thresholds = thresholds[np.unique(upper_indices.clip(1, len(thresholds))) - 1]
    return pa.table(
        {
            "place": feature_indices[:1],
            "cuts": pa.array([thresholds], pa.list_(pa.float64())),
        }
    )


@dataclass(frozen=True)
class Bins:
    """Ascending bin thresholds (``cuts``) per feature. A value's bin index is the number of thresholds it exceeds."""

    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit thresholds from the exact value counts of the ``features`` column."""
        return cls.of_counts(
            df.select("features").mapInArrow(_count_values, _COUNTS_SCHEMA)
        )

    @classmethod
    def of_counts(cls, partial_counts_df: DataFrame) -> Self:
        """Fit thresholds from partial counts ``n`` per feature index (``place``) and ``value``."""
        counts_df = aggregate_by(partial_counts_df, ["place", "value"], {"n": "sum(n)"})
        thresholds_df = counts_df.groupBy("place").applyInArrow(
            _compute_column_thresholds, "place bigint, cuts array<double>"
        )
        return cls(
            [np.array(thresholds) for _, thresholds in sorted(thresholds_df.collect())]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.array([len(thresholds) + 1 for thresholds in self.cuts])

    def pack(self, features: np.ndarray) -> np.ndarray:
        """Bin and pack each row: one byte per feature with more than two bins, then one bit per remaining feature."""
        binned = np.array(list(map(np.searchsorted, self.cuts, features.T)), np.uint8)
        needs_byte = self.sizes > 2
        return np.vstack(
            [binned[needs_byte], np.packbits(binned[~needs_byte], axis=0)]
        ).T

    def numbered_cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index and value of every threshold as flat arrays."""
        return np.repeat(np.arange(len(self.cuts)), self.sizes - 1), np.concatenate(
            self.cuts
        )

    def layout(self) -> np.ndarray:
        """Return, per threshold, its feature's byte offset and bit mask in :meth:`pack` and the highest bin below it."""
        needs_byte, (feature_indices, _) = self.sizes > 2, self.numbered_cuts()
        bit_offsets = (~needs_byte).cumsum() - 1
        byte_offsets = np.where(
            needs_byte, needs_byte.cumsum() - 1, needs_byte.sum() + bit_offsets // 8
        )
        masks = np.where(needs_byte, 255, 128 >> bit_offsets % 8)
        max_left_bins = np.arange(len(feature_indices)) - feature_indices.searchsorted(
            feature_indices
        )
        return np.array(
            [byte_offsets[feature_indices], masks[feature_indices], max_left_bins],
            np.int32,
        )

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Unpack the output of :meth:`pack` into a (feature, row) matrix of bin indices."""
        needs_byte = self.sizes > 2
        binned = np.empty((len(needs_byte), len(packed)), np.uint8)
        binned[needs_byte], packed_bits = np.vsplit(packed.T.copy(), [needs_byte.sum()])
        for bit_offset, feature_index in enumerate(np.flatnonzero(~needs_byte)):
            binned[feature_index] = (
                packed_bits[bit_offset // 8] & (128 >> bit_offset % 8)
            ) > 0
        return binned


@dataclass(frozen=True)
class BinnedRows:
    """Checkpointed ``blocks`` of a few thousand rows, each with a unique ID (``number``), ``labels`` and ``packed`` bins."""

    bins: Bins
    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Bin ``df`` into blocks. The result is deterministic if the input's partitioning and row order are."""
        bins = Bins.fit(df)
        return cls._in_blocks(
            bins, df, lambda vectors: bins.pack(as_matrix(vectors)).tobytes()
        )

    @classmethod
    def of_stored(
        cls, stored: StoredFeatures, encode: Encoder, condition: str | None, tasks: int
    ) -> Self:
        """Bin rows matching ``condition`` into ``tasks`` partitions sorted by key. Features are binned before the shuffle."""
        bins = Bins.of_counts(
            stored.map_encoded(
                encode,
                lambda _, matrix: _count_columns(matrix),
                _COUNTS_SCHEMA,
                condition,
            )
        )
        output_columns = {
            "features": (
                "binary",
                lambda matrix: pa.array([row.tobytes() for row in bins.pack(matrix.T)]),
            )
        }
        packed_df = (
            stored.encoded_rows(encode, output_columns, condition)
            .repartition(tasks, ENCOUNTER_ID)
            .sortWithinPartitions(ENCOUNTER_ID)
        )
        return cls._in_blocks(
            bins, packed_df, lambda packed_rows: b"".join(packed_rows.to_pylist())
        )

    @classmethod
    def _in_blocks(
        cls, bins: Bins, df: DataFrame, to_bytes: Callable[[pa.Array], bytes]
    ) -> Self:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch(
                    {
                        "number": batch["number"][:1],
                        "labels": [batch[LABEL].to_numpy().astype(np.uint8).tobytes()],
                        "packed": [to_bytes(batch["features"])],
                    }
                )

        indexed_df = df.selectExpr(
            "monotonically_increasing_id() AS number", LABEL, "features"
        )
        return cls(
            bins,
            checkpoint(
                indexed_df.mapInArrow(
                    pack_batches, "number bigint, labels binary, packed binary"
                )
            ),
        )
