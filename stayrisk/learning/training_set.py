"""Encoded training data materialised for repeated passes, and class weights that correct for imbalance."""

import math
import threading
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from stayrisk.columns import LABEL, ENCOUNTER_ID
from stayrisk.functions.sql import literal
from stayrisk.learning.binning import BinnedRows
from stayrisk.learning.stored_features import Encoder, StoredFeatures
from stayrisk.operators.matrices import as_matrix, as_vectors, squeeze, unpack_matrix
from stayrisk.operators.splitting import StratifiedSplitter
from stayrisk.policy import SEED
from stayrisk.runtime import checkpoint

# Bounds on rows per task: fewer rows do not justify the task overhead, and more would overload a task.
MIN_TASK_ROWS = 16_384
MAX_TASK_ROWS = 500_000
# Each tree learner task emits a histogram for every open node, however few of that node's rows it holds. Concurrent
# fits already saturate the cores, so they use larger tasks to reduce this overhead.
SHARED_TASK_ROWS = 131_072

# Derived column definition that builds the encoded feature vector from stored features.
VECTOR_COLUMN = {"features": ("array<double>", lambda matrix: as_vectors(matrix.T))}


@dataclass(frozen=True)
class ClassCounts:
    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        return cls(
            *df.selectExpr(f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)").first()
        )

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def has_both(self) -> bool:
        return self.negatives > 0 and self.positives > 0

    def require_both(self) -> Self:
        if not self.has_both:
            raise ValueError("training data must hold both labels")
        return self

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """Weights for labels 0 and 1 that give each class a total weight of half the row count."""
        return self.total / (2 * max(self.negatives, 1)), self.total / (
            2 * max(self.positives, 1)
        )

    @property
    def balanced_weight(self) -> str:
        """:attr:`balanced_weights` as a SQL expression."""
        negative_weight, positive_weight = map(literal, self.balanced_weights)
        return f"IF({LABEL} = 1, {positive_weight}, {negative_weight})"

    @property
    def boost_weights(self) -> tuple[float, float]:
        """Weights for labels 0 and 1 that keep negatives at 1 and scale positives to the same total weight."""
        return 1.0, self.negatives / max(self.positives, 1)

    @property
    def boost_weight(self) -> str:
        """:attr:`boost_weights` as a SQL expression."""
        return f"IF({LABEL} = 1, {literal(self.boost_weights[1])}, 1D)"

    def at_most(self, rows: int) -> "ClassCounts":
        """Return the counts for a stratified sample of at most ``rows`` rows with both classes; 0 means no limit."""
        if not 0 < rows < self.total:
            return self
        positives = min(max(round(rows * self.positives / self.total), 1), rows - 1)
        return ClassCounts(rows - positives, positives)


class Block(NamedTuple):
    """A batch of several thousand training rows. When serialised, feature values of 0 or 1 take two bits each."""

    labels: np.ndarray
    features: np.ndarray

    SCHEMA = (
        "labels binary, marks binary, numbers binary, width bigint, positives bigint"
    )

    @staticmethod
    def pack_matrix(rows: Mapping[str, pa.Array], matrix: np.ndarray) -> pa.RecordBatch:
        """Serialise the labels of ``rows`` and their (column, row) feature ``matrix`` into one block."""
        labels, (packed_codes, values) = rows[LABEL].to_numpy(), squeeze(matrix)
        arrays = {
            "labels": labels.astype(np.uint8),
            "marks": packed_codes,
            "numbers": values,
        }
        metadata = {"width": [len(packed_codes)], "positives": [int(labels.sum())]}
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()} | metadata
        )

    @classmethod
    def pack(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield cls.pack_matrix(batch, as_matrix(batch["features"]).T.copy())

    @classmethod
    def unpack(cls, record: Mapping) -> "Block":
        labels = np.frombuffer(record["labels"], np.uint8)
        packed_codes = np.frombuffer(record["marks"], np.uint8)
        packed_codes = packed_codes.reshape(record["width"], math.ceil(len(labels) / 4))
        return cls(
            labels,
            unpack_matrix(
                packed_codes, np.frombuffer(record["numbers"]), len(labels)
            ).T,
        )


def _checkpoint_blocks(rows: DataFrame) -> DataFrame:
    return checkpoint(
        rows.select(LABEL, "features").mapInArrow(Block.pack, Block.SCHEMA)
    )


class TrainingSet:
    """Rows of ``label`` and ``features``, lazily materialised and cached in each format that a learner requests."""

    def __init__(
        self,
        rows: DataFrame,
        counts: ClassCounts,
        key: str = ENCOUNTER_ID,
        width: int | None = None,
    ):
        self.rows = rows
        self.counts = counts
        self._key = key
        self._width = width
        self.task_rows = MIN_TASK_ROWS
        self._blocks: DataFrame | None = None
        self._vectors: dict[tuple[ClassCounts, int], DataFrame] = {}
        self._binned: dict[ClassCounts, BinnedRows] = {}
        self._lock = threading.RLock()

    @classmethod
    def of(
        cls,
        encoded_df: DataFrame,
        key: str = ENCOUNTER_ID,
        counts: ClassCounts | None = None,
        width: int | None = None,
    ) -> Self:
        """Build a training set, computing the class ``counts`` and vector ``width`` from the data if not given."""
        counts = (counts or ClassCounts.of(encoded_df)).require_both()
        return cls(encoded_df.select(key, LABEL, "features"), counts, key, width)

    def blocks(self) -> DataFrame:
        """Return all rows as serialised :class:`Block` records."""
        with self._lock:
            if self._blocks is None:
                self._blocks = self._store_blocks()
            return self._blocks

    def extended(self, new_rows_df: DataFrame) -> "TrainingSet":
        """Return the union of this training set and ``new_rows_df``, without the key column.

        Existing blocks are reused. Only the new rows are checkpointed, and their class counts come from those blocks.
        """
        new_blocks_df = _checkpoint_blocks(new_rows_df)
        total, positives = new_blocks_df.selectExpr(
            "nvl(sum(length(labels)), 0)", "nvl(sum(positives), 0)"
        ).first()
        counts = ClassCounts(
            self.counts.negatives + total - positives, self.counts.positives + positives
        )
        combined = TrainingSet(
            self.rows.select(LABEL, "features").union(
                new_rows_df.select(LABEL, "features")
            ),
            counts,
        )
        combined._blocks = self.blocks().union(new_blocks_df)
        return combined

    def vectors(
        self, counts: ClassCounts, rows_per_task: int | None = None
    ) -> DataFrame:
        """Return ``counts`` rows per class, sampled by key hash, with ``features`` as a sparse ``vector`` column.

        Partitioning and row order depend only on the keys. Spark ML estimators seed their sampling per
        partition, so this keeps training deterministic, even when tasks are retried after an executor is lost.
        """
        tasks = self._task_count(counts, rows_per_task or self.task_rows)
        with self._lock:
            if (counts, tasks) not in self._vectors:
                sample_df = self.rows if counts == self.counts else self._draw(counts)
                self._vectors[counts, tasks] = self._lay_out(sample_df, tasks)
            return self._vectors[counts, tasks]

    def binned(self, counts: ClassCounts) -> BinnedRows:
        """Return the same sample as :meth:`vectors`, materialised as blocks of binned features."""
        with self._lock:
            if counts not in self._binned:
                self._binned[counts] = self._store_bins(counts)
            return self._binned[counts]

    def _task_count(self, counts: ClassCounts, rows_per_task: int) -> int:
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(counts.total / MAX_TASK_ROWS),
            min(math.ceil(counts.total / rows_per_task), parallelism),
        )

    def _store_bins(self, counts: ClassCounts) -> BinnedRows:
        vectors_df = self.vectors(counts, SHARED_TASK_ROWS)
        return BinnedRows.of(
            vectors_df.select(LABEL, vector_to_array("vector").alias("features"))
        )

    def _store_blocks(self) -> DataFrame:
        return _checkpoint_blocks(self.rows)

    def _is_drawn(self, rows: DataFrame, counts: ClassCounts) -> str:
        sample_sizes = {0: {"fit": counts.negatives}, 1: {"fit": counts.positives}}
        return f"{StratifiedSplitter(rows, self._key, 'fit rows', SEED, LABEL).deal(sample_sizes)} IS NOT NULL"

    def _draw(self, counts: ClassCounts) -> DataFrame:
        return self.rows.where(self._is_drawn(self.rows, counts))

    def _lay_out(self, rows: DataFrame, tasks: int) -> DataFrame:
        width = self._width or len(rows.first().features)
        dense_col = array_to_vector("features").alias(
            "dense", metadata={"ml_attr": {"num_attrs": width}}
        )
        assembler = VectorAssembler(inputCols=["dense"], outputCol="vector")
        sparse_df = assembler.transform(rows.select(self._key, LABEL, dense_col))
        partitioned_df = (
            sparse_df.drop("dense")
            .repartition(tasks, self._key)
            .sortWithinPartitions(self._key)
        )
        return checkpoint(partitioned_df.drop(self._key))


class StoredTrainingSet(TrainingSet):
    """A training set that encodes stored features on the executors and builds vectors only for the sampled rows."""

    def __init__(
        self,
        stored_features: StoredFeatures,
        encoder: Encoder,
        counts: ClassCounts,
        width: int,
    ):
        super().__init__(
            stored_features.encoded_rows(encoder, VECTOR_COLUMN),
            counts.require_both(),
            ENCOUNTER_ID,
            width,
        )
        self._stored = stored_features
        self._encode = encoder

    def _store_blocks(self) -> DataFrame:
        return checkpoint(
            self._stored.map_encoded(self._encode, Block.pack_matrix, Block.SCHEMA)
        )

    def _store_bins(self, counts: ClassCounts) -> BinnedRows:
        sample_condition = (
            None
            if counts == self.counts
            else self._is_drawn(self._stored.kept_rows(), counts)
        )
        return BinnedRows.of_stored(
            self._stored,
            self._encode,
            sample_condition,
            self._task_count(counts, SHARED_TASK_ROWS),
        )

    def _draw(self, counts: ClassCounts) -> DataFrame:
        return self._stored.encoded_rows(
            self._encode,
            VECTOR_COLUMN,
            self._is_drawn(self._stored.kept_rows(), counts),
        )
